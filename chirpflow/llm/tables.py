"""Reading the input tables and cutting lineage through shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.session import run_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as parquet under the shared checkpoint folder and read back.

    Later jobs read the files instead of recomputing the rows, and an executor
    that is lost takes none of them along.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_test_fold(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def sample_by_class(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each class, chosen by a hash of ``key``.

    The classes are counted first, so the sample stays this small on any
    input and the same rows are chosen in every run.
    """
    counts = rows.groupBy(label).agg((F.lit(float(most)) / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return rows.join(F.broadcast(counts), label).where(place < F.col("_share")).drop("_share")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, values: list, most: int) -> DataFrame:
    """doc_id, text and label of about ``most`` documents for each of ``values``.

    They are chosen from ``labels`` alone, so that of all texts only theirs are
    moved.  ``stands_for`` is the number of labelled documents behind each.
    """
    known = labels.where(F.col(label).isin(values)).select("doc_id", label)
    counts = known.groupBy(label).agg(F.greatest(F.lit(1.0), F.count("*") / F.lit(float(most))).alias("stands_for"))
    # At most about len(values) * most small rows.
    chosen = sample_by_class(known, label, "doc_id", most).join(F.broadcast(counts), label)
    return staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
