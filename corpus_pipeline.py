"""From raw documents to token ids, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables; all but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.bpe import encode_and_decode_bpe
from chirpflow.llm.language import UNKNOWN, fit_language_model, language_of
from chirpflow.llm.mixing import drawn, mixing_rates
from chirpflow.llm.queries import DOMAIN_WEIGHTS, domain_texts, toxic_texts
from chirpflow.llm.shingles import similar_documents
from chirpflow.llm.tables import read_table, staged
from chirpflow.llm.toxicity import fit_toxicity_grammar, toxicity_of
from chirpflow.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is known for sure; texts without letters go."""
    model = fit_language_model(docs)
    found = docs.withColumn("_found", language_of("text", model))
    return found.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= 0.5)).drop("_found")


def not_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose chance of being toxic is below 0.7."""
    grammar = fit_toxicity_grammar(toxic_texts(docs, read_table(spark, root, "labels")))
    return docs.where(toxicity_of("text", grammar) < 0.7)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Rows are told apart by doc_id and text, so those that lack a doc_id or
    share one are lost only to a near duplicate; a missing doc_id counts as largest.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    if not rows.groupBy("_row").count().where("count > 1").isEmpty():
        rows = staged(rows.dropDuplicates(["doc_id", "text"]), "rows")
    groups = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn for the target weights; good ones are kept and may come more than once."""
    labelled = domain_texts(docs, read_table(spark, root, "labels"))
    return drawn(mixing_rates(docs, labelled, DOMAIN_WEIGHTS, size=1.25)).select(docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = docs.select("doc_id", "lang", "source", "text", encode_and_decode_bpe("text", ranks).alias("coded"))
    intact = F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").alias("n_tokens"), intact.alias("intact"), "coded.ids")


STAGES = [
    ("known language", known_language),
    ("not toxic", not_toxic),
    ("one of each near-duplicate group", one_of_each),
    ("mixed to target weights", mixed),
    ("tokenized", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; each result is written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
