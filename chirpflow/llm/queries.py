"""Table-level jobs: each applies one operator to its whole table.

They take a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.bpe import encode_and_decode_bpe
from chirpflow.llm.clusters import cluster_vectors
from chirpflow.llm.language import fit_language_model, language_of
from chirpflow.llm.lexical import best_documents
from chirpflow.llm.mixing import mixing_rates
from chirpflow.llm.search import nearest_vectors
from chirpflow.llm.shingles import similar_documents
from chirpflow.llm.tables import in_test_fold, labelled_texts, read_table, staged
from chirpflow.llm.token_files import index_token_files, with_start, write_token_files
from chirpflow.llm.toxicity import fit_toxicity_grammar, toxicity_of
from chirpflow.llm.urls import judge_urls
from chirpflow.llm.vectors import near_duplicate_vectors
from chirpflow.llm.word_bpe import encode_and_decode_words
from chirpflow.session import run_folder


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    model = fit_language_model(docs.where(~in_test_fold()))
    found = docs.select("doc_id", in_test_fold().alias("held_out"), language_of("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def toxic_texts(docs: DataFrame, labels: DataFrame, most_per_class: int = 3000) -> DataFrame:
    """A sample of documents that ``labels`` call toxic, and of others."""
    return labelled_texts(docs, labels, "toxic", [0, 1], most_per_class)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of two thirds of them."""
    docs = read_table(spark, root, "documents")
    grammar = fit_toxicity_grammar(toxic_texts(docs, read_table(spark, root, "labels").where(~in_test_fold())))
    scored = docs.select("doc_id", in_test_fold().alias("held_out"), toxicity_of("text", grammar).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def _digests(docs: DataFrame, coded: Column) -> DataFrame:
    return docs.select("doc_id", coded.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document as token ids and decoded again, by size and digests."""
    return _digests(read_table(spark, root, "documents"), encode_and_decode_bpe("text", vocabulary("byte_bpe_50k.tiktoken")))


def document_word_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document as tokens of lower-case words and decoded again, by size and digests."""
    return _digests(read_table(spark, root, "documents"), encode_and_decode_words("text", vocabulary("word_bpe_49k.json")))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token files and read back, with the place of each."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=2)
    index = staged(index_token_files(spark, path), "token-index")
    return with_start(index).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "length")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of shingles and its group of similar documents."""
    return similar_documents(read_table(spark, root, "documents"))


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its links and the group of near duplicates it is in."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))


def nearest_vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, most=20)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its cluster of eight, and how close the clusters are."""
    return cluster_vectors(read_table(spark, root, "embeddings"), count=8, turns=10)


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), most=10)


URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the URL rules allow and block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages"), rules)


#: Shares of a mixture by the quality that labels give its documents.
DOMAIN_WEIGHTS = {"good": 0.97, "plain": 0.03}


def domain_texts(docs: DataFrame, labels: DataFrame, most_per_domain: int = 2000) -> DataFrame:
    """A sample of documents with the domain that their labels put them in."""
    domain = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "plain")
    return labelled_texts(docs, labels.withColumn("domain", domain), "domain", ["good", "plain"], most_per_domain)


def document_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often to take every document for a mixture that has fewer plain ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rated = mixing_rates(docs, domain_texts(docs, read_table(spark, root, "labels")), DOMAIN_WEIGHTS)
    return rated.select("doc_id", "tokens", "chances", "rate", "missed")
