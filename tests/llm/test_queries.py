"""Every training-data job on the smallest tables: its rows, and the columns that it derives."""

import os
import zlib

import pytest

import corpus_pipeline
from chirpflow.llm import queries

DOCUMENT_JOBS = [
    queries.document_languages,
    queries.document_toxicity,
    queries.document_token_digests,
    queries.document_word_token_digests,
    queries.document_token_files,
    queries.document_near_duplicates,
    queries.document_mixing_rates,
]


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_every_document_has_one_row(spark, root, job):
    ids = sorted(row.doc_id for row in spark.read.parquet(f"{root}/documents.parquet").select("doc_id").collect())
    rows = job(spark, root).collect()
    assert sorted(row.doc_id for row in rows) == ids
    for row in rows:
        if "held_out" in row:
            assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) and 0 <= row.score <= 1
        if "predicted" in row:
            assert row.predicted == int(row.score >= 0.7)


def test_vectors_and_pages_have_one_row_each(spark, root):
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").count()
    assert queries.vector_near_duplicates(spark, root).count() == queries.vector_clusters(spark, root).count() == vectors
    assert queries.page_url_verdicts(spark, root).count() == spark.read.parquet(f"{root}/pages.parquet").count()


def test_searches_give_full_rankings(spark, root):
    assert queries.nearest_vector_search(spark, root).count() == 20 * spark.read.parquet(f"{root}/embeddings.parquet").where("vec_id % 20 = 0").count()
    assert queries.benchmark_search(spark, root).groupBy("item_id").count().where("count <> 10").isEmpty()


def test_documents_become_tokens_stage_by_stage(spark, root):
    rows = corpus_pipeline.run(spark, root).collect()
    assert rows and all(row.intact and row.n_tokens == len(row.ids) for row in rows)
