"""Stored feeds read back by type, board messages and post-log publishing."""

import json
import tempfile

from chirpflow.operators import decode, ingest
from chirpflow.plans import batch
from chirpflow.sources.tables import read_log
from tests import brute


def test_publish_catalog_posts_to_post_log(spark, dataset):
    log = tempfile.mkdtemp(prefix="chirpflow-postlog-") + "/post_log"
    events = batch.catalog_posts(spark, dataset)
    ingest.publish_post_events(events, log, run=0)
    records = spark.read.parquet(log).collect()
    assert len(records) == events.count()
    for r in records[:100]:
        status, fields = brute.decode_value(bytes(r.rec_value))
        assert status == "valid" and fields["tweetId"] == bytes(r.rec_key).decode() and r.topic == "tweets"
