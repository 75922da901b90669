"""Test that records are shuffled to their buckets in large batches regardless of bucket count."""

import numpy as np
import pytest

from logloom.llm import exchange
from logloom.llm.exchange import MESSAGE_SCHEMA, Exchange
from logloom.llm.tasks import map_rows
from tests.support import assert_same_rows, get_physical_plan

SENDERS = BUCKETS = 60


@pytest.mark.parametrize(("most_parcels", "shuffles"), [(512, 1), (8, 2), (4, 3)])
def test_each_shuffle_respects_message_limit(
    spark, monkeypatch, most_parcels, shuffles
):
    monkeypatch.setattr(exchange, "MOST_PARCELS_PER_SENDER", most_parcels)
    router = Exchange(np.int64, BUCKETS)
    target_buckets = np.arange(BUCKETS)

    def send(sender):
        yield router.send(sender, 1000 * target_buckets + sender, target_buckets)

    def list_records(bucket, records):
        yield [bucket] * len(records), records

    sent_df = map_rows(spark.range(SENDERS), send, MESSAGE_SCHEMA)
    received_df = router.receive(sent_df, list_records, "bucket bigint, record bigint")
    assert get_physical_plan(received_df).count("Exchange ") == shuffles
    assert_same_rows(
        received_df, [(b, 1000 * b + s) for b in range(BUCKETS) for s in range(SENDERS)]
    )
    assert max(sent_df.count(), router.deliver(sent_df).count()) <= 64 * most_parcels
