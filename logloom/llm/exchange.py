"""Shuffle large numbers of small records as messages, each a row holding a compressed array.

An operator with one record per word or suffix of a corpus would spend nearly all its time and disk
space on per-row overhead. Instead, records are batched by sender and target bucket. With a million
buckets, however, each message would again hold a single record. Each sender's fan-out is therefore
limited to a few hundred: records are first routed to a range of buckets, merged with records from
other senders, and then partitioned further.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    BLOCK_WRITE_OPTIONS,
    compress_array,
    group_indices_by_value,
    decompress_column,
)
from logloom.llm.tasks import Columns, rows_to_columns, map_groups
from logloom.scratch import Workspace

MESSAGE_SCHEMA = "bucket bigint, records binary, targets binary"
MOST_PARCELS_PER_SENDER = 512

_RESPONSE_DTYPE = np.dtype([("number", "i4"), ("value", "i8")])
# Spark's row ids store the row offset in this many low bits and the partition id above them.
_POSITION_BITS = 33


class Exchange:
    """Routes records of one dtype to buckets in as few shuffles as the fan-out limit allows."""

    def __init__(self, dtype: DTypeLike, buckets: int):
        self.dtype = np.dtype(dtype)
        self.buckets = buckets
        num_hops = max(math.ceil(math.log(buckets, MOST_PARCELS_PER_SENDER)), 1)
        fan_out = math.ceil(buckets ** (1 / num_hops))
        self._range_sizes = [fan_out**hop for hop in reversed(range(num_hops))]

    def send(self, sender_id: int, records: np.ndarray, targets: np.ndarray) -> Columns:
        """Batch records into ``MESSAGE_SCHEMA`` rows, spread over intermediate buckets by sender."""
        return self._parcels(self._range_sizes[0], sender_id, records, targets)

    def _parcels(
        self, size: int, sender_id: int, records: np.ndarray, targets: np.ndarray
    ) -> Columns:
        """Build one message per range of ``size`` buckets, addressed to a bucket in that range."""
        messages = []
        for range_id, indices in group_indices_by_value(targets // size):
            compressed_targets = compress_array(targets[indices]) if size > 1 else None
            messages.append(
                (
                    range_id * size + sender_id % size,
                    compress_array(records.take(indices)),
                    compressed_targets,
                )
            )
        return rows_to_columns(messages)

    def _forward(self, size: int, messages: pa.Table) -> Iterator[Columns]:
        targets = decompress_column(messages["targets"], np.int64)
        yield self._parcels(
            size, messages["bucket"][0].as_py(), self.open(messages), targets
        )

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Forward messages until each is addressed to the target ``bucket`` of all its records."""
        for size in self._range_sizes[1:]:
            forward = partial(self._forward, size)
            messages = map_groups(
                messages, "bucket", forward, MESSAGE_SCHEMA, self.buckets
            )
        return messages.drop("targets")

    def open(self, messages: pa.Table) -> np.ndarray:
        return decompress_column(messages["records"], self.dtype)

    def receive(
        self,
        messages: DataFrame,
        func: Callable[[int, np.ndarray], Iterable[Columns]],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with the id and unordered records of each non-empty bucket."""

        def process_bucket(group: pa.Table) -> Iterable[Columns]:
            return func(group["bucket"][0].as_py(), self.open(group))

        return map_groups(
            self.deliver(messages), "bucket", process_bucket, schema, self.buckets
        )


class Blocks(NamedTuple):
    """Large rows whose first column is a unique ``block`` id less than ``limit``.

    ``size`` is the approximate total number of records they produce.
    """

    rows: DataFrame
    limit: int
    size: int

    @classmethod
    def store(cls, rows: DataFrame, workspace: Workspace) -> Blocks:
        """Persist ``rows``, which must have a ``size`` column, and assign block ids."""
        stored = workspace.table(
            rows.withColumn("id", F.monotonically_increasing_id()), BLOCK_WRITE_OPTIONS
        )
        partition_id = F.shiftright("id", _POSITION_BITS)
        offset = F.col("id") % (1 << _POSITION_BITS)
        stats = stored.agg(
            F.max(partition_id) + 1, F.max(offset) + 1, F.sum("size")
        ).first()
        num_partitions = stats[0] or 1
        max_rows = stats[1] or 1
        size = stats[2] or 0
        indexed = stored.select(
            (offset * num_partitions + partition_id).alias("block"),
            *rows.drop("size").columns,
        )
        return cls(indexed, num_partitions * max_rows, size)


class BucketExchange:
    """Request-response exchange in which blocks query buckets for a 64-bit value per key."""

    def __init__(self, key_dtype: DTypeLike, buckets: int, blocks: Blocks):
        fields = [("block", "i4"), ("number", "i4"), ("subject", key_dtype)]
        self.questions = Exchange(fields, buckets)
        self._answers = Exchange(_RESPONSE_DTYPE, blocks.limit)

    def ask(self, block_id: int, keys: np.ndarray, targets: np.ndarray) -> Columns:
        requests = np.empty(len(keys), self.questions.dtype)
        requests["block"], requests["number"] = block_id, np.arange(len(keys))
        requests["subject"] = keys
        return self.questions.send(block_id, requests, targets)

    def reply(
        self, bucket_id: int, requests: np.ndarray, values: np.ndarray
    ) -> Columns:
        responses = np.empty(len(requests), _RESPONSE_DTYPE)
        responses["number"], responses["value"] = requests["number"], values
        return self._answers.send(
            bucket_id, responses, requests["block"].astype(np.int64)
        )

    def bring_back(self, responses: DataFrame) -> DataFrame:
        """Deliver responses as ``block, records``; pass each block's rows to ``decode_responses``."""
        return self._answers.deliver(responses).withColumnRenamed("bucket", "block")


def decode_responses(messages: pa.Table) -> np.ndarray:
    """Return the values requested by one block, in request order."""
    responses = decompress_column(messages["records"], _RESPONSE_DTYPE)
    values = np.empty(len(responses), np.int64)
    values[responses["number"]] = responses["value"]
    return values
