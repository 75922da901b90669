"""Distributed sample sort that computes the global ranks of each block's records.

A ``RecordFactory`` takes the column values of a block's row and returns that block's records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from logloom.llm.arrays import (
    BLOCK_WRITE_OPTIONS,
    distinct_records,
    compress_array,
    decompress_column,
)
from logloom.llm.exchange import (
    MESSAGE_SCHEMA,
    Blocks,
    BucketExchange,
    decode_responses,
)
from logloom.llm.tasks import Columns, map_cogroups, map_rows
from logloom.scratch import Workspace

RecordFactory = Callable[..., np.ndarray]
RankCounter = Callable[[np.ndarray], np.ndarray]

_RANK_SCHEMA = "block bigint, ranks binary"
_SAMPLES_PER_BUCKET = 32
_SOFT_MAX_SAMPLES = 1_000_000


def encode_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode non-negative integer columns as one order-preserving byte string per row."""
    return (
        np.stack(columns, 1, dtype=">u8", casting="unsafe")
        .view(f"S{8 * len(columns)}")
        .ravel()
    )


def counter_of_smaller_keys(reference_keys: np.ndarray) -> RankCounter:
    return partial(np.searchsorted, np.sort(reference_keys))


@dataclass(frozen=True)
class RecordOrder:
    """A record dtype and ordering. ``counter(keys)`` counts the keys smaller than a given record."""

    dtype: np.dtype
    counter: Callable[[np.ndarray], RankCounter]

    @classmethod
    def of_bytes(cls, width: int) -> RecordOrder:
        return cls(np.dtype(f"S{width}"), counter_of_smaller_keys)

    def local_ranks(self, records: np.ndarray) -> np.ndarray:
        return self.counter(records)(records)


@dataclass(frozen=True)
class SampleSort:
    """Sorts in buckets of about ``bucket_records`` records and stores the results in ``work``."""

    work: Workspace
    bucket_records: int

    def splitters(
        self, blocks: Blocks, record_factory: RecordFactory, order: RecordOrder
    ) -> np.ndarray:
        """Sample boundaries that range-partition all records into roughly equal buckets."""
        num_buckets = -(-blocks.size // self.bucket_records)
        if num_buckets <= 1:
            return np.empty(0, order.dtype)
        stride = min(max(_SOFT_MAX_SAMPLES // num_buckets, 1), _SAMPLES_PER_BUCKET)
        sample_fraction = num_buckets * stride / blocks.size

        def sample_block(block: int, *columns: object) -> Iterator[Columns]:
            records = record_factory(block, *columns)
            is_sampled = (
                np.random.default_rng(block).random(len(records)) < sample_fraction
            )
            if is_sampled.any():
                yield [[compress_array(records[is_sampled])]]

        sample = decompress_column(
            map_rows(blocks.rows, sample_block, "sample binary").toArrow()[0],
            order.dtype,
        )
        return sample[np.argsort(order.local_ranks(sample))][stride::stride]

    def rank(
        self, blocks: Blocks, record_factory: RecordFactory, order: RecordOrder
    ) -> Blocks:
        """Return each block's compressed record ``ranks``: positive 64-bit integers with gaps.

        Equal records get equal ranks. Each block is deduplicated before the shuffle, so even a hot
        key adds at most one record per block to its bucket.
        """
        splitters = self.splitters(blocks, record_factory, order)
        assign_buckets = order.counter(splitters)
        exchange = BucketExchange(order.dtype, len(splitters) + 1, blocks)

        def request_ranks(block: int, *columns: object) -> Iterator[Columns]:
            records = record_factory(block, *columns)
            distinct = records.take(distinct_records(records)[0])
            yield exchange.ask(block, distinct, assign_buckets(distinct))

        def rank_bucket(bucket: int, requests: np.ndarray) -> Iterator[Columns]:
            local_ranks = order.local_ranks(requests["subject"])
            yield exchange.reply(bucket, requests, (bucket << 32) + local_ranks + 1)

        def gather_ranks(row: pa.Table, responses: pa.Table) -> Iterator[Columns]:
            block, *columns = (column[0].as_py() for column in row.columns)
            _, group_ids = distinct_records(record_factory(block, *columns))
            yield [block], [compress_array(decode_responses(responses)[group_ids])]

        requests = map_rows(blocks.rows, request_ranks, MESSAGE_SCHEMA)
        responses = exchange.bring_back(
            exchange.questions.receive(requests, rank_bucket, MESSAGE_SCHEMA)
        )
        ranked = map_cogroups(
            blocks.rows, responses, ["block"], gather_ranks, _RANK_SCHEMA, blocks.limit
        )
        return blocks._replace(rows=self.work.table(ranked, BLOCK_WRITE_OPTIONS))
