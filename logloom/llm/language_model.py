"""Score documents with a Stupid Backoff language model by joining against n-gram count tables.

A word's score is the count of its n-gram divided by the count of that n-gram's context. For an
unseen n-gram, it is ``backoff`` times the score at the next lower order. See Brants et al.,
"Large language models in machine translation", 2007.

N-grams are keyed by a 64-bit hash, and each order has a count table partitioned by that hash.
Blocks of documents are exploded into n-grams and joined to the table partition by partition. The
counts are then shuffled back to their block and aggregated per document. N-grams are deduplicated
within each block before the shuffle, so frequent words do not cause partition skew. A corpus scored
against its own counts reuses a join index built during counting instead of reshuffling its n-grams.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    BLOCK_WRITE_OPTIONS,
    hash_bucket,
    compress_array,
    mix64,
    decompress_array,
    decompress_column,
)
from logloom.llm.documents import document_id, document_text
from logloom.llm.exchange import (
    MESSAGE_SCHEMA,
    Blocks,
    BucketExchange,
    decode_responses,
)
from logloom.llm.tasks import (
    Columns,
    sizes_to_offsets,
    map_batches,
    map_cogroups,
    map_rows,
    iter_text_batches,
)
from logloom.scratch import Workspace, materialize, store_table, workspace
from logloom.session import get_task_count
from logloom.sources.filesystem import Folder

_COUNT_DTYPE = np.dtype([("gram", "u8"), ("count", "i8")])
# An n-gram's source block, its index in that block, and its row in the partition (-1 if pruned).
_SENDER_DTYPE = np.dtype([("block", "i4"), ("number", "i4"), ("row", "i4")])
_SENTINEL_NGRAM = np.array((2**64 - 1, 0), _COUNT_DTYPE)
_BLOCK_BYTES = 6 << 20
_WORDS_PER_PARTITION = 1 << 20
_MODEL_FILE = "_model.json"
_TABLE_SCHEMA = "bucket bigint, counts binary, senders binary"
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backoffs bigint, log_score double"


class _TokenizedBlock:
    """The hashed tokens of a block of documents."""

    def __init__(self, vocabulary: bytes, words: bytes, lengths: bytes):
        self._hashes = decompress_array(vocabulary, np.uint64)[
            decompress_array(words, np.int32)
        ]
        self.lengths = decompress_array(lengths, np.int64)
        self.owners = np.arange(len(self.lengths)).repeat(self.lengths)
        self._earlier_words = (
            np.arange(len(self.owners)) - sizes_to_offsets(self.lengths)[self.owners]
        )

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's end position and hash. N-grams never cross document boundaries."""
        ends = np.flatnonzero(self._earlier_words >= order - 1)
        hashes = self._hashes[ends]
        for offset in range(1, order):
            hashes = mix64(hashes) + self._hashes[ends - offset]
        return ends, hashes


def _tokenize_batch(batch: pa.RecordBatch) -> Columns:
    tokens = pc.utf8_split_whitespace(batch["text"])
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = pc.utf8_lower(pc.ascii_trim(encoded.dictionary, string.punctuation))
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    token_ids = encoded.indices.to_numpy()
    is_word = pc.binary_length(vocabulary).to_numpy()[token_ids] > 0
    lengths = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(batch)
    )
    compressed = (
        [compress_array(array)] for array in (hashes, token_ids[is_word], lengths)
    )
    return *compressed, [batch["doc_id"].to_pylist()], [int(lengths.sum())]


def _build_word_blocks(docs: DataFrame, scratch: Workspace) -> Blocks:
    """Tokenize all documents once and materialize them in blocks for reuse by later stages."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(_tokenize_batch, iter_text_batches(batches, _BLOCK_BYTES))

    texts = docs.select(document_id(), F.make_valid_utf8(document_text()).alias("text"))
    schema = "vocabulary binary, words binary, lengths binary, doc_ids array<bigint>, size bigint"
    return Blocks.store(map_batches(texts, tokenize, schema), scratch)


def _emit_ngrams(
    blocks: Blocks,
    order: int,
    build_messages: Callable[[int, np.ndarray, np.ndarray], Columns],
) -> DataFrame:
    """Call ``build_messages`` with each block's id, its distinct n-grams and their counts."""

    def emit_block(block_id: int, *compressed: bytes) -> Iterator[Columns]:
        yield build_messages(
            block_id,
            *np.unique(
                _TokenizedBlock(*compressed).ngrams(order)[1], return_counts=True
            ),
        )

    tokenized = blocks.rows.select("block", "vocabulary", "words", "lengths")
    return map_rows(tokenized, emit_block, MESSAGE_SCHEMA)


def _build_count_table(
    blocks: Blocks, order: int, n_partitions: int, least_count: int
) -> DataFrame:
    """Return one row per partition, with its n-grams in ascending order and their total counts.

    The ``senders`` column is a join index from the n-grams of ``blocks`` to those counts.
    """
    exchange = BucketExchange(_COUNT_DTYPE, n_partitions, blocks)

    def send_counts(block_id: int, ngrams: np.ndarray, counts: np.ndarray) -> Columns:
        partial_counts = np.asarray(np.rec.fromarrays([ngrams, counts], _COUNT_DTYPE))
        return exchange.ask(block_id, partial_counts, hash_bucket(ngrams, n_partitions))

    def merge_counts(partition: int, records: np.ndarray) -> Iterator[Columns]:
        partial_counts = records["subject"]
        ngrams, ngram_ids = np.unique(partial_counts["gram"], return_inverse=True)
        totals = np.rec.fromarrays(
            [ngrams, np.bincount(ngram_ids, partial_counts["count"])], _COUNT_DTYPE
        )
        is_frequent = totals["count"] >= least_count
        row_indices = np.where(
            is_frequent, np.cumsum(is_frequent, dtype=np.int32) - 1, -1
        )
        senders = np.rec.fromarrays(
            [records["block"], records["number"], row_indices[ngram_ids]], _SENDER_DTYPE
        )
        yield [partition], [compress_array(totals[is_frequent])], [
            compress_array(senders)
        ]

    return exchange.questions.receive(
        _emit_ngrams(blocks, order, send_counts), merge_counts, _TABLE_SCHEMA
    )


def _join_counts(
    blocks: Blocks, order: int, n_partitions: int, table: DataFrame, *, indexed: bool
) -> DataFrame:
    """Left join each block's n-grams to the count table. Unmatched n-grams get a count of 0.

    If the table is ``indexed`` for these same blocks, the join index avoids an n-gram shuffle.
    """
    exchange = BucketExchange(np.uint64, n_partitions, blocks)

    def join_by_index(partition: int, counts: bytes, index: bytes) -> Iterator[Columns]:
        lookup = np.append(decompress_array(counts, _COUNT_DTYPE), _SENTINEL_NGRAM)
        senders = decompress_array(index, _SENDER_DTYPE)
        yield exchange.reply(partition, senders, lookup["count"][senders["row"]])

    def request_counts(
        block_id: int, ngrams: np.ndarray, _counts: np.ndarray
    ) -> Columns:
        return exchange.ask(block_id, ngrams, hash_bucket(ngrams, n_partitions))

    def join_bucket(messages: pa.Table, bucket_counts: pa.Table) -> Iterator[Columns]:
        if len(messages):
            requests = exchange.questions.open(messages)
            lookup = np.append(
                decompress_column(bucket_counts["counts"], _COUNT_DTYPE),
                _SENTINEL_NGRAM,
            )
            candidates = lookup.take(
                np.searchsorted(lookup["gram"].copy(), requests["subject"])
            )
            counts = np.where(
                candidates["gram"] == requests["subject"], candidates["count"], 0
            )
            yield exchange.reply(messages["bucket"][0].as_py(), requests, counts)

    if indexed:
        return exchange.bring_back(map_rows(table, join_by_index, MESSAGE_SCHEMA))
    requests = exchange.questions.deliver(_emit_ngrams(blocks, order, request_counts))
    buckets = exchange.questions.buckets
    return exchange.bring_back(
        map_cogroups(requests, table, ["bucket"], join_bucket, MESSAGE_SCHEMA, buckets)
    )


def _count_within_documents(
    ngram_ids: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """For each n-gram occurrence, return how often that n-gram appears in the same document."""
    _, inverse, counts = np.unique(
        doc_indices << 32 | ngram_ids, return_inverse=True, return_counts=True
    )
    return counts[inverse]


@dataclass(frozen=True)
class NgramModel:
    """Persisted n-gram count tables for orders 1 to ``order``, from a corpus of ``n_words`` words.

    Words are split on whitespace, lowercased and stripped of ASCII punctuation.
    """

    path: str
    order: int
    partitions: int
    n_words: int

    @classmethod
    def train(cls, docs: DataFrame, path: str, order: int = 3) -> NgramModel:
        """Count the n-grams of every row and write the count tables to a new directory."""
        with workspace(docs.sparkSession) as scratch:
            return cls._count(
                _build_word_blocks(docs, scratch),
                path,
                order,
                least_count=1,
                indexed=False,
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NgramModel:
        return cls(path, *json.loads(Folder(spark, path).read_text(_MODEL_FILE)))

    @classmethod
    def _count(
        cls, blocks: Blocks, path: str, order: int, least_count: int, *, indexed: bool
    ) -> NgramModel:
        if order < 1:
            raise ValueError(f"The order must be positive, not {order}")
        spark = blocks.rows.sparkSession
        n_words = blocks.size
        n_partitions = max(n_words // _WORDS_PER_PARTITION + 1, get_task_count(spark))
        # Run the largest shuffle first, before the other tables take up disk space.
        for n in range(order, 0, -1):
            counts = _build_count_table(blocks, n, n_partitions, least_count)
            table = counts if indexed else counts.drop("senders")
            store_table(table, f"{path}/order-{n}", BLOCK_WRITE_OPTIONS)
        Folder(spark, path).write_text(
            _MODEL_FILE, json.dumps([order, n_partitions, n_words])
        )
        return cls(path, order, n_partitions, n_words)

    def score(self, docs: DataFrame, backoff: float = 0.4) -> DataFrame:
        """Return ``doc_id, n_words, n_backoffs, log_score, perplexity`` for each row of ``docs``.

        ``log_score`` is the sum of the natural logs of the word scores. A document's first words
        use whatever context is available, and out-of-vocabulary words get a count of 1. A null
        text or one without words scores 0 and has null perplexity. Ids are passed through, so they
        may be null or duplicated. Other columns are ignored.
        """
        with workspace(docs.sparkSession) as scratch:
            blocks = _build_word_blocks(docs, scratch)
            joined_counts = self._all_counts(blocks, scratch, indexed=False)
            return self._score(blocks, joined_counts, backoff, leave_out=False)

    def counts(self, spark: SparkSession, order: int) -> DataFrame:
        """Return one order's count table as rows of ``partition``, ``gram`` hash and ``count``."""

        def unpack_counts(partition: int, compressed: bytes) -> Iterator[Columns]:
            rows = decompress_array(compressed, _COUNT_DTYPE)
            yield np.full(len(rows), partition), rows["gram"].astype(np.int64), rows[
                "count"
            ].copy()

        schema = "partition bigint, gram bigint, count bigint"
        return map_rows(
            self._table(spark, order).drop("senders"), unpack_counts, schema
        )

    def _table(self, spark: SparkSession, order: int) -> DataFrame:
        return spark.read.schema(_TABLE_SCHEMA).parquet(f"{self.path}/order-{order}")

    def _counts_of(
        self, blocks: Blocks, order: int, scratch: Workspace, indexed: bool
    ) -> DataFrame:
        table = self._table(blocks.rows.sparkSession, order)
        joined = _join_counts(blocks, order, self.partitions, table, indexed=indexed)
        return scratch.table(joined, BLOCK_WRITE_OPTIONS).withColumn(
            "order", F.lit(order)
        )

    def _all_counts(
        self, blocks: Blocks, scratch: Workspace, *, indexed: bool
    ) -> DataFrame:
        """Materialize each block's n-gram counts in ``scratch``, separate from the model tables."""
        orders = range(self.order, 0, -1)
        return reduce(
            DataFrame.union,
            [self._counts_of(blocks, n, scratch, indexed) for n in orders],
        )

    def _score(
        self,
        blocks: Blocks,
        joined_counts: DataFrame,
        backoff: float,
        *,
        leave_out: bool,
    ) -> DataFrame:
        def score_block(block: pa.Table, block_counts: pa.Table) -> Iterator[Columns]:
            words = _TokenizedBlock(
                *(block[name][0].as_py() for name in ("vocabulary", "words", "lengths"))
            )
            scores, backoffs = self._word_scores(
                words, block_counts, backoff, leave_out
            )
            yield (
                block["doc_ids"][0].values,
                words.lengths,
                np.bincount(words.owners, backoffs, len(words.lengths)).astype(
                    np.int64
                ),
                np.bincount(words.owners, np.log(scores), len(words.lengths)),
            )

        scored = map_cogroups(
            blocks.rows,
            joined_counts,
            ["block"],
            score_block,
            _SCORE_SCHEMA,
            blocks.limit,
        )
        perplexity = F.exp(-F.try_divide("log_score", "n_words"))
        return materialize(scored.withColumn("perplexity", perplexity))

    def _word_scores(
        self,
        words: _TokenizedBlock,
        block_counts: pa.Table,
        backoff: float,
        leave_out: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and the number of backoff steps for each word in a block."""
        corpus_size = self.n_words - (words.lengths[words.owners] if leave_out else 0)
        prev_counts, backoffs = np.zeros((2, len(words.owners)), np.int64)
        for order in range(1, self.order + 1):
            ends, ngrams = words.ngrams(order)
            ngram_ids = np.unique(ngrams, return_inverse=True)[1]
            counts = decode_responses(block_counts.filter(pc.field("order") == order))[
                ngram_ids
            ]
            if leave_out:
                counts = np.maximum(
                    counts - _count_within_documents(ngram_ids, words.owners[ends]), 0
                )
            if order == 1:
                scores = np.maximum(counts, 1) / np.maximum(corpus_size, 1)
            else:
                context_counts = np.maximum(
                    prev_counts[ends - 1], np.maximum(counts, 1)
                )
                scores[ends] = np.where(
                    counts > 0, counts / context_counts, backoff * scores[ends]
                )
                backoffs[ends] += counts == 0
            prev_counts[ends] = counts
        return scores, backoffs

    @classmethod
    def score_against_rest(
        cls, docs: DataFrame, order: int = 3, backoff: float = 0.4
    ) -> DataFrame:
        """Compute each row's leave-one-out ``score`` from all other rows, including its duplicates.

        A model trained on the document itself would contain all of its n-grams and never back off.
        N-grams that occur only once cannot affect a leave-one-out score, so they are pruned.
        """
        with workspace(docs.sparkSession) as scratch:
            blocks = _build_word_blocks(docs, scratch)
            # Delete the count tables before the final shuffle to reduce peak disk usage.
            with workspace(docs.sparkSession) as model_scratch:
                model = cls._count(
                    blocks, model_scratch.new_path(), order, least_count=2, indexed=True
                )
                joined_counts = model._all_counts(blocks, scratch, indexed=True)
            return model._score(blocks, joined_counts, backoff, leave_out=True)
