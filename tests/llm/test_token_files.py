"""Tests that token IDs match the reference tokenizer and token files round-trip exactly."""

import struct
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logloom.llm import addressable_codes, queries
from logloom.llm.addressable_codes import CodeReader
from logloom.llm.token_files import TokenStore, open_token_file
from logloom.llm.tokens import DocumentEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_documents,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, collect_rows

EDGE_CASE_STRINGS = [
    *" \n\t\r\x1c\x85\xa0 　aZé7.'Σ語🙂́\0",
    " ",
    "  ",
    "'s",
    "<|endoftext|>",
]
EDGE_CASE_STRINGS += [",", "end.", "so,", "\nNext", "\n\n"]


@cache
def tokenizer(path):
    return Tokenizer.from_file(path)


def reference_token_ids(text, path=None):
    path = path or get_tokenizer_path("byte_bpe_50k")
    return (*tokenizer(path).encode(text or "", add_special_tokens=False).ids, 2)


def assert_matches_tokenizer(path, texts):
    ((_, ids, offsets),) = DocumentEncoder(path, 2).encode(
        [pa.record_batch({"text": texts})]
    )
    assert list(map(tuple, np.split(ids, offsets[1:-1]))) == [
        reference_token_ids(t, path) for t in texts
    ]


def make_code_reader(encoded, read_sizes=None):
    def read_at(size, offset):
        if read_sizes is not None:
            read_sizes.append(size)
        return encoded[offset : offset + size]

    return CodeReader(read_at)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join),
        min_size=1,
    )
)
@example(["\n\n", "a", "b\n", "\n", "c", "\n\n<|endoftext|>"])
def test_per_word_encoding_matches_tokenizer(name, texts):
    assert_matches_tokenizer(get_tokenizer_path(name), texts)


@pytest.mark.parametrize("token", ["ice cream", "ice.cream", "ice\ncream"])
def test_added_tokens_are_not_split(tmp_path, token):
    extended_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k"))
    extended_tokenizer.add_tokens([token])
    extended_tokenizer.save(path := str(tmp_path / "extended.json"))
    assert_matches_tokenizer(path, [f"some {token}", ""])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=40,
    ),
    st.sampled_from([None, (32,), (8, 8, 8, 8), (1, 3, 11, 17)]),
)
def test_encoded_values_round_trip_by_index_and_range(pattern, widths):
    values = pattern * 30
    reader = make_code_reader(
        b"".join(addressable_codes.encode(np.array(values, np.uint32), widths))
    )
    assert reader.values(0, len(reader)).tolist() == values
    assert (
        reader.values(len(values) // 3, len(values)).tolist()
        == values[len(values) // 3 :]
    )
    assert [reader[n] for n in range(0, len(values), 97)] == values[::97]


def test_encoding_is_compact_and_random_access_reads_few_bytes():
    values = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    encoded = b"".join(addressable_codes.encode(values))
    read_sizes = []
    assert len(encoded) < 1.1 * len(values)
    assert make_code_reader(encoded, read_sizes)[int(values.argmax())] == values.max()
    assert sum(read_sizes) < 600
    with pytest.raises(EOFError):
        make_code_reader(encoded[:-9]).values(0, len(values))
    with pytest.raises(ValueError, match="cannot hold"):
        list(addressable_codes.encode(values, (4, 4)))


def test_edge_case_rows_round_trip_in_id_order_across_files(
    spark, tmp_path, either_scale
):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, 80)) for n in range(40)]
    store = TokenStore(spark, str(tmp_path / "token ids"))
    encoder = DocumentEncoder(get_tokenizer_path("byte_bpe_50k"), 2)
    store.write(create_corpus_df(spark, rows), encoder, file_tokens=1000)
    assert_same_rows(
        store.read().select("doc_id", "ids"),
        [(n, reference_token_ids(t)) for n, t in rows],
    )

    token_stream, doc_ids = [], []
    for doc_id, start, _, _, ids in collect_rows(store.read().orderBy("start")):
        assert start == len(token_stream)
        token_stream += ids
        doc_ids.append(doc_id)
    assert doc_ids == [*sorted(n for n, _ in rows if n is not None), None, None]
    assert [store.token_at(n) for n in (0, 5000, len(token_stream) - 1)] == [
        token_stream[0],
        token_stream[5000],
        2,
    ]
    assert store.files().count() > 8
    with open_token_file(store.files().orderBy("start").first().path) as file:
        assert tuple(file.document(0)) == reference_token_ids(dict(rows)[-5])
    with pytest.raises(IndexError):
        store.token_at(len(token_stream))
    with pytest.raises(FileExistsError):
        store.write(create_corpus_df(spark, rows), encoder)


def test_empty_corpus_round_trips(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "none"))
    store.write(
        create_corpus_df(spark, []),
        DocumentEncoder(get_tokenizer_path("byte_bpe_50k"), 2),
    )
    assert store.read().isEmpty()


def test_stored_documents_round_trip(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_documents(data_dir)):
        ids = reference_token_ids(text)
        expected.append(
            (doc_id, start, len(ids), crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(queries.stored_tokens(spark, data_dir), expected)
