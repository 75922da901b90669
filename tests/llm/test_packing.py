"""Test that sequence packing preserves all tokens, limits padding and groups related documents."""

import math
import random
import struct
import tracemalloc
from collections import Counter, defaultdict
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from logloom.llm import queries, window_filling
from logloom.llm.packing import assemble_sequences, pack_documents
from logloom.llm.retrieval import CorpusWeights, InvertedIndex, _CandidateAllocator
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_corpus_df,
    generate_text,
    read_documents,
    get_tokenizer_path,
)
from tests.support import assert_same_rows, collect_rows


def tokenize_documents(rows):
    encode = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k")).encode
    return [
        (n, [*encode(text or "", add_special_tokens=False).ids, 1]) for n, text in rows
    ]


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_stored_documents_are_fully_packed_with_little_padding(spark, data_dir):
    documents = dict(tokenize_documents(read_documents(data_dir)))
    pieces = queries.packed_pieces(spark, data_dir).orderBy("start").collect()
    packed_token_counts = Counter()
    for piece in pieces:
        ids = documents[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.start == packed_token_counts[piece.doc_id]
        assert piece.doc_tokens == len(documents[piece.doc_id])
        assert piece.ids_crc32 == crc32(struct.pack(f"<{len(ids)}I", *ids))
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {
        doc_id: len(ids) for doc_id, ids in documents.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths.values()) == 2048 and lengths.total() > 0.99 * 2048 * len(
        lengths
    )


def test_edge_cases_and_many_duplicates_are_distributed_across_chains(spark):
    rows = EDGE_CASE_ROWS + [(7, generate_text(7, 50))] * 600
    docs = create_corpus_df(spark, rows)
    encoder = queries.packing_encoder()
    packed = pack_documents(docs, encoder, window=100, shard_tokens=20_000)
    pieces = packed.collect()
    assert Counter(
        (p.doc_id, *token) for p in pieces for token in enumerate(p.ids, p.start)
    ) == (
        Counter(
            (n, *token)
            for n, ids in tokenize_documents(rows)
            for token in enumerate(ids)
        )
    )
    lengths = sequence_lengths(pieces)
    assert max(Counter(sequence_id >> 32 for sequence_id in lengths).values()) < 2 * 200
    for sequence_id, size, ids in collect_rows(
        assemble_sequences(packed, pad_id=-1, window=100)
    ):
        assert size == lengths[sequence_id] and ids.count(-1) == len(ids) - size
        assert len(ids) == (size if size.bit_count() == 1 else 100)


@pytest.mark.parametrize("doc_id", ["id", "NULL"])
def test_many_empty_texts_are_distributed_across_chains(spark, doc_id):
    docs = spark.range(60_000).selectExpr(f"{doc_id} AS doc_id", "'' AS text")
    pieces = pack_documents(docs, queries.packing_encoder(), with_ids=False).collect()
    assert sequence_lengths(pieces).total() == len(pieces) == 60_000
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 20_000


def test_each_window_has_one_topic_regardless_of_partitioning(spark):
    rng = random.Random(0)
    topics = [
        "cat dog horse mouse goat",
        "red blue green pink grey",
        "rain snow wind fog sun",
    ]
    rows = [(n, " ".join(rng.choices(topics[n % 3].split(), k=15))) for n in range(120)]
    packed = pack_documents(
        create_corpus_df(spark, rows), queries.packing_encoder(), window=64
    )
    topics_by_sequence = defaultdict(set)
    for piece in packed.collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 3)
    assert [len(topic_ids) for topic_ids in topics_by_sequence.values()] == [1] * 30
    shuffled = create_corpus_df(spark, rows[::-1]).repartition(5)
    repacked = pack_documents(shuffled, queries.packing_encoder(), window=64)
    assert_same_rows(repacked, collect_rows(packed))


def test_seed_is_packed_with_its_near_duplicate_across_shards(spark):
    words = "cat dog horse mouse goat red blue green pink grey rain snow wind fog sun".split()
    rows = [
        (n, f"{words[n % 15]} " * 14 + ("the" if n < 15 else "and")) for n in range(30)
    ]
    docs = create_corpus_df(spark, rows)
    encoder = queries.packing_encoder()
    packed = pack_documents(docs, encoder, window=32, shard_tokens=400)
    doc_ids_by_sequence = defaultdict(set)
    for piece in packed.collect():
        doc_ids_by_sequence[piece.sequence_id].add(piece.doc_id)
    assert sorted(map(sorted, doc_ids_by_sequence.values())) == [
        [n, n + 15] for n in range(15)
    ]
    assert_same_rows(pack_documents(docs, encoder, window=32), collect_rows(packed))


def test_index_scores_match_bm25():
    documents = [[0, 1, 1], [1, 2], [2, 2, 2, 3, 0]]
    doc_freqs = np.array([2, 2, 2, 1])
    index = InvertedIndex(
        list(map(np.array, documents)), CorpusWeights.of(doc_freqs, 3, 10)
    )

    def bm25(term, document):
        idf = math.log(1 + (3 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        term_freq = document.count(term)
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(document) / (10 / 3)))
        )

    expected = [bm25(1, document) + bm25(3, document) for document in documents]
    assert index.scores(np.array([1, 3])) == pytest.approx(expected)


def test_long_queries_with_common_and_rare_terms_match_bm25():
    documents = list(np.random.default_rng(0).zipf(1.1, (300, 400)) % 3000)
    term_freqs = np.array([np.bincount(ids, minlength=3000) for ids in documents])
    weights = CorpusWeights.of((term_freqs > 0).sum(axis=0), 300, term_freqs.sum())
    expected = (term_freqs > 0) @ (
        weights.rarity * term_freqs * 2.2 / (term_freqs + 1.2)
    ).T
    actual = InvertedIndex(documents, weights).score_matrix(
        list(map(np.unique, documents))
    )
    np.testing.assert_allclose(actual, expected)


def test_neighbor_selection_uses_all_seed_terms(spark):
    vocabulary = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k")).get_vocab()
    ascii_tokens = sorted(
        {token.removesuffix("</w>") for token in vocabulary if token.isascii()}
    )
    tokenized_words = tokenize_documents(
        (word, word) for word in ascii_tokens[::50] if word.isalpha()
    )
    words = list(
        {ids[0]: word for word, ids in tokenized_words if len(ids) == 2}.values()
    )
    # In the seed, 32 terms occur twice (shared with the second text) and 60 once (with the third).
    texts = [words[:32] * 2 + words[32:92], words[:32] + words[92:120], words[32:92]]
    docs = create_corpus_df(spark, enumerate(map(" ".join, texts)))
    packed = pack_documents(docs, queries.packing_encoder()).orderBy("offset")
    assert collect_rows(packed.select("doc_id", "length")) == [
        (0, 125),
        (2, 61),
        (1, 61),
    ]


@pytest.mark.parametrize("shard_tokens", [1 << 23, 2000])
def test_single_chain_matches_greedy_packer_breaking_ties_by_lowest_id(
    spark, shard_tokens
):
    rows = [(n, generate_text(n % 9, 3 + n % 9)) for n in range(18)]
    documents = dict(tokenize_documents(rows))
    total_tokens = sum(map(len, documents.values()))
    doc_freqs = Counter(term for ids in documents.values() for term in set(ids))

    def bm25(seed: int, candidate: int) -> float:
        term_freqs = Counter(documents[candidate])
        length_norm = 1.2 * (
            0.25 + 0.75 * len(documents[candidate]) * len(rows) / total_tokens
        )
        idf = {
            term: math.log((len(rows) + 1) / (doc_freqs[term] + 0.5))
            for term in doc_freqs
        }
        return sum(
            idf[t] * term_freqs[t] / (term_freqs[t] + length_norm)
            for t in set(documents[seed])
        )

    window, order, seed, packed_tokens = (
        total_tokens // 5 + 1,
        [0],
        0,
        len(documents[0]),
    )
    while remaining := [n for n in documents if n not in order]:
        offset = packed_tokens % window
        order.append(
            max(remaining, key=lambda n: bm25(seed, n)) if offset else remaining[0]
        )
        packed_tokens += len(documents[order[-1]])
        if not offset or offset + len(documents[order[-1]]) > window:
            seed = order[-1]
    docs = create_corpus_df(spark, rows)
    encoder = queries.packing_encoder()
    packed = pack_documents(docs, encoder, window=window, shard_tokens=shard_tokens)
    first_pieces = packed.filter("start = 0").orderBy("sequence_id", "offset")
    assert [piece.doc_id for piece in first_pieces.collect()] == order


@pytest.mark.parametrize("copies", [300, 6000])
def test_search_rounds_are_bounded_for_duplicates_with_identical_rankings(
    spark, copies
):
    docs = create_corpus_df(spark, [(n, generate_text(0, 8)) for n in range(copies)])
    original_search = window_filling.offer_neighbors
    with patch.object(
        window_filling, "offer_neighbors", wraps=original_search
    ) as search_spy:
        packed = pack_documents(
            docs,
            queries.packing_encoder(),
            window=128,
            chain_windows=2,
            shard_tokens=copies * 150,
        )
    assert search_spy.call_count <= 5
    assert packed.filter("start = 0").count() == copies


def test_candidate_count_scales_with_documents_not_seeds_times_shards(spark):
    docs = create_corpus_df(spark, [(n, generate_text(n, 8)) for n in range(400)])
    original_search = window_filling.offer_neighbors
    max_candidate_counts = []

    def search_spy(*args):
        candidates = original_search(*args)
        max_candidate_counts.append(
            max(Counter(collect_rows(candidates.select("number"))).values(), default=0)
        )
        return candidates

    with patch.object(window_filling, "offer_neighbors", search_spy):
        packed = pack_documents(
            docs,
            queries.packing_encoder(),
            window=64,
            chain_windows=2,
            shard_tokens=20_000,
        )
    assert max(max_candidate_counts) == 2
    assert packed.filter("start = 0").count() == 400


def test_single_precision_scores_are_accurate_and_shard_independent():
    documents = list(np.random.default_rng(1).zipf(1.1, (200, 400)) % 3000)
    query_terms = list(map(np.unique, documents))
    exact_weights = CorpusWeights.of(
        np.bincount(np.concatenate(query_terms), minlength=3000), 200, 200 * 400
    )
    float32_weights = exact_weights.in_single_precision(max(map(len, query_terms)))
    scores = InvertedIndex(documents, float32_weights).score_matrix(query_terms)
    np.testing.assert_allclose(
        scores, InvertedIndex(documents, exact_weights).score_matrix(query_terms), 1e-3
    )
    shard_scores = InvertedIndex(documents[:7], float32_weights).score_matrix(
        query_terms[:3]
    )
    np.testing.assert_array_equal(shard_scores, scores[:3, :7])


def generate_multilingual_documents():
    """Generate token IDs in three languages, including mixed, duplicate and EOS-only documents."""
    rng = np.random.default_rng(2)
    texts = [rng.zipf(1.1, 200) % 1000 + 1 + 1000 * (n % 3) for n in range(1500)]
    texts[::25] = [np.append(texts[n], texts[n + 1]) for n in range(0, 1500, 25)]
    return [np.append(ids, 0) for ids in [*texts, *texts[:20]]] + [np.array([0])] * 5


def compute_multilingual_weights(documents):
    query_terms = list(map(np.unique, documents))
    doc_freqs = np.bincount(np.concatenate(query_terms), minlength=3002)
    weights = CorpusWeights.of(doc_freqs, len(documents), sum(map(len, documents)))
    return weights.in_single_precision(max(map(len, query_terms)))


def test_multilingual_scores_match_single_document_indexes():
    documents = generate_multilingual_documents()
    weights = compute_multilingual_weights(documents)
    # The last query consists of a single term that appears in no document.
    query_terms = [*map(np.unique, documents[::7]), np.array([3001])]
    per_document_scores = [
        InvertedIndex([ids], weights).score_matrix(query_terms)
        for ids in documents[::4]
    ]
    scores = InvertedIndex(documents, weights).score_matrix(query_terms)
    np.testing.assert_array_equal(scores[:, ::4], np.hstack(per_document_scores))


def test_query_matmul_skips_frequent_terms_of_other_languages():
    documents = generate_multilingual_documents()
    query_terms = list(map(np.unique, documents))
    index = InvertedIndex(documents, compute_multilingual_weights(documents))
    with patch.object(np, "matmul", wraps=np.matmul) as matmul_spy:
        index.score_matrix(query_terms)
    num_multiplications = sum(
        len(call.args[0]) * call.args[1].size for call in matmul_spy.call_args_list
    )
    num_frequent_terms = (
        np.bincount(np.concatenate(query_terms)) > len(documents) / 32
    ).sum()
    assert 0 < num_multiplications < 0.8 * num_frequent_terms * len(documents) ** 2


def test_batch_scoring_has_low_memory_overhead():
    documents = generate_multilingual_documents()
    query_terms = list(map(np.unique, documents))
    index = InvertedIndex(documents * 4, compute_multilingual_weights(documents))
    terms = np.concatenate(query_terms)
    query_ids = np.arange(len(query_terms)).repeat(list(map(len, query_terms)))
    tracemalloc.start()
    try:
        index.score_terms(terms, query_ids, len(query_terms))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * 4 * len(query_terms) * len(documents * 4)


def generate_partly_bilingual_documents():
    """Generate 150-token documents in two 250-term languages. Every ninth document mixes both."""
    rng = np.random.default_rng(3)
    texts = [rng.integers(1, 251, 150) + 250 * (n % 2) for n in range(1500)]
    texts[::9] = rng.integers(1, 501, (167, 150))
    return [np.append(ids, 0) for ids in texts]


def test_languages_use_separate_matmuls_despite_many_bilingual_documents():
    documents = generate_partly_bilingual_documents()
    index = InvertedIndex(documents, compute_multilingual_weights(documents))
    with patch.object(np, "matmul", wraps=np.matmul) as matmul_spy:
        index.score_matrix(list(map(np.unique, documents)))
    num_multiplications = sum(
        len(call.args[0]) * call.args[1].size for call in matmul_spy.call_args_list
    )
    assert 0 < num_multiplications < 0.5 * 500 * len(documents) ** 2


def test_later_query_batches_reuse_score_buffer():
    documents = generate_partly_bilingual_documents()
    query_terms = list(map(np.unique, documents[:500]))
    index = InvertedIndex(documents * 4, compute_multilingual_weights(documents))
    terms = np.concatenate(query_terms)
    query_ids = np.arange(len(query_terms)).repeat(list(map(len, query_terms)))
    expected = index.score_matrix(query_terms)
    index.score_matrix(query_terms[::-1])
    tracemalloc.start()
    try:
        scores = index.score_terms(terms, query_ids, len(query_terms))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 0.5 * expected.nbytes
    np.testing.assert_array_equal(
        list(map(scores.of, range(len(query_terms)))), expected
    )


def test_allocates_candidates_by_score_breaking_cross_language_ties_by_position():
    documents = generate_partly_bilingual_documents()
    index = InvertedIndex(documents, compute_multilingual_weights(documents))
    # All documents tie on an EOS-only query, and many still tie when one more term is added.
    query_terms = [
        ids for n in range(400) for ids in ([0], [0, n + 1], np.unique(documents[n]))
    ]
    seeds = np.random.default_rng(4).permutation(len(query_terms))
    score_matrix, unallocated, expected = index.score_matrix(query_terms), set(), set()
    for seed in seeds.tolist():
        ranking = np.argsort(-score_matrix[seed], kind="stable").tolist()
        unallocated = unallocated or set(ranking)
        selected = [document for document in ranking if document in unallocated][:2]
        unallocated -= set(selected)
        expected |= {(seed, document) for document in (ranking[0], *selected)}
    query_ids = np.arange(len(query_terms)).repeat(list(map(len, query_terms)))
    scores = index.score_terms(np.concatenate(query_terms), query_ids, len(query_terms))
    allocator = _CandidateAllocator(np.full(len(documents), 151), index.layout)
    candidates = allocator.deal(scores, np.full(len(query_terms), 200), seeds)
    assert len(index.layout.spans) == 3 and sorted(zip(*candidates)) == sorted(expected)


def test_empty_corpus_has_no_pieces(spark):
    assert pack_documents(
        create_corpus_df(spark, []), queries.packing_encoder()
    ).isEmpty()
