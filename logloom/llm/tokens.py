"""Document tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from logloom.llm.tasks import sizes_to_offsets, concat_text_bytes, iter_text_batches

_BATCH_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 64
_MIN_CHUNK_WORDS = 1 << 14

# UTF-8 lead bytes that never start a whitespace character. Excludes space, the ASCII control
# characters and the lead bytes of U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
_IS_WORD_START = np.array(
    [byte > 0x20 and byte not in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_PROBE_TEXT = "It's one of the  best,\n \n in New York: 1 000 . ' s\t é 語 ́ (a)  "
_PROBE_TEXT += "Ends.\nNext, e.g. a.com...\n\nOr,\r\nso \n1"

# Delimiters that can start a word: whitespace, and punctuation that follows an ASCII letter.
_BLANKS, _MARKS = b" \n", b".,"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class _WordCache:
    """Caches token ids per distinct word, which is several times faster than encoding full texts.

    A word starts at a space followed by a non-whitespace character. If the tokenizer allows it,
    newlines, periods and commas also start words, which greatly reduces the number of distinct
    words. Falls back to encoding full texts if word-level encoding would produce different ids.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        # The cache grows by one chunk per batch to avoid copying existing entries.
        self._words: list[pa.Array] = []
        self._ids: list[pa.ListArray] = []
        self._added = self._tokenizer.get_added_tokens_decoder().values()
        # Whitespace before an added token is encoded as if the text ended there.
        self._opens_word = _IS_WORD_START.copy()
        self._opens_word[[token.content.encode()[0] for token in self._added]] = False
        self._cuts_finely = self._can_cut(finely=True)
        self._splits_at_words = self._cuts_finely or self._can_cut(finely=False)

    def _word_bounds(
        self, data: np.ndarray, text_offsets: np.ndarray, finely: bool
    ) -> np.ndarray:
        """Return word start offsets plus the end offset. Split only on spaces unless ``finely``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        for whitespace in _BLANKS if finely else b" ":
            positions = np.flatnonzero(data[:-1] == whitespace)
            is_boundary[positions] = self._opens_word[data[positions + 1]]
        # Ignore whitespace in a text's last byte, since the next byte belongs to another text.
        is_boundary[text_offsets - 1] = False
        for punctuation in _MARKS if finely else b"":
            prev_positions = np.flatnonzero(data[1:] == punctuation)
            is_boundary[prev_positions + 1] = _IS_LETTER[data[prev_positions]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary).astype(np.int32)

    def _can_cut(self, *, finely: bool) -> bool:
        """Check if word-level encoding is safe, based on the tokenizer config and a probe text."""
        delimiters = set((_BLANKS + _MARKS).decode() if finely else " ")
        for token in self._added:
            if delimiters & set(token.content) or token.lstrip or token.rstrip:
                return False
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if finely and (
            pre_tokenizer is None or len(pre_tokenizer.pre_tokenize_str("a.b,c")) < 5
        ):
            return False
        data, offsets = concat_text_bytes(pa.array([_PROBE_TEXT]))
        words = np.split(data, self._word_bounds(data, offsets, finely)[1:-1])
        word_level_ids = self._encode_words(list(map(bytes, words)), finely).values
        return np.array_equal(word_level_ids, self._encode_whole([_PROBE_TEXT])[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if self._splits_at_words:
            return self._encode_by_word(texts)
        return self._encode_whole(texts.to_pylist())

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = concat_text_bytes(texts)
        word_offsets = self._word_bounds(data, text_offsets, self._cuts_finely)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets.astype(np.int32))
        ]
        return ids.values.to_numpy().astype(np.uint32), offsets

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return ids for distinct words. The cache never evicts, as frequent words appear early."""
        cached_words = pa.chunked_array(self._words, pa.binary())
        word_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        is_hit = word_indices >= 0
        chunk_ranges = pairwise(
            sizes_to_offsets(list(map(len, self._ids))) if self._ids else []
        )
        cached_ids = [
            ids.take(np.flatnonzero(is_hit[a:b]))
            for ids, (a, b) in zip(self._ids, chunk_ranges)
        ]
        misses = np.delete(np.arange(len(words)), hits := word_indices[is_hit])
        new_words = words.take(misses)
        new_ids = self._encode_words(
            new_words.to_numpy(False).tolist(), self._cuts_finely
        )
        if (
            len(misses)
            and sum(chunk.nbytes for chunk in self._words + self._ids) < _CACHE_BYTES
        ):
            self._remember(new_words, new_ids)
        return pa.concat_arrays([*cached_ids, new_ids]).take(
            np.argsort(np.append(hits, misses))
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Cache a chunk, merging it with an undersized last chunk to limit the chunk count."""
        if self._words and len(self._words[-1]) < _MIN_CHUNK_WORDS:
            words = pa.concat_arrays([self._words.pop(), words])
            ids = pa.concat_arrays([self._ids.pop(), ids])
        self._words.append(words)
        self._ids.append(ids)

    def _encode_words(self, raw_words: list[bytes], finely: bool) -> pa.ListArray:
        """Encode words in batches, then assign the ids to words by character offset."""
        words = [word.decode(errors="replace") for word in raw_words]
        char_offsets = sizes_to_offsets(list(map(len, words)))
        data, byte_offsets = concat_text_bytes(pa.array(raw_words, pa.binary()))
        # Batch words together only if their concatenation would split at the same boundaries.
        boundaries = self._word_bounds(data, byte_offsets[:1], finely)
        is_joined = np.isin(byte_offsets[:-1], boundaries, kind="table") & (
            np.diff(byte_offsets) > 1
        )
        is_joined[::_WORDS_PER_CALL] = False
        batch_starts = np.flatnonzero(~is_joined).tolist()
        ids, relative_ends, token_counts = [], [], []
        for start, stop in pairwise([*batch_starts, len(words)]):
            encoding = self._tokenizer.encode(
                "".join(words[start:stop]), add_special_tokens=False
            )
            ids += encoding.ids
            relative_ends += map(itemgetter(1), encoding.offsets)
            token_counts.append(len(encoding))
        token_ends = np.maximum(relative_ends, 1) + np.repeat(
            char_offsets[batch_starts], token_counts
        )
        token_offsets = np.searchsorted(token_ends, char_offsets, "right").astype(
            np.int32
        )
        return pa.ListArray.from_arrays(token_offsets, np.array(ids, self._id_type))


# Python workers are reused, so the word cache persists across tasks.
_word_cache = lru_cache(maxsize=1)(_WordCache)


class DocumentEncoder:
    """Encodes each text as token ids, without special tokens, and appends ``end_id``.

    The tokenizer file is read on the driver and its contents are serialized with the tasks.
    """

    def __init__(self, tokenizer_file: str | Path, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id

    def id_limit(self) -> int:
        """Return the largest possible token id plus one."""
        return (
            max(
                self._end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
            )
            + 1
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize the ``text`` column, yielding (batch, concatenated ids, per-row offsets)."""
        for batch in iter_text_batches(batches, _BATCH_BYTES):
            ids, offsets = _word_cache(self._definition).encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
                len(offsets)
            )
