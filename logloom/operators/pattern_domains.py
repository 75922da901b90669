"""Count, index and sample a bounded pattern's matches within a range, without materializing them.

Matches are sorted and distinct, even if a string matches in several ways. Counts are exact and
sampling is uniform. Counts can overflow every Spark numeric type, as ``[a-f0-9]{32}`` does, so
tasks use Python integers and count each domain once for all its requests.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import lru_cache
from hashlib import shake_128
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.draws import DEFAULT_SEED, row_seed
from logloom.functions.patterns import (
    MAX_STRING_LENGTH,
    TOO_LONG_MESSAGE,
    parse_pattern,
)
from logloom.operators.joins import LookupTable
from logloom.shipping import ship_library

_MAX_STATES = 500_000


class _State(NamedTuple):
    """Automaton state: a prefix's possible (atom, repeat count) positions and each bound's suffix.

    ``lower`` is empty and ``upper`` is None once that bound no longer constrains the prefix.
    """

    places: frozenset[tuple[int, int]]
    lower: str
    upper: str | None


class _Transition(NamedTuple):
    """A transition to ``state`` on any ``repeats`` characters from the sorted ``letters``."""

    letters: str
    repeats: int
    state: _State

    def spell(self, index: int) -> str:
        if len(self.letters) == 1 or self.repeats == 1:
            return self.letters[index] * self.repeats
        left, right = (
            self._replace(repeats=(self.repeats + extra) // 2) for extra in (0, 1)
        )
        high, low = divmod(index, len(self.letters) ** right.repeats)
        return left.spell(high) + right.spell(low)


class SortedMatches:
    """The sorted matches of one definition, indexed by counting completions per automaton state."""

    def __init__(
        self, regex: str, atoms: list[dict], lower: str = "", upper: str | None = None
    ):
        self._regex, self._atoms = regex, atoms
        self._alphabets = [frozenset(atom["alphabet"]) for atom in atoms]
        bound_chars = {*lower, *(upper or "")}

        def get_class_key(char: str) -> tuple:
            return char in bound_chars and char, [
                char in alphabet for alphabet in self._alphabets
            ]

        chars = sorted(bound_chars.union(*self._alphabets))
        self._classes = ["".join(group) for _, group in groupby(chars, get_class_key)]
        self._start = _State(self._settled([(0, 0)]), lower, upper)
        # Per state: its transitions, and the match count before each one followed by the total.
        self._counted: dict[_State, tuple[list[_Transition], list[int]]] = {}
        self._count()
        self.size = self._counted[self._start][1][-1]
        self.size_text = f"{Decimal(self.size):f}"

    def _settled(
        self, positions: Iterable[tuple[int, int]]
    ) -> frozenset[tuple[int, int]]:
        """Compute the epsilon closure. Among counts meeting an atom's minimum, keep the lowest."""
        unsatisfied = set()
        satisfied = {}
        pending = list(positions)
        while pending:
            atom_idx, count = pending.pop()
            if (
                atom_idx == len(self._atoms)
                or count < self._atoms[atom_idx]["shortest"]
            ):
                unsatisfied.add((atom_idx, count))
            elif count < satisfied.get(atom_idx, count + 1):
                satisfied[atom_idx] = count
                pending.append((atom_idx + 1, 0))
        return frozenset(unsatisfied | satisfied.items())

    def _steps(self, state: _State) -> Iterator[_Transition]:
        positions, lower, upper = state
        active_positions = [
            (idx, count) for idx, count in positions if idx < len(self._atoms)
        ]
        if active_positions and not lower and upper is None:
            idx, count = min(active_positions)
            if (
                sum(atom["longest"] for atom in self._atoms[idx:]) - count
                > MAX_STRING_LENGTH
            ):
                raise ValueError(TOO_LONG_MESSAGE + self._regex)
            if len(positions) == 1:
                min_repeats = self._atoms[idx]["shortest"]
                target = _State(self._settled([(idx, min_repeats)]), "", None)
                yield _Transition(
                    "".join(sorted(self._alphabets[idx])), min_repeats - count, target
                )
                return
        for chars in self._classes:
            char = chars[0]
            if char < lower[:1] or (upper is not None and char > upper[:1]):
                continue
            if next_positions := [
                (idx, count + 1)
                for idx, count in active_positions
                if count < self._atoms[idx]["longest"] and char in self._alphabets[idx]
            ]:
                next_lower = lower[1:] if lower.startswith(char) else ""
                next_upper = upper[1:] if upper and upper.startswith(char) else None
                yield _Transition(
                    chars,
                    1,
                    _State(self._settled(next_positions), next_lower, next_upper),
                )

    def _count(self) -> None:
        pending = [self._start]
        while pending:
            if len(pending) + len(self._counted) > _MAX_STATES:
                raise ValueError(
                    f"The pattern has too many kinds of prefix: {self._regex}"
                )
            if (state := pending.pop()) in self._counted:
                continue
            transitions = list(self._steps(state))
            if uncounted := {
                t.state for t in transitions if t.state not in self._counted
            }:
                pending += [state, *uncounted]
                continue
            is_accepting = (len(self._atoms), 0) in state.places and not state.lower
            sizes = (
                len(chars) ** repeats * self._counted[target][1][-1]
                for chars, repeats, target in transitions
            )
            self._counted[state] = transitions, list(
                accumulate(sizes, initial=int(is_accepting))
            )

    def at(self, index: int | None) -> str | None:
        """Return the match at a zero-based index in code point order, or None if there is none."""
        if index is None or not 0 <= index < self.size:
            return None
        parts, (transitions, offsets) = [], self._counted[self._start]
        while index >= offsets[0]:
            transition_idx = bisect_right(offsets, index) - 1
            transition = transitions[transition_idx]
            local_idx = index - offsets[transition_idx]
            transitions, offsets = self._counted[transition.state]
            part_idx, index = divmod(local_idx, offsets[-1])
            parts.append(transition.spell(part_idx))
        return "".join(parts)

    def draw(self, seed: int) -> str | None:
        """Sample a match uniformly, using 16 extra hash bytes to make modulo bias negligible."""
        digest = shake_128(seed.to_bytes(8, signed=True)).digest(
            self.size.bit_length() // 8 + 17
        )
        return self.at(int.from_bytes(digest) % max(self.size, 1))


@lru_cache(maxsize=256)
def _matches(definition: str) -> SortedMatches:
    return SortedMatches(**json.loads(definition))


def _answers(definitions: pa.Array, indexes: pa.Array, seeds: pa.Array) -> pa.Array:
    domains = (
        definition and _matches(definition) for definition in definitions.to_pylist()
    )
    rows = zip(domains, indexes.to_pylist(), seeds.to_pylist())
    results = [
        domain and [domain.size_text, domain.at(index), domain.draw(seed)]
        for domain, index, seed in rows
    ]
    return pa.array(results, pa.list_(pa.string()))


def _compute_extents(definitions: pa.Array) -> pa.Array:
    domains = (
        definition and _matches(definition) for definition in definitions.to_pylist()
    )
    extents = [
        domain and [domain.size_text, domain.at(0), domain.at(domain.size - 1)]
        for domain in domains
    ]
    return pa.array(extents, pa.list_(pa.string()))


def _build_pattern_definitions(domains: DataFrame) -> DataFrame:
    """``domain_id, definition`` for patterns; null for a bad regex or reversed bounds."""
    ship_library(domains.sparkSession)
    lower = F.col("lower_bound").alias("lower")
    upper = F.col("upper_bound").alias("upper")
    atoms = parse_pattern(F.col("regex")).alias("atoms")
    is_valid = atoms.isNotNull() & F.coalesce(lower <= upper, F.lit(True))
    encoded = F.to_json(
        F.struct("regex", atoms, lower, upper), {"ignoreNullFields": "true"}
    )
    patterns = domains.filter(F.col("kind") == "pattern")
    return patterns.select("domain_id", F.when(is_valid, encoded).alias("definition"))


def _unpack_named_columns(array_col: Column, *names: str) -> Iterator[Column]:
    return (array_col[i].alias(name) for i, name in enumerate(names))


def describe_patterns(domains: DataFrame) -> DataFrame:
    """Return ``value_count, first_value, last_value`` per ``domain_id``; all null if invalid."""
    extent = F.arrow_udf(_compute_extents, "array<string>")("definition")
    extent_cols = _unpack_named_columns(
        extent, "value_count", "first_value", "last_value"
    )
    return _build_pattern_definitions(domains).select("domain_id", *extent_cols)


def look_up_patterns(
    requests: DataFrame, domains: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``outcome, value_count, value_text, drawn`` for each request to a ``pattern`` domain.

    A domain contains the matches of its ``regex`` from ``lower_bound`` to ``upper_bound``; null
    means unbounded. ``value_count`` is a decimal string. ``value_text`` is the match at
    ``value_index``, unless the outcome is ``out_of_range`` or ``invalid``. Fails with an error
    naming the pattern if a requested domain has a value over the maximum string length or needs
    more than 500,000 automaton states.
    """
    joined_df = LookupTable(_build_pattern_definitions(domains), ["domain_id"]).attach(
        requests, "inner"
    )
    result = F.arrow_udf(_answers, "array<string>")(
        "definition", "value_index", row_seed(seed, "request_id", "domain_id")
    )
    outcome = (
        F.when(F.isnull("definition"), "invalid")
        .when(F.isnull("value_text"), "out_of_range")
        .otherwise("ok")
    )
    result_cols = ("value_count", "value_text", "drawn")
    result_df = joined_df.select(
        "request_id",
        "domain_id",
        "definition",
        *_unpack_named_columns(result, *result_cols),
    )
    return result_df.select(
        "request_id", "domain_id", outcome.alias("outcome"), *result_cols
    )
