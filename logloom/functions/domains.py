"""Value domains declared in code. Each maps a seed column to uniformly sampled values."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from ipaddress import IPv4Address

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.draws import derive_seed, uniform_index
from logloom.functions.numbers import format_address, parse_address


class Domain(ABC):
    """A finite set of values to sample from."""

    @property
    def word_sources(self) -> tuple[tuple[str, ...], ...]:
        """The candidate dictionaries for each dictionary word in a value."""
        return ()

    @property
    def word_ranges(self) -> tuple[WordRange, ...]:
        """The dictionary ranges referenced by ``word_sources``, excluding whole dictionaries."""
        return ()

    @abstractmethod
    def draw(self, seed: Column, words: Iterator[Column]) -> Column:
        """Sample one value. ``words`` yields a sampled word for each entry of ``word_sources``."""

    def contains(self, value: Column) -> Column:
        """Check whether a value belongs to the domain."""
        raise NotImplementedError(
            f"{type(self).__name__} cannot tell its values from others"
        )


@dataclass(frozen=True)
class Constant(Domain):
    """A constant string."""

    text: str | None

    def draw(self, seed: Column, words: Iterator[Column]) -> Column:
        return F.lit(self.text).cast("string")


@dataclass(frozen=True)
class IntegerRange(Domain):
    """Integers from ``lower`` to at most ``upper``, in increments of ``step``."""

    lower: int
    upper: int
    step: int = 1
    data_type: str = "bigint"

    def __post_init__(self) -> None:
        if self.lower > self.upper or self.step < 1:
            raise ValueError(
                f"A range needs ascending bounds and a positive step: {self}"
            )

    @property
    def size(self) -> int:
        return (self.upper - self.lower) // self.step + 1

    def draw(self, seed: Column, words: Iterator[Column]) -> Column:
        return (uniform_index(seed, self.size) * self.step + self.lower).cast(
            self.data_type
        )

    def contains(self, value: Column) -> Column:
        in_bounds = value.between(self.lower, self.upper)
        if self.step == 1:
            return in_bounds
        return in_bounds & (F.pmod(value, self.step) == self.lower % self.step)


class AddressRange(Domain):
    """IPv4 addresses from ``lower`` to ``upper``, formatted without leading zeros."""

    def __init__(self, lower: str, upper: str, step: int = 1):
        self._numbers = IntegerRange(
            int(IPv4Address(lower)), int(IPv4Address(upper)), step
        )

    def draw(self, seed: Column, words: Iterator[Column]) -> Column:
        return format_address(self._numbers.draw(seed, words))

    def contains(self, value: Column) -> Column:
        has_leading_zero = value.rlike(r"\b0[0-9]")
        return self._numbers.contains(parse_address(value)) & ~has_leading_zero


class Choice(Domain):
    """One of the given strings. A string listed twice is twice as likely."""

    def __init__(self, *choices: str):
        if not choices:
            raise ValueError("A choice needs at least one text")
        self.texts = choices

    def draw(self, seed: Column, words: Iterator[Column]) -> Column:
        return F.get(F.lit(list(self.texts)), uniform_index(seed, len(self.texts)))

    def contains(self, value: Column) -> Column:
        return value.isin(*self.texts)


@dataclass(frozen=True)
class Letters(Domain):
    """Random strings whose length and characters are both sampled uniformly."""

    alphabet: str
    shortest: int
    longest: int

    def draw(self, seed: Column, words: Iterator[Column]) -> Column:
        alphabet = F.split(F.lit(self.alphabet), "")
        chars = [
            F.get(
                alphabet, uniform_index(derive_seed(seed, position), len(self.alphabet))
            )
            for position in range(self.longest)
        ]
        length = IntegerRange(self.shortest, self.longest, data_type="int").draw(
            seed, words
        )
        return F.substring(F.concat(*chars), 1, length)

    def contains(self, value: Column) -> Column:
        in_alphabet = F.translate(value, self.alphabet, "") == ""
        return F.length(value).between(self.shortest, self.longest) & in_alphabet


class Word(Domain):
    """A stored word from one of the named dictionaries. Each dictionary is equally likely."""

    def __init__(self, *dictionaries: str):
        self._dictionaries = dictionaries

    @property
    def word_sources(self) -> tuple[tuple[str, ...], ...]:
        return (self._dictionaries,)

    def draw(self, seed: Column, words: Iterator[Column]) -> Column:
        return next(words)


@dataclass(frozen=True)
class WordRange(Domain):
    """Every ``stride``-th word of a sorted dictionary, after filtering by length and bounds.

    Bounds are inclusive, and None means unbounded. Unless ``case_sensitive``, words and bounds are
    compared in lowercase, with ties broken by the original word. Words are returned as stored.
    """

    dictionary: str
    lower: str | None = None
    upper: str | None = None
    stride: int = 1
    max_length: int = 200
    case_sensitive: bool = True

    def __post_init__(self) -> None:
        specified_bounds = (
            bound for bound in (self.lower, self.upper) if bound is not None
        )
        bounds = [
            bound if self.case_sensitive else bound.lower()
            for bound in specified_bounds
        ]
        if bounds != sorted(bounds) or self.stride < 1:
            raise ValueError(
                f"A range needs ascending bounds and a positive stride: {self}"
            )

    @property
    def word_sources(self) -> tuple[tuple[str, ...], ...]:
        return ((str(self),),)

    @property
    def word_ranges(self) -> tuple[WordRange, ...]:
        return (self,)

    def draw(self, seed: Column, words: Iterator[Column]) -> Column:
        return next(words)


@dataclass(frozen=True)
class NumberRange(WordRange):
    """A ``WordRange`` restricted to integer strings, which are returned as ``bigint``.

    Bounds and ordering are lexicographic on the stored strings, so 500 falls between 1 and 6.
    """

    SIGNS = "+-"

    def draw(self, seed: Column, words: Iterator[Column]) -> Column:
        return next(words).cast("bigint")


class Joined(Domain):
    """A concatenation of independently sampled values and string literals."""

    def __init__(self, *parts: Domain | str):
        self._parts = [
            Constant(part) if isinstance(part, str) else part for part in parts
        ]

    @property
    def word_sources(self) -> tuple[tuple[str, ...], ...]:
        return tuple(source for part in self._parts for source in part.word_sources)

    @property
    def word_ranges(self) -> tuple[WordRange, ...]:
        return tuple(
            word_range for part in self._parts for word_range in part.word_ranges
        )

    def draw(self, seed: Column, words: Iterator[Column]) -> Column:
        parts = enumerate(self._parts)
        return F.concat(
            *(part.draw(derive_seed(seed, index), words) for index, part in parts)
        )
