"""Generate random strings from a column of bounded regex patterns.

A bounded pattern is a sequence of atoms, each optionally followed by ``{m}`` or ``{m,n}``. An atom
is a literal character, an escaped non-alphanumeric character, or a class such as ``[a-f0-9_]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.draws import derive_seed, uniform_index
from logloom.functions.text import is_full_match

MAX_STRING_LENGTH = 2**31 - 1
TOO_LONG_MESSAGE = "The pattern has values too long for a string: "

_ESCAPED = r"\\[^\p{L}\p{N}]"
_MEMBER = rf"(?:{_ESCAPED}|[^\\\[\]])"
_ATOM = rf"\[(?!\^){_MEMBER}++\]|{_ESCAPED}|[^\\\[\]{{}}()|*+?.^$]"
_REPEATED_ATOM = rf"({_ATOM})(?:\{{([0-9]++)(?:,([0-9]++))?\}})?"
_SURROGATES = (0xD800, 0xDFFF)


def _code_point_to_char(code_point: Column) -> Column:
    big_endian_hex = F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0"))
    return F.decode(F.unhex(big_endian_hex), "UTF-32")


def _code_points(span: Column) -> Column:
    """Return the code points of a character class member or range, or null if it is reversed."""
    first = F.ascii(F.regexp_replace(span, r"\A\\", ""))
    last = F.ascii(F.substring(span, -1, 1))
    return F.when(first <= last, F.sequence(first, last))


def _expand_alphabet(atom: Column) -> Column:
    """Return the distinct characters an atom matches, as a single string."""
    members = F.regexp_replace(atom, r"(?s)\A\[(.*)\]\z", "$1")
    spans = F.regexp_extract_all(members, F.lit(f"{_MEMBER}(?:-{_MEMBER})?"), 0)
    code_points = F.array_distinct(F.flatten(F.transform(spans, _code_points)))
    non_surrogates = F.filter(
        code_points, lambda code_point: ~code_point.between(*_SURROGATES)
    )
    return F.array_join(F.transform(non_surrogates, _code_point_to_char), "")


def _parse_atom(repeated_atom: Column) -> Column:
    """Parse an atom, clamping repeat counts to ``bigint``. ``longest`` is null if min > max."""
    atom, min_text, max_text = (
        F.nullif(F.regexp_extract(repeated_atom, _REPEATED_ATOM, group), F.lit(""))
        for group in (1, 2, 3)
    )
    bounds = F.coalesce(min_text, F.lit("1")), F.coalesce(
        max_text, min_text, F.lit("1")
    )
    min_count, max_count = (
        F.coalesce(x.try_cast("bigint"), F.lit(2**63 - 1)) for x in bounds
    )
    padded_min, padded_max = (F.lpad(x, F.length(repeated_atom), "0") for x in bounds)
    return F.struct(
        _expand_alphabet(atom).alias("alphabet"),
        min_count.alias("shortest"),
        F.when(padded_min <= padded_max, max_count).alias("longest"),
    )


def parse_pattern(pattern: Column) -> Column:
    """Parse a bounded pattern to ``array<struct<alphabet, shortest, longest>>``; null if invalid."""
    atoms = F.transform(
        F.regexp_extract_all(pattern, F.lit(_REPEATED_ATOM), 0), _parse_atom
    )
    has_valid_ranges = F.forall(
        atoms, lambda atom: atom.alphabet.isNotNull() & (atom.shortest <= atom.longest)
    )
    return F.when(
        is_full_match(pattern, f"(?:{_REPEATED_ATOM})*+") & has_valid_ranges, atoms
    )


def fits_max_string_length(atoms: Column) -> Column:
    """Check whether the longest possible match fits within ``MAX_STRING_LENGTH``."""
    max_length = F.aggregate(atoms, F.lit(0.0), lambda acc, atom: acc + atom.longest)
    return max_length <= MAX_STRING_LENGTH


def generate_matching_string(seed: Column, atoms: Column) -> Column:
    """Generate a match by uniformly sampling each atom's repeat count and characters."""

    def sample_atom(atom: Column, atom_index: Column) -> Column:
        atom_seed = derive_seed(seed, atom_index)
        repeat_count = atom.shortest + uniform_index(
            atom_seed, atom.longest - atom.shortest + 1
        )

        def sample_char(_: Column, position: Column) -> Column:
            index = uniform_index(
                derive_seed(atom_seed, position), F.length(atom.alphabet)
            )
            return F.substring(atom.alphabet, index.cast("int") + 1, 1)

        return F.array_join(
            F.transform(
                F.array_repeat(F.lit(0), repeat_count.cast("int")), sample_char
            ),
            "",
        )

    return F.array_join(F.transform(atoms, sample_atom), "")
