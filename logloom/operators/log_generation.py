"""Generate synthetic access-log lines from a single template or from per-row templates."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.clock import log_key
from logloom.functions.domains import Constant, Domain
from logloom.functions.draws import DEFAULT_SEED, row_seed, derive_seed
from logloom.functions.log_fields import FIELD_DOMAINS, FIELD_FORMATS
from logloom.operators.generation import (
    get_dictionary_names,
    generate_columns,
    get_max_rows_per_task,
    build_required_word_pool,
)
from logloom.operators.log_printing import (
    parse_line_layout,
    format_line,
    with_formatted_line,
)
from logloom.operators.word_pool import WordPool, Words

_FORMS_WITH_WORDS = {
    name: FIELD_DOMAINS[field_format.field]
    for name, field_format in FIELD_FORMATS.items()
    if field_format.field in FIELD_DOMAINS
    and FIELD_DOMAINS[field_format.field].word_sources
}
_MAX_WORDS_PER_SLOT = max(
    len(domain.word_sources) for domain in _FORMS_WITH_WORDS.values()
)


class LogGenerator:
    """Generates log lines from a single template.

    The constructor rejects a malformed template and any unknown or empty dictionary that the
    template needs, so a job fails before it writes anything. ``words`` has the columns
    ``dict_name, word``, or is a ``WordIndex``. ``%{name}e`` is resolved from ``env``, never from
    the process environment. ``domains`` overrides the default domain of any field.
    """

    def __init__(
        self,
        spark: SparkSession,
        log_format: str | None,
        words: Words | None = None,
        *,
        env: Mapping[str, str] | None = None,
        domains: Mapping[str, Domain] | None = None,
        seed: int = DEFAULT_SEED,
    ):
        self._layout = parse_line_layout(spark, log_format)
        self._seed = seed
        self._slot_domains: dict[str, Domain] = {}
        for slot_no, slot in enumerate(self._layout):
            env_domain = Constant((env or {}).get(slot.argument))
            field_domains = {
                **FIELD_DOMAINS,
                "env_value": env_domain,
                **(domains or {}),
            }
            if slot.form and FIELD_FORMATS[slot.form].field != "ts":
                self._slot_domains[f"_slot_{slot_no}"] = field_domains[
                    FIELD_FORMATS[slot.form].field
                ]
        self.pool = build_required_word_pool(words, self._slot_domains.values())
        self.rows_per_task = get_max_rows_per_task(
            self._slot_domains.values(), self.pool
        )

    def generate(self, events: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``log_key`` and ``log_value`` to rows that have a ``ts`` timestamp.

        Slots are sampled independently, so a directive that appears twice gets two values.
        """

        def get_slot_value(slot_no: int, field: str) -> Column:
            return F.col("ts" if field == "ts" else f"_slot_{slot_no}")

        line = format_line(self._layout, get_slot_value)
        return generate_columns(
            events, keys, self._slot_domains, self.pool, self._seed
        ).select(
            *events.columns,
            log_key(F.col("ts")).alias("log_key"),
            line.alias("log_value"),
        )


def find_forms_missing_words(pool: WordPool) -> list[str]:
    """Return the field formats that depend on an unknown or empty dictionary."""
    return [
        name
        for name, domain in _FORMS_WITH_WORDS.items()
        if not all(map(pool.size, get_dictionary_names([domain])))
    ]


def _sample_word_positions(pool: WordPool, slot: Column, slot_seed: Column) -> Column:
    """Sample a pool position for each word of a slot, with nulls where its format needs none."""
    positions = []
    for word_no in range(_MAX_WORDS_PER_SLOT):
        formats_by_source = defaultdict(list)
        for name, domain in _FORMS_WITH_WORDS.items():
            for source in domain.word_sources[word_no : word_no + 1]:
                formats_by_source[source].append(name)
        word_seed = derive_seed(slot_seed, f"word {word_no}")
        candidates = (
            F.when(slot["form"].isin(names), pool.draw(source, word_seed).position)
            for source, names in formats_by_source.items()
        )
        positions.append(F.coalesce(*candidates))
    return F.array(*positions)


def generate_by_layout(
    events: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    pool: WordPool,
    *,
    env: Mapping[str, str] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Replace each row's ``slots`` column with a log record generated for its ``ts`` timestamp.

    One query plan handles any number of templates. Rows must have unique ``keys`` and be in
    partition ``task_no`` of ``num_partitions``. Each line is built in that partition, so lines
    are never shuffled, and rows with consecutive keys stay contiguous and in order.
    """
    env_map = F.create_map(
        *(F.lit(text) for entry in (env or {}).items() for text in entry)
    )

    def derive_slot_seed(slot_no: Column) -> Column:
        return derive_seed(F.col("_seed"), slot_no)

    def get_slot_value(slot: Column, slot_no: Column, field: str) -> Column:
        if field == "ts":
            return F.col("ts")
        if field == "env_value":
            return env_map.cast("map<string,string>")[slot["argument"]]
        words = (
            F.col("_words")[slot_no * _MAX_WORDS_PER_SLOT + word_no]
            for word_no in count()
        )
        return FIELD_DOMAINS[field].draw(derive_slot_seed(slot_no), words)

    positions = F.transform(
        "slots",
        lambda slot, slot_no: _sample_word_positions(
            pool, slot, derive_slot_seed(slot_no)
        ),
    )
    seeded = events.withColumn("_seed", row_seed(seed, *keys))
    with_words = pool.attach_many(
        seeded, ["task_no", *keys], num_partitions, F.flatten(positions), "_words"
    )
    return with_formatted_line(with_words, "log_value", "slots", get_slot_value).select(
        *events.drop("slots").columns,
        log_key(F.col("ts")).alias("log_key"),
        "log_value",
    )
