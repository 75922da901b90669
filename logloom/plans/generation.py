"""Plans that generate synthetic access records, person rows and values for domain requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.clock import DEFAULT_START, tick_time
from logloom.functions.domains import Domain, IntegerRange, Word, WordRange
from logloom.functions.draws import DEFAULT_SEED
from logloom.functions.log_fields import FIELD_DOMAINS
from logloom.functions.numbers import integer_divide
from logloom.operators import value_domains
from logloom.operators.generation import (
    generate_columns,
    sample_unique_pairs,
    get_max_rows_per_task,
    build_required_word_pool,
    resample,
)
from logloom.operators.integer_dictionaries import Bounds, IntegerDictionaries
from logloom.operators.pattern_domains import look_up_patterns
from logloom.operators.shards import generate_shard_rows
from logloom.operators.traffic import deduplicate_records
from logloom.operators.word_pool import WordPool
from logloom.scratch import new_scratch_path
from logloom.sources.dictionary_store import read_dictionaries
from logloom.sources.tables import read_table

SHARDS = 4
RESAMPLED_FIELDS = ("server_name", "request_method", "url", "status", "bytes_sent")
PERSON_DICTIONARIES = {
    "honorific": "Honorifics",
    "first_name": "Firstnames",
    "last_name": "Lastnames",
    "trade": "Trades",
    "township": "Townships",
    "postcode": "Postcodes",
}
ORDER_COLUMNS = {
    "quantity": IntegerRange(100, 1000, step=7, data_type="int"),
    "last_name": WordRange("Lastnames", "D", "T", stride=3),
    "first_name": WordRange(
        "Firstnames", "c", "VUZ", max_length=20, case_sensitive=False
    ),
    "ware": WordRange(
        "Wares", "Dr", "m", stride=2, max_length=12, case_sensitive=False
    ),
    "postcode": WordRange("Postcodes", "0100000", "2999999", stride=2, max_length=7),
}
INTEGER_COLUMNS = {"drawn": Bounds(), "drawn_in_range": Bounds("1", "6", stride=2)}


def generate_access_fields(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many requests as there are access records, one typed column per log directive."""
    pool = build_required_word_pool(
        read_dictionaries(spark, data_dir).words, FIELD_DOMAINS.values()
    )
    row_count = read_table(spark, data_dir, "access_records").count()
    max_rows_per_task = get_max_rows_per_task(FIELD_DOMAINS.values(), pool)
    shard_rows = generate_shard_rows(
        spark, row_count, SHARDS, rows_per_task=max_rows_per_task
    )
    shard_rows = shard_rows.withColumn("shard", F.col("shard").cast("int"))
    return generate_columns(shard_rows, ["row_no"], FIELD_DOMAINS, pool, seed).drop(
        "row_no"
    )


def _read_requests_and_domains(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    requests = read_table(spark, data_dir, "domain_requests")
    return requests, read_table(spark, data_dir, "value_domains")


def generate_integers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a random integer for each request to a strided integer range."""
    return value_domains.sample_integers(
        *_read_requests_and_domains(spark, data_dir), seed
    )


def generate_ipv4_addresses(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a random address for each request to a strided IPv4 range."""
    return value_domains.sample_addresses(
        *_read_requests_and_domains(spark, data_dir), seed
    )


def generate_pattern_strings(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a random matching string for each request to a bounded pattern."""
    return value_domains.draw_strings(
        *_read_requests_and_domains(spark, data_dir), seed
    )


def generate_choices(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a random value for each request to a fixed list of choices."""
    return value_domains.sample_choices(
        *_read_requests_and_domains(spark, data_dir), seed
    )


def range_domain_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each requested integer or IPv4 range and its value at the given index."""
    return value_domains.look_up_ranges(*_read_requests_and_domains(spark, data_dir))


def pattern_domain_lookup(
    spark: SparkSession,
    data_dir: str,
    narrow_bounds: tuple[str, str] = ("Dr", "node_m"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each requested pattern's size, indexed value and a sample, in own and narrow bounds."""
    requests, domains = _read_requests_and_domains(spark, data_dir)
    range_name = F.explode(F.lit(["own", "narrow"]))
    requests, domains = (
        df.withColumn("range_name", range_name).withColumn(
            "domain_id", F.struct("domain_id", "range_name")
        )
        for df in (requests, domains)
    )
    bounds = {
        name: F.when(F.col("range_name") == "own", F.col(name)).otherwise(bound)
        for name, bound in zip(("lower_bound", "upper_bound"), narrow_bounds)
    }
    return look_up_patterns(requests, domains.withColumns(bounds), seed).select(
        "request_id",
        "domain_id.range_name",
        "outcome",
        "value_count",
        "value_text",
        "drawn",
    )


def generate_dictionary_integers(
    spark: SparkSession,
    data_dir: str,
    rejects_path: str | None = None,
    columns: Mapping[str, Bounds] = INTEGER_COLUMNS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample every integer dictionary per order key, writing non-integers to ``rejects_path``."""
    integer_dicts = IntegerDictionaries(read_dictionaries(spark, data_dir))
    integer_dicts.set_aside().write.parquet(
        rejects_path or new_scratch_path(spark, "no-integers")
    )
    orders = read_table(spark, data_dir, "orders").select("o_orderkey")
    return integer_dicts.draw_from_each(orders, ["o_orderkey"], columns, seed)


def generate_person_rows(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic person per customer key; columns without a dictionary are null."""
    pool = WordPool(
        read_dictionaries(spark, data_dir).words, PERSON_DICTIONARIES.values()
    )
    domains = {
        column: Word(dict_name) for column, dict_name in PERSON_DICTIONARIES.items()
    }
    customers = read_table(spark, data_dir, "customer").select("c_custkey")
    return generate_columns(customers, ["c_custkey"], domains, pool, seed)


def generate_table_from_ranges(
    spark: SparkSession,
    data_dir: str,
    columns: Mapping[str, Domain] = ORDER_COLUMNS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate test columns for each order key by sampling numeric or dictionary ranges."""
    pool = build_required_word_pool(
        read_dictionaries(spark, data_dir).words, columns.values()
    )
    orders = read_table(spark, data_dir, "orders").select("o_orderkey")
    return generate_columns(orders, ["o_orderkey"], columns, pool, seed)


def generate_unique_names(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a unique random full name for each customer key."""
    return sample_unique_pairs(
        read_table(spark, data_dir, "customer").select("c_custkey"),
        "c_custkey",
        read_dictionaries(spark, data_dir).words,
        {"last_name": "Lastnames", "first_name": "Firstnames"},
        seed,
    )


def log_resample(
    spark: SparkSession, data_dir: str, factor: float = 2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Upsample the log by sampling whole records with replacement and assigning new timestamps."""
    records = deduplicate_records(
        read_table(spark, data_dir, "access_records"), *RESAMPLED_FIELDS
    )
    ts = tick_time(DEFAULT_START, integer_divide(F.col("draw_no"), SHARDS)).alias("ts")
    return resample(records, "record_id", factor, seed).select(
        "draw_no", ts, *records.columns
    )
