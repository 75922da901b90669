"""Plans that train, save and apply data generators and a synthetic-record detector."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.draws import DEFAULT_SEED
from logloom.jobs.dictionary_sync import upsert_dictionaries
from logloom.models.detector import FEATURES, SyntheticDetector, add_synthetic_records
from logloom.models.field_model import FieldModel
from logloom.models.spelling import generate_synthetic_words
from logloom.models.visit_model import VisitModel
from logloom.operators.traffic import deduplicate_records
from logloom.scratch import checkpoint, new_scratch_path
from logloom.sources.dictionary_store import DictionaryStore, read_dictionaries
from logloom.sources.tables import read_table, create_literal_df

LEARNED_CATEGORIES = ("protocol", "request_method", "handler_name", "status")


def learned_log_generator(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate records that match the source log's record count and field distributions."""
    model_path = model_path or new_scratch_path(spark, "field-model")
    records = read_table(spark, data_dir, "access_records")
    examples = deduplicate_records(records, *LEARNED_CATEGORIES, "duration_ms")
    FieldModel.learn(examples, LEARNED_CATEGORIES, "duration_ms", "handler_name").save(
        model_path
    )
    model = FieldModel.load(spark, model_path)
    return model.generate(model.source_size(), seed)


def learned_visit_generator(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate visits matching the log's visit count, daily pattern, page transitions and gaps."""
    model_path = model_path or new_scratch_path(spark, "visit-model")
    VisitModel.learn(read_table(spark, data_dir, "access_records")).save(model_path)
    return VisitModel.load(spark, model_path).generate(seed=seed)


def learned_dictionary_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source_name: str = "Lastnames",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a synthetic dictionary of the same size, stored as ``<source_name>_invented``."""
    words = read_dictionaries(spark, data_dir).words
    target_name = f"{source_name}_invented"
    synthetic_words = generate_synthetic_words(
        words.filter(F.col("dict_name") == source_name), seed
    )
    upsert_dictionaries(
        DictionaryStore(spark, output or new_scratch_path(spark, "dictionaries")),
        create_literal_df(spark, [(target_name,)], "dict_name string"),
        checkpoint(synthetic_words.withColumn("dict_name", F.lit(target_name))),
    )
    return synthetic_words


def synthetic_log_detector(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    train_until: datetime = datetime(2024, 1, 11, tzinfo=UTC),
) -> DataFrame:
    """Train on real and synthetic records before ``train_until``, then score the later ones."""
    model_path = model_path or new_scratch_path(spark, "detector")
    records = read_table(spark, data_dir, "access_records")
    examples = add_synthetic_records(
        deduplicate_records(records, "logged_at", *FEATURES)
    )
    is_train = F.col("logged_at") < train_until
    SyntheticDetector.train(examples.filter(is_train)).save(spark, model_path)
    score = SyntheticDetector.load(spark, model_path).score().alias("score")
    return examples.filter(~is_train).select("record_id", "is_synthetic", score)
