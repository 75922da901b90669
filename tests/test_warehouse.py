"""Tests for catalog tables and partition management."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logloom.jobs.deliveries import (
    add_missing_partitions,
    apply_correction,
    merge_late_records,
)
from logloom.jobs.table_changes import rename_partition_values
from logloom.scratch import create_scratch_database
from logloom.sources.tables import create_literal_df
from logloom.sources.warehouse import ANY, BucketSpec, CatalogTable
from tests.support import assert_same_rows, stages_run, read_data_files

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
SPECIAL_CHARS_TEXT = "a/b c+%41='${x}\\é"
STORED_ROWS = [
    (1, MONDAY, "http"),
    (2, MONDAY, "HTTP"),
    (3, MONDAY, None),
    (4, None, "http"),
    (5, TUESDAY, SPECIAL_CHARS_TEXT),
]


def rows(spark, records):
    return create_literal_df(spark, records, "id int, day date, protocol string")


def corrupt_partition(partition_dir: Path) -> None:
    """Corrupt a partition's Parquet files so that any read of it fails."""
    for path in partition_dir.rglob("*.parquet"):
        path.write_text("damaged for the test")


@pytest.fixture
def table(spark) -> CatalogTable:
    return CatalogTable.create(
        rows(spark, STORED_ROWS),
        f"{create_scratch_database(spark)}.t",
        ["day", "protocol"],
    )


@pytest.fixture
def folder(spark, table) -> Path:
    database = spark.catalog.getDatabase(table.name.split(".")[0])
    return Path(database.locationUri.removeprefix("file:"), "t")


def test_partition_values_round_trip(table):
    assert_same_rows(table.read(), STORED_ROWS)
    assert_same_rows(table.partitions(), [record[1:] for record in STORED_ROWS])
    assert_same_rows(
        table.column_at(0, "bigint", "first"), [record[:1] for record in STORED_ROWS]
    )


def test_creating_existing_table_requires_replace(spark, table):
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        CatalogTable.create(rows(spark, []), table.name)
    buckets = BucketSpec(4, by=["protocol"], sorted_by=["id"])
    new_table = CatalogTable.create(
        rows(spark, STORED_ROWS[:1]), table.name, ["day"], buckets, replace=True
    )
    assert_same_rows(new_table.read().select("id"), [(1,)])
    for clause in (
        "id INT",
        "PARTITIONED BY (day)",
        "CLUSTERED BY (protocol)",
        "SORTED BY (id)",
        "4 BUCKETS",
    ):
        assert clause in new_table.definition()


def test_reading_unknown_table_raises(spark):
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        CatalogTable(spark, "no_such_table").read()


def test_scans_prune_partitions(table, folder):
    corrupt_partition(folder / "day=2024-01-02")
    assert_same_rows(table.scan_by_values(MONDAY), STORED_ROWS[:3])
    assert_same_rows(table.scan_by_values(MONDAY, None), [STORED_ROWS[2]])
    assert_same_rows(
        table.scan_by_values(ANY, "http"), [STORED_ROWS[0], STORED_ROWS[3]]
    )
    assert_same_rows(table.scan_by_values(ANY, "htt"), [])
    assert_same_rows(
        table.scan(F.col("protocol").startswith("H") | F.isnull("day")),
        STORED_ROWS[1::2],
    )
    with pytest.raises(ValueError, match="only the partition keys"):
        table.scan_by_values(MONDAY, "http", "more")


def test_add_partitions_rejects_or_skips_existing_partitions(
    spark, table, folder, either_scale
):
    delivery_df = rows(spark, [(6, MONDAY, ""), (7, None, None), (8, None, None)])
    files_before = read_data_files(folder)
    with pytest.raises(ValueError, match="already has the partition"):
        table.add_partitions(delivery_df)
    assert read_data_files(folder) == files_before
    report_df = table.add_partitions(delivery_df, skip_existing=True)
    assert_same_rows(report_df, [(MONDAY, None, 1, True), (None, None, 2, False)])
    assert_same_rows(table.read(), [*STORED_ROWS, (7, None, None), (8, None, None)])
    assert files_before.items() <= read_data_files(folder).items()


def test_replace_partitions_preserves_other_partitions(spark, table, folder):
    corrected_rows = [(6, MONDAY, "http"), (7, TUESDAY, "ftp")]
    unaffected_paths = {
        path for path in read_data_files(folder) if "01/protocol=http/" not in path
    }
    for _ in range(2):
        table.replace_partitions(
            rows(spark, corrected_rows).select("protocol", "day", "id")
        )
        assert_same_rows(table.read(), STORED_ROWS[1:] + corrected_rows)
    table.replace_partitions(rows(spark, []))
    assert_same_rows(table.read(), STORED_ROWS[1:] + corrected_rows)
    assert unaffected_paths <= read_data_files(folder).keys()
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"


def test_replace_partitions_rejects_table_with_static_overwrite_mode(spark):
    table_name = f"{create_scratch_database(spark)}.t"
    rows(spark, STORED_ROWS).write.partitionBy("day").saveAsTable(
        table_name, partitionOverwriteMode="STATIC"
    )
    with pytest.raises(ValueError, match="lose all its partitions"):
        CatalogTable(spark, table_name).replace_partitions(rows(spark, STORED_ROWS[:1]))


def test_drop_partitions_removes_files_and_catalog_entries(table, folder):
    files_before = read_data_files(folder)
    assert table.drop_partitions(F.col("day") < MONDAY) == 0
    assert read_data_files(folder) == files_before
    predicate = F.isnull("day") | F.isnull("protocol") | (F.col("day") > MONDAY)
    assert table.drop_partitions(predicate) == 3
    assert_same_rows(table.partitions(), [record[1:] for record in STORED_ROWS[:2]])
    assert_same_rows(table.read(), STORED_ROWS[:2])
    assert len(read_data_files(folder)) == 2
    assert read_data_files(folder).items() <= files_before.items()


def test_merge_deduplicates_without_rewriting_files(spark, table, folder):
    late_rows = [(6, None, "http"), (7, TUESDAY, "ftp")]
    delivery_df = rows(
        spark, [(3, MONDAY, ""), *STORED_ROWS[3:], *late_rows, *late_rows]
    )
    files_before = read_data_files(folder)
    table.merge_new(delivery_df.filter("id = 6"), "id")
    table.merge_new(delivery_df, "id")
    files_after_merge = read_data_files(folder)
    table.merge_new(delivery_df, "id")
    table.merge_new(delivery_df.limit(0), "id")
    assert_same_rows(table.read(), STORED_ROWS + late_rows)
    assert (
        files_before.items()
        <= files_after_merge.items()
        == read_data_files(folder).items()
    )


@pytest.mark.parametrize(
    "deliver",
    [
        CatalogTable.add_partitions,
        CatalogTable.replace_partitions,
        partial(CatalogTable.merge_new, key="id"),
    ],
)
def test_delivery_can_be_retried_after_partial_write(spark, table, folder, deliver):
    delivery = [(6, TUESDAY, None), (7, TUESDAY, None)]
    orphan_writer = rows(spark, delivery[:1]).write.partitionBy("day", "protocol")
    orphan_writer.parquet(str(folder), mode="append")
    deliver(table, rows(spark, delivery))
    assert_same_rows(table.read(), STORED_ROWS + delivery)


def test_merge_shuffles_incoming_records_once(spark):
    def make_records(row_count):
        # Hash the IDs; otherwise Spark knows that the range is already partitioned by ID.
        ids_df = spark.range(row_count).select(F.xxhash64("id").alias("id"))
        return ids_df.selectExpr(
            "id", "sha2(string(id), 512) AS text", "pmod(id, 3) AS day"
        )

    table = CatalogTable.create(
        make_records(100), f"{create_scratch_database(spark)}.t", ["day"]
    )
    with stages_run(spark) as stages:
        table.merge_new(make_records(20_000), "id")
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.6 * 128 * 20_000
    assert (
        table.read().count() == table.read().select("id").distinct().count() == 20_000
    )


@pytest.mark.parametrize(
    ("delivery", "new_ids"),
    [
        (
            [(None, MONDAY, "http"), (None, MONDAY, "http"), (6, MONDAY, "http")],
            [None, 6],
        ),
        (
            [(None, MONDAY, "http"), (None, None, "http"), (6, MONDAY, "http")],
            [None, 6],
        ),
        ([(6, MONDAY, "http"), (6, TUESDAY, "ftp")], [6]),
        ([(1, TUESDAY, "ftp"), (6, MONDAY, "http")], [6]),
    ],
)
def test_merge_deduplicates_null_keys_and_keys_across_partitions(
    spark, table, delivery, new_ids
):
    table.merge_new(rows(spark, delivery), "id")
    assert_same_rows(table.read().select("id"), zip([1, 2, 3, 4, 5, *new_ids]))


def test_merge_drops_heavily_duplicated_rows_before_shuffle(spark, table):
    delivery_df = (
        spark.range(50_000).drop("id").crossJoin(rows(spark, [(6, MONDAY, "http")]))
    )
    with stages_run(spark) as stages:
        table.merge_new(delivery_df, "id")
    assert max(stage.shuffleWriteRecords() for stage in stages) < 1000
    assert_same_rows(table.read(), [*STORED_ROWS, (6, MONDAY, "http")])


def test_merge_reads_only_affected_partitions(spark, table, folder):
    corrupt_partition(folder / "day=2024-01-02")
    table.merge_new(rows(spark, [(1, MONDAY, "http"), (9, MONDAY, "http")]), "id")
    assert table.scan_by_values(MONDAY, "http").count() == 2


def test_delivery_reports_include_every_partition(spark):
    def make_requests(*records):
        return create_literal_df(
            spark, records, "record_id bigint, bytes_sent bigint, day date"
        )

    table_name = f"{create_scratch_database(spark)}.requests"
    table = CatalogTable.create(
        make_requests((1, 10, MONDAY), (2, None, None)), table_name, ["day"]
    )
    assert_same_rows(
        add_missing_partitions(table, make_requests((3, 1, None), (4, 40, TUESDAY))),
        [(MONDAY, "kept", 1, 0), (None, "skipped", 1, 1), (TUESDAY, "added", 1, 0)],
    )
    assert_same_rows(
        apply_correction(table, make_requests((5, 50, TUESDAY), (5, 50, TUESDAY))),
        [(MONDAY, False, 1, 10), (None, False, 1, None), (TUESDAY, True, 1, 50)],
    )
    assert_same_rows(
        merge_late_records(table, make_requests((1, 10, MONDAY), (3, 1, None))),
        [(MONDAY, 1, 0, 1, 10), (None, 1, 1, 2, 1), (TUESDAY, 1, 0, 1, 50)],
    )


def changes(spark, *records):
    schema = "day date, protocol string, new_day date, new_protocol string"
    return create_literal_df(spark, records, schema)


def test_rename_partitions_moves_files_unless_target_exists(spark, table, folder):
    contents_before = sorted(read_data_files(folder).values())
    expected_outcomes = {
        (MONDAY, "HTTP", MONDAY, "http"): False,
        (MONDAY, "", None, SPECIAL_CHARS_TEXT): True,
        (None, "http", None, SPECIAL_CHARS_TEXT): False,
        (TUESDAY, SPECIAL_CHARS_TEXT, date(2024, 2, 1), None): True,
    }
    report_df = table.rename_partitions(changes(spark, *expected_outcomes))
    assert_same_rows(
        report_df, [(*change, renamed) for change, renamed in expected_outcomes.items()]
    )
    expected_rows = [
        *STORED_ROWS[:2],
        (3, None, SPECIAL_CHARS_TEXT),
        STORED_ROWS[3],
        (5, date(2024, 2, 1), None),
    ]
    assert_same_rows(table.read(), expected_rows)
    assert_same_rows(table.partitions(), [record[1:] for record in expected_rows])
    assert_same_rows(table.scan_by_values(TUESDAY), [])
    assert sorted(read_data_files(folder).values()) == contents_before


@pytest.mark.parametrize(
    "wrong", [(TUESDAY, "ftp", TUESDAY, "sftp"), (MONDAY, "HTTP", None, "h3")]
)
def test_missing_or_duplicate_source_partition_aborts_all_renames(spark, table, wrong):
    with pytest.raises(ValueError, match="lacks these partitions"):
        table.rename_partitions(changes(spark, (MONDAY, "HTTP", MONDAY, "h2"), wrong))
    assert_same_rows(table.read(), STORED_ROWS)


def test_rename_partition_values_reports_every_partition(spark):
    input_df = create_literal_df(
        spark, [(1, 1), (2, 2), (3, 3), (4, None)], "bytes_sent bigint, hour int"
    )
    table = CatalogTable.create(
        input_df, f"{create_scratch_database(spark)}.t", ["hour"]
    )
    assert_same_rows(
        rename_partition_values(table, "hour", {1: 2, None: 0, 9: 10}).drop(
            "row_count"
        ),
        [
            (1, 1, "refused", 1),
            (2, 2, "kept", 2),
            (3, 3, "kept", 3),
            (0, None, "renamed", 4),
        ],
    )


def test_altered_table_preserves_files_and_accepts_new_columns(spark, table, folder):
    files_before = read_data_files(folder)
    altered_table = table.alter(
        name="wider", add_columns="note string, `size` decimal(5,1)"
    )
    assert read_data_files(folder.with_name("wider")) == files_before
    assert (
        not spark.catalog.tableExists(table.name)
        and "note STRING" in altered_table.definition()
    )
    altered_table.append(
        rows(spark, [(6, MONDAY, "http")]).selectExpr("*", "'' AS note", "1 AS size")
    )
    assert_same_rows(
        altered_table.read().select("id", "day", "protocol", "note", "size"),
        [
            *((*record, None, None) for record in STORED_ROWS),
            (6, MONDAY, "http", "", 1),
        ],
    )


def test_invalid_alter_leaves_table_unchanged(spark, table):
    definition = table.definition()
    for name, columns in (
        ("t", "note string"),
        ("default.u", "note string"),
        ("u", "id int"),
    ):
        with pytest.raises((ValueError, AnalysisException)):
            table.alter(name=name, add_columns=columns)
    assert table.definition() == definition
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        CatalogTable(spark, "no_such_table").alter(name="other")
