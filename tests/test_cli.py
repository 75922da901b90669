"""Tests for CLI commands and their exit codes."""

import pytest

from logloom.cli import main
from logloom.scratch import create_scratch_database
from logloom.sources.warehouse import CatalogTable
from tests.support import build_settings_xml, read_data_files

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments: object) -> int:
    return main(list(map(str, arguments)))


def read_output_text(output_dir) -> str:
    return b"".join(read_data_files(output_dir).values()).decode()


@pytest.fixture
def lists(tmp_path):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists/Sentence.txt").write_text("so  so\r\n")
    return tmp_path / "lists"


@pytest.fixture
def settings(tmp_path):
    settings_xml = build_settings_xml(
        totalLines=3,
        logFormat='"%r %{who}e"',
        fileName="a.log",
        outputPath=tmp_path / "log",
    )
    (tmp_path / "settings.xml").write_text(settings_xml)
    return tmp_path / "settings.xml"


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "word-count only-input",
        "word-count in out 0",
        "word-count in out 2 more",
        "generate settings --word-lists lists",
        "generate settings --env no-value",
        "query no.such data out",
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_code_2(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments.split())
    assert exc_info.value.code == 2
    assert "usage: logloom" in capsys.readouterr().err


def test_generate_requires_dictionaries_and_never_overwrites(settings, lists, tmp_path):
    assert run("generate", settings) == 1
    assert not (tmp_path / "log").exists()
    options = (
        "--store",
        tmp_path / "store",
        "--env",
        "who=me",
        "--start",
        "2030-05-06T07:08:09",
    )
    assert run("generate", settings, "--word-lists", lists, *options) == 0
    assert run("generate", settings, *options) == 1
    assert (
        read_output_text(tmp_path / "log") == "[2030-05-06 07:08:09]\tso  so me\n" * 2
    )

    assert run("regenerate", settings, *options, "--word-lists", tmp_path / "log") == 1
    assert run("regenerate", settings, "--single-file", *options) == 0
    assert read_data_files(tmp_path / "log") == {
        "a.log": b"[2030-05-06 07:08:09]\tso  so me\n" * 3
    }


def test_resume_completes_partial_log(settings, lists, tmp_path):
    options = ("--store", tmp_path / "store", "--part-lines", 2)
    assert (
        run("resume", settings, *options, "--word-lists", lists, "--max-parts", 1) == 0
    )
    assert read_output_text(tmp_path / "log").count("\n") == 2
    assert run("resume", settings, *options, "--seed", 7) == 1
    assert run("resume", settings, *options) == 0
    assert read_output_text(tmp_path / "log").count("\n") == 3


def test_word_count_commands(lists, tmp_path):
    assert run("word-count", tmp_path / "missing", tmp_path / "out") == 1
    assert run("word-count", lists, tmp_path / "out", 4) == 0
    assert read_output_text(tmp_path / "out") == "so\t2\n"
    assert run("word-count-spaces", lists, tmp_path / "out") == 0
    assert read_output_text(tmp_path / "out") == "\t1\nso\t2\n"


def test_sync_and_export_dictionaries(spark, lists, tmp_path):
    entry = '<DataDictionary name="Sentence"><code>en</code><tag/></DataDictionary>'
    (lists / "all.xml").write_text(f"<DataDictionaries>{entry}</DataDictionaries>")
    paths = (lists / "all.xml", lists, tmp_path / "store")
    assert run("sync-dictionaries", *paths, "--report", tmp_path / "r") == 0
    assert spark.read.parquet(str(tmp_path / "r/changes")).first().reloaded
    assert run("export-dictionaries", tmp_path / "store", tmp_path / "export") == 0
    assert (tmp_path / "export/Sentence.txt").read_text() == "so  so\n"


def test_show_and_read_table(spark, tmp_path, capsys):
    table = CatalogTable.create(
        spark.sql("SELECT '7' AS n, 'x' AS s"), f"{create_scratch_database(spark)}.t"
    )
    assert run("show-table", table.name) == 0
    assert "CREATE TABLE" in capsys.readouterr().out
    assert run("read-table", "no_such_table", tmp_path / "out") == 1
    assert run("read-table", table.name, tmp_path / "out") == 0
    assert read_output_text(tmp_path / "out") == "7\n"


def test_alter_and_profile_table(spark, tmp_path, capsys):
    database = create_scratch_database(spark)
    stats_path = tmp_path / "statistics"
    df = spark.range(8, 12).selectExpr(
        "id / 2 AS price", "id AS bytes_sent", "id AS hour"
    )
    CatalogTable.create(df, f"{database}.t", ["hour"])
    assert (
        run(
            "alter-table", f"{database}.t", "--rename-to", "u", "--add-columns", "n int"
        )
        == 0
    )
    assert (
        run("rename-partitions", f"{database}.u", "hour", tmp_path / "report", "8=20")
        == 0
    )
    assert run("analyze-table", f"{database}.u", "--columns", "price") == 0
    assert "5.5" in capsys.readouterr().out
    assert run("profile-table", f"{database}.u", stats_path, "--columns", "cost") == 1
    assert run("profile-table", f"{database}.u", stats_path, "--columns", "price") == 0
    assert (
        run("merge-statistics", stats_path, tmp_path / "out", "--where", "hour > 10")
        == 0
    )
    [merged] = spark.read.parquet(str(tmp_path / "out")).collect()
    assert (merged.row_count, merged.min_double, merged.max_double) == (2, 4.0, 5.5)


def test_run_predefined_query(spark, data_dir, tmp_path):
    assert (
        run("query", "dictionaries.dictionary_sizes", data_dir, tmp_path / "out") == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "dict_name",
        "word_count",
    ]


def test_generate_with_manifest_reloads_only_changed_word_lists(
    settings, lists, tmp_path
):
    manifest = tmp_path / "manifest.xml"
    store = tmp_path / "store"
    manifest.write_text(
        '<all><DataDictionary name="Sentence"><code/><tag/></DataDictionary></all>'
    )
    options = ("--store", store, "--word-lists", lists, "--manifest", manifest)
    assert run("generate", settings, *options) == 0
    original_files = read_data_files(store)

    (lists / "Sentence.txt").write_text("same count\n")
    assert run("regenerate", settings, *options) == 0
    assert read_data_files(store) == original_files and "so  so" in read_output_text(
        tmp_path / "log"
    )
    (lists / "Sentence.txt").write_text("longer\nlonger\n")
    assert run("regenerate", settings, *options) == 0
    assert read_output_text(tmp_path / "log").count("longer") == 3
