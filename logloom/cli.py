"""Command-line interface. Exits with 0 on success, 1 on failure and 2 for invalid arguments."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from logloom.functions.clock import DEFAULT_START
from logloom.functions.draws import DEFAULT_SEED
from logloom.functions.text import space_tokens
from logloom.jobs.access_log import LogRun
from logloom.jobs.dictionary_export import export_dictionaries
from logloom.jobs.dictionary_sync import load_current_words, sync_from_folder
from logloom.jobs.table_changes import rename_partition_values
from logloom.jobs.word_count import count_words_in_folder
from logloom.operators.shards import RemainderPolicy
from logloom.operators.word_pool import Words
from logloom.session import build_session
from logloom.sources.dictionary_store import DictionaryStore
from logloom.sources.filesystem import Folder
from logloom.sources.manifests import read_manifest
from logloom.sources.settings import read_settings
from logloom.sources.statistics_store import StatisticsStore
from logloom.sources.warehouse import CatalogTable
from logloom.sources.word_index import WordIndex

_log = logging.getLogger("logloom")


def _build_log_run(
    spark: SparkSession, args: Namespace, remainder: RemainderPolicy
) -> LogRun:
    settings = read_settings(spark, args.settings)
    return LogRun(settings, remainder, args.start, args.seed, dict(args.env))


def _load_stored_words(spark: SparkSession, args: Namespace) -> Words | None:
    if not args.store:
        return None
    store = DictionaryStore(spark, args.store)
    words = load_current_words(spark, store, args.word_lists, args.manifest)
    return words if args.no_index else WordIndex(spark, store)


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate a log in `parallelism` equal shards and write it to a new directory."""
    run = _build_log_run(spark, args, RemainderPolicy.DROP)
    run.write(spark, _load_stored_words(spark, args), single_file=args.single_file)


def _regenerate(spark: SparkSession, args: Namespace) -> None:
    """Generate exactly `totalLines` lines in `maps_num` shards, overwriting existing output."""
    run = _build_log_run(spark, args, RemainderPolicy.LAST)
    input_paths = filter(
        None, (args.settings, args.store, args.word_lists, args.manifest)
    )
    if any(map(Folder(spark, run.settings.output_path).holds, input_paths)):
        raise ValueError(f"The output folder {run.settings.output_path} holds an input")
    run.write(
        spark,
        _load_stored_words(spark, args),
        single_file=args.single_file,
        replace=True,
    )


def _resume(spark: SparkSession, args: Namespace) -> None:
    """Generate a large log in parts, resuming where the previous run stopped."""
    parts_written = _build_log_run(spark, args, RemainderPolicy.LAST).write_resumably(
        spark,
        _load_stored_words(spark, args),
        part_lines=args.part_lines,
        max_parts=args.max_parts,
    )
    _log.info("Wrote %d parts", parts_written)


def _word_count(spark: SparkSession, args: Namespace) -> None:
    """Count whitespace-delimited words and write sorted files to a new directory."""
    count_words_in_folder(spark, args.input, args.output, files=args.files)


def _word_count_spaces(spark: SparkSession, args: Namespace) -> None:
    """Count tokens split on single spaces, overwriting existing output."""
    count_words_in_folder(
        spark, args.input, args.output, space_tokens, files=None, replace=True
    )


def _sync_dictionaries(spark: SparkSession, args: Namespace) -> None:
    """Update a dictionary store from a manifest and a directory of word lists."""
    store = DictionaryStore(spark, args.store)
    entries = read_manifest(spark, args.manifest)
    report = sync_from_folder(
        store, entries, args.word_lists, by_content=args.by_content
    )
    if args.report:
        report.save(args.report)


def _export_dictionaries(spark: SparkSession, args: Namespace) -> None:
    """Export a dictionary store as a manifest and word lists."""
    export_dictionaries(DictionaryStore(spark, args.store).read(), args.output)


def _show_table(spark: SparkSession, args: Namespace) -> None:
    """Print the definition of a catalog table."""
    print(CatalogTable(spark, args.table).definition())


def _read_table(spark: SparkSession, args: Namespace) -> None:
    """Write the first column of a catalog table as integers, one per line."""
    CatalogTable(spark, args.table).column_at(0, "bigint", "first_value").write.csv(
        args.output
    )


def _alter_table(spark: SparkSession, args: Namespace) -> None:
    """Rename a catalog table or add columns to it, without rewriting its rows."""
    CatalogTable(spark, args.table).alter(
        name=args.rename_to, add_columns=args.add_columns
    )


def _rename_partitions(spark: SparkSession, args: Namespace) -> None:
    """Rename values of one partition key and save a report on all partitions as Parquet."""
    value_mapping = {old or None: new for old, new in args.changes}
    report = rename_partition_values(
        CatalogTable(spark, args.table), args.key, value_mapping
    )
    report.write.parquet(args.report)


def _analyze_table(spark: SparkSession, args: Namespace) -> None:
    """Compute and print Spark optimizer statistics for a catalog table."""
    table = CatalogTable(spark, args.table)
    table.analyze(args.columns)
    table.planner_statistics().show(len(table.read().columns), truncate=False)


def _profile_table(spark: SparkSession, args: Namespace) -> None:
    """Store partition statistics for a catalog table, replacing existing ones."""
    table = CatalogTable(spark, args.table)
    store = StatisticsStore(spark, args.statistics)
    store.refresh(table.read(), table.partition_keys, args.columns, args.where)


def _merge_statistics(spark: SparkSession, args: Namespace) -> None:
    """Merge the stored statistics of the selected partitions and save them as Parquet."""
    store = StatisticsStore(spark, args.statistics)
    store.merged(args.columns, args.where).write.parquet(args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of tables and save the result as Parquet."""
    args.plan(spark, args.data_dir).write.parquet(args.output)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive number")
    return int(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _resolve_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"logloom.plans.{name}")
    except (AttributeError, ImportError) as error:
        raise ArgumentTypeError(f"there is no query {name!r}") from error


def _add_run_options(command: ArgumentParser) -> ArgumentParser:
    command.add_argument("--store", help="the dictionary store to draw words from")
    command.add_argument(
        "--word-lists", help="a folder of NAME.txt files to load into it first"
    )
    command.add_argument(
        "--manifest", help="load only the lists that it declares and that changed"
    )
    command.add_argument(
        "--no-index", action="store_true", help="keep no positions in the store"
    )
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)
    command.add_argument(
        "--start",
        type=_parse_timestamp,
        default=DEFAULT_START,
        help="ISO time or 'now'",
    )
    command.add_argument(
        "--env",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    return command


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, store=None, word_lists=None, manifest=None)
        for positional in positionals:
            command.add_argument(positional)
        return command

    for name, handler in (("generate", _generate), ("regenerate", _regenerate)):
        command = _add_run_options(add_command(name, handler, "settings"))
        command.add_argument(
            "--single-file", action="store_true", help="join the output files"
        )
    resume = _add_run_options(add_command("resume", _resume, "settings"))
    resume.add_argument("--part-lines", type=_parse_positive_int, default=1_000_000_000)
    resume.add_argument(
        "--max-parts", type=_parse_positive_int, help="stop after this many parts"
    )

    word_count = add_command("word-count", _word_count, "input", "output")
    word_count.add_argument("files", type=_parse_positive_int, nargs="?", default=1)
    add_command("word-count-spaces", _word_count_spaces, "input", "output")

    sync = add_command(
        "sync-dictionaries", _sync_dictionaries, "manifest", "word_lists", "store"
    )
    sync.add_argument(
        "--by-content", action="store_true", help="notice edits that keep the count"
    )
    sync.add_argument(
        "--report", help="a folder for changes, missing lists and invalid entries"
    )
    add_command("export-dictionaries", _export_dictionaries, "store", "output")

    add_command("show-table", _show_table, "table")
    add_command("read-table", _read_table, "table", "output")
    alter = add_command("alter-table", _alter_table, "table")
    alter.add_argument("--rename-to", metavar="NAME")
    alter.add_argument("--add-columns", help="such as 'port int, note string'")
    rename = add_command(
        "rename-partitions", _rename_partitions, "table", "key", "report"
    )
    rename.add_argument("changes", type=_parse_key_value, nargs="+", metavar="OLD=NEW")

    analyze = add_command("analyze-table", _analyze_table, "table")
    profile = add_command("profile-table", _profile_table, "table", "statistics")
    merge = add_command("merge-statistics", _merge_statistics, "statistics", "output")
    for command in (analyze, profile, merge):
        command.add_argument("--columns", nargs="+", default=[], help="by default, all")
    for command in (profile, merge):
        command.add_argument(
            "--where", default="true", help="a condition on the partition keys"
        )

    query = add_command("query", _query)
    query.add_argument(
        "plan", type=_resolve_plan, help="such as log_analysis.client_sessions"
    )
    query.add_argument("data_dir")
    query.add_argument("output")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.word_lists and not args.store:
        parser.error("--word-lists needs --store")
    if args.manifest and not args.word_lists:
        parser.error("--manifest needs --word-lists")
    logging.basicConfig(format="%(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, OSError, PySparkException) as error:
        _log.error("%s", error)
        return 1
    return 0
