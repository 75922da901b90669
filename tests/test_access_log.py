"""Tests for access log generation: sharding, line format, file output, resuming and batch runs."""

import gzip
import re
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from logloom.functions.domains import Choice
from logloom.functions.log_fields import DIRECTIVES, FULL_FORMAT
from logloom.functions.templates import template_slots
from logloom.jobs.access_log import LogRun, read_log
from logloom.jobs.log_runs import execute_runs, generate_run_records
from logloom.operators.log_generation import LogGenerator
from logloom.operators.log_parsing import SITE_FORMAT, parse_records
from logloom.operators.shards import RemainderPolicy, generate_shard_rows
from logloom.operators.word_pool import WordPool
from logloom.plans.runs import access_log_runs_any_template, shard_row_source
from logloom.session import session_setting
from logloom.sources.settings import RunSettings
from logloom.sources.tables import create_literal_df
from tests import expected
from tests.support import (
    assert_same_rows,
    assert_uniform,
    get_physical_plan,
    collect_rows,
    build_settings_xml,
    stages_run,
    table_rows,
    read_data_files,
)

ADDRESS = r"\d+\.\d+\.\d+\.\d+"
SENTENCE = r"(It's so\.|No\.)"
HOST = r"www\.[a-z]{3,8}\.[a-z.]+"
FULL_LINE_PATTERN = (
    rf"{ADDRESS} 192\.168\.\d+\.\d+ \d+Bytes (\d+Bytes|-) cookie=[A-Z]{{1,15}} \d+ms UTF-8 "
    rf'[Ww]ord\.[a-z]+ {ADDRESS} (http|https|ftp) "{SENTENCE}" \d+\(alives\) "Last First" "[A-Z]+" '
    rf'"{SENTENCE}" "{SENTENCE}" \d+ \d+ "{SENTENCE}" "{SENTENCE}" "{SENTENCE}" 20[0-6] '
    r'(?P<seconds>\d+) (?P=seconds)000000 "Mon Jan 01 (?P<time>\S+) UTC 2024" (0|\d+000000)us '
    rf'"Last First" {ADDRESS} {HOST} {HOST}:80 [X+-] \d+Bytes \d+Bytes "{SENTENCE}" "{SENTENCE}" -'
)
ENV = {"file.encoding": "UTF-8"}


@pytest.fixture
def words(spark):
    rows = [("Sentence", "It's so."), ("Sentence", "No."), ("Lastnames", "Last")]
    rows += [
        ("Firstnames", "First"),
        ("Englishwords", "Word"),
        ("Englishwords_lower", "word"),
    ]
    return create_literal_df(spark, rows, "dict_name string, word string")


def make_log_run(
    output_dir, log_format='"%h %>s %B"', total_lines=10, **overrides
) -> LogRun:
    settings = RunSettings(
        total_lines,
        4,
        3,
        log_format=log_format,
        output_path=str(output_dir),
        **overrides,
    )
    return LogRun(settings, env=ENV)


def generate_log_values(
    spark, log_format, words=None, count=20, **options
) -> list[str]:
    records_df = LogGenerator(spark, log_format, words, **options).generate(
        generate_shard_rows(spark, count, 1), ["row_no"]
    )
    return [row.log_value for row in records_df.collect()]


@pytest.mark.parametrize("rule", list(RemainderPolicy))
@pytest.mark.parametrize("total", [2000, 10, 3, 0])
def test_rows_are_sharded_in_time_order(spark, total, rule):
    rows = collect_rows(generate_shard_rows(spark, total, 4, rule))
    sizes = expected.shard_sizes(total, 4, rule)
    assert sorted(row[1:3] for row in rows) == [
        (s, n) for s, size in enumerate(sizes) for n in range(size)
    ]
    seconds = [(row[3] - expected.START).total_seconds() for row in rows]
    assert seconds == sorted(seconds) == [row[2] for row in rows]


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="among 0 shards"):
        generate_shard_rows(spark, 10, 0)


def test_valid_runs_are_expanded_under_both_remainder_policies(spark, data_dir):
    rows = []
    for run in table_rows(data_dir, "run_settings"):
        if settings := expected.settings(run["config_xml"]):
            for policy, num_shards in zip(("last", "drop"), settings[1:]):
                rows += [
                    (
                        run["run_id"],
                        policy,
                        shard,
                        seq,
                        expected.format_log_key(seq, run["started_at"]),
                    )
                    for shard, size in enumerate(
                        expected.shard_sizes(settings[0], num_shards, policy)
                    )
                    for seq in range(size)
                ]
    assert_same_rows(shard_row_source(spark, data_dir), rows)


def test_full_format_log_is_written_in_time_order(spark, words, tmp_path, either_scale):
    run = replace(
        make_log_run(tmp_path / "out", FULL_FORMAT, 200, file_name="web.log"),
        remainder=RemainderPolicy.DROP,
    )
    records = sorted(collect_rows(run.write(spark, words)))
    assert [record[:2] for record in records] == [
        (n, expected.format_log_key(n // 3)) for n in range(198)
    ]
    for line_no, key, value in records:
        match = re.fullmatch(FULL_LINE_PATTERN, value)
        assert (int(match["seconds"]), match["time"]) == (
            1704067200 + line_no // 3,
            key[12:-1],
        )
    files = read_data_files(tmp_path / "out")
    assert all(re.fullmatch(r"web\.log-\d{5}", name) for name in files)
    assert b"".join(files.values()).decode() == "".join(
        f"{key}\t{value}\n" for _, key, value in records
    )
    assert (tmp_path / "out/_SUCCESS").exists()
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        assert_same_rows(read_log(spark, str(tmp_path / "out")), records)


def test_records_with_embedded_newlines_round_trip(spark, words, tmp_path):
    run = make_log_run(tmp_path / "out", '"%r %>s"', 50)
    # Synthetic test data: words that mimic the start of another record.
    fake_record_start = f"\n[1]\n{expected.format_log_key(0)}\t"
    multiline_words_df = words.replace(
        {"No.": "one\ntwo\r\nthree\r", "It's so.": fake_record_start}
    )
    records = collect_rows(run.write(spark, multiline_words_df))
    assert len(records) == 50
    assert_same_rows(read_log(spark, str(tmp_path / "out")), records)

    resumable_run = make_log_run(tmp_path / "parts", '"%r %>s"', 50)
    resumable_run.write_resumably(spark, multiline_words_df, part_lines=27)
    actual_df = resumable_run.read_parts(spark)
    assert_same_rows(
        actual_df.select("log_key", "log_value"), [record[1:] for record in records]
    )
    assert all(
        key == expected.format_log_key(seq)
        for _, seq, key, _ in collect_rows(actual_df)
    )


@pytest.mark.parametrize("limit", ["-1", "1KB"])
def test_large_dictionaries_produce_same_lines_without_extra_scan(spark, words, limit):
    large_words_df = words.union(
        spark.range(200).selectExpr("'Englishwords'", "concat('Word', id)")
    )
    lines = generate_log_values(spark, '"%f %u %r"', large_words_df, count=200)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        assert sorted(
            generate_log_values(spark, '"%f %u %r"', large_words_df, count=200)
        ) == sorted(lines)
        fail_on_scan_df = generate_shard_rows(spark, 9, 1).filter(
            "assert_true(row_no < 0) IS NULL"
        )
        LogGenerator(spark, '"%f"', large_words_df).generate(
            fail_on_scan_df, ["row_no"]
        )


def test_small_dictionaries_require_no_shuffle_or_sort(spark, words):
    records_df = LogGenerator(spark, FULL_FORMAT, words).generate(
        generate_shard_rows(spark, 10**12, 4), ["row_no"]
    )
    plan = get_physical_plan(records_df.sortWithinPartitions("row_no"))
    assert not re.search(r"Sort |Exchange \w+artition|Python", plan)


def test_all_directives_render_without_arguments(spark, words):
    for value in generate_log_values(
        spark, '"' + " ".join(f"%{name}" for name in DIRECTIVES) + '"', words
    ):
        assert re.search(r" =[A-Z]+ \d+ms null ", value)
        assert len(value.replace("It's so", "S").split(" ")) == 33 + 2 + 5


def test_directive_arguments_wrappers_and_modifiers_are_applied(spark, words):
    log_format = (
        r'"%-h %{x}C %{PATH}e %{x}p %{x}t %{x}T \"%{x}^ti\" %<s \"%-{x}h\"" mixed'
    )
    line_pattern = rf'- x=[A-Z]+ null \d+ 17040672\d\d000 \d+x "{SENTENCE}" 4[01]\d -'
    assert all(
        re.fullmatch(line_pattern, value)
        for value in generate_log_values(spark, log_format, words)
    )


def test_missing_template_produces_empty_values(spark):
    assert generate_log_values(spark, None, count=2) == ["", ""]


def test_repeated_directive_is_sampled_independently_from_custom_domain(spark):
    values = generate_log_values(
        spark, '"%H %H"', count=2000, domains={"protocol": Choice("h2", "h3")}
    )
    assert_uniform(values, ["h2 h2", "h2 h3", "h3 h2", "h3 h3"])


def test_generated_lines_are_parseable(spark, words):
    records_df = LogGenerator(spark, SITE_FORMAT, words).generate(
        generate_shard_rows(spark, 100, 2), ["row_no"]
    )
    parsed_df = parse_records(records_df.select("log_key", "log_value")).select(
        "outcome", "remote_user"
    )
    assert_same_rows(parsed_df.distinct(), [("ok", "Last First")])


@pytest.mark.parametrize(
    ("log_format", "complaint"),
    [('"%h  %u"', "Malformed"), ('"%u %r"', "dictionaries: Firstnames")],
)
def test_invalid_run_writes_no_output(spark, words, tmp_path, log_format, complaint):
    with pytest.raises(ValueError, match=complaint):
        make_log_run(tmp_path / "out", log_format).write(
            spark, words.filter("dict_name <> 'Firstnames'")
        )
    assert not (tmp_path / "out").exists()


def test_compressed_single_file_overwrites_existing_output_only_with_replace(
    spark, tmp_path
):
    (tmp_path / "earlier.log").write_text("old")
    run = make_log_run(tmp_path, is_compress=True)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run.write(spark, single_file=True)
    assert read_data_files(tmp_path) == {"earlier.log": b"old"}
    run.write(spark, replace=True, single_file=True)
    [(name, content)] = read_data_files(tmp_path).items()
    keys = [
        line.split("\t")[0] for line in gzip.decompress(content).decode().splitlines()
    ]
    assert (name, keys) == (
        "access.log.gz",
        [expected.format_log_key(n) for n in [0] * 4 + [1] * 4 + [2, 3]],
    )


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path):
    def read_shard_contents(output_dir):
        shard_contents = dict.fromkeys(range(4), b"")
        for path, content in read_data_files(output_dir).items():
            shard_contents[int(re.search(r"shard=(\d)", path)[1])] += content
        return shard_contents

    uninterrupted_run = make_log_run(tmp_path / "whole", total_lines=103)
    assert uninterrupted_run.write_resumably(spark, part_lines=1000) == 1
    output_dir = tmp_path / "resumed"
    run = make_log_run(tmp_path / "resumed", total_lines=103)
    assert run.write_resumably(spark, part_lines=40, max_parts=1) == 1
    first_part_files = read_data_files(output_dir)
    assert not (output_dir / "_SUCCESS").exists()
    (output_dir / "part=1/shard=0").mkdir(parents=True)
    (output_dir / "part=1/shard=0/cut-off.txt").write_text("[2024-01-01 00:0")

    assert run.write_resumably(spark, part_lines=40) == 2
    all_files = read_data_files(output_dir)
    assert first_part_files.items() <= all_files.items()
    assert read_shard_contents(output_dir) == read_shard_contents(tmp_path / "whole")
    assert (output_dir / "_SUCCESS").exists()
    assert run.write_resumably(spark, part_lines=40) == 0
    assert read_data_files(output_dir) == all_files


def test_resume_rejects_changed_settings_or_dictionaries(spark, words, tmp_path):
    run = make_log_run(tmp_path / "log", '"%r"')
    run.write_resumably(spark, words, part_lines=5, max_parts=1)
    for other_run, other_words in [
        (replace(run, seed=1), words),
        (make_log_run(tmp_path / "log", '"%r"', total_lines=11), words),
        (run, words.replace("No.", "Yes.")),
    ]:
        with pytest.raises(ValueError, match="other settings"):
            other_run.write_resumably(spark, other_words, part_lines=5)
    with pytest.raises(FileExistsError):
        make_log_run(tmp_path).write_resumably(spark, part_lines=5)


def read_logs(output_dir) -> dict[str, list[str]]:
    """Return the lines of each log file, keyed by relative path."""
    return {
        path: (gzip.decompress(data) if path.endswith(".gz") else data)
        .decode()
        .split("\n")[:-1]
        for path, data in read_data_files(output_dir).items()
    }


def test_batch_runs_apply_per_run_settings(spark, words, tmp_path, either_scale):
    configs = [
        build_settings_xml(
            totalLines=9000, maps_num=2, logFormat=FULL_FORMAT.replace("%f", "")
        ),
        build_settings_xml(
            totalLines=9001, maps_num=2, logFormat=FULL_FORMAT.replace("%f ", "")
        ),
        build_settings_xml(
            totalLines=2, logFormat='"%Z"', isCompress="true", fileName="x/../a b.log"
        ),
        build_settings_xml(totalLines=0),
        build_settings_xml(totalLines="many"),
        build_settings_xml(logFormat='"%f"'),
        build_settings_xml(
            totalLines=1, logFormat='"%-{xi %{u"', fileName="語" * 83 + ".log"
        ),
        build_settings_xml(fileName="語" * 84 + ".log"),
        build_settings_xml(totalLines=1, logFormat="%h %u", fileName=".."),
    ]
    rows = [
        (run_id, expected.START, config_xml)
        for run_id, config_xml in enumerate(configs)
    ]
    runs_df = create_literal_df(
        spark, rows, "run_id bigint, started_at timestamp, config_xml string"
    )
    report_df = execute_runs(
        runs_df, words.filter("word <> 'word'"), str(tmp_path / "out"), env=ENV
    )
    assert_same_rows(
        report_df.select("run_id", "outcome", "problem", "line_count"),
        [
            (0, "rejected", "logFormat is malformed", 0),
            (1, "written", None, 9001),
            (2, "written", None, 2),
            (3, "empty", None, 0),
            (4, "rejected", "totalLines is not a number", 0),
            (5, "rejected", "logFormat needs an unknown or empty dictionary", 0),
            (6, "written", None, 1),
            (7, "rejected", "fileName is longer than file systems allow", 0),
            (8, "written", None, 1),
        ],
    )
    assert_same_rows(
        report_df.filter("remark IS NOT NULL").select("run_id"), [(2,), (8,)]
    )
    logs = read_logs(tmp_path / "out")
    keys, values = zip(*(line.split("\t") for line in logs.pop("1/access.log")))
    assert list(keys) == [expected.format_log_key(n // 2) for n in range(9001)]
    assert all(
        re.fullmatch(FULL_LINE_PATTERN.replace(r"[Ww]ord\.[a-z]+ ", ""), value)
        for value in values
    )
    assert logs == {
        "2/x%2F..%2Fa b.log.gz": [f"{expected.format_log_key(n)}\t" for n in range(2)],
        f"6/{'語' * 83}.log": [f"{expected.format_log_key(0)}\t- Last First"],
        "8/%2E.": [f"{expected.format_log_key(0)}\t"],
    }


def test_batch_runs_generate_lines_after_the_shuffle(spark, words):
    runs_df = create_literal_df(
        spark,
        [(1, 10**9, 4, expected.START)],
        "run_id bigint, total_lines bigint, maps_num bigint, started_at timestamp",
    ).withColumn("slots", template_slots(F.lit(FULL_FORMAT)))
    plan = get_physical_plan(
        generate_run_records(runs_df, WordPool(words, ["Sentence"]), None, 1)
    )
    [shuffle] = re.finditer(r"\bExchange ", plan)
    assert "row_no" not in plan[shuffle.start() :]


def test_batch_report_matches_written_logs(spark, data_dir, tmp_path):
    report = access_log_runs_any_template(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    config_by_run = {
        run["run_id"]: run["config_xml"] for run in table_rows(data_dir, "run_settings")
    }
    assert sorted(run.run_id for run in report) == sorted(config_by_run)
    assert {
        path: len(lines) for path, lines in read_logs(tmp_path / "out").items()
    } == {
        run.log_name: expected.settings(config_by_run[run.run_id])[0]
        for run in report
        if run.outcome == "written"
    }


def test_batch_output_is_independent_of_broadcast_threshold(spark, words, tmp_path):
    names_df = spark.range(200).selectExpr("'Lastnames'", "concat('Last', id)")
    run_row = (
        1,
        expected.START,
        build_settings_xml(totalLines=50, logFormat='"%u %-h %r %D %f %l"'),
    )
    runs_df = create_literal_df(
        spark, [run_row], "run_id bigint, started_at timestamp, config_xml string"
    )
    logs = []
    for threshold in ("10MB", "1KB", "-1"):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            execute_runs(runs_df, words.union(names_df), str(tmp_path / threshold))
        logs.append(read_logs(tmp_path / threshold)["1/access.log"])
    assert logs[0] == logs[1] == logs[2]
    line_pattern = rf".*\tLast\d* First - {SENTENCE} \d+ms [Ww]ord\.\w+ Last\d* First"
    assert all(re.fullmatch(line_pattern, line) for line in logs[0])


def test_batch_runs_look_up_large_dictionaries_without_extra_shuffle(spark, words):
    runs_df = create_literal_df(
        spark,
        [(1, 10**9, 4, expected.START)],
        "run_id bigint, total_lines bigint, maps_num bigint, started_at timestamp",
    ).withColumn("slots", template_slots(F.lit(FULL_FORMAT)))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        plan = get_physical_plan(
            generate_run_records(runs_df, WordPool(words, ["Sentence"]), None, 1)
        )
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert not re.search("Sort|Aggregate", plan)


def test_small_and_multi_task_logs_are_written_once_without_extra_files(
    spark, words, tmp_path
):
    sizes = {run_id: 1 + run_id % 5 for run_id in range(40)} | {40: 25_000, 41: 25_000}
    is_compressed = {run_id: run_id % 2 == 1 for run_id in sizes}
    rows = [
        (
            n,
            expected.START,
            build_settings_xml(
                totalLines=size, maps_num=1, isCompress=is_compressed[n]
            ),
        )
        for n, size in sizes.items()
    ]
    runs_df = create_literal_df(
        spark, rows * 2, "run_id bigint, started_at timestamp, config_xml string"
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000"):
        execute_runs(runs_df, words, str(tmp_path / "out"))
    expected_logs = {
        f"{n}/access.log{'.gz' * is_compressed[n]}": [
            f"{expected.format_log_key(k)}\t" for k in range(size)
        ]
        for n, size in sizes.items()
    }
    assert read_logs(tmp_path / "out") == expected_logs
    assert len(list(tmp_path.glob("out/*/*"))) == len(expected_logs)


def test_large_dictionaries_shuffle_words_but_not_log_lines(spark, words, tmp_path):
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"),
        stages_run(spark) as stages,
    ):
        records_df = make_log_run(tmp_path / "out", '"%u %r %f"', 5000).write(
            spark, words
        )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 500
    assert_same_rows(read_log(spark, str(tmp_path / "out")), collect_rows(records_df))


def test_overwrite_does_not_buffer_lines_in_memory(spark, words, tmp_path):
    (tmp_path / "earlier.log").write_text("old")
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"),
        stages_run(spark) as stages,
    ):
        make_log_run(tmp_path, '"%l %u %r"', 5000).write(spark, words, replace=True)
    write_stages = [stage for stage in stages if stage.outputRecords() == 5000]
    assert [stage.peakExecutionMemory() for stage in write_stages] == [0]
    assert "earlier.log" not in read_data_files(tmp_path)


@pytest.mark.parametrize("lines", [2000, 6000])
def test_dictionary_join_task_count_scales_with_line_count(
    spark, words, tmp_path, monkeypatch, lines
):
    monkeypatch.setattr("logloom.operators.generation._JOINED_WORDS_PER_TASK", 500)
    large_words_df = words.union(
        spark.range(5000).selectExpr("'Sentence'", "string(id)")
    )
    streamed_df = make_log_run(tmp_path / "streamed", '"%r %i %o"', lines).write(
        spark, large_words_df
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        stages_run(spark) as stages,
    ):
        make_log_run(tmp_path / "joined", '"%r %i %o"', lines).write(
            spark, large_words_df, replace=True
        )
    sort_stages = [stage for stage in stages if stage.shuffleReadRecords() >= 3 * lines]
    assert len(sort_stages) == 2
    assert min(stage.numTasks() for stage in sort_stages) >= 3 * lines // 500
    assert_same_rows(
        read_log(spark, str(tmp_path / "joined")), collect_rows(streamed_df)
    )
