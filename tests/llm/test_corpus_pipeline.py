"""Test that each stage removes the bad data it targets and clean documents are packed intact."""

import pytest

import corpus_pipeline
from logloom.sources.tables import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, generate_text
from tests.support import assert_same_rows, collect_rows, read_data_files

CLEAN_DOCS = {n: generate_text(n, 100 + 10 * n) for n in range(50)}
BENCHMARK_ITEM = generate_text(900, 30)
REPEATED_PASSAGE = " ".join(CLEAN_DOCS[5].split()[20:80])
# Synthetic spam, duplicates and benchmark contamination.
SPAM_DOCS = {100 + n: "BUY!! NOW$$ " * (20 + n) for n in range(20)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: CLEAN_DOCS[49].replace(" ", "\t", 3)}
REPEATED_PASSAGE_DOCS = {300: f"{generate_text(300, 90)}/{REPEATED_PASSAGE}"}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 90)} {BENCHMARK_ITEM}"}
# Edge-case rows with prose that each filter retains. Deduplication drops the repeated row.
RETAINED_EDGE_CASE_ROWS = dict.fromkeys(
    ["quality", "repeated_passages", "decontamination"], EDGE_CASE_ROWS[3:9]
)
RETAINED_EDGE_CASE_ROWS["near_duplicates"] = set(EDGE_CASE_ROWS[3:9])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    texts = (
        CLEAN_DOCS
        | SPAM_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | CONTAMINATED_DOCS
    )
    documents = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
    for name, rows, schema in (
        ("documents", documents, "doc_id bigint, text string, n_chars bigint"),
        (
            "labels",
            [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | SPAM_DOCS],
            "doc_id bigint, quality int",
        ),
        ("benchmark", [(0, BENCHMARK_ITEM)], "item_id bigint, text string"),
    ):
        create_literal_df(spark, rows, schema).write.parquet(
            str(tables_dir / f"{name}.parquet")
        )
    return str(tables_dir)


def test_pipeline_applies_every_stage(spark, tables, tmp_path):
    packed_df = corpus_pipeline.run(spark, tables, str(tmp_path))

    def read_stage_output(stage):
        rows = collect_rows(spark.read.parquet(str(tmp_path / stage)))
        assert all(n_chars == len(text) for _, text, n_chars in rows)
        return {doc_id: text for doc_id, text, _ in rows}

    trimmed_docs = {300: REPEATED_PASSAGE_DOCS[300].removesuffix(REPEATED_PASSAGE)}
    assert (
        read_stage_output("quality")
        == CLEAN_DOCS | DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS
    )
    assert (
        read_stage_output("near_duplicates")
        == CLEAN_DOCS | REPEATED_PASSAGE_DOCS | CONTAMINATED_DOCS
    )
    assert (
        read_stage_output("repeated_passages")
        == CLEAN_DOCS | trimmed_docs | CONTAMINATED_DOCS
    )
    assert read_stage_output("decontamination") == CLEAN_DOCS | trimmed_docs
    assert {doc_id for (doc_id,) in collect_rows(packed_df.select("doc_id"))} == {
        *CLEAN_DOCS,
        300,
    }

    files_before_rerun = read_data_files(tmp_path)
    assert (
        corpus_pipeline.run(spark, tables, str(tmp_path)).count() == packed_df.count()
    )
    assert read_data_files(tmp_path) == files_before_rerun


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_edge_cases_and_empty_input(spark, tables, name, rows):
    docs = create_corpus_df(spark, rows)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert name == "packing" or result.dtypes == docs.dtypes
    doc_ids = {doc_id for (doc_id,) in collect_rows(result.select("doc_id"))}
    assert doc_ids >= {9004, 9005, 9006, None} if rows else not doc_ids
    if rows and name in RETAINED_EDGE_CASE_ROWS:
        prose_docs = result.filter(
            "trim(BOTH ' \t\n' FROM text) <> '' AND doc_id IS DISTINCT FROM -5"
        )
        assert_same_rows(
            prose_docs.select("doc_id", "text"), RETAINED_EDGE_CASE_ROWS[name]
        )
