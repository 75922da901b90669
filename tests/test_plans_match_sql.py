"""Tests that each built-in query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from logloom.plans import (
    corpus,
    corpus_sql,
    dictionaries,
    dictionaries_sql,
    expansions,
    expansions_sql,
    generation,
    generation_sql,
    layouts,
    layouts_sql,
    log_analysis,
    log_analysis_sql,
    printing,
    printing_sql,
    shard_logs,
    shard_logs_sql,
    statistics,
    statistics_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_matches_sql

SQL_BY_FUNCTION = {
    corpus.top_words_per_language: corpus_sql.TOP_WORDS,
    corpus.vocabulary_to_dictionaries: corpus_sql.VOCABULARIES,
    corpus.dictionary_corpus_coverage: corpus_sql.DICTIONARY_COVERAGE,
    corpus.word_pair_counts: corpus_sql.WORD_PAIRS,
    dictionaries.dictionary_sizes: dictionaries_sql.DICTIONARY_SIZES,
    dictionaries.dictionary_ordinals: dictionaries_sql.WORD_ORDINALS,
    dictionaries.dictionary_neighbors: dictionaries_sql.WORD_NEIGHBORS,
    dictionaries.dictionary_slice: dictionaries_sql.SLICE_WORDS,
    dictionaries.dictionary_slice_preview: dictionaries_sql.SLICE_PREVIEWS,
    dictionaries.dictionary_lookup: dictionaries_sql.WORD_LOOKUPS,
    dictionaries.dictionary_position_lookup: dictionaries_sql.WORDS_AT_POSITIONS,
    dictionaries.dictionary_range_positions: dictionaries_sql.NAME_RANGE_POSITIONS,
    dictionaries.dictionary_sql_literals: dictionaries_sql.SQL_LITERALS,
    dictionaries.dictionary_export: dictionaries_sql.EXPORTED_ENTRIES,
    expansions.order_part_combinations: expansions_sql.PART_TRIPLES,
    expansions.keypad_expand: expansions_sql.CODE_SPELLINGS,
    expansions.keypad_dictionary_match: expansions_sql.CODE_MATCHES,
    expansions.learned_keypad_words: expansions_sql.CODE_SUGGESTIONS,
    generation.range_domain_lookup: generation_sql.RANGE_VALUES,
    layouts.bucketed_order_totals: layouts_sql.ORDER_TOTALS,
    layouts.bucketed_client_requests: layouts_sql.BUSIEST_CLIENTS_REQUESTS,
    layouts.planned_segment_volume: layouts_sql.SEGMENT_VOLUME,
    log_analysis.log_domain_audit: log_analysis_sql.DOMAIN_AUDIT,
    log_analysis.field_uniformity: log_analysis_sql.UNIFORMITY,
    log_analysis.field_independence: log_analysis_sql.INDEPENDENCE,
    log_analysis.bytes_sent_by_client: log_analysis_sql.BYTES_BY_CLIENT,
    log_analysis.log_traffic_rollup: log_analysis_sql.TRAFFIC_ROLLUP,
    log_analysis.client_sessions: log_analysis_sql.SESSIONS,
    log_analysis.frequent_url_sets: log_analysis_sql.FREQUENT_URL_SETS,
    log_analysis.visitor_groups: log_analysis_sql.VISITOR_GROUPS,
    printing.render_combined_log: printing_sql.COMBINED_LINES,
    printing.render_all_directives: printing_sql.FULL_LINES,
    shard_logs.kv_text_write: shard_logs_sql.TEXT_LINES,
    shard_logs.kv_routed_write: shard_logs_sql.ROUTED_LINES,
    shard_logs.kv_compressed_write: shard_logs_sql.COMPRESSED_LINES,
    shard_logs.log_archive_job: shard_logs_sql.ARCHIVED_LINES,
    shard_logs.framed_log_write: shard_logs_sql.FRAMED_RECORDS,
    shard_logs.shard_clock_audit: shard_logs_sql.CLOCK_AUDIT,
    shard_logs.event_clock_restamp: shard_logs_sql.RESTAMPED_RECORDS,
    shard_logs.log_load_job: shard_logs_sql.PARSED_RECORDS,
    statistics.table_column_stats: statistics_sql.TABLE_STATS,
    statistics.partition_column_stats: statistics_sql.PARTITION_STATS,
    statistics.merged_line_extremes: statistics_sql.LINEITEM_MIN_MAX,
    warehouse.warehouse_create_job: warehouse_sql.PARTITION_TOTALS,
    warehouse.warehouse_read_job: warehouse_sql.FIRST_ORDER_COLUMN,
    warehouse.lower_case_sql_job: warehouse_sql.LOWER_CASE_TEXTS,
    warehouse.partition_scan_by_spec: warehouse_sql.ROWS_BY_SPEC,
    warehouse.partition_scan_by_filter: warehouse_sql.FILTERED_TOTALS,
    warehouse.partition_drop: warehouse_sql.REMAINING_PARTITIONS,
    warehouse.partition_rename: warehouse_sql.RENAMED_PARTITIONS,
}


@pytest.mark.parametrize("query", SQL_BY_FUNCTION, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_FUNCTION[query], data_dir)
