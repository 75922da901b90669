"""Test that corpus operators return the same results when shuffle output is lost mid-run."""

import pytest

from logloom.llm import queries
from tests.faults import assert_survives_shuffle_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.embedding_neighbors,
        queries.repeated_passages,
        queries.archived_pages,
        queries.packed_pieces,
        queries.stored_tokens,
        queries.backoff_scores,
        queries.simhash_groups,
        queries.jaccard_groups,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, data_dir, query):
    assert_survives_shuffle_loss(spark, lambda: query(spark, data_dir))
