"""Tests that every query handles empty input tables."""

import inspect

import pytest

from fadeout.queries import engagement, features, logs, models, preparation, streams

QUERIES = [
    function
    for module in (logs, features, engagement, preparation, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]

# Reports that return one row per day, outcome or feature regardless of the input.
FIXED_ROW_COUNTS = {
    "archive_day_coverage": 90,
    "cohort_funnel": 5,
    "feature_drift": 23,
    "feature_profile": 23,
    "feature_profile_approx": 161,
    "feature_churn_contrast": 23,
    "feature_correlations": 253,
    "outlier_trim_impact": 23,
    "auc_from_scores": 23,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_handles_empty_input(result_of, empty_data, query):
    assert len(result_of(query, empty_data).collect()) == FIXED_ROW_COUNTS.get(
        query.__name__, 0
    )
