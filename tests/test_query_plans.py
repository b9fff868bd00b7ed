"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from halfstar.plans import features, ingest, profile, splits, trends
from tests.compare import get_executed_plan


def test_filters_are_pushed_down(spark, sample_dir):
    assert "EqualTo(rating,3.0)" in get_executed_plan(
        features.filter_ratings(spark, sample_dir)
    )


def test_catalog_reports_prune_unused_columns(spark, sample_dir):
    plan = get_executed_plan(profile.genre_pattern_counts(spark, sample_dir))
    schemas = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert schemas == {"movie_id:bigint", "movie_id:bigint,genres:string"}


@pytest.mark.parametrize(
    "job",
    [
        ingest.scan_ratings,
        features.filter_active_users,
        splits.split_audit,
        profile.top_titles,
        profile.distinct_counts,
        profile.user_activity_histogram,
        profile.rating_quality_audit,
        trends.genre_year_summary,
    ],
)
def test_plan_has_no_cross_join_window_or_python_udf(spark, sample_dir, job):
    plan = get_executed_plan(job(spark, sample_dir))
    assert not re.search(r"Cartesian|NestedLoop|Window \[|EvalPython", plan)
