"""Queries against their DuckDB statements, on the stored tables and the odd copy."""

from __future__ import annotations

import pytest

from quarry.plans import churn, clinical, fraud, posts, requests, retention
from tests.compare import same_rows

CASES = [
    (requests.monthly_volume, requests.MONTHLY_VOLUME_SQL),
    (requests.status_distribution, requests.STATUS_DISTRIBUTION_SQL),
    (requests.top_categories, requests.TOP_CATEGORIES_SQL),
    (requests.area_hotspots, requests.AREA_HOTSPOTS_SQL),
    (requests.geo_centroid, requests.GEO_CENTROID_SQL),
    (requests.geo_density, requests.GEO_DENSITY_SQL),
    (requests.parse_timestamp, requests.PARSE_TIMESTAMP_SQL),
    (requests.latest_resource, requests.LATEST_RESOURCE_SQL),
    (requests.standardize_categories, requests.STANDARDIZE_CATEGORIES_SQL),
    (clinical.coerce_numeric, clinical.COERCE_NUMERIC_SQL),
    (clinical.threshold_label, clinical.THRESHOLD_LABEL_SQL),
    (churn.map_label, churn.MAP_LABEL_SQL),
    (fraud.select_features, fraud.SELECT_FEATURES_SQL),
    (fraud.balance_deltas, fraud.BALANCE_DELTAS_SQL),
    (posts.hashtag_counts, posts.HASHTAG_COUNTS_SQL),
    (requests.conform_schema, requests.CONFORM_SCHEMA_SQL),
    (requests.calendar_parts, requests.CALENDAR_PARTS_SQL),
    (requests.require_columns, requests.REQUIRE_COLUMNS_SQL),
    (requests.column_usability, requests.COLUMN_USABILITY_SQL),
    (requests.seasonal_volume, requests.SEASONAL_VOLUME_SQL),
    (requests.resolution_time, requests.RESOLUTION_TIME_SQL),
    (requests.type_monthly_trend, requests.TYPE_MONTHLY_TREND_SQL),
    (clinical.drop_incomplete, clinical.DROP_INCOMPLETE_SQL),
    (clinical.impute_mode, clinical.IMPUTE_MODE_SQL),
    (clinical.summary_statistics, clinical.SUMMARY_STATISTICS_SQL),
    (clinical.correlation_matrix, clinical.CORRELATION_MATRIX_SQL),
    (churn.impute_median, churn.IMPUTE_MEDIAN_SQL),
    (churn.rate_by_segment, churn.RATE_BY_SEGMENT_SQL),
    (retention.customer_lifetime_value, retention.CUSTOMER_LIFETIME_VALUE_SQL),
    (fraud.class_profile, fraud.CLASS_PROFILE_SQL),
    (posts.clean_text_query, posts.CLEAN_TEXT_SQL),
    (posts.post_date, posts.POST_DATE_SQL),
    (posts.remove_stop_words, posts.REMOVE_STOP_WORDS_SQL),
    (posts.word_frequencies, posts.WORD_FREQUENCIES_SQL),
    (posts.dedupe_posts, posts.DEDUPE_POSTS_SQL),
    (posts.search_posts, posts.SEARCH_POSTS_SQL),
    (posts.sentiment_score, posts.SENTIMENT_SCORE_SQL),
    (posts.sentiment_class, posts.SENTIMENT_CLASS_SQL),
    (posts.daily_sentiment, posts.DAILY_SENTIMENT_SQL),
    (posts.sentiment_by_source, posts.SENTIMENT_BY_SOURCE_SQL),
    (posts.hashtag_sentiment, posts.HASHTAG_SENTIMENT_SQL),
    (requests.request_resolution_by_ward, requests.REQUEST_RESOLUTION_BY_WARD_SQL),
    (fraud.fraud_type_drift, fraud.FRAUD_TYPE_DRIFT_SQL),
    (requests.request_backlog, requests.REQUEST_BACKLOG_SQL),
    (fraud.account_velocity, fraud.ACCOUNT_VELOCITY_SQL),
    (fraud.stolen_money_trail, fraud.STOLEN_MONEY_TRAIL_SQL),
    (posts.sentiment_surges, posts.SENTIMENT_SURGES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, query, sql, which):
    folder = request.getfixturevalue(which)
    same_rows(query(spark, folder), folder, sql)


def test_sentiment_by_hour_laws(spark, sf01):
    """Every distinct post counts once, and shifts from the day's mean cancel out."""
    rows = posts.sentiment_by_hour(spark, sf01).collect()
    assert sum(r["n"] for r in rows) == spark.read.parquet(f"{sf01}/posts.parquet").select("post_id").distinct().count()
    assert abs(sum(r["n"] * r["mean_shift"] for r in rows)) < 1e-6 and len({r["hour"] for r in rows}) == len(rows)
