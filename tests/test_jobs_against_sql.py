"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import duckdb_rows, rows_of
from reviewlens.plans import business_reports as business
from reviewlens.plans import feed_jobs as feed
from reviewlens.plans import forecast_jobs as forecast
from reviewlens.plans import model_jobs as models
from reviewlens.plans import relation_reports as relations
from reviewlens.plans import review_reports as reviews
from reviewlens.plans import text_reports as text
from reviewlens.plans import user_reports as users

CASES = {
    "business_count_by_city": (business.business_count_by_city_report, business.BUSINESS_COUNT_BY_CITY_SQL),
    "category_counts": (business.category_counts_report, business.CATEGORY_COUNTS_SQL),
    "category_counts_in_city": (business.category_counts_in_city_report, business.CATEGORY_COUNTS_IN_CITY_SQL),
    "category_counts_top_cities": (business.category_counts_top_cities_report, business.CATEGORY_COUNTS_TOP_CITIES_SQL),
    "top_businesses": (business.top_businesses_report, business.TOP_BUSINESSES_SQL),
    "top_businesses_in_category": (business.top_businesses_in_category_report, business.TOP_BUSINESSES_IN_CATEGORY_SQL),
    "filter_businesses": (business.filter_businesses_job, business.FILTER_BUSINESSES_SQL),
    "top_business_cohort": (business.top_business_cohort_report, business.TOP_BUSINESS_COHORT_SQL),
    "restaurant_cohort_extract": (business.restaurant_cohort_extract_job, business.RESTAURANT_COHORT_EXTRACT_SQL),
    "user_home_city": (users.user_home_city_job, users.USER_HOME_CITY_SQL),
    "users_by_home_city": (users.users_by_home_city_report, users.USERS_BY_HOME_CITY_SQL),
    "signups_by_month": (users.signups_by_month_report, users.SIGNUPS_BY_MONTH_SQL),
    "signups_by_year": (users.signups_by_year_job, users.SIGNUPS_BY_YEAR_SQL),
    "cumulative_users_by_year": (users.cumulative_users_by_year_job, users.CUMULATIVE_USERS_BY_YEAR_SQL),
    "elite_users_by_year": (users.elite_users_by_year_report, users.ELITE_USERS_BY_YEAR_SQL),
    "active_user_ids": (users.active_user_ids_job, users.ACTIVE_USER_IDS_SQL),
    "user_activity_profile": (users.user_activity_profile_job, users.USER_ACTIVITY_PROFILE_SQL),
    "attach_business": (reviews.attach_business_job, reviews.ATTACH_BUSINESS_SQL),
    "join_audit": (reviews.join_audit_job, reviews.JOIN_AUDIT_SQL),
    "review_length_by_city": (reviews.review_length_by_city_job, reviews.REVIEW_LENGTH_BY_CITY_SQL),
    "review_length_by_category": (reviews.review_length_by_category_job, reviews.REVIEW_LENGTH_BY_CATEGORY_SQL),
    "tip_length_by_city": (reviews.tip_length_by_city_job, reviews.TIP_LENGTH_BY_CITY_SQL),
    "tip_length_by_category": (reviews.tip_length_by_category_job, reviews.TIP_LENGTH_BY_CATEGORY_SQL),
    "monthly_review_trend": (reviews.monthly_review_trend_report, reviews.MONTHLY_REVIEW_TREND_SQL),
    "monthly_star_histogram": (reviews.monthly_star_histogram_report, reviews.MONTHLY_STAR_HISTOGRAM_SQL),
    "review_count_reconciliation": (reviews.review_count_reconciliation_job, reviews.REVIEW_COUNT_RECONCILIATION_SQL),
    "city_category_rating_summary": (reviews.city_category_rating_summary_job, reviews.CITY_CATEGORY_RATING_SUMMARY_SQL),
    "entity_quality_audit": (reviews.entity_quality_audit_job, reviews.ENTITY_QUALITY_AUDIT_SQL),
    "dedupe_reviews": (reviews.dedupe_reviews_job, reviews.DEDUPE_REVIEWS_SQL),
    "review_polarity": (text.review_polarity_job, text.REVIEW_POLARITY_SQL),
    "ngram_totals": (text.ngram_totals_job, text.NGRAM_TOTALS_SQL),
    "ngram_counts": (text.ngram_counts_job, text.NGRAM_COUNTS_SQL),
    "top_ngrams_by_polarity": (text.top_ngrams_by_polarity_report, text.TOP_NGRAMS_BY_POLARITY_SQL),
    "lexicon_load": (text.lexicon_load_job, text.LEXICON_LOAD_SQL),
    "review_lexicon_features": (text.review_lexicon_features_report, text.REVIEW_LEXICON_FEATURES_SQL),
    "forecast_slices": (forecast.forecast_slices_job, forecast.FORECAST_SLICES_SQL),
    "fill_months": (forecast.fill_months_job, forecast.FILL_MONTHS_SQL),
    "forecast_design": (forecast.forecast_design_job, forecast.FORECAST_DESIGN_SQL),
    "trailing_star_counts": (forecast.trailing_star_counts_job, forecast.TRAILING_STAR_COUNTS_SQL),
    "category_monthly_star_histogram": (reviews.category_monthly_star_histogram_job, reviews.CATEGORY_MONTHLY_STAR_HISTOGRAM_SQL),
    "tip_monthly_counts": (reviews.tip_monthly_counts_job, reviews.TIP_MONTHLY_COUNTS_SQL),
    "user_city_year_activity": (users.user_city_year_activity_job, users.USER_CITY_YEAR_ACTIVITY_SQL),
    "tokenize_reviews": (text.tokenize_reviews_job, text.TOKENIZE_REVIEWS_SQL),
    "star_mix_by_positive_ratio": (text.star_mix_by_positive_ratio_job, text.STAR_MIX_BY_POSITIVE_RATIO_SQL),
    "business_monthly_sentiment": (text.business_monthly_sentiment_job, text.BUSINESS_MONTHLY_SENTIMENT_SQL),
    "category_ngram_counts": (text.category_ngram_counts_report, text.CATEGORY_NGRAM_COUNTS_SQL),
    "exclusive_ngram_counts": (text.exclusive_ngram_counts_report, text.EXCLUSIVE_NGRAM_COUNTS_SQL),
    "tsv_report_round_trip": (text.tsv_report_round_trip_job, text.TSV_REPORT_ROUND_TRIP_SQL),
    "labelled_points_export": (models.labelled_points_export_job, models.LABELLED_POINTS_EXPORT_SQL),
    "class_shares": (models.class_shares_job, models.CLASS_SHARES_SQL),
    "libsvm_round_trip": (models.libsvm_round_trip_job, models.LIBSVM_ROUND_TRIP_SQL),
    "train_test_split": (models.train_test_split_job, models.TRAIN_TEST_SPLIT_SQL),
    "balance_classes": (models.balance_classes_job, models.BALANCE_CLASSES_SQL),
    "assign_folds": (forecast.assign_folds_job, forecast.ASSIGN_FOLDS_SQL),
    "ingest_raw_feed": (feed.ingest_raw_feed_job, feed.INGEST_RAW_FEED_SQL),
    "stream_ingest_raw_feed": (feed.stream_ingest_raw_feed_job, feed.INGEST_RAW_FEED_SQL),
    "approx_review_length_quantiles_by_city": (
        reviews.approx_review_length_quantiles_by_city_job, reviews.REVIEW_LENGTH_QUANTILES_BY_CITY_SQL),
    "cohort_vocabulary": (text.cohort_vocabulary_job, text.COHORT_VOCABULARY_SQL),
    "learned_lexicon_features": (text.learned_lexicon_features_job, text.LEARNED_LEXICON_FEATURES_SQL),
    "stream_business_review_counts": (feed.stream_business_review_counts_job, feed.STREAM_BUSINESS_REVIEW_COUNTS_SQL),
    "stream_monthly_star_histogram": (feed.stream_monthly_star_histogram_job, feed.STREAM_MONTHLY_STAR_HISTOGRAM_SQL),
    "refresh_star_histogram": (feed.refresh_star_histogram_job, feed.REFRESH_STAR_HISTOGRAM_SQL),
    "phrases_by_association": (text.phrases_by_association_job, text.PHRASES_BY_ASSOCIATION_SQL),
    "businesses_sharing_reviewers": (relations.businesses_sharing_reviewers_job, relations.BUSINESSES_SHARING_REVIEWERS_SQL),
    "nearest_competitors": (relations.nearest_competitors_job, relations.NEAREST_COMPETITORS_SQL),
    "review_bursts": (relations.review_bursts_job, relations.REVIEW_BURSTS_SQL),
    "tips_with_last_review": (relations.tips_with_last_review_job, relations.TIPS_WITH_LAST_REVIEW_SQL),
    "review_history_features": (relations.review_history_features_job, relations.REVIEW_HISTORY_FEATURES_SQL),
    "reviewer_retention": (relations.reviewer_retention_job, relations.REVIEWER_RETENTION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    assert rows_of(df) == duckdb_rows(data_dir, sql, df.columns)
