"""Compare every job that is expressible in SQL with DuckDB on the sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, assert_scalable_plan, get_physical_plan
from tillgauge.plans import (
    categories,
    categories_sql,
    cleaning,
    cleaning_sql,
    distributions,
    distributions_sql,
    loading,
    loading_sql,
    model_logs,
    model_logs_sql,
    pharmacy,
    pharmacy_sql,
    preparation,
    preparation_sql,
    profiles,
    profiles_sql,
    regression,
    regression_sql,
    segments,
    segments_sql,
)
from tillgauge.streaming import (
    exports,
    exports_sql,
    feed,
    feed_sql,
    score_log,
    score_log_sql,
)

REFERENCE_QUERIES = {
    loading.load_and_inspect: loading_sql.COLUMNS_PER_CHANNEL,
    loading.csv_ingest: loading_sql.TYPED_RECORDS_WITH_FILE,
    loading.csv_validation: loading_sql.FAULTY_LINES,
    loading.csv_scan: loading_sql.TYPED_RECORDS,
    loading.csv_schema: loading_sql.COLUMNS_OF_ALL_CHANNELS,
    profiles.describe_table: profiles_sql.COLUMN_SUMMARY,
    profiles.missing_value_counts: profiles_sql.MISSING_VALUE_COUNTS,
    profiles.feed_drift: profiles_sql.FEED_DRIFT,
    profiles.column_ranges: profiles_sql.CLEAN_RANGES,
    profiles.corr_matrix: profiles_sql.CORRELATION_MATRICES,
    cleaning.clean_purchases: cleaning_sql.CLEAN_PURCHASES,
    cleaning.cleaning_audit: cleaning_sql.CLEANING_AUDIT,
    cleaning.cleaning_impact: cleaning_sql.CLEANING_IMPACT,
    distributions.raw_data_charts: distributions_sql.RAW_CHART_CELLS,
    distributions.clean_data_charts: distributions_sql.CLEAN_CHART_CELLS,
    distributions.blood_pressure_histogram: distributions_sql.BLOOD_PRESSURE_HISTOGRAM,
    distributions.density_curves: distributions_sql.DENSITY_CURVES,
    distributions.box_summary: distributions_sql.PURCHASE_COUNT_BOX,
    distributions.box_outliers: distributions_sql.PURCHASE_COUNT_OUTLIERS,
    distributions.amount_score_correlation: distributions_sql.AMOUNT_SCORE_CORRELATION,
    distributions.scatter_grid: distributions_sql.AMOUNT_SCORE_GRID,
    segments.segment_or_top: segments_sql.SEGMENT_OR_TOP,
    segments.segment_filter: segments_sql.SEGMENT_PURCHASES,
    segments.top_spenders: segments_sql.TOP_SPENDERS,
    segments.customer_spend_stats: segments_sql.CUSTOMER_SPEND_STATS,
    categories.category_profile: categories_sql.CATEGORY_PROFILE,
    categories.category_amount_outliers: categories_sql.CATEGORY_AMOUNT_OUTLIERS,
    categories.top_customers_by_category: categories_sql.TOP_CUSTOMERS_BY_CATEGORY,
    preparation.label_above_median: preparation_sql.OUTCOME_LABELS,
    preparation.label_top_quantile: preparation_sql.HIGH_SPENDER_LABELS,
    preparation.class_balance: preparation_sql.CLASS_BALANCE,
    preparation.string_index: preparation_sql.CATEGORY_CODES,
    preparation.feature_faults: preparation_sql.FEATURE_FAULTS,
    preparation.assemble_features: preparation_sql.TREE_FEATURES,
    preparation.prepare_features: preparation_sql.FEED_FEATURES,
    preparation.keyed_split: preparation_sql.SPLIT_BY_CUSTOMER,
    regression.amount_ridge: regression_sql.AMOUNT_LINE,
    regression.ridge_residuals: regression_sql.AMOUNT_RESIDUALS,
    regression.ridge_cross_validation: regression_sql.PENALTY_CROSS_VALIDATION,
    regression.ridge_by_category: regression_sql.AMOUNT_LINE_PER_CATEGORY,
    model_logs.roc_auc: model_logs_sql.ROC_AREA_PER_MODEL,
    model_logs.threshold_sweep: model_logs_sql.THRESHOLD_SWEEP,
    model_logs.model_accuracy: model_logs_sql.ACCURACY_PER_MODEL,
    model_logs.accuracy: model_logs_sql.OVERALL_ACCURACY,
    model_logs.confusion_dense: model_logs_sql.CONFUSION_MATRIX_PER_MODEL,
    model_logs.confusion_counts: model_logs_sql.OVERALL_CONFUSION_COUNTS,
    model_logs.sort_scored_rows: model_logs_sql.SORTED_CASES,
    model_logs.regression_metrics: model_logs_sql.FORECAST_ERROR_PER_MODEL,
    model_logs.residual_grid: model_logs_sql.RESIDUAL_GRID_PER_MODEL,
    model_logs.residuals: model_logs_sql.FORECAST_RESIDUALS,
    pharmacy.row_count: pharmacy_sql.SUCCESSFUL_READINGS,
    pharmacy.null_counts: pharmacy_sql.NULL_COUNTS,
    pharmacy.zero_counts: pharmacy_sql.ZERO_COUNTS,
    pharmacy.invalid_counts: pharmacy_sql.INVALID_COUNTS,
    pharmacy.value_counts: pharmacy_sql.CATEGORY_VALUE_COUNTS,
    pharmacy.select_columns: pharmacy_sql.WITHOUT_ACCOUNT_AND_READING,
    pharmacy.select_numeric: pharmacy_sql.NUMERIC_COLUMNS,
    pharmacy.drop_invalid: pharmacy_sql.VALID_RECORDS,
    pharmacy.sql_view: pharmacy_sql.PRESSURE_BY_DECADE,
    pharmacy.column_stats: pharmacy_sql.DISTANCE_STATS,
    pharmacy.quantiles: pharmacy_sql.QUARTILES,
    pharmacy.pearson_corr: pharmacy_sql.AGE_PRESSURE_CORRELATION,
    pharmacy.histogram: pharmacy_sql.AMOUNT_HISTOGRAM,
    pharmacy.density_curve: pharmacy_sql.AMOUNT_DENSITY,
    pharmacy.top_k: pharmacy_sql.LARGEST_PURCHASES,
    pharmacy.sort_rows: pharmacy_sql.PURCHASES_BY_ACCOUNT,
    pharmacy.feature_vectors: pharmacy_sql.LOGISTIC_FEATURES,
    pharmacy.train_test_split: pharmacy_sql.SPLIT_COMPARISON,
    pharmacy.ridge_predict: pharmacy_sql.AMOUNT_PREDICTIONS,
    pharmacy.ridge_coefficients: pharmacy_sql.AMOUNT_COEFFICIENTS,
    exports.stream_csv_audit: exports_sql.ROWS_REMOVED_PER_FILE,
    feed.stream_clean_purchases: feed_sql.CLEAN_RECORDS,
    feed.stream_missing_counts: feed_sql.DAILY_MISSING_COUNTS,
    feed.stream_category_stats: feed_sql.CATEGORY_STATS,
    feed.stream_segment_upsert: feed_sql.LATEST_PER_CUSTOMER,
    feed.stream_ridge_scoring: feed_sql.RECORD_RESIDUALS,
    score_log.stream_confusion_counts: score_log_sql.DAILY_CONFUSION_COUNTS,
}

# Jobs whose query plan depends on the measured size of a lookup table or group.
SIZE_DEPENDENT_JOBS = (
    loading.csv_validation,
    loading.load_and_inspect,
    segments.customer_spend_stats,
    categories.category_profile,
    categories.category_amount_outliers,
    preparation.string_index,
    model_logs.residual_grid,
)


def _name(job):
    return job.__name__


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def runs(spark, request):
    """Return the input path and a future per selected job. Jobs this small finish fastest when run concurrently."""
    tables = request.getfixturevalue(request.param)
    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "runs" in item.fixturenames
    ]

    def run_job(job):
        result_df = job(spark, tables)
        return result_df, result_df.toArrow()

    with ThreadPoolExecutor(6) as pool:
        return tables, {
            job: pool.submit(run_job, job) for job in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=_name)
def test_job_matches_reference_query(runs, job):
    tables, futures = runs
    result_df, actual = futures[job].result()
    assert_scalable_plan(result_df)
    assert_matches_sql(actual, REFERENCE_QUERIES[job], tables)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS, ids=_name)
def test_large_table_plan_matches_reference_query(spark, odd_tables, at_scale, job):
    assert_matches_sql(job(spark, odd_tables), REFERENCE_QUERIES[job], odd_tables)


def test_roc_auc_combines_dense_and_sparse_score_buckets(
    spark, sample_tables, configure
):
    configure("spark.tillgauge.smallGroupRows", 1)
    auc_df = model_logs.roc_auc(spark, sample_tables)
    assert "Union" in get_physical_plan(auc_df)
    assert_matches_sql(auc_df, model_logs_sql.ROC_AREA_PER_MODEL, sample_tables)


def test_drift_is_correct_across_many_range_partitions(spark, odd_tables, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 23)
    assert_matches_sql(
        profiles.feed_drift(spark, odd_tables), profiles_sql.FEED_DRIFT, odd_tables
    )


def test_sorted_results_follow_documented_order(spark, sample_tables, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    purchases = pharmacy.sort_rows(spark, sample_tables).collect()
    sort_keys = [
        (row.customer_id is None, row.customer_id, -row.purchase_amount)
        for row in purchases
    ]
    assert len(sort_keys) > 100 and sort_keys == sorted(sort_keys)
    sort_keys = [
        (row.column_name, -row.n, row.value)
        for row in pharmacy.value_counts(spark, sample_tables).collect()
    ]
    assert len(sort_keys) > 20 and sort_keys == sorted(sort_keys)
