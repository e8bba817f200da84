"""Distribution statistics and chart data for age, spending score, purchase amount and blood pressure."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tillgauge.operators import boxes, charts
from tillgauge.operators.charts import Chart, ChartSet
from tillgauge.operators.correlation import corr_matrix, pearson_corr
from tillgauge.operators.profiling import column_stats
from tillgauge.operators.quantiles import quantiles
from tillgauge.operators.relational import union_named_results
from tillgauge.parallel import run_concurrently
from tillgauge.plans.profiles import purchase_tables
from tillgauge.plans.rules import (
    AGE,
    AMOUNT,
    BLOOD_PRESSURE,
    CATEGORY,
    GENDER,
    INCOME,
    PURCHASE_COUNT,
    SCORE,
    clean_frequencies,
    cleaned_purchases,
    filter_valid,
)
from tillgauge.reports import Report, new_report
from tillgauge.sources.tables import discover_table, read_table
from tillgauge.storage import cached, small_table

AGE_CHART = Chart(AGE, x=AGE)
SCORE_CHART = Chart(SCORE, x=SCORE)
AMOUNT_CHART = Chart(AMOUNT, x=AMOUNT)
BLOOD_PRESSURE_CHART = Chart(BLOOD_PRESSURE, x=BLOOD_PRESSURE, bins=20)
AMOUNT_SCORE_CHART = Chart("amount_score", x=AMOUNT, y=SCORE)

RAW_CHARTS = (
    AGE_CHART,
    Chart(GENDER, group=GENDER),
    Chart(CATEGORY, group=CATEGORY),
    Chart("income_score", x=INCOME, y=SCORE, group=GENDER),
)
CLEAN_CHARTS = (
    SCORE_CHART,
    AMOUNT_CHART,
    Chart("age_amount", x=AGE, y=AMOUNT, group=GENDER),
)


def store_charts(
    rows: DataFrame, wanted: Sequence[Chart], report: Report, name: str
) -> DataFrame:
    """Write ``<name>_charts`` partitioned by chart, and return the non-empty cells.

    Bar charts are sorted by descending count. Histogram density curves are written to ``<name>_densities``.
    """
    chart_set = ChartSet(rows, wanted)
    cells = chart_set.cells()
    if not all(chart.axes for chart in wanted):
        cells = cells.orderBy("chart", desc("n"), "group_name", "x_bin", "y_bin")
    tasks = [partial(report.write, f"{name}_charts", cells, ["chart"])]
    if any(chart.is_histogram for chart in wanted):
        tasks.append(lambda: report.write(f"{name}_densities", chart_set.densities()))
    saved_cells, *_ = run_concurrently(report.spark, *tasks)
    return saved_cells.filter("n > 0").select(
        "chart", "group_name", "x_bin", "y_bin", "n"
    )


def report_raw_charts(raw: DataFrame, report: Report) -> DataFrame:
    """Write the chart data and correlation matrix for the raw rows, and return the chart cells."""
    cells, _ = run_concurrently(
        report.spark,
        lambda: store_charts(raw, RAW_CHARTS, report, "raw"),
        lambda: report.write("raw_correlations", corr_matrix(raw)),
    )
    return cells


def report_blood_pressure(
    rows: DataFrame, report: Report, name: str = BLOOD_PRESSURE
) -> DataFrame:
    """Report statistics and a histogram for the optional blood pressure column, or record that it is missing."""

    def report_stats(readings: DataFrame) -> DataFrame:
        stats_df = column_stats(readings, BLOOD_PRESSURE)
        stats_rows = stats_df.collect()
        report.note(
            name,
            {
                "has_column": bool(stats_rows),
                **(stats_rows[0].asDict() if stats_rows else {}),
            },
        )
        return small_table(report.spark, stats_df.schema, stats_rows)

    if BLOOD_PRESSURE not in rows.columns:
        return report_stats(rows)
    # Five passes use this one small column, so cache it to scan the source table only once.
    with cached(rows.select(BLOOD_PRESSURE).dropna()) as readings:
        write_chart = partial(
            store_charts, readings, [BLOOD_PRESSURE_CHART], report, name
        )
        return run_concurrently(
            report.spark, partial(report_stats, readings), write_chart
        )[0]


def report_quartiles(frequencies: DataFrame, report: Report) -> DataFrame:
    """Write box plot data for purchase counts weighted by frequency ``n``, and return their quartiles."""

    def report_box_plot() -> None:
        box_plot = boxes.BoxPlot(frequencies, PURCHASE_COUNT, weight="n")
        outlier_counts = (
            box_plot.outliers()
            .groupBy(PURCHASE_COUNT, "side")
            .agg(F.sum("n").alias("n"))
        )
        run_concurrently(
            report.spark,
            lambda: report.note("purchases_box", box_plot.summary().first().asDict()),
            lambda: report.write("purchases_box_outliers", outlier_counts),
        )

    compute_quantiles = partial(
        quantiles, frequencies, [PURCHASE_COUNT], rank_error=0.01, weight="n"
    )
    quantiles_df, _ = run_concurrently(report.spark, compute_quantiles, report_box_plot)
    quartiles = quantiles_df.selectExpr(
        "int(prob * 4) AS quartile", "n", "value AS quartile_value"
    )
    report.note("purchases_quartiles", quartiles)
    return quartiles


def report_correlation(rows: DataFrame, report: Report) -> DataFrame:
    """Write scatter plot data for cleaned amounts against scores, and return their Pearson correlation."""
    correlation_df = pearson_corr(rows, AMOUNT, SCORE)
    correlation_row, _ = run_concurrently(
        report.spark,
        correlation_df.first,
        lambda: store_charts(rows, [AMOUNT_SCORE_CHART], report, "amount_score"),
    )
    report.note("amount_score_correlation", correlation_row.asDict())
    return small_table(report.spark, correlation_df.schema, [correlation_row])


def raw_data_charts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write chart data for raw purchases: age, gender, category, and income against score by gender."""
    with new_report(spark, output) as report:
        return report_raw_charts(read_table(spark, tables, "purchases"), report)


def clean_data_charts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write chart data for cleaned purchases: score, amount, and age against amount by gender."""
    with new_report(spark, output) as report:
        return store_charts(
            cleaned_purchases(spark, tables, [SCORE]), CLEAN_CHARTS, report, "clean"
        )


def blood_pressure_stats(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Summarise and chart the blood pressure readings of each purchase table that has them."""
    sources = purchase_tables(spark, tables)
    with new_report(spark, output) as report:
        tasks = [
            partial(
                report_blood_pressure,
                filter_valid(raw),
                report,
                f"{name}_{BLOOD_PRESSURE}",
            )
            for name, raw in sources.items()
        ]
        return union_named_results(dict(zip(sources, run_concurrently(spark, *tasks))))


def blood_pressure_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count blood pressure readings from valid rows in 20 equal-width bins, including bin edges and empty bins."""
    readings = filter_valid(discover_table(spark, tables, "purchases_wide"))
    return charts.histogram(readings, BLOOD_PRESSURE, BLOOD_PRESSURE_CHART.bins)


def density_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute kernel density estimates for raw age and for cleaned score, amount and blood pressure."""
    curves = run_concurrently(
        spark,
        lambda: ChartSet(
            read_table(spark, tables, "purchases"), [AGE_CHART]
        ).densities(),
        lambda: ChartSet(
            cleaned_purchases(spark, tables, [SCORE]), [SCORE_CHART, AMOUNT_CHART]
        ).densities(),
        lambda: ChartSet(
            filter_valid(discover_table(spark, tables, "purchases_wide")),
            [BLOOD_PRESSURE_CHART],
        ).densities(),
    )
    return reduce(DataFrame.union, curves).withColumnRenamed("chart", "column_name")


def _purchase_count_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    return clean_frequencies(read_table(spark, tables, "purchases"), PURCHASE_COUNT)


def purchase_quartiles(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute approximate quartiles of the cleaned purchase counts, and write their box plot data."""
    with new_report(spark, output) as report:
        return report_quartiles(_purchase_count_frequencies(spark, tables), report)


def box_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the interpolated quartiles, whiskers and outlier count of the cleaned purchase counts."""
    return boxes.BoxPlot(
        _purchase_count_frequencies(spark, tables), PURCHASE_COUNT, weight="n"
    ).summary()


def box_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaned rows whose purchase count falls outside the box plot's IQR fences."""
    return boxes.BoxPlot(cleaned_purchases(spark, tables), PURCHASE_COUNT).outliers()


def amount_score_correlation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute the Pearson correlation of cleaned amounts and scores, and write their scatter plot data."""
    with new_report(spark, output) as report:
        return report_correlation(cleaned_purchases(spark, tables, [SCORE]), report)


def scatter_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Bin cleaned amounts against scores into a 30 by 30 grid of counts."""
    return charts.scatter_grid(cleaned_purchases(spark, tables, [SCORE]), AMOUNT, SCORE)
