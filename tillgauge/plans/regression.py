"""Ridge regression jobs that predict purchase amounts, using a 70/30 train/test split by customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillgauge.functions.columns import all_finite, all_not_null
from tillgauge.models import ridge
from tillgauge.models.linear import LinearModel
from tillgauge.operators.charts import Chart
from tillgauge.operators.evaluation import regression_metrics, residuals
from tillgauge.operators.splits import train_test_split
from tillgauge.plans.distributions import store_charts
from tillgauge.plans.rules import (
    AMOUNT,
    CATEGORY,
    CUSTOMER,
    INCOME,
    clean,
    numeric_features,
    is_train_customer,
    valid_purchases,
)
from tillgauge.reports import Report, new_report
from tillgauge.sources.tables import discover_table
from tillgauge.storage import cached, small_table

CANDIDATE_PENALTIES = (0, 0.03, 0.3, 3, 30)

RESIDUAL_CHART = Chart("residuals", x="prediction", y="residual")


def report_ridge(df: DataFrame, report: Report) -> DataFrame:
    """Fit and evaluate a regression of amount on income, report it as ``ridge`` and chart its test residuals."""
    # Cache the train/test flag: three passes need it, and hashing the customer ID is the most expensive part of a pass.
    with cached(
        df.select(INCOME, AMOUNT, is_train_customer().alias("trains"))
    ) as split_df:
        summary_df = ridge.fit_ridge_by_group(split_df, INCOME, AMOUNT, col("trains"))
        summary_row = summary_df.first()
        model = LinearModel(summary_row.intercept, {INCOME: summary_row.slope})
        predictions_df = split_df.filter("NOT trains").withColumn(
            "prediction", model.value()
        )
        store_charts(
            residuals(predictions_df, AMOUNT), [RESIDUAL_CHART], report, "ridge"
        )
    report.note("ridge", summary_row.asDict())
    return small_table(report.spark, summary_df.schema, [summary_row])


def amount_ridge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit a ridge regression of amount on income and return its coefficients and test metrics."""
    with new_report(spark, output) as report:
        return report_ridge(valid_purchases(spark, tables), report)


def ridge_residuals(spark: SparkSession, tables: str) -> DataFrame:
    """Predict amount from income on the test set and return the predictions with their residuals."""
    valid_df = (
        valid_purchases(spark, tables)
        .filter(all_finite(AMOUNT))
        .select(CUSTOMER, INCOME, AMOUNT)
    )
    _, predictions_df = ridge.fit_predict_ridge(
        *train_test_split(valid_df, key=CUSTOMER), AMOUNT, [INCOME]
    )
    return residuals(predictions_df, AMOUNT)


def ridge_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Compare five ridge penalties for regressing amount on income, using 5-fold cross-validation by customer."""
    return ridge.cross_validate_ridge(
        valid_purchases(spark, tables), INCOME, AMOUNT, CUSTOMER, CANDIDATE_PENALTIES
    )


def ridge_by_category(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and evaluate a separate regression of amount on income for each category that has training rows."""
    valid_df = valid_purchases(spark, tables).filter(all_not_null(CATEGORY))
    return ridge.fit_ridge_by_group(
        valid_df, INCOME, AMOUNT, is_train_customer(), by=[CATEGORY]
    ).filter("n_train > 0")


def ridge_all_features(spark: SparkSession, tables: str) -> DataFrame:
    """Regress amount on all numeric features of the wide table and return each coefficient with the model's test RMSE."""
    clean_df = clean(discover_table(spark, tables, "purchases_wide"))
    train_df, test_df = train_test_split(clean_df, key=CUSTOMER)
    model, predictions_df = ridge.fit_predict_ridge(
        train_df, test_df, AMOUNT, numeric_features(clean_df, hidden=[AMOUNT])
    )
    rmse = regression_metrics(predictions_df, AMOUNT).first().rmse
    return ridge.ridge_coefficients(spark, model).withColumn(
        "test_rmse", lit(rmse).cast("double")
    )
