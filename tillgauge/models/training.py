"""Shared classifier helpers for caching training vectors and thresholding probabilities into predictions."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillgauge import settings
from tillgauge.functions.sql import quoted
from tillgauge.storage import cached

# Every training iteration launches new tasks. Below this row count, launch overhead exceeds a task's run time.
MIN_TASK_ROWS = 60_000


def _min_partitions(df: DataFrame, n_rows: int) -> int:
    max_task_rows = max(settings.fit_task_values(df.sparkSession) // len(df.columns), 1)
    return max(math.ceil(n_rows / max_task_rows), 1)


def repartition_for_training(rows: DataFrame) -> DataFrame:
    """Repartition to bound the partition size. Data that fits in a single task is returned unchanged.

    A compressed file split grows about tenfold when cached as vectors, so the input partitioning is a poor guide.
    Uses round-robin rather than hash partitioning so that duplicate rows cannot cause skew.
    """
    n_rows = rows.count()
    min_partitions = _min_partitions(rows, n_rows)
    if min_partitions == 1:
        return rows
    parallelism = min(
        n_rows // MIN_TASK_ROWS, rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartition(max(min_partitions, parallelism))


@contextmanager
def training_examples(
    rows: DataFrame, label: str, inputs: Sequence[str], is_spread: bool = False
) -> Iterator[tuple[DataFrame, int]]:
    """Yield a ``label, features`` DataFrame, cached for one fit, and its count. ``rows`` must have no missing values.

    Set ``is_spread`` to skip a shuffle if ``rows`` still has the partitioning from ``repartition_for_training``.
    """
    rows = rows.select(*map(quoted, dict.fromkeys([label, *inputs])))
    if not is_spread:
        rows = repartition_for_training(rows)
    features = expr(f"array({', '.join(f'double({quoted(name)})' for name in inputs)})")
    examples_df = rows.select(
        expr(f"double({quoted(label)}) AS label"),
        array_to_vector(features).alias("features"),
    )
    with cached(examples_df):
        n_rows = examples_df.count()
        yield examples_df.coalesce(
            max(n_rows // MIN_TASK_ROWS, _min_partitions(rows, n_rows))
        ), n_rows


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column: 1.0 where ``probability`` exceeds 0.5, otherwise 0.0."""
    return scored_df.withColumn("prediction", expr("if(probability > 0.5, 1D, 0D)"))
