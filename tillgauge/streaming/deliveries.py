"""Deduplication of records from sources with at-least-once delivery."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by an integer key within each Arrow batch, without a shuffle or any state."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key. Duplicates may arrive weeks later, so keys are never evicted from state.

    Streaming ``dropDuplicates`` does no map-side aggregation, so a POS terminal that keeps resending one
    record would skew the shuffle toward a single task. Each Arrow batch is deduplicated first to limit this.
    """
    return deduplicate_within_batches(df, key).dropDuplicates([key])
