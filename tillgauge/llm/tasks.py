"""Helpers for passing Arrow data to NumPy code in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillgauge.llm.arrays import run_offsets, slice_by_weight

# Intermediate arrays use roughly twenty times as much memory as the input text.
CHUNK_BYTES = 2 << 20
ROW_BYTES = 16


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy()


def iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield column slices bounded by the text size of the first column. An oversized text is yielded whole."""
    for row_slice in slice_by_weight(byte_lengths(columns[0]) + ROW_BYTES, chunk_bytes):
        yield [column[row_slice] for column in columns]


def map_text_chunks(
    func: Callable[..., pa.StructArray],
    schema: str,
    *columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column and any extra columns, returning a struct column matching ``schema``."""
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch.flatten(), chunk_bytes):
                yield func(*chunk).cast(arrow_type)

    arguments = struct(
        *[column.alias(f"argument_{index}") for index, column in enumerate(columns)]
    )
    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return arrow_udf(process_batches, result_type).asNondeterministic()(arguments)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Combine small batches into batches of about ``target_rows`` rows, so that a task can pre-aggregate more."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= target_rows:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_buffered_rows = 0
            yield combined
    if n_buffered_rows:
        yield pa.concat_batches(buffer)


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the group offsets of a batch that is sorted by the given integer key columns."""
    return run_offsets(*[batch[key].to_numpy() for key in keys])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no group spans batches. The caller must ensure that group sizes are bounded."""
    last_group = None
    for batch in filter(len, batches):
        batch = batch if last_group is None else pa.concat_batches([last_group, batch])
        last_start = group_offsets(batch, keys)[-2]
        if last_start:
            yield batch[:last_start]
        last_group = batch[last_start:]
    if last_group is not None:
        yield last_group
