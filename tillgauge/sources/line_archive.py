"""CSV files archived as a table with one row per line: ``file_id, channel, line_no, line_text``.

Restoring the files does not shuffle any records. Each task writes the lines it read to its own files, each
starting with a header. Most exports are small files that cost more to list and open than to read, so they
are compacted as far as the downstream reader allows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, expr, lit

from tillgauge.operators.lookups import Lookup
from tillgauge.parallel import run_concurrently
from tillgauge.sources.exports import BUNDLE_HEADER
from tillgauge.storage import checkpoint

# Placeholder for a missing or blank header, so readers do not treat the first record as the header.
EMPTY_HEADER = ","

# A manifest tracks lines as bitmaps, with one bit per line in blocks of 64 line numbers.
MANIFEST_SCHEMA = "file_id bigint, block int, lines bigint"
_BLOCK_INDEX = "shiftright(line_no, 6)"
_LINE_BITMASK = "shiftleft(1L, line_no & 63)"

_IS_NON_BLANK = "trim(line_text) <> ''"


def _escape_line_sql(line_expr: str) -> str:
    """Build a SQL expression that escapes a line so it round-trips through the reader.

    Lines of only tabs or other control characters are quoted, since the reader would skip them. The reader
    also strips one carriage return before the line feed, so a line ending in one gets a second.
    """
    return rf"""CASE WHEN NOT {line_expr} RLIKE '[^\\x00-\\x20]' THEN '"' || {line_expr} || '"'
                     WHEN endswith({line_expr}, '\r') THEN {line_expr} || '\r'
                     ELSE {line_expr} END"""


def _prepend_headers(lines: DataFrame) -> DataFrame:
    """Add header rows and return ``channel, file, line`` in write order. Also requires ``header`` and ``is_record``."""

    def add_header_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_files = set()
        for batch in batches:
            records = batch.filter(batch["is_record"]).drop_columns("header")
            files = (
                pa.table(batch)
                .group_by(["channel", "file", "header"], use_threads=False)
                .aggregate([])
            )
            new_files = [
                file
                for file in files.to_pylist()
                if (file["channel"], file["file"]) not in seen_files
            ]
            seen_files.update((file["channel"], file["file"]) for file in new_files)
            headers = [
                file | {"line": file["header"], "is_record": False}
                for file in new_files
            ]
            yield from (pa.RecordBatch.from_pylist(headers, records.schema), records)

    with_headers_df = lines.select(
        "channel", "file", "is_record", "line", "header"
    ).mapInArrow(
        add_header_rows, "channel string, file bigint, is_record boolean, line string"
    )
    # A nullable string partition column makes the writer sort again, which may misplace the header.
    non_null_channel_df = with_headers_df.withColumn(
        "channel", expr("coalesce(channel, '')")
    )
    return non_null_channel_df.sortWithinPartitions(
        "channel", "file", "is_record"
    ).drop("is_record")


def merged_lines(lines: DataFrame) -> DataFrame:
    """Merge archived files that share a channel and header, using their smallest file ID.

    A single scan finds each file's header. Only files that differ from their channel's most common header
    need a per-file lookup entry, which keeps the lookup small regardless of the total file count.
    """
    header = expr(
        f"max(if(line_no = 1 AND {_IS_NON_BLANK}, {_escape_line_sql('line_text')}, NULL)) AS header"
    )
    file_headers = checkpoint(
        lines.groupBy("channel", "file_id").agg(header).fillna({"header": EMPTY_HEADER})
    )
    layouts = file_headers.groupBy("channel", "header").agg(
        F.min("file_id").alias("file"), count("*").alias("n")
    )
    layouts = layouts.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY channel ORDER BY n DESC, file) = 1 AS is_usual",
    )
    channel_defaults = layouts.filter("is_usual").selectExpr(
        "channel", "struct(file, header) AS usual"
    )
    file_overrides = file_headers.join(
        layouts.filter("NOT is_usual"), ["channel", "header"]
    )
    file_overrides = file_overrides.selectExpr(
        "channel", "file_id", "struct(file, header) AS own"
    )
    for lookup in run_concurrently(
        lines.sparkSession,
        lambda: Lookup.measure(checkpoint(channel_defaults), ["channel"]),
        lambda: Lookup.measure(checkpoint(file_overrides), ["channel", "file_id"]),
    ):
        lines = lookup.attach(lines, "left")
    return _prepend_headers(
        lines.selectExpr(
            "channel",
            "coalesce(own, usual).file AS file",
            "coalesce(own, usual).header AS header",
            f"line_no <> 1 AND {_IS_NON_BLANK} AS is_record",
            f"{_escape_line_sql('line_text')} AS line",
        )
    )


def bundled_lines(lines: DataFrame) -> DataFrame:
    """Combine archived records into one bundle per channel for positional readers, prefixing each with its file ID."""
    records = lines.filter(f"line_no <> 1 AND {_IS_NON_BLANK}").withColumn(
        "tagged", expr("file_id || ',' || line_text")
    )
    bundle_cols = {
        "file": expr("0L"),
        "header": lit(",".join(BUNDLE_HEADER)),
        "is_record": lit(True),
    }
    return _prepend_headers(
        records.withColumns({**bundle_cols, "line": expr(_escape_line_sql("tagged"))})
    )


def write_files(lines: DataFrame, output_dir: str) -> str:
    """Write merged or bundled lines to a new directory, partitioned as ``channel=<name>/file=<id>``. Return its path."""
    lines.write.option("maxRecordsPerFile", 0).partitionBy("channel", "file").text(
        output_dir
    )
    return output_dir


def build_manifest(lines: DataFrame) -> DataFrame:
    """Build a compact bitmap manifest of exactly the given lines."""
    return lines.groupBy("file_id", expr(f"{_BLOCK_INDEX} AS block")).agg(
        expr(f"bit_or({_LINE_BITMASK}) AS lines")
    )


def filter_new_lines(lines: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the lines that are not recorded in any manifest."""
    join_keys = ["file_id", "block"]
    manifest_lookup = Lookup.measure(
        checkpoint(manifests.groupBy(*join_keys).agg(bit_or("lines").alias("lines"))),
        join_keys,
    )
    joined_df = manifest_lookup.attach(
        lines.withColumn("block", expr(_BLOCK_INDEX)), "left"
    )
    return joined_df.filter(f"coalesce(lines, 0) & {_LINE_BITMASK} = 0").select(
        lines.columns
    )
