"""Reports: the tables and metrics written by a single job run.

Each run writes to a new numbered directory under the output directory and commits it at the end::

    output/run-000002-5f3a09c1/clean_purchases/    Parquet table
                               cleaning.json       metrics
                               _COMPLETE

Readers use the committed run with the highest number. A rerun therefore supersedes all earlier outputs
atomically, an incomplete run supersedes nothing, and no job has to delete anything.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillgauge.functions.sql import quoted
from tillgauge.storage import glob_paths, read_text, new_scratch_path, write_text

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMPLETE"
MAX_COLLECTED_ROWS = 10_000


@dataclass(frozen=True)
class Report:
    """A numbered run directory containing Parquet tables and JSON metrics."""

    spark: SparkSession
    folder: str

    @classmethod
    def create(cls, spark: SparkSession, output: str, run_number: int) -> "Report":
        """Create an empty report. The random suffix avoids collisions with an incomplete earlier attempt."""
        return cls(spark, f"{output}/run-{run_number:06d}-{uuid.uuid4().hex[:8]}")

    def path(self, name: str) -> str:
        """Return the path of the named artifact in this report."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*map(quoted, df.columns))
        )

    def read(self, name: str) -> DataFrame:
        """Read a table saved with ``write``."""
        return self.spark.read.parquet(self.path(name))

    def note(self, name: str, metrics: Any) -> Any:
        """Log metrics, save them as JSON and return them. A DataFrame is collected into a list of dicts."""
        if isinstance(metrics, DataFrame):
            metrics = [row.asDict() for row in metrics.take(MAX_COLLECTED_ROWS + 1)]
            if len(metrics) > MAX_COLLECTED_ROWS:
                raise ValueError(
                    f"{name} is too large for a note; write it as a table."
                )
        # JSON does not support NaN or Infinity, so they are serialized as strings.
        json_safe = json.loads(json.dumps(metrics, default=str), parse_constant=str)
        log.info("%s: %s", name, json.dumps(json_safe, ensure_ascii=False))
        write_text(
            self.spark,
            self.path(f"{name}.json"),
            json.dumps(json_safe, ensure_ascii=False, indent=2),
        )
        return metrics

    def figures(self, name: str) -> Any:
        """Read metrics saved with ``note``."""
        return json.loads(read_text(self.spark, self.path(f"{name}.json")))

    def seal(self) -> None:
        """Write the commit marker, making the report visible to readers."""
        write_text(self.spark, self.path(COMMIT_MARKER), "")


def _parse_run_folders(run_dirs: Iterable[str]) -> list[tuple[int, str]]:
    return sorted(
        (int(match[1]), run_dir)
        for run_dir in run_dirs
        if (match := re.search(r"/run-(\d+)-\w+$", run_dir))
    )


def list_committed_reports(
    spark: SparkSession, output: str, run_numbers: Sequence[int] = ()
) -> dict[int, Report]:
    """Return the committed reports in an output directory, keyed by run number in ascending order.

    Pass ``run_numbers`` to avoid checking every directory in a long run history.
    """
    run_glob = (
        "{" + ",".join(f"{run_number:06d}" for run_number in run_numbers) + "}-*"
        if run_numbers
        else "*"
    )
    run_dirs = [
        path.removesuffix(f"/{COMMIT_MARKER}")
        for path in glob_paths(spark, f"{output}/run-{run_glob}/{COMMIT_MARKER}")
    ]
    return {
        run_number: Report(spark, run_dir)
        for run_number, run_dir in _parse_run_folders(run_dirs)
    }


def latest_run_number(spark: SparkSession, output: str) -> int:
    """Return the latest committed run number, or 0 if there is none. Older runs are not inspected."""
    started_runs = _parse_run_folders(glob_paths(spark, f"{output}/run-*"))
    return next(
        (
            number
            for number, _ in reversed(started_runs)
            if list_committed_reports(spark, output, [number])
        ),
        0,
    )


def latest_report(spark: SparkSession, output: str) -> Report:
    """Return the latest committed report in an output directory."""
    reports = list_committed_reports(spark, output, [latest_run_number(spark, output)])
    if not reports:
        raise FileNotFoundError(f"No finished run in {output}")
    return reports[max(reports)]


@contextmanager
def new_report(spark: SparkSession, output: str | None) -> Iterator[Report]:
    """Yield the next report in an output directory and commit it if the block succeeds.

    If no output directory is given, the report goes to a new scratch path in the shared checkpoint directory.
    """
    output = output or new_scratch_path(spark, "report")
    report = Report.create(spark, output, latest_run_number(spark, output) + 1)
    yield report
    report.seal()
    log.info("Report stored in %s", report.folder)
