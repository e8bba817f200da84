"""DuckDB reference query for the export audit after all files have been ingested."""

from tillgauge.plans.loading_sql import WITH_RECORDS
from tillgauge.plans.rules_sql import VALID_PREDICATE

ROWS_REMOVED_PER_FILE = f"""{WITH_RECORDS}
SELECT file_id, count(*) AS rows_before, count(*) - count(*) FILTER ({VALID_PREDICATE}) AS rows_removed,
       count(*) FILTER ({VALID_PREDICATE}) AS rows_after
FROM records GROUP BY file_id"""
