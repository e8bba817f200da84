"""DuckDB reference query for the daily confusion counts after the full prediction log has been processed."""

DAILY_CONFUSION_COUNTS = """
SELECT model_name, CAST(make_timestamp(epoch_us(scored_at)) AS DATE) AS event_date, actual, predicted, count(*) AS n
FROM class_scores WHERE actual IS NOT NULL AND predicted IS NOT NULL GROUP BY ALL"""
