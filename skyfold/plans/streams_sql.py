"""DuckDB statements of the final results of streaming jobs that SQL can state."""

from skyfold.plans.quality import DISTINCT_TOPIC_RECORDS_SQL

STREAM_DEDUPE_RECORDS_SQL = DISTINCT_TOPIC_RECORDS_SQL

SCAN_TOPIC_STREAM_SQL = f"""
SELECT topic, log_partition, log_offset, msg_key, payload, created_at, appended_at
FROM ({DISTINCT_TOPIC_RECORDS_SQL}) WHERE topic = 'temperature'
"""
