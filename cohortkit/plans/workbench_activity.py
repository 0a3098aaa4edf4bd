"""Workbench usage from client heartbeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.activity import active_users_at
from cohortkit.sources.tables import read_table
from cohortkit.storage import work_dir
from cohortkit.streaming.active_users import finish_active_users, finished_windows


def active_users_at_heartbeat(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users active (heartbeat within 30 s) when each heartbeat arrived."""
    return active_users_at(read_table(spark, folder, "heartbeats"), 30)


ACTIVE_USERS_AT_HEARTBEAT_SQL = """
WITH h AS (SELECT DISTINCT hb_id, user_id, received_ts FROM heartbeats)
SELECT a.hb_id, a.user_id, a.received_ts, count(DISTINCT b.user_id) AS active_users
FROM h a JOIN h b ON b.received_ts BETWEEN a.received_ts - INTERVAL 30 SECOND AND a.received_ts
GROUP BY 1, 2, 3
"""


def active_workbench_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the heartbeat table through the sliding-window distinct-user job and return the windows that it appended."""
    root = work_dir(spark, "active-users-stream")
    query = finish_active_users(spark, f"{folder.rstrip('/')}/heartbeats*.parquet", f"{root}/windows", f"{root}/checkpoint")
    query.awaitTermination()
    return finished_windows(spark, f"{root}/windows")


ACTIVE_WORKBENCH_USERS_STREAM_SQL = """
WITH h AS (SELECT user_id, hb_ts, epoch_us(hb_ts) AS us FROM heartbeats
           WHERE epoch_us(received_ts) - epoch_us(hb_ts) <= 60000000),
w AS (SELECT user_id, (us - us % 10000000) - k * 10000000 AS ws FROM h, range(3) t(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end,
       count(DISTINCT user_id) AS active_users
FROM w GROUP BY ws
"""
