"""Users active at each heartbeat, as a sweep over time.

A user is active at t when one of their heartbeats was received in
[t − 30 s, t]. Each user's heartbeats are merged into activity intervals
[first, last + 30 s] (a new interval starts after a gap above 30 s); the
intervals of one user never overlap, so the number of distinct active users
at t is the number of intervals covering t. That count is a running sum of
+1 at each interval start and −1 just after each end, read at every
heartbeat's receive time: one distributed ordered scan, no pairs of rows.
Interval breaks come from a range-partitioned lag, so a user with a large
share of all heartbeats is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.primitives import global_cumsum, global_lag


def active_users_at(heartbeats: DataFrame, seconds: int = 30) -> DataFrame:
    """hb_id, user_id, received_ts, active_users for every distinct hb_id."""
    hb = heartbeats.dropDuplicates(["hb_id"]).select("hb_id", "user_id", "received_ts")
    t = F.unix_micros(F.col("received_ts").cast("timestamp"))
    span = seconds * 1_000_000
    lagged = global_lag(hb.select("user_id", t.alias("_t")), ["_t"], "_t", "_prev", "user_id")
    flagged = lagged.withColumn(
        "_new", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > span), 1).otherwise(0))
    per_user = global_cumsum(flagged, ["_t"], ["_new"], ["_sess"], group_col="user_id")
    spans = per_user.groupBy("user_id", "_sess").agg(F.min("_t").alias("_a"), F.max("_t").alias("_b"))
    starts = spans.select(F.col("_a").alias("_time"), F.lit(0).alias("_kind"), F.lit(1).alias("_d"),
                          F.lit(None).cast("long").alias("hb_id"))
    ends = spans.select((F.col("_b") + span + 1).alias("_time"), F.lit(0).alias("_kind"), F.lit(-1).alias("_d"),
                        F.lit(None).cast("long").alias("hb_id"))
    probes = hb.select(t.alias("_time"), F.lit(1).alias("_kind"), F.lit(0).alias("_d"), "hb_id")
    events = starts.unionByName(ends).unionByName(probes)
    swept = global_cumsum(events, ["_time", "_kind"], ["_d"], ["active_users"])
    counts = swept.where(F.col("_kind") == 1).select("hb_id", F.col("active_users").cast("bigint"))
    return hb.join(counts, "hb_id").select("hb_id", "user_id", "received_ts", "active_users")
