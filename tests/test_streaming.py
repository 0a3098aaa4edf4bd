import datetime as dt
import os

from pyspark.sql import functions as F

from cohortkit.operators.activity import active_users_at
from cohortkit.streaming.active_users import HEARTBEAT_SCHEMA, finish_active_users, finished_windows, start_active_users, window_pairs


def _heartbeats(n_users=4, seconds=400):
    """Made-up heartbeats for the test: every 10 s per user, some late, some re-sent."""
    base = dt.datetime(2024, 8, 1, 0, 0, 0)
    rows, hb = [], 0
    for u in range(n_users):
        for s in range(0, seconds, 10 + 3 * u):
            sent = base + dt.timedelta(seconds=s, microseconds=u * 1000)
            late = 90 if (s // 10) % 17 == 5 else 1
            rows.append((hb, f"user{u}", sent, sent + dt.timedelta(seconds=late), "home"))
            if (s // 10) % 13 == 3:
                rows.append((hb, f"user{u}", sent, sent + dt.timedelta(seconds=late), "home"))
            hb += 1
    rows.sort(key=lambda r: r[3])
    return rows


def _expected(spark, rows):
    df = spark.createDataFrame(rows, HEARTBEAT_SCHEMA)
    pairs = window_pairs(df).distinct()
    return sorted((r["window_start"], r["n"]) for r in pairs.groupBy("window_start").agg(F.count("*").alias("n")).collect())


def test_stream_restart_gives_the_batch_result(spark, tmp_path):
    rows = _heartbeats()
    src = str(tmp_path / "src")
    os.makedirs(src)
    chunks = [rows[i:i + 40] for i in range(0, len(rows), 40)]
    half = len(chunks) // 2
    for i, ch in enumerate(chunks[:half]):
        spark.createDataFrame(ch, HEARTBEAT_SCHEMA).coalesce(1).write.parquet(f"{src}/part{i:03d}")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = start_active_users(spark, f"{src}/*", out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    before = {r.window_start: r.active_users for r in finished_windows(spark, out).collect()}
    for i, ch in enumerate(chunks[half:], start=half):
        spark.createDataFrame(ch, HEARTBEAT_SCHEMA).coalesce(1).write.parquet(f"{src}/part{i:03d}")
    finish_active_users(spark, f"{src}/*", out, ck, max_files_per_trigger=2).awaitTermination()
    got = finished_windows(spark, out).collect()
    found = {r.window_start: r.active_users for r in got}
    assert len(got) == len(found)  # no window twice
    assert before and before.items() <= found.items()  # appended while the stream ran, and final then
    assert sorted(found.items()) == [(t.replace(tzinfo=None), n) for t, n in _expected(spark, rows)]


def test_active_users_at_heartbeat_brute_force(spark):
    rows = _heartbeats(n_users=3, seconds=300)
    df = spark.createDataFrame(rows, HEARTBEAT_SCHEMA).repartition(3)
    got = {r["hb_id"]: r["active_users"] for r in active_users_at(df).collect()}
    uniq = {r[0]: r for r in rows}
    for hb_id, r in uniq.items():
        t = r[3]
        users = {x[1] for x in uniq.values() if t - dt.timedelta(seconds=30) <= x[3] <= t}
        assert got[hb_id] == len(users)


def test_no_late_heartbeat_is_counted(spark):
    rows = [(1, "u", dt.datetime(2024, 8, 1, 0, 0, 0), dt.datetime(2024, 8, 1, 0, 2, 0), None)]
    assert window_pairs(spark.createDataFrame(rows, HEARTBEAT_SCHEMA)).count() == 0
