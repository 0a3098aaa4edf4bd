import pytest

from cohortkit.plans.campaign_effects import decile_report


def test_decile_report_shares_deciles_between_equal_scores(spark):
    scores = spark.createDataFrame([(f"m{i}", s) for i, s in enumerate([0.9, 0.8, 0.8, 0.8, 0.1])], "member_id string, score double")
    shown = spark.createDataFrame([("m0", 1), ("m0", 0), ("m2", 1), ("m4", 0), ("unknown", 1)], "member_id string, ordered int")
    rows = {r["decile"]: tuple(r)[1:] for r in decile_report(scores, shown).collect()}
    assert rows[1] == (1, 2, 1, 0.5, pytest.approx(1.0), 0.5)
    assert rows[3] == (3, 1, 1, 1.0, pytest.approx(2.0), 1.0)
    assert rows[9] == (1, 1, 0, 0.0, 0.0, 1.0)


def test_decile_report_without_exposures(spark):
    scores = spark.createDataFrame([("a", 0.5), ("b", 0.2)], "member_id string, score double")
    rows = decile_report(scores, spark.createDataFrame([], "member_id string, ordered int")).orderBy("decile").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 0, 0, None, None, None), (6, 1, 0, 0, None, None, None)]
