"""Checks of whole tables: as many tasks as the rows need, and the same violations for any number of them."""

from __future__ import annotations

from retailkit.operators import quality


def test_checks_by_key_are_dealt_by_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 10)
    customers = spark.range(200).selectExpr("id % 199 AS id", "IF(id = 7, 999, id DIV 2) AS referrer_id", "TIMESTAMP_NTZ '2025-01-01' AS created_at")
    found = quality.validate({"customers": customers})
    assert found._jdf.queryExecution().executedPlan().toString().count(", 21), REPARTITION_BY_NUM") == 2
    assert sorted(map(tuple, found.collect())) == [("customers", "references:referrer_id", "7"), ("customers", "unique", "0")]
