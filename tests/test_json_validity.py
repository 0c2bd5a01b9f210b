"""Strict JSON payloads; all payloads are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailkit.functions.json import campaign_expr, is_json_value

BROKEN = [
    '{"utm_campaign":"a"}{"b":1}', '{"utm_campaign":"a"} junk}', "{'utm_campaign':'single'}", '{"utm_campaign":"a","x":NaN}',
    "123 abc", "true x", '"a" "b"', "[1] [2]", '{"utm_campaign":"a"', "", "1,2",
]
SOUND = ['{"utm_campaign":"a"}', '{"utm_campaign":"a"}\n', ' {"utm_campaign":"a"} ', "12", '"text"', "[1,2]", "null", "true"]


def test_only_one_whole_value_is_valid(spark):
    df = spark.createDataFrame([(p,) for p in BROKEN + SOUND] + [(None,)], "payload string")
    got = {r.payload: r.ok for r in df.select("payload", is_json_value().alias("ok")).collect()}
    assert got == dict.fromkeys(BROKEN, False) | dict.fromkeys(SOUND, True) | {None: None}


@pytest.mark.parametrize("profile", ["postgres", "mysql", "sqlserver"])
def test_broken_payloads_have_no_campaign(spark, profile):
    df = spark.createDataFrame([(p,) for p in BROKEN + SOUND], "payload string")
    got = {r.payload: r.c for r in df.select("payload", campaign_expr("payload", profile).alias("c")).collect()}
    assert got == {p: "a" if p in SOUND and "utm" in p else None for p in got}


@pytest.mark.parametrize("profile", ["postgres", "mysql", "sqlserver"])
def test_values_as_sent(spark, profile):
    # Payloads are made up: numbers keep their digits, escaped letters still spell a key.
    sent = {
        '{"utm_campaign":1.50}': "1.50", '{"campaign" : 1e5, "n": 2}': "1e5", '{"utm_campaign":-0.10,"campaign":"b"}': "-0.10", '{"utm_campaign":12}': "12",
        '{"x":{"campaign":1.5},"campaign":1.50}': "1.50", '{"utm_campaign":"1.50"}': "1.50", '{"utm_campaign":true}': "true", '{"c\\u0061mpaign":"a"}': "a",
        '{"utm_campaign":"{x}"}': "{x}", '{"campaign":"ok","x":{"a":1,"a":2}}': "ok", '{"page":"campaign"}': None,
    }
    structures = {'{"utm_campaign":{"a": 1}}': '{"a":1}', '{"campaign":[1, 2]}': "[1,2]"}
    want = sent | (dict.fromkeys(structures) if profile == "sqlserver" else structures) | {'{"utm_campaign":null}': "null" if profile == "mysql" else None}
    df = spark.createDataFrame([(p,) for p in want], "payload string")
    assert {r.payload: r.c for r in df.select("payload", campaign_expr("payload", profile).alias("c")).collect()} == want
