"""Rating bodies, and nearest places against a brute-force scan."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

# Rating bodies made up for the test.
BODIES = [
    ('{"user_id":"u6","business_id":"b1","stars":4}', ("u6", "b1", 4, None)),
    ('{"user_id":"u6","business_id":"b2","rating":2}', ("u6", "b2", 2, None)),
    ('  {"stars":5,"rating":1,"business_id":"b3","user_id":"u1","x":{"y":0}}\n', ("u1", "b3", 5, None)),
    ('{"user_id":"u1","business_id":"b1","stars":9}', ("u1", "b1", 9, "bad_stars")),
    ('{"business_id":"b1","stars":3}', (None, "b1", 3, "missing_id")),
    ('{"user_id":"","business_id":"b1","stars":3}', ("", "b1", 3, "missing_id")),
    ('{"user_id":"u1","business_id":"b1","stars":"4"}', ("u1", "b1", None, "bad_stars")),
    ('{"user_id":"u1","business_id":"b1","stars":3.0}', ("u1", "b1", None, "bad_stars")),
    ('{"user_id":"u1","business_id":"b1","stars":null,"rating":4}', ("u1", "b1", 4, None)),
    ('{"user_id":"u1","business_id":"b1","stars":4', (None, None, None, "malformed")),
    ("not json", (None, None, None, "malformed")),
    ("null", (None, None, None, "malformed")),
    ("[]", (None, None, None, "malformed")),
    ("", (None, None, None, "malformed")),
]


def _times_parsed(rows):
    return rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson")


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, h)))


def test_user_locations_survive_replays_and_late_fixes(spark, scratch):
    from spotrank.streaming.batches import write_batch
    from spotrank.streaming.locations import current_user_locations

    schema = "user_id string, fix_id long, ts string, city string, state string"

    def rows(data):
        return spark.createDataFrame(data, schema).withColumn("ts", F.to_timestamp("ts"))

    state_dir = f"{scratch}/state"
    first = rows([("a", 1, "2026-01-02 00:00:00", "X", "S"), ("b", 2, "2026-01-01 00:00:00", "Y", "S")])
    write_batch(first, state_dir, 0)
    write_batch(first, state_dir, 0)  # replayed batch
    late = rows([("a", 3, "2026-01-01 00:00:00", "Z", "S"), ("c", 4, "2026-01-03 00:00:00", "W", "S")])
    write_batch(late, state_dir, 1)
    got = {r.user_id: (r.fix_id, r.city) for r in current_user_locations(spark, state_dir).collect()}
    assert got == {"a": (1, "X"), "b": (2, "Y"), "c": (4, "W")}


def test_text_after_a_json_value_makes_it_malformed(spark):
    from spotrank.functions import jsonv

    # made-up bodies, some deliberately corrupt
    good = ['{"a": 1}', ' {"a": [1, 2]} ', "[1, 2]", "null", "3"]
    bad = ['{"a": 1} trailing', '{"a": 1}{"x": 1}', '{"a": 1}}', '{"a": 1},{"b": 2}', '{"a": 1}, null', "1]", "1}", "", "{"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    parsed = {r.t: r.ok for r in rows.select("t", jsonv.parse(F.col("t")).isNotNull().alias("ok")).collect()}
    assert parsed == {**dict.fromkeys(good, True), **dict.fromkeys(bad, False)}


def _rows_shuffled(node, key):
    """Rows that the exchanges by ``key`` of an executed plan wrote."""
    own = node.metrics().apply("shuffleRecordsWritten").value() if node.nodeName() == "Exchange" and key in node.outputPartitioning().toString() else 0
    return own + sum(_rows_shuffled(node.children().apply(i), key) for i in range(node.children().size()))


def _square_of_places(spark):
    """10,000 places and 100 fixes in one square kilometre."""
    at = ["45 + 0.00009 * (id % 100) AS p_lat", "7 + 0.000127 * (id DIV 100) AS p_lon"]
    places = spark.range(10_000).selectExpr("string(id) AS business_id", "'A' AS city", "'S' AS state", *at)
    return places, spark.range(100).selectExpr("45.0003 + 0.0009 * (id % 10) AS latitude", "7.0003 + 0.00127 * (id DIV 10) AS longitude")
