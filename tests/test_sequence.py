"""The split predecessor search equals a plain lag over the whole group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators.sequence import with_previous


def test_with_previous_matches_plain_lag_on_a_hot_group(spark):
    rng = random.Random(3)
    rows = []
    for g in ["hot"] * 3000 + ["a", "b"] * 20:
        rows.append((g, rng.randrange(0, 40), rng.randrange(0, 10**6), rng.choice(["x", "y", None])))
    df = spark.createDataFrame(rows, "g string, minute int, seq int, payload string").dropDuplicates(
        ["g", "minute", "seq"]
    )
    got = with_previous(df, ["g"], "minute", ["seq"], ["seq", "payload"])
    w = Window.partitionBy("g").orderBy("minute", "seq")
    want = df.select("*", F.lag(F.struct("seq", "payload")).over(w).alias("prev"))
    key = ["g", "minute", "seq"]
    assert sorted(map(tuple, got.orderBy(*key).collect())) == sorted(map(tuple, want.orderBy(*key).collect()))


def test_single_row_buckets_and_groups(spark):
    df = spark.createDataFrame(
        [("g", 1, 1), ("g", 2, 1), ("g", 2, 2), ("g", 5, 1), ("h", 1, 1)], "g string, b int, o int"
    )
    got = {
        (r["g"], r["b"], r["o"]): (tuple(r["prev"]) if r["prev"] else None)
        for r in with_previous(df, ["g"], "b", ["o"], ["b", "o"]).collect()
    }
    assert got == {
        ("g", 1, 1): None,
        ("g", 2, 1): (1, 1),
        ("g", 2, 2): (2, 1),
        ("g", 5, 1): (2, 2),
        ("h", 1, 1): None,
    }
