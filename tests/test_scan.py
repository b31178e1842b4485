"""Ordered scans and distributed positions against plain per-key windows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kirana.operators.ordering import global_position, keyed_position, keys_in_order, ntile_from_position, tie_rank
from kirana.operators.scan import Prefix, ordered_scan


def _events(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)  # key 1 is hot
        v = rnd.choice([None, rnd.randint(-5, 9)])
        rows.append((key, seq * 3, v))
    return spark.createDataFrame(rows, "k long, seq long, v int")


def test_ordered_scan_matches_windows(spark):
    df = _events(spark)
    got = ordered_scan(df, ["k"], "seq", [
        Prefix("prev", "last", F.col("v")),
        Prefix("prev_nn", "last_non_null", F.col("v")),
        Prefix("first_nn", "first_non_null", F.col("v")),
        Prefix("run", "sum", F.col("v"), inclusive=True),
        Prefix("pos", "count_true", F.col("v").isNotNull()),
    ], bucket_width=10)
    before = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select(
        "k", "seq", "v",
        F.lag("v").over(Window.partitionBy("k").orderBy("seq")).alias("prev"),
        F.last("v", ignorenulls=True).over(before).alias("prev_nn"),
        F.first("v", ignorenulls=True).over(before).alias("first_nn"),
        F.coalesce(F.sum("v").over(upto), F.lit(0)).alias("run"),
        F.count_if(F.col("v").isNotNull()).over(before).alias("pos"),
    )
    cols = ["k", "seq", "v", "prev", "prev_nn", "first_nn", "run", "pos"]
    a = sorted(tuple(r) for r in got.select(*cols).collect())
    b = sorted(tuple(r) for r in want.select(*cols).collect())
    assert a == b


def test_positions_ranks_and_ntile(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 20), 1 if rnd.random() < 0.5 else rnd.randint(2, 4)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, score int, g long").repartition(7)
    pos = global_position(df, [F.col("score").desc(), F.col("id")], "p")
    ranked = tie_rank(pos, "p", ["score"], "r")
    n = df.count()
    ranked = ranked.withColumn("q", ntile_from_position("p", F.lit(n), 4))
    w = Window.orderBy(F.col("score").desc(), F.col("id"))
    want = df.select("id", F.row_number().over(w).alias("p"),
                     F.rank().over(Window.orderBy(F.col("score").desc())).alias("r"),
                     F.ntile(4).over(w).alias("q"))
    assert sorted(tuple(r) for r in ranked.select("id", "p", "r", "q").collect()) == \
        sorted(tuple(r) for r in want.collect())
    kp = keyed_position(df, ["g"], [F.col("score").desc(), F.col("id")], "kp")
    want_k = df.select("id", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("score").desc(), F.col("id"))).alias("kp"))
    assert sorted(tuple(r) for r in kp.select("id", "kp").collect()) == sorted(tuple(r) for r in want_k.collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(-4, 9))), min_size=1, max_size=60),
       st.sampled_from([1, 2, 5, 64]))
def test_ordered_scan_property(spark, events, width):
    rows = [(k, i + 1, v) for i, (k, v) in enumerate(events)]
    df = spark.createDataFrame(rows, "k long, seq long, v int")
    got = ordered_scan(df, ["k"], "seq", [
        Prefix("prev", "last", F.col("v")), Prefix("nn", "last_non_null", F.col("v")),
        Prefix("mx", "max", F.col("v"), inclusive=True), Prefix("run", "sum", F.col("v"), inclusive=True),
    ], bucket_width=width)
    want, state = [], {}
    for k, seq, v in rows:
        prev, nn, mx, run = state.get(k, (None, None, None, 0))
        new_mx = v if mx is None else (mx if v is None else max(mx, v))
        want.append((k, seq, prev, nn, new_mx, run + (v or 0)))
        state[k] = (v, v if v is not None else nn, new_mx, run + (v or 0))
    assert sorted(tuple(r) for r in got.select("k", "seq", "prev", "nn", "mx", "run").collect()) == sorted(want)


def test_rows_of_a_key_stay_together_after_a_skewed_join(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(60_000, numPartitions=6).select(F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id") % 50).alias("k"), "id")
        joined = rows.join(spark.range(50).withColumnRenamed("id", "k"), "k")
        places = keys_in_order(joined, ["k"], "id").select("k", F.spark_partition_id().alias("part")).distinct().collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(places) == len({r.k for r in places}) == 25
