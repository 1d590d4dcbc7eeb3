"""Column helpers and operators on small rows built here, odd rows included."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from urbanflow.functions.columns import (
    calendar_day_type,
    day_night,
    file_stamp,
    occupancy_percent,
    postcode_number,
    recode_day_type,
    service_key,
    trip_day_code,
)
from urbanflow.operators.geo import haversine_m, nearest_within
from urbanflow.operators.ids import dense_key, sequence_id
from urbanflow.operators.joins import first_interval
from urbanflow.operators.windows import rolling_pair_stats


def test_postcode_number(spark):
    df = spark.createDataFrame(
        [("4200-072",), ("4200",), ("",), (None,), ("42 00",), ("4200-07a",), ("1234567890",)], "p STRING"
    )
    got = [r[0] for r in df.select(postcode_number(F.col("p"))).collect()]
    assert got == [4200072, 4200, None, None, None, None, None]


def test_day_night_boundaries(spark):
    clocks = ["05:59:59", "06:00:00", "22:00:00", "22:00:01", "30:00:00", "", "7:05:00", "25:10:00", None, "ab:00:00"]
    df = spark.createDataFrame([(c,) for c in clocks], "c STRING")
    got = [r[0] for r in df.select(day_night(F.col("c"))).collect()]
    assert got == ["night", "day", "day", "night", "night", None, "day", "night", None, None]


def test_bus_and_metro_day_types(spark):
    df = spark.createDataFrame(
        [("200_0_I_1",), ("200_0_J_1",), ("200_0_K_1",), ("200_0_X_1",), ("200_0",), ("200_0_I_1_9",)], "t STRING"
    )
    got = [r[0] for r in df.select(recode_day_type(trip_day_code(F.col("t")))).collect()]
    assert got == ["U", "S", "D", "X", None, "U"]
    assert spark.createDataFrame([("A1U23",)], "t STRING").select(service_key(F.col("t"))).first()[0] == "AU"
    flags = spark.createDataFrame([(1, 0, 0), (0, 1, 1), (0, 0, 0), (1, 1, 1)], "m INT, s INT, d INT")
    got = [r[0] for r in flags.select(calendar_day_type(F.col("m"), F.col("s"), F.col("d"))).collect()]
    assert got == ["U", "SD", "", "USD"]


def test_occupancy_percent_nulls_and_zero(spark):
    df = spark.createDataFrame([(2, 8), (3, 0), (None, 8), (4, None), (9, 8)], "o INT, t INT")
    got = [r[0] for r in df.select(occupancy_percent(F.col("o"), F.col("t"))).collect()]
    assert got == [25.0, None, None, None, 112.5]


def test_file_stamp(spark):
    names = [
        "twowheel/twowheel_20240601120000.json",
        "landing/20240601/twowheel_20240601120000.json",
        "twowheel/twowheel_manual_ab12cd.json",
        "twowheel/twowheel_20241399120000.json",
        "x_20240601120000.json.bak",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r[0] for r in df.select(file_stamp(F.col("n"))).collect()]
    assert got == [dt.datetime(2024, 6, 1, 12), dt.datetime(2024, 6, 1, 12), None, None, None]


def test_rolling_pair_stats_worked_case(spark):
    # Occupied 2, 6, null, null, 4 of 8, spread over two days so the carry across buckets is used.
    rows = [
        ("b", dt.datetime(2024, 1, 1, 8), 0, 2, 8),
        ("b", dt.datetime(2024, 1, 1, 9), 0, 6, 8),
        ("b", dt.datetime(2024, 1, 2, 8), 0, None, 8),
        ("b", dt.datetime(2024, 1, 3, 8), 0, None, 8),
        ("b", dt.datetime(2024, 1, 3, 8), 1, 4, 8),
        ("c", dt.datetime(2024, 1, 1, 8), 0, 3, 0),
    ]
    df = spark.createDataFrame(rows, "k STRING, date TIMESTAMP_NTZ, file_pos INT, o INT, t INT").withColumn(
        "p", occupancy_percent(F.col("o"), F.col("t"))
    )
    out = rolling_pair_stats(df, ["k"], ["date", "file_pos"], F.to_date("date"), ["o", "p"])
    got = {(r.k, r.date, r.file_pos): r for r in out.collect()}
    b = [got[("b", d, p)] for _, d, p, _, _ in rows[:5]]
    assert [r.o_mean for r in b] == [2, 4, 6, None, 4]
    assert [r.o_max for r in b] == [2, 6, 6, None, 4]
    assert [r.o_min for r in b] == [2, 2, 6, None, 4]
    assert [r.p_mean for r in b] == [25, 50, 75, None, 50]
    c = got[("c", rows[5][1], 0)]
    assert c.o_mean == 3 and c.p_mean is None


def test_rolling_reads_its_input_once_when_a_value_is_unused(spark, tmp_path):
    stamp = F.lit("2024-01-01 08:00:00").cast("timestamp_ntz")
    spark.range(9).select(F.col("id").alias("k"), stamp.alias("date"), F.rand().alias("o"), F.rand().alias("p")).write.parquet(f"{tmp_path}/rows")
    rows = spark.read.parquet(f"{tmp_path}/rows")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = rolling_pair_stats(rows, ["k"], ["date"], F.to_date("date"), ["o", "p"]).select("k", "p_mean")
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "ReusedExchange" in plan


def test_rolling_matches_plain_window_on_random_rows(spark):
    rnd = random.Random(3)
    rows = []
    for k in range(5):
        for i in range(60):
            when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 10))
            value = rnd.choice([None, rnd.randint(0, 9)])
            rows.append((f"k{k}", when, i, value))
    df = spark.createDataFrame(rows, "k STRING, date TIMESTAMP_NTZ, file_pos INT, v INT")
    out = rolling_pair_stats(df, ["k"], ["date", "file_pos"], F.to_date("date"), ["v"])
    from pyspark.sql import Window

    w = Window.partitionBy("k").orderBy("date", "file_pos").rowsBetween(-1, 0)
    ref = df.select("k", "date", "file_pos", F.avg("v").over(w).alias("m"), F.max("v").over(w).alias("x"))
    joined = out.join(ref, ["k", "date", "file_pos"])
    assert joined.count() == len(rows)
    for r in joined.collect():
        assert (r.v_mean is None and r.m is None) or math.isclose(r.v_mean, r.m)
        assert (r.v_max is None and r.x is None) or r.v_max == r.x


def test_sequence_id_is_gap_free_and_ordered(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(7)
    out = sequence_id(df, ["k"], name="n", start=1, partitions=5).collect()
    assert sorted(r.n for r in out) == list(range(1, 5001))
    assert all(r.n == r.k + 1 for r in out)


def test_sequence_id_on_empty_input(spark):
    df = spark.createDataFrame([], "k INT")
    assert sequence_id(df, ["k"]).count() == 0


def test_dense_key_numbers_distinct_keys(spark):
    df = spark.createDataFrame([(41.2, -8.6), (41.1, -8.5), (41.2, -8.6), (41.0, -8.6)], "lat DOUBLE, lon DOUBLE")
    got = {(r.lat, r.lon): r.loc for r in dense_key(df, ["lat", "lon"], "loc").collect()}
    assert got == {(41.0, -8.6): 1, (41.1, -8.5): 2, (41.2, -8.6): 3}


def test_first_interval_matches_brute_force(spark):
    rnd = random.Random(5)
    intervals = []
    for rank in range(40):
        lo = rnd.randint(0, 20000)
        intervals.append((lo, lo + rnd.randint(0, 4000), rank, f"a{rank}"))
    values = [(i, rnd.choice([None, rnd.randint(-10, 26000)])) for i in range(300)]
    idf = spark.createDataFrame(intervals, "lo INT, hi INT, rank INT, area STRING")
    vdf = spark.createDataFrame(values, "row INT, v INT")
    got = {r.row: r.area for r in first_interval(vdf, "v", idf, "lo", "hi", "rank", ["area"], bucket_width=700).collect()}
    for row, v in values:
        hits = [iv for iv in intervals if v is not None and iv[0] <= v <= iv[1]]
        assert got[row] == (min(hits, key=lambda iv: iv[2])[3] if hits else None)


def test_nearest_within_matches_brute_force(spark):
    rnd = random.Random(11)
    cands = [(i, 41.15 + rnd.uniform(-0.01, 0.01), -8.61 + rnd.uniform(-0.01, 0.01)) for i in range(300)]
    # Two candidates at one exact spot: the smaller id must win.
    cands.append((1000, cands[0][1], cands[0][2]))
    points = [(41.15 + rnd.uniform(-0.012, 0.012), -8.61 + rnd.uniform(-0.012, 0.012)) for _ in range(200)]
    points.append((cands[0][1], cands[0][2]))
    points.append((60.0, 10.0))
    cdf = spark.createDataFrame(cands, "pid BIGINT, clat DOUBLE, clon DOUBLE")
    pdf = spark.createDataFrame(points, "lat DOUBLE, lon DOUBLE")
    got = {(r.lat, r.lon): (r.pid, r.distance_m) for r in nearest_within(pdf, "lat", "lon", cdf, "clat", "clon", "pid", 100.0).collect()}
    assert len(got) == len(set(points))

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin(math.radians(c - a) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371000.0 * math.asin(math.sqrt(h))

    for lat, lon in set(points):
        within = sorted((hav(lat, lon, c, d), pid) for pid, c, d in cands if hav(lat, lon, c, d) <= 100.0)
        expected = within[0][1] if within else None
        assert got[(lat, lon)][0] == expected
    assert got[(cands[0][1], cands[0][2])][0] == 0


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(41.0, -8.6, 41.001, -8.6)], "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
    d = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert math.isclose(d, 111.19, rel_tol=1e-3)
