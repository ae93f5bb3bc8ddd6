"""Chunked ordered scans against pandas."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from segwatch.operators.scan import exclusive_running_max, previous_value


def test_exclusive_running_max(spark):
    rng = np.random.default_rng(5)
    n = 2000
    pdf = pd.DataFrame(
        {
            "g": rng.choice(["A", "B"], n),
            "t": rng.integers(0, 500, n),
            "k": np.arange(n),
            "v": rng.integers(-1000, 1000, n),
        }
    )
    df = spark.createDataFrame(pdf)
    got = exclusive_running_max(df, ["g"], F.floor(F.col("t") / 37), ["t", "k"], "v", "m").toPandas()
    want = pdf.sort_values(["g", "t", "k"]).copy()
    want["m"] = want.groupby("g")["v"].transform(lambda s: s.cummax().shift(1))
    merged = got.merge(want[["k", "m"]], on="k", suffixes=("", "_want"))
    assert len(merged) == n
    assert ((merged["m"].isna() & merged["m_want"].isna()) | (merged["m"] == merged["m_want"])).all()


def test_previous_value(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.choice(["A", "B", "C"], 800), "t": rng.choice(np.arange(0, 100000, 7), 800)})
    pdf = pdf.drop_duplicates()
    df = spark.createDataFrame(pdf)
    got = previous_value(df, ["g"], F.floor(F.col("t") / 3000), "t", "p").toPandas()
    want = pdf.sort_values(["g", "t"]).copy()
    want["p"] = want.groupby("g")["t"].shift(1)
    merged = got.merge(want, on=["g", "t"], suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert ((merged["p"].isna() & merged["p_want"].isna()) | (merged["p"] == merged["p_want"])).all()


def test_balanced_chunks_follow_order_and_split_busy_buckets(spark):
    from segwatch.operators.scan import balanced_chunks

    pdf = pd.DataFrame({"g": ["A"] * 1000 + ["B"] * 10, "t": list(range(1000)) + list(range(0, 1000, 100))})
    got = balanced_chunks(spark.createDataFrame(pdf), ["g"], F.col("t"), 1000, 100).toPandas()
    a = got[got.g == "A"].sort_values("t")
    assert a["_chunk"].is_monotonic_increasing
    assert a.groupby("_chunk").size().max() <= 100 and a["_chunk"].nunique() >= 10
    assert got[got.g == "B"]["_chunk"].nunique() == 1



def test_lateness_does_not_depend_on_chunk_size(spark, data_root):
    from segwatch.plans.detections import detection_table, late_detection_flags, paired_sensor_detections

    dets = paired_sensor_detections(detection_table(spark, f"{data_root}/odd"))
    coarse = {(r.partition, r.offset): (r.behind_ms, r.late) for r in late_detection_flags(dets).collect()}
    fine = {(r.partition, r.offset): (r.behind_ms, r.late) for r in late_detection_flags(dets, max_chunk_rows=3).collect()}
    assert coarse == fine and any(late for _, late in coarse.values())
