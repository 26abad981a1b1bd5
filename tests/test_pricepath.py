"""Floored price paths: golden case and the parallel scan against a step-by-step walk."""

import random

import pytest

from quantlake.operators.pricepath import floored_price_path


def _walk(start, floor, deltas):
    out, level = [], start
    for d in deltas:
        level = max(floor, level + d)
        out.append(level)
    return out


def test_golden_path(spark):
    steps = spark.createDataFrame([("AAA", i, d) for i, d in enumerate([-0.5, -1.0, 0.25, -2.0, 0.5])],
                                  "symbol string, step_seq bigint, delta double")
    starts = spark.createDataFrame([("AAA", 2.0)], "symbol string, base_price double")
    got = [r.level for r in floored_price_path(steps, starts).orderBy("step_seq").collect()]
    assert got == pytest.approx([1.5, 1.0, 1.25, 1.0, 1.5])


@pytest.mark.parametrize("chunk_width", [1, 3, 16, 1 << 20])
def test_chunked_scan_matches_walk(spark, chunk_width):
    rng = random.Random(7)
    rows, expected = [], {}
    starts = [("AAA", 5.0), ("BBB", None)]
    for sym, start in starts + [("CCC", None)]:
        seqs = sorted(rng.sample(range(1, 400), 60))
        deltas = [round(rng.uniform(-1.5, 1.0), 4) for _ in seqs]
        rows += [(sym, s, d) for s, d in zip(seqs, deltas)]
        expected[sym] = dict(zip(seqs, _walk(start if start is not None else 100.0, 1.0, deltas)))
    rng.shuffle(rows)
    steps = spark.createDataFrame(rows, "symbol string, step_seq bigint, delta double").repartition(5)
    base = spark.createDataFrame(starts, "symbol string, base_price double")
    got = floored_price_path(steps, base, chunk_width=chunk_width).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.level == pytest.approx(expected[r.symbol][r.step_seq], abs=1e-9)


def test_single_window_form_matches_walk(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from quantlake.operators.windows import floored_running_level

    deltas = [-0.5, -1.0, 0.25, -2.0, 0.5, -3.0, 4.0]
    steps = spark.createDataFrame([("AAA", i, d) for i, d in enumerate(deltas)], "symbol string, step_seq bigint, delta double")
    w = Window.partitionBy("symbol").orderBy("step_seq")
    got = [r.level for r in steps.select("step_seq", floored_running_level("delta", w, F.lit(2.0)).alias("level"))
           .orderBy("step_seq").collect()]
    assert got == pytest.approx(_walk(2.0, 1.0, deltas))
