"""Next-bar models: held-out quality on a learnable series, and scoring only later bars."""

import datetime as dt
import math

from pyspark.sql import functions as F

from quantlake.models.next_bar import (
    fit_direction_model,
    fit_return_model,
    score_direction,
    score_return,
    split_by_time,
)
from quantlake.schemas import FEATURES


def _synthetic_features(spark, n=600):
    # A made-up series whose next return follows the sign of the current return.
    rows = []
    t0 = dt.datetime(2024, 2, 5, 14, 30)
    for i in range(n):
        r = 0.01 * math.sin(i * 1.7)
        nxt = 0.5 * r
        t = t0 + dt.timedelta(minutes=5 * i)
        rows.append(("AAA", t, t.date(), 100.0, 50.0, 10, r, abs(r) + 0.001, None, 250.0, 100.0, None,
                     nxt, 1 if nxt > 0 else 0))
    return spark.createDataFrame(rows, FEATURES)


def test_direction_model_learns_held_out(spark):
    train, test = split_by_time(_synthetic_features(spark))
    assert train.agg(F.max("bar_start_time")).first()[0] < test.agg(F.min("bar_start_time")).first()[0]
    scored = score_direction(fit_direction_model(train), test)
    acc = scored.agg(F.avg((F.col("predicted_direction") == F.col("actual_direction")).cast("double"))).first()[0]
    assert acc > 0.9
    assert scored.where((F.col("prob_up") < 0) | (F.col("prob_up") > 1)).count() == 0


def test_return_model_tracks_held_out(spark):
    train, test = split_by_time(_synthetic_features(spark))
    scored = score_return(fit_return_model(train, reg_param=0.0), test)
    assert scored.agg(F.corr("predicted_return", "actual_return")).first()[0] > 0.9
    assert scored.count() == test.count()
