"""Withdrawing batches leaves a lake as if they had never arrived, also after a stop midway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quantlake import schemas
from quantlake.plans import jobs, withdrawals
from quantlake.sources.lake import new_run_lake
from quantlake.sources.withdrawn import record_withdrawal, without_withdrawn

UTC = dt.timezone.utc
SPAN = (dt.datetime(2024, 2, 6, 0, 0, 1, tzinfo=UTC), dt.datetime(2024, 2, 6, 12, tzinfo=UTC))
FAULTY = "trades_batch_20240206T120000Z.parquet"


def made_up_ticks(spark):
    """One trade per bar on two days from sound batches; the faulty one adds late trades, bars of its own and a day of its own."""
    def tick(batch, row, day, minute, price):
        time = f"2024-02-{day:02d}T{minute // 60:02d}:{minute % 60:02d}:00Z"
        return (batch, row, time, "AA", price, 5, "BUY", "X", "made-up")

    rows = [tick(f"trades_batch_2024020{day + 1}T000000Z.parquet", i, day, 10 * i, 10.0 + i % 7) for day in (5, 7) for i in range(40)]
    rows += [tick(FAULTY, i, 5, 200 + 5 * i, 99.0) for i in range(4)] + [tick(FAULTY, 4, 6, 60, 99.0)]
    # A bucket with volume from a sound batch, whose only price is faulty.
    rows += [tick("trades_batch_20240208T000000Z.parquet", 90, 7, 5, None), tick(FAULTY, 5, 7, 5, 99.0)]
    rows += [("no stamp", 0, "2024-02-07T20:00:00Z", "BB", 1.0, 1, "BUY", "X", "made-up")]
    return spark.createDataFrame(rows, schemas.TICKS)


def built(spark, ticks):
    lake = new_run_lake(spark, "t-withdraw")
    config = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), ["AA", "BB"], None)], schemas.TICKER_CONFIG)
    jobs.land_trades(spark, ticks, config, lake)
    jobs.refresh_lake(spark, ticks, lake)
    return lake, config


def contents(spark, lake):
    tables = (jobs.read_landed_trades, jobs.read_bars, jobs.read_features)
    return [sorted(map(repr, read(spark, lake).collect())) for read in tables]


@pytest.fixture(scope="module")
def expected(spark):
    """The tables of a lake that the faulty batch never reached."""
    return contents(spark, built(spark, made_up_ticks(spark).where(f"batch_file <> '{FAULTY}'"))[0])


def test_tables_are_as_if_the_batch_had_never_arrived(spark, expected):
    ticks = made_up_ticks(spark)
    lake, config = built(spark, ticks)
    assert contents(spark, lake) != expected
    done = withdrawals.withdraw_batches(spark, lake, *SPAN)
    assert [d.day for d in done.trade_days] == [d.day for d in done.bar_days] == [5, 6, 7]
    assert contents(spark, lake) == expected
    assert withdrawals.withdraw_batches(spark, lake, *SPAN) == withdrawals.Withdrawal([], [], [])
    # Later runs over the same feed leave the batch out.
    jobs.land_trades(spark, ticks, config, lake)
    jobs.refresh_incremental(spark, ticks, lake)
    assert contents(spark, lake) == expected
    jobs.refresh_lake(spark, ticks, lake)
    assert contents(spark, lake) == expected


@pytest.mark.parametrize("stop_at", range(4))
def test_a_stopped_withdrawal_is_completed_by_the_next(spark, expected, monkeypatch, stop_at):
    lake, _ = built(spark, made_up_ticks(spark))
    calls = iter(range(10))

    def stopping(replace):
        def run(*args, **kwargs):
            if next(calls) == stop_at:
                raise KeyboardInterrupt
            return replace(*args, **kwargs)
        return run

    shared = stopping(jobs.replace_partitions)
    monkeypatch.setattr(jobs, "replace_partitions", shared)
    monkeypatch.setattr(withdrawals, "replace_partitions", shared)
    with pytest.raises(KeyboardInterrupt):
        withdrawals.withdraw_batches(spark, lake, *SPAN)
    monkeypatch.undo()
    withdrawals.withdraw_batches(spark, lake, *SPAN)
    assert contents(spark, lake) == expected


def test_bars_without_state_are_refused_before_any_change(spark):
    ticks = made_up_ticks(spark)
    lake = new_run_lake(spark, "t-stateless")
    jobs.build_bars(spark, ticks, lake, keep_state=False)
    with pytest.raises(RuntimeError, match="no bar state"):
        withdrawals.withdraw_batches(spark, lake, *SPAN)
    jobs.build_bars(spark, ticks, lake)
    assert jobs.read_bars(spark, lake).where("high_price = 99").count() == 6


def test_a_span_needs_time_zones_and_order(spark):
    lake = new_run_lake(spark, "t-span")
    for first, last in [(SPAN[1], SPAN[0]), (dt.datetime(2024, 2, 6), SPAN[1])]:
        with pytest.raises(ValueError):
            record_withdrawal(spark, lake, first, last)


def test_names_of_listed_files_are_not_tested_in_every_row(spark):
    lake = new_run_lake(spark, "t-files")
    record_withdrawal(spark, lake, *SPAN)
    # Made-up names: the third has a stamp within the span that is no time.
    names = [FAULTY, "no stamp", "trades_batch_20240206T106100Z.parquet", None]
    rows = spark.range(8).select("id", F.get(F.array(*map(F.lit, names)), F.col("id") % 4).alias("batch_file"))
    kept = without_withdrawn(rows, lake, jobs.row_counts(rows, "batch_file"))
    assert sorted(kept.collect()) == sorted(without_withdrawn(rows, lake).collect())
    assert {row.id for row in kept.collect()} == {1, 2, 3, 5, 6, 7}
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Range") < plan.index("regexp_extract")


def test_days_with_a_new_lost_or_revised_row_have_changed(spark):
    schema = "day date, symbol string, price double"
    d = [dt.date(2024, 2, n) for n in range(1, 7)]
    stored = [(d[0], "AA", 0.0), (d[1], "AA", 1.0), (d[2], "AA", None), (d[3], "AA", 1.0), (d[4], "AA", 1.0), (d[4], "BB", 2.0)]
    rows = [(d[0], "AA", -0.0), (d[1], "AA", 1.5), (d[2], "AA", None), (d[4], "BB", 2.0), (d[4], "AA", 1.0), (d[5], "AA", 1.0)]
    stored = spark.createDataFrame(stored, schema).select("price", "symbol", "day")
    assert jobs.changed_days(spark.createDataFrame(rows, schema), stored) == [d[1], d[3], d[5]]
