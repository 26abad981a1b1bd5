"""The command line runs the lake jobs in the current session."""

import os

from quantlake.__main__ import main
from quantlake.operators.bars import ohlcv_bars
from quantlake.operators.normalize import valid_trades
from quantlake.plans import jobs
from quantlake.sources.lake import Lake
from quantlake.sources.tables import read_ticks


def test_refresh_then_register(spark, small_dir, tmp_path, capsys):
    lake_root = str(tmp_path / "lake")
    main(["refresh", "--ticks", os.path.join(small_dir, "ticks.parquet"), "--lake", lake_root,
          "--keep-state", "--chunk-days", "3"])
    lake = Lake(lake_root)
    expected = ohlcv_bars(valid_trades(read_ticks(spark, small_dir)))
    got = jobs.read_bars(spark, lake)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    main(["register", "--lake", lake_root])
    out = capsys.readouterr().out
    assert "build_bars" in out and "market_curated" in out
    assert spark.table("market_curated.bars_5m").count() == expected.count()


def test_features_from_snapshot_table(spark, small_dir, tmp_path, capsys):
    from quantlake.operators.features import ml_features
    from quantlake.operators.snapshots import latest_bars_from_snapshots
    from quantlake.sources.tables import read_bar_snapshots

    lake_root = str(tmp_path / "lake")
    main(["features", "--snapshots", os.path.join(small_dir, "bar_snapshots.parquet"), "--lake", lake_root])
    expected = ml_features(latest_bars_from_snapshots(read_bar_snapshots(spark, small_dir)))
    got = jobs.read_features(spark, Lake(lake_root))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert "build_features_from_snapshots" in capsys.readouterr().out
