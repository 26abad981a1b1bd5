"""Counts per batch file, on made-up ticks."""

from quantlake import schemas
from quantlake.operators.quality import counts_by_run, data_quality_report


def ticks(spark, numbers):
    rows = [("a", n, "2024-02-05T10:00:00Z", "ABC", 1.0, 1, "BUY", "X", "made up") for n in numbers]
    return spark.createDataFrame(rows, schemas.TICKS)


def test_repeats_of_any_row_number(spark):
    numbers = [0, 0, 63, 64, 64, 64, -1, -64, 2**62, 2**62]
    row = data_quality_report(ticks(spark, numbers)).first()
    assert (row.n_rows, row.n_repeated) == (len(numbers), len(numbers) - len(set(numbers)))


def test_memory_holds_runs_instead_of_rows(spark):
    assert counts_by_run(ticks(spark, range(640))).count() == 10
