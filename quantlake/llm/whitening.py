"""Whiten embeddings: project them on the main directions of their spread, each with variance one.

Embeddings are first put on a grid of whole numbers, so that all sums are exact
and do not depend on how Spark divides the rows. The covariance matrix is found
by polarisation: tasks add up squares only, those of every dimension and of
every sum of two dimensions. Since var(a + b) = var(a) + var(b) + 2 cov(a, b),
the differences of these variances give all covariances. Values are centred on
the nearest whole number before they are squared, and the rest of the mean is
taken out exactly afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quantlake.llm.tables import materialised, read_table

#: Grid steps per unit.
STEPS = 256
#: Main directions that embeddings are projected on.
COMPONENTS = 4
#: A direction with a smaller share of the whole variance than this has none beyond rounding.
_NO_VARIANCE = 1e-12
#: Whole numbers below this can be added, squared and summed over a batch in 64 bits.
_SMALL = 1 << 20


def on_grid(embedding: str | Column) -> Column:
    """An embedding as whole numbers of grid steps; null if it is missing or empty or has an entry that is no finite number."""
    values = (F.col(embedding) if isinstance(embedding, str) else embedding).cast("array<double>")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return F.when((F.size(values) > 0) & F.forall(values, finite), F.transform(values, lambda c: F.floor(c * STEPS)))


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned from ``n`` vectors: sums per dimension, and eigenvalues (falling) with their unit
    eigenvectors in columns. ``identity_error`` is the largest absolute difference between the covariance of the
    whitened vectors and the identity matrix; none if no direction has variance."""

    n: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    eigenvectors: np.ndarray
    identity_error: float | None = None

    @property
    def scales(self) -> np.ndarray:
        """Standard deviation along each component; not a number where there is no variance."""
        e = self.eigenvalues
        return np.sqrt(np.where(e > _NO_VARIANCE * max(e.sum(), 0), e, np.nan))

    @property
    def explained(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues / total if total > 0 else np.full(len(self.eigenvalues), np.nan)


def _totals(vectors: DataFrame, values) -> dict[tuple[int, int], int]:
    """Exact sums over all vectors of what ``values`` makes of a block of them: (i, j, one value per vector) for each pair.

    Tasks send one row for each pair, so that what reaches the driver is bounded by the dimensions.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[int, int], int] = {}
        for batch in batches:
            if len(batch):
                for i, first, sums in values(np.stack(batch["x"])):
                    for j, total in enumerate(sums.tolist(), first):
                        totals[i, j] = totals.get((i, j), 0) + total
        yield pd.DataFrame([(i, j, str(total)) for (i, j), total in totals.items()], columns=["i", "j", "total"])

    parts = vectors.select("x").mapInPandas(add_up, "i int, j int, total string")
    summed = parts.groupBy("i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return {(row.i, row.j): int(row.total) for row in summed.collect()}


def _covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Covariance matrix (divisor ``n``) of the vectors, from squares of dimensions and of sums of two."""
    size = len(sums)
    centre = np.array([round(total / n) for total in sums])

    def squares(x: np.ndarray):
        y = x - centre
        if np.abs(y).max() >= _SMALL:
            y = y.astype(object)
        for i in range(size):
            # The dimension by itself, then added to each later one.
            yield i, i, np.concatenate([(y[:, i : i + 1] ** 2).sum(0), ((y[:, i : i + 1] + y[:, i + 1 :]) ** 2).sum(0)])

    totals = _totals(vectors, squares)
    rest = [total - n * int(c) for total, c in zip(sums, centre)]
    spread = lambda square, total: n * square - total**2  # n * n times a variance
    own = [spread(totals[i, i], rest[i]) for i in range(size)]
    covariance = np.empty((size, size))
    for i in range(size):
        covariance[i, i] = own[i] / n**2
        for j in range(i + 1, size):
            both = spread(totals[i, j], rest[i] + rest[j])
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
    return covariance


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of ``vectors`` (x: whole numbers, of equal length); None if there are none."""
    n = vectors.count()
    if not n:
        return None
    totals = _totals(vectors, lambda x: [(0, 0, x.sum(0) if np.abs(x).max() < 1 << 40 else x.astype(object).sum(0))])
    sums = [totals[0, j] for j in range(len(totals))]
    eigenvalues, eigenvectors = np.linalg.eigh(_covariance(vectors, n, sums))
    found = Whitening(n, tuple(sums), eigenvalues[::-1], eigenvectors[:, ::-1])
    whitened = vectors.select(whiten("x", found, components)["whitened"].alias("w"))
    used = range(int(np.isfinite(found.scales[:components]).sum()))
    pairs = [F.covar_pop(F.get("w", F.lit(i)), F.get("w", F.lit(j))) - int(i == j) for i in used for j in used if i <= j]
    error = float(np.abs(whitened.agg(*pairs).first()).max()) if pairs else None
    return Whitening(n, found.sums, found.eigenvalues, found.eigenvectors, error)


def whiten(x: str, whitening: Whitening, components: int = COMPONENTS) -> Column:
    """A struct for each vector: whitened, its coordinates on the first components, and deviation, the exact sum of
    its squared differences from the mean times ``n``.

    A coordinate without variance is null, and so is a deviation of more than 63 bits.
    """
    n, sums = whitening.n, whitening.sums
    directions = whitening.eigenvectors[:, :components] / whitening.scales[:components]
    exact = max(map(abs, sums), default=0) < 1 << 52

    @F.pandas_udf("deviation long, whitened array<double>")
    def whitened(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"deviation": pd.array([], "Int64"), "whitened": []})
        x = np.stack(vectors)
        small = exact and int(np.abs(x).max()) < (1 << 52) // n
        d = n * x - np.array(sums) if small else n * x.astype(object) - np.array(sums, object)
        if not small or int(np.abs(d).max()) ** 2 >= (1 << 63) // len(sums):
            deviation = [total if total < 1 << 63 else None for total in (d.astype(object) ** 2).sum(1)]
        else:
            deviation = (d**2).sum(1)
        coordinates = (d / n).astype(float) @ directions
        lists = [[None if c != c else c for c in row] for row in coordinates.tolist()]
        return pd.DataFrame({"deviation": pd.array(deviation, "Int64"), "whitened": lists})

    return whitened(x)


def whitened_vectors(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of ``embeddings`` (vec_id, embedding), one row per vector and component.

    Embeddings that are missing or empty, have an entry that is no finite
    number, or are not of the most frequent length are left out. The whitening
    is learned from each different vector once; repeated rows each have their
    own result. Returns vec_id, component (from 1, by falling variance), n,
    deviation, whitened, explained (the component's share of the variance) and
    identity_error, as described at :class:`Whitening` and :func:`whiten`.
    """
    spark = embeddings.sparkSession
    vectors = embeddings.select("vec_id", on_grid("embedding").alias("x")).filter("x IS NOT NULL")
    lengths = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = vectors.filter(F.size("x") == (lengths["size"] if lengths else 0))
    whitening = fit(materialised(vectors.select("x").distinct()), components)
    if whitening is None:
        return spark.createDataFrame([], embeddings.select("vec_id").schema.add("component", "integer").add("n", "long").add("deviation", "long")
                                     .add("whitened", "double").add("explained", "double").add("identity_error", "double"))
    shares = F.array(*[F.lit(None if share != share else float(share)).cast("double") for share in whitening.explained[:components]])
    results = vectors.select("vec_id", whiten("x", whitening, components).alias("r"))
    each = results.select("vec_id", F.col("r.deviation").alias("deviation"), F.posexplode("r.whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(whitening.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(whitening.identity_error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on the main directions of their spread."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"))
