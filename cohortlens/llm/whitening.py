"""Whitening of vectors: projections on principal components, each of variance 1.

The components come from the triangular factor R of the centred rows, not from their
covariance, whose condition is the square of theirs. Each pass over the rows adds up the
products of rows that earlier factors have made nearly orthogonal (a Gram matrix), takes
its Cholesky factor, a little shifted where rounding would break it, and composes the
factors. Only matrices of the vectors' width reach the driver. The singular vectors of R
are the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.staging import staged

#: Passes after which rows must be orthogonal; three are enough unless vectors are degenerate.
MOST_PASSES = 8
#: Variances below this part of the largest are rounding, as deviations have 16 digits.
LEAST_VARIANCE = 1e-26
#: Part of a Gram matrix's largest eigenvalue by which it is shifted when nearly singular.
SHIFT = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with ``sums`` per dimension; ``components`` are unit columns by
    falling ``variances``; ``error`` is the largest entry by which the covariance of the
    whitened vectors differs from the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    error: float

    def projection(self) -> np.ndarray:
        """Columns that turn a centred vector into its whitened coordinates; null for
        components without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.variances > 0, self.components / np.sqrt(self.variances), np.nan)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    return np.concatenate(vectors.to_numpy()).reshape(-1, width) if len(vectors) else np.zeros((0, width), np.int64)


def _gram(distinct: DataFrame, mean: np.ndarray, turned: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over rows of the outer product of each centred row with itself, once ``turned``
    has made its columns something else. Tasks add up their rows; the parts are added by entry."""
    width = len(turned(np.zeros((len(mean), 1))))
    low, high = np.tril_indices(width)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            columns = turned((_matrix(batch["x"], len(mean)) - mean).T)
            total += columns @ columns.T
        yield pd.DataFrame({"i": low, "j": high, "part": total[low, high]})

    gram = np.zeros((width, width))
    parts = distinct.select("x").mapInPandas(run, "i int, j int, part double").groupBy("i", "j").agg(F.sum("part").alias("part"))
    for row in parts.collect():
        gram[row["i"], row["j"]] = gram[row["j"], row["i"]] = row["part"]
    return gram


def _factor(gram: np.ndarray) -> np.ndarray:
    """Upper triangular factor of a Gram matrix. One that is nearly singular is shifted by
    a little more than the rounding of its entries, so that the factor exists."""
    lengths = np.linalg.eigvalsh(gram)
    shift = SHIFT * lengths[-1] if lengths[0] < 1e-8 * lengths[-1] else 0.0
    return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T


def fit_whitening(distinct: DataFrame, width: int, n_components: int) -> Whitening:
    """Whitening of a table whose column ``x`` holds each whole-number vector once."""
    totals = (
        distinct.select(F.posexplode("x").alias("i", "x")).groupBy("i")
        .agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"), F.count("*").alias("n")).orderBy("i").collect()
    )
    n, sums = totals[0]["n"], np.array([int(r["sum"]) for r in totals], object)
    mean = np.array([s / n for s in sums])
    factors: list[np.ndarray] = []
    composed = np.eye(width)

    def solved(columns: np.ndarray) -> np.ndarray:
        for factor in factors:
            columns = np.linalg.solve(factor.T, columns)
        return columns

    for _ in range(MOST_PASSES):
        gram = _gram(distinct, mean, solved)
        # Directions without variance vanish from pass to pass; the others reach length 1.
        lengths = np.linalg.eigvalsh(gram)
        if not gram.any() or (factors and (np.minimum(abs(lengths - 1), abs(lengths)) < 1e-12 * width).all()):
            break
        factors.append(_factor(gram))
        composed = factors[-1] @ composed
    _, spread, across = np.linalg.svd(composed if factors else np.zeros((width, width)))
    variances = spread**2 / n
    variances[variances <= LEAST_VARIANCE * variances[0]] = 0.0
    fit = Whitening(n, sums, across.T[:, :n_components], variances[:n_components], float(variances.sum()), 0.0)
    used = fit.projection()[:, fit.variances > 0]
    if not used.size:
        return fit
    covariance = _gram(distinct, mean, lambda columns: used.T @ columns) / n
    return replace(fit, error=float(abs(covariance - np.eye(len(covariance))).max()))


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Sum over dimensions of (n * x - sums) squared, exactly."""
    most = max(int(abs(x).max(initial=0)), 1)
    small = most * max(most, max(map(abs, sums), default=0)) * max(len(sums), 1) < 2**62
    rows = x if small else x.astype(object)
    squares, products = (rows * rows).sum(1).tolist(), (rows @ (sums.astype(np.int64) if small else sums)).tolist()
    rest = sum(s * s for s in sums)
    return [n * n * s - 2 * n * p + rest for s, p in zip(squares, products)]


def whitened(vectors: DataFrame, n_components: int = 4) -> DataFrame:
    """Whitened coordinates of ``vec_id, x`` with whole-number vectors ``x``: one row per
    vector and component, ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Each distinct vector counts once in the fit, so a third of equal rows does not bend the
    components. ``deviation`` is the exact squared distance from the mean times n squared, a
    decimal. Null and empty vectors are left out, as are those of another width than the
    commonest (the longer of equals). Repeated rows keep their own rows. A component without
    variance has null coordinates. Other columns are not read; an empty table gives no rows."""
    schema = ("vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    given = vectors.select("vec_id", F.col("x").cast("array<bigint>").alias("x")).filter(F.size("x") > 0)
    widths = given.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    given = given.filter(F.size("x") == widths["width"])
    fit = fit_whitening(staged(given.select("x").distinct(), "distinct-vectors"), widths["width"], n_components)
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from decimal import Decimal

        found = shared.value
        projection = found.projection()
        many = projection.shape[1]
        mean = np.array([s / found.n for s in found.sums])
        share = found.variances / found.total_variance if found.total_variance else np.zeros(many)
        for batch in batches:
            x = _matrix(batch["x"], len(mean))
            far = [Decimal(d) for d in _deviations(x, found.n, found.sums)]
            yield pd.DataFrame({
                "vec_id": np.repeat(batch["vec_id"].to_numpy(), many), "component": np.tile(np.arange(1, many + 1), len(x)),
                "n": found.n, "deviation": np.repeat(np.array(far, object), many),
                "whitened": ((x - mean) @ projection).ravel(), "explained": np.tile(share, len(x)),
                "identity_error": found.error,
            })

    # Not a number stands for no variance inside the task.
    return given.mapInPandas(run, schema).withColumn("whitened", F.when(~F.isnan("whitened"), F.col("whitened")))
