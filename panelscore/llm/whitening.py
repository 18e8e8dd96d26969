"""Whitening of embeddings by the eigenvectors of their exact covariance.

Entries are first put on a grid of whole numbers, so that all sums are exact. The
covariance comes from variances alone, by the polarisation identity
cov(a, b) = (var(a + b) - var(a) - var(b)) / 2: Spark sums the squares of the centred
values of every dimension and of every sum of two dimensions. Centres are the whole
numbers next to the means; what is left of each mean is taken off exactly in the end.
Only these d * (d + 1) / 2 sums reach the driver, which puts them together and finds
the eigenvectors.

Nulls: vectors that are null or hold null or non-finite entries are left out, and so
are those whose length is not the most common one (the greater length in a tie).
Repeated rows count each time. A direction without any variance cannot be scaled: its
whitened values are null. An entry beyond +-MAX_ENTRY stops the job, as its square
could not be summed exactly. A deviation too large for a long is null. Extra columns
are ignored. Without any usable vector, the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.storage import small_batches

GRID, OFFSET = 64, 1_000_000
MAX_ENTRY = 1 << 20
COMPONENTS = 32
#: Rows whose squares are summed at once.
CHUNK = 1024


def on_grid(vectors: DataFrame) -> DataFrame:
    """vec_id and the whole numbers x of every usable vector, of any length."""
    value = F.col("embedding").cast("array<double>")

    def finite(c: Column) -> Column:
        return c.isNotNull() & (F.abs(c) < float("inf"))

    too_large = F.raise_error(F.lit(f"embedding entry beyond +-{MAX_ENTRY}"))
    x = F.transform(value, lambda c: F.when(F.abs(c) <= MAX_ENTRY, F.floor(c * GRID) + OFFSET).when(finite(c), too_large))
    return small_batches(vectors).where(F.forall(value, finite)).select(F.col("vec_id").cast("long"), x.alias("x"))


def square_sums(x: DataFrame, centre: np.ndarray) -> np.ndarray:
    """For all dimensions i <= j, the exact sum over rows of the square of y[i] + y[j], or of y[i] where i = j; y = x - centre."""
    d = len(centre)
    i, j = np.triu_indices(d)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d), object)
        for batch in batches:
            y = np.asarray(batch["x"].flatten()).reshape(-1, d) - centre
            # As many rows at once as a 64-bit sum of their squares can hold.
            rows = min(CHUNK, (1 << 62) // (2 * int(np.abs(y).max(initial=1))) ** 2)
            for part in (y[k : k + rows] for k in range(0, len(y), rows)):
                for a in range(d):
                    total[a, a] += int(np.square(part[:, a]).sum())
                    total[a, a + 1 :] += np.square(part[:, a, None] + part[:, a + 1 :]).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], names=["i", "j", "total"])

    sums = np.zeros((d, d), object)
    for row in x.select("x").mapInArrow(run, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        sums[row.i, row.j] = int(row.total)
    return sums


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: rows of n vectors with centre and rest, where centre + rest / n is the mean."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    #: Columns are unit eigenvectors over the roots of their eigenvalues; NaN without variance.
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float

    @classmethod
    def fit(cls, x: DataFrame, components: int) -> Whitening | None:
        """The leading components of rows of one length; None without rows."""
        sums = x.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.count("*").alias("n"), F.sum("x").alias("total")).orderBy("at").collect()
        if not sums:
            return None
        n = sums[0].n
        centre = np.array([round(r.total / n) for r in sums])
        rest = np.array([r.total - n * int(c) for r, c in zip(sums, centre, strict=True)])
        covariance = cls.covariance(n, rest, square_sums(x, centre))
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        varies = values > len(centre) * np.finfo(float).eps * values[0]
        scaled = np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), np.nan)
        own = scaled[:, varies]
        error = np.abs(own.T @ covariance @ own - np.eye(own.shape[1])).max(initial=0)
        return cls(n, centre, rest, scaled, values / (np.trace(covariance) or 1), float(error))

    @staticmethod
    def covariance(n: int, rest: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """The covariance, from differences of variances in whole numbers, each rounded once."""
        y, d = rest.tolist(), len(rest)
        own = [n * squares[a, a] - y[a] ** 2 for a in range(d)]
        out = np.diag([v / n**2 for v in own])
        for a in range(d):
            for b in range(a + 1, d):
                both = n * squares[a, b] - (y[a] + y[b]) ** 2
                out[a, b] = out[b, a] = (both - own[a] - own[b]) / (2 * n**2)
        return out

    def apply(self, x: DataFrame) -> DataFrame:
        """vec_id, deviation (squared distance from the mean, times n squared) and the whitened vector of every row."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                y = np.asarray(batch["x"].flatten()).reshape(-1, len(self.centre)) - self.centre
                off = self.n * y - self.rest
                large = np.square(self.n * y.astype(float) - self.rest).sum(axis=1) >= 2.0**63
                white = ((y - self.rest / self.n) @ self.scaled).ravel()
                lists = pa.ListArray.from_arrays(np.arange(len(y) + 1, dtype=np.int32) * self.scaled.shape[1], pa.array(white, mask=np.isnan(white)))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(np.square(off).sum(axis=1), mask=large), lists], names=["vec_id", "deviation", "whitened"])

        return x.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for every usable vector and component, with the fit's own figures."""
    rows = on_grid(vectors)
    size = F.size("x").alias("size")
    usual = rows.groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    x = rows.where(F.size("x") == (usual["size"] if usual else 0))
    model = Whitening.fit(x, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v)) for v in model.explained])
    return model.apply(x).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
