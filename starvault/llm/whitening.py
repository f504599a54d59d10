"""Whitening of embeddings by an incremental eigendecomposition.

Each partition takes in its vectors one by one: a centred rank-one update moves the eigenvalues
and vectors of what it has seen (see :mod:`starvault.llm.spectra`). The partitions' spectra are
put together the same way, in a tree of tasks. A last distributed pass projects all vectors on
the basis found and solves the small problem that is left there (Rayleigh-Ritz), which makes
the eigenvectors exact to double precision. Only one matrix of the vectors' length reaches the
driver, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from starvault.llm.frames import saved
from starvault.llm.spectra import Spectra

GRID = 64  # steps of the grid in one unit
ORIGIN = 1_000_000
_FAR = float(1 << 50)
_SETS = 16  # spectra that a partition grows side by side
_JOINED = 16  # spectra that a task puts together
_SPECTRUM = "count double, mean array<double>, values array<double>, vectors array<double>"


def on_grid(vector: Column | str) -> Column:
    """Each entry c as the whole number floor(64 c) + 1,000,000, so that sums are exact; entries beyond 2**50 steps count as that."""
    step = lambda c: F.floor(F.least(F.greatest(c.cast("double") * GRID, F.lit(-_FAR)), F.lit(_FAR))) + ORIGIN
    return F.transform(vector, step)


def usable(vector: Column | str) -> Column:
    """True for a vector without null or non-finite entries."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.coalesce(~F.exists(vector, bad), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _row(s: Spectra) -> pa.RecordBatch:
    lists = [pa.array([x[0].ravel()], pa.list_(pa.float64())) for x in (s.mean, s.values, s.vectors)]
    return pa.RecordBatch.from_arrays([pa.array(s.count), *lists], ["count", "mean", "values", "vectors"])


def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spectrum of a partition's vectors."""
    spectra = None
    for batch in batches:
        rows = _matrix(batch.column(0)).astype(float) if len(batch) else np.zeros((0, 0))
        for k in range(0, len(rows), _SETS):
            part = rows[k : k + _SETS]
            if spectra is None:
                spectra = Spectra.empty(_SETS, rows.shape[1])
            idle = _SETS - len(part)
            spectra.add_rows(np.concatenate([part, spectra.mean[_SETS - idle :]]), np.r_[np.ones(len(part)), np.zeros(idle)])
    if spectra is not None:
        yield _row(spectra.joined())


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spectrum of a partition's spectra."""
    found = [b for b in batches if len(b)]
    if found:
        table = pa.Table.from_batches(found).combine_chunks().to_batches()[0]
        mean, values = _matrix(table["mean"]), _matrix(table["values"])
        vectors = _matrix(table["vectors"]).reshape(len(table), mean.shape[1], -1)
        yield _row(Spectra(table["count"].to_numpy().copy(), mean.copy(), values.copy(), vectors.copy()).joined())


def second_moments(rows: DataFrame, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The mean outer product of the rows' projections on ``basis``; each partition sends one number a cell."""
    size = basis.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((size, size)), 0
        for batch in batches:
            if len(batch):
                projected = (_matrix(batch.column(0)) - centre) @ basis
                total, count = total + projected.T @ projected, count + len(batch)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel()), pa.array(np.full(size * size, count))], ["cell", "total", "n"])

    cells = rows.mapInArrow(summed, "cell bigint, total double, n bigint").groupBy("cell").agg((F.sum("total") / F.sum("n")).alias("v"))
    out = np.zeros(size * size)
    for r in cells.collect():  # as many as the basis has pairs of vectors
        out[r.cell] = r.v
    return out.reshape(size, size)


@dataclass
class Whitening:
    """Mean, components (columns, by falling variance) and their variances, of ``count`` vectors with these sums."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.count, 1)

    @classmethod
    def fitted(cls, rows: DataFrame, most: int = 16) -> Whitening | None:
        """From a column of vectors of one length; None without rows. Components without variance are left out."""
        spectra = saved(rows.mapInArrow(_grown, _SPECTRUM), "spectra")
        left = spectra.count()
        if not left:
            return None
        while left > 1:
            left = -(-left // _JOINED)
            spectra = saved(spectra.repartition(left).mapInArrow(_united, _SPECTRUM), "spectra")
            left = spectra.count()
        found = spectra.first()
        count, size = int(found["count"]), len(found["mean"])
        name = rows.columns[0]
        sums = rows.select(F.posexplode(name).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s")).orderBy("at").collect()
        sums = np.array([r.s for r in sums], np.int64)
        # The updates' small errors leave the basis complete, so the problem projected on it has the exact solution.
        basis, _ = np.linalg.qr(np.array(found["vectors"]).reshape(size, size))
        variances, turned = np.linalg.eigh(second_moments(rows, sums / count, basis))
        components = (basis @ turned)[:, ::-1]
        variances, total = variances[::-1], float(variances.sum())
        use = int((variances[:most] > 1e-12 * max(total, 1e-300)).sum())
        return cls(count, sums, components[:, :use], variances[:use], total)

    @property
    def basis(self) -> np.ndarray:
        """Projections on these columns have variance one."""
        return self.components / np.sqrt(self.variances)

    def whitened(self, vector: Column | str) -> Column:
        """The centred vector's projections, each divided by its component's deviation."""
        centre, basis = self.mean, self.basis

        def project(column: pa.Array) -> pa.Array:
            out = (_matrix(column) - centre) @ basis if len(column) else np.zeros((0, basis.shape[1]))
            return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1, dtype=np.int32) * basis.shape[1]), pa.array(out.ravel()))

        return F.arrow_udf(project, "array<double>")(vector)

    def deviation(self, vector: Column | str) -> Column:
        """The exact sum of (count x - sum)**2 over a vector's entries; null if it needs more than 64 bits."""
        count, sums = self.count, self.sums

        def squared(column: pa.Array) -> pa.Array:
            rows = _matrix(column) if len(column) else np.zeros((0, len(sums)), np.int64)
            rough = ((rows.astype(float) * count - sums) ** 2).sum(1)
            out = ((rows * count - sums) ** 2).sum(1)
            return pa.array(out, mask=rough > 9.2e18)

        return F.arrow_udf(squared, "bigint")(vector)


def whitened_embeddings(embeddings: DataFrame, *, vector: str = "embedding", key: str = "vec_id", most: int = 16) -> DataFrame:
    """A row for each usable vector and component: its whitened value and how good the whitening is.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are those
    of another length than most. Equal vectors count once in the fit but are all returned.
    Columns: vec_id, component (from 1, by falling variance), n (vectors fitted), deviation,
    whitened, explained (the component's share of the variance), identity_error (the largest
    error of the whitened vectors' covariance). Vectors without any variance give no rows.
    """
    rows = embeddings.where(usable(vector) & (F.size(vector) > 0)).select(F.col(key).alias("vec_id"), on_grid(vector).alias("x"))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("x") == (sizes.size if sizes else 0))
    fit = saved(rows.select("x").distinct(), "distinct-vectors")
    model = Whitening.fitted(fit, most)
    if model is None or not len(model.variances):
        return rows.sparkSession.createDataFrame([], f"vec_id {embeddings.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    error = float(np.abs(second_moments(fit, model.mean, model.basis) - np.eye(len(model.variances))).max())
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    out = rows.select("vec_id", model.deviation("x").alias("deviation"), F.posexplode(model.whitened("x")).alias("at", "whitened"))
    return out.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
