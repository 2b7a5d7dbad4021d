"""Whitens embeddings: centred, projected on their principal components and scaled to unit variance.

Sums and covariances are added up in Spark tasks; the driver only sees one row per dimension. There
the eigenvectors are found in single precision and then corrected by matrix products in extended
precision, after Ogita and Aishima: each step about doubles the number of right digits.
Eigenvalues that a step can't tell apart form a cluster, whose small matrix is solved by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caisse.sources.tables import read_table

SCALE, SHIFT, LARGEST = 1024, 100_000, 2.0**40
WIDE = np.longdouble


def _fixed_point(lists: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of ``size`` entries, and their entries as whole numbers."""
    lists = lists.cast(pa.large_list(pa.float64()))
    rows = np.flatnonzero(lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)
    values = lists.take(pa.array(rows)).flatten().fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
    good = (np.abs(values) < LARGEST).all(axis=1)
    return rows[good], np.floor(SCALE * values[good]).astype(np.int64) + SHIFT


def _added_up(vectors: DataFrame, compute: Callable[[pa.Array], dict[int, np.ndarray]], kind: type) -> dict[int, np.ndarray]:
    """Sums of the numbered arrays that ``compute`` returns for each batch: within tasks first, then by number."""
    schema = "number int, sums binary"

    def add(pieces: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for number, sums in pieces:
            totals[number] = totals[number] + sums if number in totals else sums
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["number", "sums"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(piece for batch in batches for piece in compute(batch["vector"]).items())

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add((n, np.frombuffer(s, kind)) for batch in batches for n, s in zip(batch["number"].to_pylist(), batch["sums"].to_pylist()))

    rows = vectors.select("vector").mapInArrow(within, schema).repartition("number").mapInArrow(across, schema)
    return {r["number"]: np.frombuffer(r["sums"], kind) for r in rows.collect()}


def _sums(lists: pa.Array) -> dict[int, np.ndarray]:
    """For each length, the number of usable vectors and the sum of each entry."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    found = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        values = _fixed_point(lists, size)[1]
        found[size] = np.concatenate([[len(values)], values.sum(axis=0)])
    return found


def _rows_of(matrix: np.ndarray) -> dict[int, np.ndarray]:
    return dict(enumerate(matrix))


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns) of a symmetric matrix, from rough ``vectors``, in extended precision."""
    matrix, vectors = matrix.astype(WIDE), vectors.astype(WIDE)
    size, norm = len(matrix), np.linalg.norm(matrix.astype(float)) or 1.0
    for _ in range(steps):
        # Both must be symmetric to the last digit, or small gaps blow up the difference.
        unlike = _symmetric(np.eye(size, dtype=WIDE) - vectors.T @ vectors)
        turned = _symmetric(vectors.T @ matrix @ vectors)
        values = np.diag(turned) / (1 - np.diag(unlike))
        error = np.abs(turned - np.diag(values)).max() + norm * np.abs(unlike).max()
        if error <= 64 * size * np.finfo(WIDE).eps * norm:
            break
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= 2 * size * error
        correction = np.where(close, unlike / 2, (turned + values[None, :] * unlike) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ correction
        order = np.argsort(values)
        for cluster in np.split(order, np.flatnonzero(~close[order[1:], order[:-1]]) + 1):
            if len(cluster) > 1:
                vectors[:, cluster] = _solve_cluster(matrix, vectors[:, cluster])
    order = np.argsort(-values)
    vectors = vectors[:, order]
    return values[order], vectors / np.sqrt((vectors**2).sum(axis=0))


def _symmetric(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _solve_cluster(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Turn the basis of a cluster's space to its eigenvectors: their mean eigenvalue is taken off, so small gaps count."""
    small = _symmetric(basis.T @ matrix @ basis)
    small = small - np.eye(len(small), dtype=WIDE) * (np.trace(small) / len(small))
    return basis @ np.linalg.eigh((small / (np.abs(small).max() or 1)).astype(float))[1].astype(WIDE)


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors (columns)."""
    scale = np.abs(covariance).max() or 1.0
    rough = np.linalg.eigh((covariance / scale).astype(np.float32))[1]
    return refine_eigenvectors(covariance, rough)


def whiten(vectors: DataFrame, column: str = "embedding", keep: str = "vec_id", components: int = 8) -> DataFrame:
    """A row for each usable vector and component: ``keep``, ``component`` (from 1, by falling variance) and ``whitened``.

    Also returned: ``n``, the number of vectors; ``deviation``, n squared times the vector's squared distance
    from the mean, exact (null beyond 64 bits); ``explained``, the component's share of the variance; and
    ``identity_error``, how far the covariance of all whitened values is from the identity.

    Entries are taken as whole numbers, ``floor(1024 * entry) + 100000``. Vectors that are null or empty, or
    hold null, non-finite or huge entries (2**40 or more) are left out, and so are those of another length than
    most have. Components without variance are left out: equal vectors give no rows. Repeated rows count each time.
    """
    source = vectors.select(F.col(keep).alias("kept"), F.col(column).alias("vector"))
    schema = T.StructType([
        T.StructField(keep, vectors.schema[keep].dataType), T.StructField("component", T.IntegerType()), T.StructField("n", T.LongType()),
        T.StructField("deviation", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error"))])
    sums = _added_up(source, _sums, np.int64)
    size = max(sums, key=lambda s: (sums[s][0], s), default=0)
    if not size or not sums[size][0]:
        return vectors.sparkSession.createDataFrame([], schema)
    n, total = int(sums[size][0]), sums[size][1:]
    whole, rest = np.divmod(total, n)

    def centred(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Distances from the mean: whole parts are subtracted first, so that no digits are lost."""
        rows, values = _fixed_point(lists, size)
        return rows, (values - whole) - rest / n

    def products(lists: pa.Array) -> dict[int, np.ndarray]:
        values = centred(lists)[1]
        return _rows_of(values.T @ values)

    found = _added_up(source, products, np.float64)
    covariance = np.array([found[k] for k in range(size)]) / n
    variances, axes = principal_components(covariance)
    used = [k for k in range(min(components, size)) if variances[k] > size * np.finfo(float).eps * np.trace(covariance)]
    if not used:
        return vectors.sparkSession.createDataFrame([], schema)
    project = (axes[:, used] / np.sqrt(variances[used])).astype(float)
    explained = (variances[used] / np.trace(covariance)).astype(float)

    def whitened_products(lists: pa.Array) -> dict[int, np.ndarray]:
        values = centred(lists)[1] @ project
        return _rows_of(np.vstack([values.T @ values, values.sum(axis=0)]))

    found = _added_up(source, whitened_products, np.float64)
    mean = found[len(used)] / n
    spread = np.array([found[k] for k in range(len(used))]) / n - np.outer(mean, mean)
    identity_error = float(np.abs(spread - np.eye(len(used))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = centred(batch["vector"])
            if not len(places):
                continue
            exact = _deviations(_fixed_point(batch["vector"], size)[1], n, total)
            each = len(used)
            yield pa.RecordBatch.from_arrays([
                batch["kept"].take(pa.array(np.repeat(places, each))), pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(places))),
                pa.array(np.full(each * len(places), n)), pa.array([d for d in exact for _ in range(each)], pa.int64()),
                pa.array((values @ project).ravel()), pa.array(np.tile(explained, len(places))), pa.array(np.full(each * len(places), identity_error))], schema.names)

    return source.mapInArrow(rows, schema)


def _deviations(values: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Exact sums of squares of ``n * values - total``, in Python's integers where 64 bits might not do."""
    rough = ((values.astype(float) * n - total) ** 2).sum(axis=1)
    if len(rough) and rough.max() < 2.0**62 and np.abs(values).max() * float(n) < 2.0**62:
        return ((values * n - total) ** 2).sum(axis=1).tolist()
    sums = (((values.astype(object) * n - total.astype(object)) ** 2).sum(axis=1)).tolist()
    return [s if s < 1 << 63 else None for s in sums]


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its first eight whitened components."""
    return whiten(read_table(spark, folder, "embeddings"))
