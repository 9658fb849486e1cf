"""K-means clustering in whole numbers, with most distances ruled out by a short projection.

Vectors are rotated onto their principal axes. Of each vector its whole-number
components are stored, its coordinates on the leading axes and the length of the
rest. For a vector and a centroid, the squared distance of the leading coordinates
plus the squared difference of the rests is never more than their real squared
distance. Centroids whose bound exceeds the distance to a likely centroid are
ruled out; the others are compared exactly, in whole numbers. So the rotation
decides how much is computed, but never the result.

A round sends one small sum per task, cluster and component; vectors stay where
they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ridelake.llm.storage import written

AXES = 12
BATCH = 8192


def whole_vectors(vectors: DataFrame, key: str, values: str, size: int, scale: int) -> DataFrame:
    """``id`` and ``parts`` (floor of each component times ``scale``) of vectors with ``size`` finite components."""
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = vectors.where((F.size(values) == size) & finite)
    parts = F.transform(values, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return kept.select(F.col(key).alias("id"), parts.alias("parts"))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def principal_axes(rows: DataFrame, size: int, axes: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of all ``parts`` and the ``axes`` directions in which they vary most, as columns."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A constant component makes sums and the count part of the same matrix.
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            parts = _matrix(batch.column("parts"), size).astype(float)
            parts = np.hstack([parts, np.ones((len(parts), 1))])
            total += parts.T @ parts
        row, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["i", "j", "x"])

    summed = rows.select("parts").mapInArrow(moments, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x").alias("x"))
    total = np.zeros((size + 1, size + 1))
    for i, j, x in summed.collect():  # (size + 1) squared rows at most
        total[i, j] = x
    n = max(total[size, size], 1)
    mean = total[size, :size] / n
    _, directions = np.linalg.eigh(total[:size, :size] / n - np.outer(mean, mean))
    return mean, directions[:, ::-1][:, :axes]


def _rotated(parts: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates on the axes and the length of what they leave out."""
    moved = parts - mean
    leading = moved @ axes
    return leading, np.sqrt(np.maximum((moved**2).sum(axis=1) - (leading**2).sum(axis=1), 0))


def nearest(
    parts: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotated: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smallest of equally near ones) and the squared distance."""
    bounds = ((leading[:, None, :] - rotated[0]) ** 2).sum(axis=2) + (rest[:, None] - rotated[1]) ** 2
    every = np.arange(len(parts))
    likely = bounds.argmin(axis=1)
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[every, likely] = ((parts - centroids[likely]) ** 2).sum(axis=1)
    # Rounding may lift a bound by a tiny part of the lengths that went into it.
    size = (leading**2).sum(axis=1) + rest**2
    slack = 1 + 1e-9 * (size[:, None] + (rotated[0] ** 2).sum(axis=1) + rotated[1] ** 2)
    open_ = bounds <= distances[every, likely][:, None] + slack
    open_[every, likely] = False
    row, centroid = np.nonzero(open_)
    distances[row, centroid] = ((parts[row] - centroids[centroid]) ** 2).sum(axis=1)
    number = distances.argmin(axis=1)
    return number, distances[every, number]


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    values: str = "embedding",
    size: int = 64,
    scale: int = 1024,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 3,
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector to one of ``clusters`` centroids.

    Returns the vectors (``key``, ``cluster`` and ``distance``, the squared one) and
    the centroids (``cluster``, ``centroid``, ``members``, and ``inertia``, the sum of
    its members' distances).

    Only vectors with exactly ``size`` components take part, none of them NULL or
    not finite; a component x counts as floor(``scale`` * x). Distances are exact
    while components stay below 2**27. The first centroids are the vectors whose
    ``<seed>:<key>`` has the smallest SHA-256 digests; fewer vectors make fewer
    centroids, and none give two empty tables. In each round every vector goes to
    its nearest centroid, the one with the smaller number if equally near, and each
    centroid moves to the floor of its members' mean; one without members stays.
    Repeated vectors count each time.
    """
    whole = whole_vectors(vectors, key, values, size, scale)
    mean, axes = principal_axes(whole, size, min(AXES, size))

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = _rotated(_matrix(batch.column("parts"), size), mean, axes)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rest) + 1, dtype=np.int32) * axes.shape[1]), leading.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(rest)], ["id", "parts", "leading", "rest"])

    rows = written(whole.mapInArrow(rotate, whole.select("id", "parts").schema.add("leading", ArrayType(DoubleType())).add("rest", "double")), "vectors")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = rows.select("parts").orderBy(digest, "parts").limit(clusters).collect()
    centroids = np.array([r["parts"] for r in first], np.int64).reshape(-1, size)

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        rotated = _rotated(centroids, mean, axes)
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            parts = _matrix(part.column("parts"), size)
            leading = _matrix(part.column("leading"), axes.shape[1])
            yield part, parts, *nearest(parts, leading, part.column("rest").to_numpy(), centroids, rotated)

    def totals(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums of the members' components, their number and their distances, for each centroid."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), size + 2), np.int64)
            for batch in batches:
                for _, parts, number, distance in assigned(batch, centroids):
                    for k in np.unique(number):
                        own = number == k
                        total[k] += [*parts[own].sum(axis=0), own.sum(), distance[own].sum()]
            k, column = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(k), pa.array(column), pa.array(total[k, column])], ["k", "i", "x"])

        sums = rows.mapInArrow(add, "k long, i long, x long").groupBy("k", "i").agg(F.sum("x").alias("x"))
        total = np.zeros((len(centroids), size + 2), np.int64)
        for k, i, x in sums.collect():  # clusters * (size + 2) rows at most
            total[k, i] = x
        return total[:, :size], total[:, size], total[:, size + 1]

    for _ in range(rounds if len(centroids) else 0):
        sums, members, _ = totals(centroids)
        centroids = np.where(members[:, None] > 0, sums // np.maximum(members, 1)[:, None], centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, number, distance in assigned(batch, centroids):
                columns = [part.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    schema = rows.select("id").schema.add("cluster", "integer").add("distance", "long")
    _, members, inertia = totals(centroids) if len(centroids) else (None, [], [])
    found = [(k, c.tolist(), int(members[k]), int(inertia[k])) for k, c in enumerate(centroids)]
    table = vectors.sparkSession.createDataFrame(found, "cluster int, centroid array<long>, members long, inertia long")
    return rows.mapInArrow(assign, schema).withColumnRenamed("id", key), table
