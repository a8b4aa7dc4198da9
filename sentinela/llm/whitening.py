"""Whitening of embeddings: coordinates along the leading components with unit variance.

Vectors are held as fixed-point numbers, so sums over all of them are exact and
do not depend on how rows are spread over tasks. Each task adds up the products
of its own centred vectors; only a matrix of dimension by dimension comes to the
driver, where the components are found and sent back to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sentinela.llm.eigen import leading_components

# Directions with less variance than this share of the largest are rounding noise and have no component.
LEAST_VARIANCE = 1e-10
LARGEST_LONG = 2.0**63 - 1


def fixed_point(embeddings: DataFrame, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``vector``: every entry in whole ``steps``-ths of one, rounded down, plus ``offset``.

    Rows whose embedding is null, or holds a null or a number that is not finite, are left out.
    """
    entries = F.col("embedding").cast("array<double>")
    whole = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(whole).select(
        "vec_id", F.transform(entries, lambda c: F.floor(c * steps) + F.lit(offset).cast("bigint")).alias("vector")
    )


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _total(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``measure`` over all vectors. Tasks add up their own batches first; the result has a fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_rows(batch.column(0), size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "part": total.ravel()})

    parts = vectors.select("vector").mapInArrow(run, f"place bigint, part {kind}")
    found = parts.groupBy("place").agg(F.sum("part").alias("total")).toPandas().sort_values("place")
    return found["total"].to_numpy()


def whitened(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Every vector along the leading principal components, scaled to unit variance.

    ``vectors`` has ``vec_id`` and an array of whole numbers ``vector``, as
    ``fixed_point`` makes them. Returns one row per vector and component, the
    strongest first: ``vec_id``, ``component`` from 1, ``n`` (number of vectors),
    ``deviation`` (the exact sum of squares of n times the vector minus the sum of
    all), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest entry by which the covariance of the result
    differs from the identity.

    Rows that repeat a ``vec_id`` are projected each. Vectors of another length
    than most are left out. Directions in which the vectors do not vary have no
    component, so a table without rows, or with equal rows only, gives no rows.
    """
    schema = StructType(
        [
            vectors.schema["vec_id"],
            *StructType.fromDDL(
                "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
            ),
        ]
    )
    nothing = vectors.sparkSession.createDataFrame([], schema)
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None or usual["size"] == 0:
        return nothing
    size, n = usual["size"], usual["count"]
    vectors = vectors.where(F.size("vector") == size)

    sums = _total(vectors, size, lambda x: x.sum(axis=0), "bigint")
    # The nearest whole number is taken off first: differences and their products are then exact.
    centre = np.array([(2 * int(s) + n) // (2 * n) for s in sums], np.int64)
    rest = np.array([(int(s) - int(c) * n) / n for s, c in zip(sums, centre)])

    def products(x: np.ndarray) -> np.ndarray:
        apart = (x - centre).astype(np.float64)
        return apart.T @ apart

    covariance = _total(vectors, size, products, "double").reshape(size, size) / n - np.outer(rest, rest)
    values, axes = leading_components(covariance, min(components, size))
    strong = values > LEAST_VARIANCE * values[0]
    if not strong.any():
        return nothing
    values, axes = values[strong], axes[strong]
    explained = values / np.trace(covariance)
    projection = vectors.sparkSession.sparkContext.broadcast((axes / np.sqrt(values)[:, None]).T)

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ projection.value

    def spread(x: np.ndarray) -> np.ndarray:
        y = project(x)
        return np.concatenate([y.sum(axis=0)[None], y.T @ y])

    mean, *squares = _total(vectors, size, spread, "double").reshape(len(values) + 1, -1) / n
    error = float(np.abs(np.array(squares) - np.outer(mean, mean) - np.eye(len(values))).max())
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1), size)
            rows, k = len(x), len(values)
            if rows and (np.square((x.astype(np.float64) * n - sums)).sum(axis=1) >= LARGEST_LONG).any():
                raise OverflowError("the deviation of a vector does not fit a long")
            deviation = np.square(x * n - sums).sum(axis=1)
            made = [
                np.tile(np.arange(1, k + 1, dtype=np.int32), rows), np.full(rows * k, n), np.repeat(deviation, k),
                project(x).ravel(), np.tile(explained, rows), np.full(rows * k, error),
            ]
            owner = batch.column(0).cast(arrow.types[0]).take(pa.array(np.repeat(np.arange(rows), k)))
            yield pa.RecordBatch.from_arrays([owner, *map(pa.array, made)], schema=arrow)

    return vectors.select("vec_id", "vector").mapInArrow(run, schema)
