"""Whitening of vectors along their main directions, found by the Jacobi-Davidson method.

The covariance matrix is never formed.  All that the method needs are products of it
with a few vectors: every task centres its share of the rows and multiplies them twice,
and the shares are summed.  One such product serves all directions that are searched
for at once.

A small subspace is kept, in which the best approximations are found (Rayleigh-Ritz).
For each of them that is not yet exact, the correction equation, projected away from
all wanted directions, is solved by the minimal residual method, and the solution joins
the subspace.  An approximation whose residual has reached double precision is locked:
it stays, but is corrected no more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import written
from .vector_blocks import matrix, whole_vectors

#: Vectors are rounded down to multiples of one by this, so that their sums are exact.
STEPS = 256
INNER_STEPS, INNER_SHARE = 8, 0.1
OUTER_STEPS = 60
_EPSILON = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def _orthogonal(new: np.ndarray, held: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``held``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        new = new - held @ (held.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-8]
    return new


def _corrections(product: Product, wanted: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """For each value, the vector t orthogonal to ``wanted`` with the least residual of
    (A - value) t = -residual, over the Krylov spaces of up to ``INNER_STEPS`` products."""
    away = lambda x: x - wanted @ (wanted.T @ x)
    start = away(-residuals)
    sizes = np.linalg.norm(start, axis=0)
    k = len(values)
    bases = [start / np.maximum(sizes, np.finfo(float).tiny)]
    links = np.zeros((k, INNER_STEPS + 1, INNER_STEPS))
    for step in range(INNER_STEPS):
        new = away(product(bases[-1])) - bases[-1] * values
        for _ in range(2):
            for i, base in enumerate(bases):
                shared = (base * new).sum(axis=0)
                links[:, i, step] += shared
                new = new - base * shared
        length = np.linalg.norm(new, axis=0)
        links[:, step + 1, step] = length
        bases.append(new / np.maximum(length, np.finfo(float).tiny))
        right = np.zeros(step + 2)
        right[0] = 1
        steps = [np.linalg.lstsq(links[j, : step + 2, : step + 1], right, rcond=None)[0] for j in range(k)]
        left = [np.linalg.norm(links[j, : step + 2, : step + 1] @ steps[j] - right) for j in range(k)]
        if max(left) <= INNER_SHARE:
            break
    return sum(base * (sizes * [s[i] for s in steps]) for i, base in enumerate(bases[: len(steps[0])]))


def leading_pairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors, of the
    symmetric ``size`` x ``size`` matrix that ``product`` multiplies a few columns with."""
    wanted = min(wanted, size)
    most = 12 * wanted
    space = _orthogonal(np.random.default_rng(1).normal(size=(size, min(size, 2 * wanted))), np.zeros((size, 0)))
    image = product(space)
    for _ in range(OUTER_STEPS):
        values, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, images = space @ turn, image @ turn
        residuals = images[:, :wanted] - vectors[:, :wanted] * values[:wanted]
        open_ = np.linalg.norm(residuals, axis=0) > 16 * np.sqrt(size) * _EPSILON * values[0]
        if not open_.any() or space.shape[1] == size:
            return values[:wanted], vectors[:, :wanted]
        if space.shape[1] + wanted > most:
            space, image = vectors[:, : 2 * wanted], images[:, : 2 * wanted]
        new = _corrections(product, vectors[:, :wanted], values[:wanted][open_], residuals[:, open_])
        new = _orthogonal(new, space)
        if not new.shape[1]:
            new = _orthogonal(np.random.default_rng(2).normal(size=(size, wanted)), space)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"the leading eigenvectors did not converge in {OUTER_STEPS} steps")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = matrix(pa.chunked_array([batch.column("levels")]))
            yield pa.RecordBatch.from_pydict({"n": [len(rows)], "body": [rows.tobytes()]})


def _totals(blocks: DataFrame, size: int, share: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``share(rows)`` over all packed rows."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for body in batch.column("body"):
                total = total + share(np.frombuffer(body.as_buffer(), np.int64).reshape(-1, size))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    shares = blocks.select("body").mapInArrow(own, f"place long, total {kind}")
    return shares.groupBy("place").agg(F.sum("total").alias("total")).toArrow().sort_by("place")["total"].to_numpy()


def whitened(
    vectors: DataFrame, components: int = 4, steps: int = STEPS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``(id_col, component, n, deviation, whitened, explained, identity_error)`` for each row and
    component.

    Every entry is first rounded down to a multiple of 1 / ``steps`` and counted in those.
    Means and directions are those of the distinct vectors, ``n`` in number.
    ``whitened`` is a row's place along the component, in standard deviations from the
    mean; ``explained`` is the component's share of the whole variance; ``deviation`` is the
    exact squared distance from the mean times n squared (``decimal(38, 0)``);
    ``identity_error`` tells how far the whitened vectors' covariance is from the identity.

    Rows without an id, NULL and empty vectors, vectors with a NULL or non-finite entry
    or of another length than most are left out.  Repeated rows come back as often.
    Directions in which the vectors do not vary are no components, so a table with one
    distinct vector gives no rows.
    """
    level = F.transform("vector", lambda x: F.floor(x * steps))
    rows = written(whole_vectors(vectors, id_col, vector_col).select("id", level.alias("levels")), "levels")
    blocks = written(rows.select("levels").distinct().mapInArrow(_packed, "n long, body binary"), "packed-vectors")
    kind = f"{id_col} long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    n = blocks.agg(F.sum("n")).first()[0] or 0
    if n < 2:
        return vectors.sparkSession.createDataFrame([], kind)
    size = rows.select(F.size("levels")).first()[0]
    sums = _totals(blocks, size, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    def product(columns: np.ndarray) -> np.ndarray:
        def share(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)

        return _totals(blocks, size, share, "double").reshape(columns.shape) / n

    variance = _totals(blocks, size, lambda x: ((x - mean) ** 2).sum(axis=0), "double").sum() / n
    values, directions = leading_pairs(product, size, components)
    some = values > size * _EPSILON * variance
    values, directions = values[some], directions[:, some]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(pa.chunked_array([batch.column("levels")]))
                # Summed row by row: in a matrix product, equal rows may differ in their last bits.
                places = np.stack([((x - mean) * direction).sum(axis=1) for direction in scaled.T], axis=1)
                lists = pa.ListArray.from_arrays(np.arange(0, places.size + 1, places.shape[1], dtype=np.int32), places.ravel())
                yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "squares": (x * x).sum(axis=1), "cross": x @ sums, "places": lists})

    exact = lambda x: F.lit(str(x)).cast("decimal(38,0)")
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    # The sum of (n x - S)^2 over all entries, multiplied out.
    deviation = exact(n * n) * whole("squares") - exact(2 * n) * whole("cross") + exact(sum(int(s) ** 2 for s in sums))
    shares = F.array(*[F.lit(float(v / variance)) for v in values])
    return (
        rows.mapInArrow(placed, "id long, squares long, cross long, places array<double>")
        .select("id", deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("places").alias("k", "whitened"))
        .select(
            F.col("id").alias(id_col),
            (F.col("k") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, "k").alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
