"""Whitens embeddings: decorrelated components of unit variance, strongest first.

Tasks reduce the centred rows to triangular factors by QR decompositions, which never square the data as a
covariance matrix would. The last factor is made bidiagonal by Householder reflections; the dqds
algorithm finds its singular values, and twisted factorisations their directions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.storage import written

#: Values are whitened as whole numbers: this many steps to 1, counted from a base that keeps them positive.
STEPS, BASE = 64, 1_000_000
EPS = np.finfo(float).eps
FACTORS_AT_ONCE = 64


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a square matrix: the diagonal ``a`` and the superdiagonal ``b`` of a
    bidiagonal matrix B (``a`` is not negative), and an orthogonal ``v`` with r'r = v B'B v'."""
    r, d = r.copy(), len(r)
    v = np.eye(d)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection leaves only the first entry of ``x``."""
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for i in range(d):
        u = mirror(r[i:, i])
        r[i:, i:] -= 2 * np.outer(u, u @ r[i:, i:])
        if i < d - 2:
            u = mirror(r[i, i + 1 :])
            r[:, i + 1 :] -= 2 * np.outer(r[:, i + 1 :] @ u, u)
            v[:, i + 1 :] -= 2 * np.outer(v[:, i + 1 :] @ u, u)
    a, b = np.diag(r), np.diag(r, 1)
    return np.abs(a), np.copysign(1, a[:-1]) * b, v


def _shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds step: the squares of a bidiagonal matrix whose squared singular values are smaller by
    ``shift``. None if the shift exceeds the smallest of them."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    rest = q[0] - shift
    for i in range(len(e)):
        if rest < 0:
            return None
        new_q[i] = rest + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 1.0
        new_e[i] = e[i] * ratio
        rest = rest * ratio - shift
    if rest < 0:
        return None
    new_q[-1] = rest
    return new_q, new_e


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, falling, each to high relative accuracy."""
    q, e, total, found = a * a, b * b, 0.0, []
    while len(q):
        if len(q) == 1 or e[-1] <= EPS * EPS * (total + q[-1]) or e[-1] < np.finfo(float).tiny:
            found.append(total + q[-1])
            q, e = q[:-1], e[:-1]
            continue
        # A little under the smaller eigenvalue of the last two rows; a shift that is too large is retried.
        mean, product = (q[-2] + q[-1] + e[-1]) / 2, q[-2] * q[-1]
        shift = product / (mean + np.sqrt(max(mean * mean - product, 0.0))) if mean else 0.0
        while (step := _shifted(q, e, shift)) is None:
            shift = shift * (1 - 1e-3) if shift > 0.99 * q[-1] else shift / 4 if shift > EPS * q[-1] else 0.0
        q, e = step
        total += shift
    return np.sort(np.array(found))[::-1]


def twisted_vector(a: np.ndarray, b: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for a squared singular value.

    Factorises B'B - value from the top and from the bottom, and joins both where they fit best."""
    d, low, n = a * a, b / a[:-1], len(a)
    s, p = np.empty(n), np.empty(n)
    down, up = np.empty(n - 1), np.empty(n - 1)
    tiny = EPS * EPS * max(value, np.finfo(float).tiny)
    s[0], p[-1] = -value, d[-1] - value
    for i in range(n - 1):
        down[i] = d[i] * low[i] / ((s[i] + d[i]) or tiny)
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = d[i] / ((d[i] * low[i] ** 2 + p[i + 1]) or tiny)
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    twist = int(np.argmin(np.abs(s + p + value)))
    z = np.ones(n)
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal_axes(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of r'r, or as many as its rank, and their unit eigenvectors as columns."""
    scale = np.abs(r).max(initial=0.0)
    if not scale:
        return np.empty(0), np.empty((len(r), 0))
    r = r / scale
    values, axes = _principal_axes(r, count)
    noise = np.random.default_rng(0)
    # Many equal values can hide each other's directions. Any directions of their space will do: tell them apart.
    for _ in range(9):
        if np.abs((r @ axes).T @ (r @ axes) - np.diag(values)).max() <= 1e-9 * values[0]:
            break
        values, axes = _principal_axes(r + 1e-12 * noise.normal(size=r.shape), count)
    return values * scale**2, axes


def _principal_axes(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    a, b, v = bidiagonal(r)
    a = np.maximum(a, EPS * EPS)
    # Where B falls apart, its parts can have equal values; their vectors then are orthogonal as they are.
    cuts = [0, *(np.flatnonzero(np.abs(b) <= 4 * EPS * a.max()) + 1).tolist(), len(a)]
    parts = [(start, end, squared_singular_values(a[start:end], b[start : end - 1])) for start, end in zip(cuts, cuts[1:])]
    found = sorted(((value, start, end) for start, end, values in parts for value in values), reverse=True)
    found = [f for f in found[:count] if f[0] > 1e-22 * found[0][0]]
    axes = np.zeros((len(r), len(found)))
    for i, (value, start, end) in enumerate(found):
        axes[start:end, i] = twisted_vector(a[start:end], b[start : end - 1], value)
    return np.array([f[0] for f in found]), np.linalg.qr(v @ axes)[0]


def _whole_numbers(embedding: str):
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS) + BASE)


def _matrix(column: pa.Array, d: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, d)


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The first ``components`` whitened components of every usable row of ``vectors`` (``vec_id``, ``embedding``).

    Each entry c counts as floor(64 c) + 1,000,000. Rows are left out if their vector is null, empty, holds null
    or non-finite entries, or has another length than most. Returns per row and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (rows used), ``deviation`` (exact sum over dimensions of
    (n x - sum)^2; null if it doesn't fit 64 bits), ``whitened``, ``explained`` (share of the total variance)
    and ``identity_error`` (how far the covariance of all components is from the identity). Components
    without variance are left out, so a table of equal rows, or an empty one, gives no rows. Repeated rows
    count each; a null ``vec_id`` is kept; other columns are not read.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
    sizes = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d"))
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    most = sizes.first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    d, n = most["d"], most["count"]
    rows = usable.where(F.size("embedding") == d).select("vec_id", _whole_numbers("embedding").alias("x"))
    sums = np.array(rows.agg(*[F.sum(F.col("x")[i]) for i in range(d)]).first(), object)
    whole, part = (sums // n).astype(np.int64), (sums % n / n).astype(float)  # the mean, without rounding its whole part

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, d))
        for batch in batches:
            r = np.linalg.qr(np.vstack([r, _matrix(batch.column("x"), d) - whole - part]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_pydict({"r": [r.tobytes()]})

    def merged(factors: list[bytes]) -> np.ndarray:
        r = np.linalg.qr(np.vstack([np.zeros((d, d)), *(np.frombuffer(f).reshape(-1, d) for f in factors)]), mode="r")
        return r[:d]

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"r": [merged(table.column("r").to_pylist()).tobytes()]})

    factors = written(rows.select("x").mapInArrow(factor, "r binary"), "factors")
    while (count := factors.count()) > FACTORS_AT_ONCE:
        few = F.pmod(F.xxhash64("r"), F.lit(-(-count // FACTORS_AT_ONCE)))
        factors = written(factors.groupBy(few).applyInArrow(merge, "r binary"), "factors")
    r = merged([row["r"] for row in factors.collect()]) / np.sqrt(n)  # at most FACTORS_AT_ONCE, each d x d
    values, axes = principal_axes(r, components)
    axes = axes / np.sqrt(values)
    share = values / (r * r).sum()
    error = float(np.abs((r @ axes).T @ (r @ axes) - np.eye(len(values))).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch.column("x"), d)
            spread = n * (x - whole) - (sums % n).astype(np.int64)
            fits = (spread.astype(float) ** 2).sum(1) < 2**63
            deviation = pa.array((spread * spread).sum(1), mask=~fits)
            each = np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(each)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                "n": pa.array(np.full(len(each), n)),
                "deviation": deviation.take(pa.array(each)),
                "whitened": pa.array(((x - whole - part) @ axes).ravel()),
                "explained": pa.array(np.tile(share, len(batch))),
                "identity_error": pa.array(np.full(len(each), error)),
            })

    return rows.mapInArrow(project, schema)
