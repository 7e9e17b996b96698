"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random (sign flips and fast Hadamard transforms, three
times) and hashed to the axis it lies nearest to.  A bucket is a pair of such
axes; every vector is also put into the buckets next in line, so that pairs
near a border meet.  Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.components import components
from probelake.llm.linking import links, shared_buckets
from probelake.llm.tables import map_rows, saved
from probelake.llm.words import mix

COSINE = 0.93
# Each table has two rotations and three buckets per vector.
TABLES = 6


def _rotated(vector: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The vector under each random rotation: rounds of sign flips and Hadamard transforms."""
    x = np.broadcast_to(vector, signs.shape[1:])
    for flips in signs:
        x, half = x * flips, 1
        while half < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), -1)
            half *= 2
    return x


def _hasher(tables: int, dtype: str) -> Callable[..., Iterable[tuple]]:
    signs = {}

    def codes(vec_id: int, label: int | None, values: list | None) -> list[tuple]:
        vector = np.array([np.nan if v is None else v for v in values or ()], dtype=dtype) + 0
        exact = vector.astype(np.float64)
        if label is None or not np.isfinite(exact).all() or not exact.any():
            return [(vec_id, None, None, None)]
        width = 1 << max(1, (len(vector) - 1).bit_length())
        if width not in signs:
            signs[width] = np.random.default_rng(width).choice((-1.0, 1.0), (3, 2 * tables, width))
        turned = _rotated(np.pad(exact / np.abs(exact).max(), (0, width - len(vector))), signs[width])
        near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :2]
        axes = (2 * near + (np.take_along_axis(turned, near, axis=1) < 0)).astype(np.uint64)
        a, b = axes[::2], axes[1::2]
        group = np.uint64(xxhash.xxh64_intdigest(f"{label}:{len(vector)}"))
        buckets = [mix(mix(mix(np.arange(tables, dtype=np.uint64) ^ group) ^ x) ^ (y + np.uint64(1 << 40)))
                   for x, y in ((a[:, 0], b[:, 0]), (a[:, 1], b[:, 0]), (a[:, 0], b[:, 1]))]
        data = vector.tobytes()
        key = xxhash.xxh64_intdigest(data, seed=int(group) & 0xFFFFFFFF) - 2**63
        return [(vec_id, key, np.concatenate(buckets).view(np.int64).tolist(), data)]

    return codes


def _close(cosine: float, dtype: str, data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of vectors with at least the given cosine, in double precision."""
    vectors = np.frombuffer(b"".join(data), dtype=dtype).reshape(len(data), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.nonzero(np.triu(vectors @ vectors.T >= cosine, 1))


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of (vec_id, embedding, label).

    Only vectors with equal labels and lengths are compared.  ``n_links``
    counts the other rows found with at least the given cosine, and
    ``component_id`` is the smallest id reachable over links.  Equal vectors
    are compared once.  Vectors that are null, zero or hold null or non-finite
    values, and rows without a label or an id, are linked to nothing.
    """
    dtype = "f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "f8"
    hashed = saved(map_rows(vectors, ["vec_id", "label", "embedding"], partial(_hasher, tables, dtype), {
        "vec_id": "bigint", "key": "bigint", "codes": "array<bigint>", "data": "binary"}), "vector-buckets")
    known = hashed.where("key IS NOT NULL AND vec_id IS NOT NULL")
    first = saved(known.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                                           F.first("codes").alias("codes"), F.first("data").alias("data")), "vector-classes")
    shared = shared_buckets(first.select("id", F.lit(1).alias("load"), F.explode("codes").alias("code")))
    rows = first.drop("codes").join(shared, "id")
    found = saved(links(rows, partial(_close, cosine, dtype)), "vector-links")
    joined = components(found.select(F.col("id").alias("src"), F.col("peer").alias("dst")))
    count = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = saved(first.join(count, "id", "left").join(joined, "id", "left").select(
        F.col("key").alias("its"), F.coalesce("component", "id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")), "vector-components")
    same = (F.col("key") == F.col("its")) & F.col("vec_id").isNotNull()
    component = F.coalesce("component", "vec_id")
    return hashed.select("vec_id", "key").join(result, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
