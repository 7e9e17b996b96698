"""Near-duplicate texts by a chosen-path similarity join on word n-grams.

Texts with the same set of shingles are one class.  Each run splits the class
representatives by a shingle sampled from each set (the smallest under a
random hash that the path so far chooses), and splits large buckets again, up
to a depth.  Similar sets mostly sample the same shingles and stay together;
runs are repeated until a pair at the threshold is missed with a small chance
only.  Within a bucket every pair is compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from math import ceil, log

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.components import components
from probelake.llm.linking import links, shared_buckets
from probelake.llm.tables import map_rows, packed, saved, without
from probelake.llm.words import mix, plain, shingle_set

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3
# Buckets with more classes than this are split again.
BUCKET = 200
_HASHES = 64
_COLUMNS = 4096


def runs_needed(similarity: float, recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold, which survives a split with that chance, was met with ``recall``."""
    return ceil(log(1 - recall) / log(1 - similarity ** depth)) if similarity < 1 else 1


def _paths(runs: int, depth: int) -> Callable[..., Iterable[tuple]]:
    seeds = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def paths(doc_id: int, text: str | None) -> list[tuple]:
        shingles = shingle_set(plain(text), WORDS)
        if not len(shingles):
            return [(doc_id, None, 0, None)]
        sampled = np.array([((shingles ^ (seed >> np.uint64(7))) * seed).min() for seed in seeds])
        node, path = mix(np.arange(runs, dtype=np.uint64) + np.uint64(1 << 32)), []
        for _ in range(depth):
            node = mix(node ^ sampled[node % np.uint64(_HASHES)])
            path.append(node)
        key = mix(np.array([np.add.reduce(mix(shingles)) ^ np.uint64(len(shingles))]))
        return [(doc_id, int(key.view(np.int64)[0]), len(shingles), np.stack(path, axis=1).ravel().view(np.int64).tolist())]

    return paths


def _similar(similarity: float, data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of shingle sets, as upper halves of their hashes, with at least the given Jaccard similarity."""
    sets = [np.frombuffer(one, dtype=np.uint32) for one in data]
    sizes = np.array([len(one) for one in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), uses > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        holds = np.zeros((len(sets), min(_COLUMNS, int(shared.sum()) - start)), dtype=np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        common += holds @ holds.T
    i, j = np.nonzero(np.triu(common, 1))
    both = common[i, j].astype(np.float64)
    near = both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9
    return i[near], j[near]


def classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, depth: int = DEPTH,
            bucket: int = BUCKET) -> DataFrame:
    """``doc_id, class_id, component_id, n_links`` per row of (doc_id, text).

    ``class_id`` is the smallest id with the same set of five-word shingles,
    ``component_id`` the smallest one reachable over links, ``n_links`` the
    number of other rows with a Jaccard similarity of ``similarity`` or more.
    Words are taken unchanged; a text of fewer than five words is one shingle.
    Null and empty texts, and rows without an id, are linked to nothing.
    """
    runs = runs_needed(similarity, recall, depth)
    sketches = saved(map_rows(docs, ["doc_id", "text"], partial(_paths, runs, depth), {
        "doc_id": "bigint", "key": "bigint", "size": "bigint", "paths": "array<bigint>"}), "shingle-paths")
    known = sketches.where("key IS NOT NULL AND doc_id IS NOT NULL")
    first = saved(known.groupBy("key").agg(F.min(F.struct("doc_id", "size", "paths")).alias("f"), F.count("*").alias("copies"))
                  .select("key", "copies", F.col("f.doc_id").alias("id"), F.col("f.size").alias("load"), "f.paths"), "text-classes")
    codes = first.select("id", "load", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda run: F.slice("paths", run * depth + 1, depth))).alias("path"))
    codes = codes.withColumn("code", F.col("path")[0])
    for level in range(1, depth):
        large = saved(codes.groupBy("code").agg(F.count("*").alias("n")).where(F.col("n") > bucket)
                      .select(F.col("code").alias("large")), "large-buckets")
        codes = codes.join(large, F.col("code") == F.col("large"), "left").withColumn(
            "code", F.when(F.col("large").isNull(), F.col("code")).otherwise(F.col("path")[level])).drop("large")
    shared = saved(shared_buckets(codes.select("id", "code", "load")).join(first.select("id", "copies"), "id"), "shared-buckets")

    def sets() -> Callable[..., Iterable[tuple]]:
        decoder = zstandard.ZstdDecompressor()

        def halves(id: int, codes: list[int], parts: list[int], copies: int, text: bytes) -> list[tuple]:
            shingles = shingle_set(decoder.decompress(text).split(), WORDS)
            return [(id, copies, codes, parts, (shingles >> np.uint64(32)).astype(np.uint32).tobytes())]

        return halves

    rows = packed(docs).join(shared, F.col("doc_id") == F.col("id")).dropDuplicates(["id"])
    found = saved(links(map_rows(rows, ["id", "codes", "parts", "copies", "packed"], sets, {
        "id": "bigint", "copies": "bigint", "codes": "array<bigint>", "parts": "array<bigint>", "data": "binary"}),
        partial(_similar, similarity)), "text-links")
    joined = components(found.select(F.col("id").alias("src"), F.col("peer").alias("dst")))
    count = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = first.select("key", "id", "copies").join(count, "id", "left").join(joined, "id", "left").select(
        F.col("key").alias("its"), "id", F.coalesce("component", "id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    same = (F.col("key") == F.col("its")) & F.col("doc_id").isNotNull()
    return sketches.select("doc_id", "key").join(saved(result, "text-components"), same, "left").select(
        "doc_id", F.coalesce("id", "doc_id").alias("class_id"), F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest id of every near-duplicate group, and one row of every id.

    Rows without an id, and null or empty texts, stay.
    """
    groups = saved(classes(docs), "text-groups")
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    others = groups.where("doc_id <> component_id").select("doc_id")
    first = docs.join(saved(repeated.join(others, "doc_id", "left_anti"), "repeated-ids"), "doc_id", "left_semi")
    return without(docs, others.unionByName(repeated), "near-duplicates").unionByName(first.dropDuplicates(["doc_id"]))
