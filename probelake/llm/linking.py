"""Links between rows that share a bucket, found without writing out pairs.

Rows of a bucket are compared with each other inside tasks.  A bucket of any
size is cut into parts of bounded size, and every pair of parts is a cell of
its own, so no task holds a whole large bucket.  A pair of rows that meets in
several buckets is counted in the one with the lowest code.  What leaves a
task is one row per linked row: its number of links, and a link towards the
smallest row it is connected to in the cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a part, and their total load in 8-byte values.
PART_ROWS, PART_LOAD = 800, 400_000
# Pairs whose bucket codes are compared at a time.
_PAIRS = 100_000


def shared_buckets(codes: DataFrame) -> DataFrame:
    """``id, codes, parts`` of the rows of (id, code, load) that share a bucket with another row."""
    parts = F.ceil(F.greatest(F.count("*") / PART_ROWS, F.sum("load") / PART_LOAD)).alias("parts")
    sizes = codes.groupBy("code").agg(parts, F.count("*").alias("n")).where("n > 1").select("code", "parts")
    shared = codes.join(sizes, "code").groupBy("id").agg(F.array_sort(F.collect_set(F.struct("code", "parts"))).alias("b"))
    return shared.select("id", F.col("b.code").alias("codes"), F.col("b.parts").alias("parts"))


def _first_met(code: int, codes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether ``code`` is the lowest that rows i and j share, for each pair."""
    earlier = np.where(codes < code, codes, np.iinfo(np.int64).max)
    width = int((codes < code).sum(axis=1).max(initial=0))
    first = np.ones(len(i), dtype=bool)
    for start in range(0, len(i) if width else 0, _PAIRS):
        a, b = earlier[i[start:start + _PAIRS], :width], earlier[j[start:start + _PAIRS], :width]
        for k in range(width):
            first[start:start + _PAIRS] &= ~((a[:, k:k + 1] == b) & (b < code)).any(axis=1)
    return first


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each of n rows is connected to by pairs (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def links(rows: DataFrame, linked: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``id, links, peer`` per linked row and cell of (id, copies, codes, parts, data).

    ``linked(data)`` returns the pairs i < j of positions that are linked.
    Summed up by id, ``links`` counts the linked rows, each as often as its
    ``copies``; (id, peer) are links that connect whatever is connected.
    """
    cells = (rows.select("id", "copies", "codes", "data", F.explode(F.arrays_zip("codes", "parts")).alias("bucket"))
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("bucket.parts")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bucket.parts") - 1)))
             .select(F.col("bucket.codes").alias("code"), F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high"), "part", "id", "copies", "codes", "data"))

    def compared(code: int, low: int, high: int, members: list[tuple]) -> pa.RecordBatch | None:
        members.sort(key=lambda row: row[1])
        part, ids, copies, codes, data = zip(*members)
        i, j = linked(list(data))
        if low != high:
            part = np.array(part)
            across = part[i] != part[j]
            i, j = i[across], j[across]
        if not len(i):
            return None
        table = np.full((len(ids), max(map(len, codes))), np.iinfo(np.int64).max)
        for row, own in zip(table, codes):
            row[:len(own)] = own
        first, copies = _first_met(code, table, i, j), np.array(copies)
        count = np.bincount(i[first], copies[j[first]], len(ids)) + np.bincount(j[first], copies[i[first]], len(ids))
        used, ids = np.union1d(i, j), np.array(ids)
        return pa.RecordBatch.from_pydict({"id": ids[used], "links": count[used].astype(np.int64),
                                           "peer": ids[_roots(len(ids), i, j)[used]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members = None, []
        for batch in batches:
            for code, low, high, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if (code, low, high) != cell:
                    if len(members) > 1 and (found := compared(*cell, members)):
                        yield found
                    cell, members = (code, low, high), []
                members.append(tuple(row))
        if len(members) > 1 and (found := compared(*cell, members)):
            yield found

    return (cells.repartition("code", "low", "high").sortWithinPartitions("code", "low", "high")
            .mapInArrow(run, "id bigint, links bigint, peer bigint"))
