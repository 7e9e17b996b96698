"""Intermediate tables and Arrow row functions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from probelake.session import workspace

ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
}
# Rows converted to Python objects at a time.
ROWS = 512


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared job folder and read it back: lineage ends there, and Spark knows its size."""
    path = f"{workspace(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, ids: DataFrame, job: str) -> DataFrame:
    """``docs`` but for the rows whose doc_id is among ``ids``; rows without an id stay.

    The ids are written first, so that Spark knows their size and shuffles the
    texts only where there are too many to send to every task.
    """
    gone = saved(ids.select(ids[0].alias("gone")).where("gone IS NOT NULL").distinct(), job)
    return docs.join(gone, docs["doc_id"] == gone["gone"], "left_anti")


def map_rows(df: DataFrame, columns: list, make: Callable[[], Callable[..., Iterable[tuple]]],
             schema: dict[str, str]) -> DataFrame:
    """Apply a Python function to every row in Arrow batches.

    ``make()`` runs once per task and returns the function; that gets the
    values of ``columns`` and returns any number of output rows.
    """
    types = list(schema.values())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                rows = [row for values in zip(*(c.to_pylist() for c in part.columns)) for row in function(*values)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values, ARROW[kind]) for values, kind in zip(zip(*rows), types)], list(schema))

    return df.select(*columns).mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in schema.items()))


def _packer() -> Callable[..., Iterable[tuple]]:
    coder = zstandard.ZstdCompressor(level=1)
    return lambda doc_id, text: [(doc_id, coder.compress((text or "").encode("utf-8", "replace")))]


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id, packed``: whole texts in UTF-8, compressed to go through a shuffle; null is empty."""
    return map_rows(docs, ["doc_id", "text"], _packer, {"doc_id": "bigint", "packed": "binary"})
