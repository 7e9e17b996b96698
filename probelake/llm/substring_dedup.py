"""Passages that repeat anywhere in the corpus, by seed and extend.

A passage counts when a run of ``window`` words starts in two places.  The
seeds are winnowed anchors: of the word n-grams inside each window the one
with the smallest hash.  Equal windows have equal anchors, so only places
that share an anchor are looked at.  An anchor is extended both ways to the
whole stretch of windows it stands for; stretches that agree as a whole are
settled at once, and where they differ, one place of each is compared window
by window.  The union of the repeated windows is the maximal repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from hashlib import sha256

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.tables import map_rows, packed, saved
from probelake.llm.words import ngrams, plain, spans, word_hashes

WINDOW = 35
# Words of an anchor.
ANCHOR = 6


def _smallest(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every run of ``width`` values: the smallest, and its first and last position."""
    low, first = values, np.arange(len(values))
    last, reach = first, 1
    while reach < width:
        step = min(reach, width - reach)
        a, b = low[:-step], low[step:]
        first = np.where(b < a, first[step:], first[:-step])
        last = np.where(b <= a, last[step:], last[:-step])
        low, reach = np.minimum(a, b), reach + step
    return low, first, last


def _anchored(window: int) -> Callable[..., Iterable[tuple]]:
    def stretches(doc_id: int, text: str | None) -> list[tuple]:
        """Stretches of windows with one anchor: start, windows and repetition in one number, anchor, content."""
        hashes = word_hashes(plain(text))
        if len(hashes) < window:
            return []
        anchor, first, last = _smallest(ngrams(hashes, min(ANCHOR, window)), window - min(ANCHOR, window) + 1)
        start = np.concatenate(([0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1))
        count = np.diff(np.append(start, len(anchor)))
        inside = (np.minimum.reduceat(first, start) != np.maximum.reduceat(last, start)).astype(np.int64)
        content = spans(hashes, start, start + count + window - 1)
        return [(doc_id, start, count, inside, anchor[start].view(np.int64), content.view(np.int64))]

    return stretches


def _windows(window: int) -> Callable[..., Iterable[tuple]]:
    decoder = zstandard.ZstdDecompressor()

    def hashed(doc_id: int, text: bytes, first: list[int], count: list[int], places: list[int]) -> list[tuple]:
        hashes = word_hashes(decoder.decompress(text).split())
        start = np.concatenate([np.arange(a, a + n) for a, n in zip(first, count)])
        return [(doc_id, start, spans(hashes, start, start + window).view(np.int64), np.repeat(places, count))]

    return hashed


def _remover(window: int) -> Callable[..., Iterable[tuple]]:
    decoder = zstandard.ZstdDecompressor()

    def remove(doc_id: int, text: bytes, first: list[int] | None, count: list[int] | None) -> list[tuple]:
        words = decoder.decompress(text).split()
        if first:
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, np.array(first) + np.array(count) + window - 1, -1)
            kept = [word for word, covered in zip(words, np.cumsum(edges)) if not covered]
        else:
            kept = words
        text = b" ".join(kept)
        return [(doc_id, len(words), len(words) - len(kept), sha256(text).hexdigest(), text.decode("utf-8", "replace"))]

    return remove


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` per row of (doc_id, text).

    Removed is every word inside a run of ``window`` words that also starts
    elsewhere in the corpus, the same text included; all copies of a passage
    go.  Words are runs of anything but ASCII white space, joined by one space
    in what is kept.  Null texts have no words.  An id names one text: rows
    that repeat an id are copies of each other, and rows without one keep all.
    """
    found = saved(map_rows(docs.where("doc_id IS NOT NULL"), ["doc_id", "text"], partial(_anchored, window), {
        "doc_id": "bigint", "start": "array<bigint>", "count": "array<bigint>", "inside": "array<bigint>",
        "anchor": "array<bigint>", "content": "array<bigint>"}), "anchored-stretches")
    each = found.select("doc_id", F.explode(F.arrays_zip("start", "count", "inside", "anchor", "content")).alias("s"))
    each = each.select("doc_id", "s.*")
    # Seeds: anchors in two or more places, and whether their stretches differ.
    seeds = (each.groupBy("anchor").agg(F.count("*").alias("n"), F.max("inside").alias("again"),
                                        (F.min("content") != F.max("content")).alias("differ"))
             .where("n > 1 OR again = 1").select("anchor", (F.col("differ") | (F.col("again") == 1)).alias("open")))
    shared = saved(each.join(seeds, "anchor"), "shared-anchors")
    kinds = saved(shared.groupBy("anchor", "content").agg(
        F.count("*").alias("places"), F.first("open").alias("open"),
        F.min(F.struct("doc_id", "start", "count")).alias("at")), "stretch-kinds")
    # Stretches that occur as a whole elsewhere are repeated from end to end.
    whole = shared.join(kinds.where("places > 1").select("anchor", "content"), ["anchor", "content"]).select("doc_id", "start", "count")

    texts = packed(docs)
    compare = kinds.where("open").groupBy(F.col("at.doc_id").alias("its")).agg(
        F.collect_list(F.struct("at.start", "at.count", "places")).alias("s"))
    compare = texts.join(compare, F.col("doc_id") == F.col("its")).dropDuplicates(["doc_id"]).select(
        "doc_id", "packed", F.col("s.start").alias("start"), F.col("s.count").alias("count"), F.col("s.places").alias("places"))
    windows = saved(map_rows(compare, ["doc_id", "packed", "start", "count", "places"], partial(_windows, window), {
        "doc_id": "bigint", "start": "array<bigint>", "hash": "array<bigint>", "places": "array<bigint>"}), "open-windows")
    windows = windows.select("doc_id", F.explode(F.arrays_zip("start", "hash", "places")).alias("w")).select("doc_id", "w.*")
    again = windows.groupBy("hash").agg(F.sum("places").alias("n")).where("n > 1").select("hash")
    single = windows.where("places = 1").join(again, "hash").select("doc_id", "start", F.lit(1).cast("long").alias("count"))

    repeats = whole.unionByName(single).groupBy(F.col("doc_id").alias("its")).agg(
        F.collect_list(F.struct("start", "count")).alias("s"))
    rows = texts.join(repeats, F.col("doc_id") == F.col("its"), "left").select(
        "doc_id", "packed", F.col("s.start").alias("start"), F.col("s.count").alias("count"))
    return map_rows(rows, ["doc_id", "packed", "start", "count"], partial(_remover, window), {
        "doc_id": "bigint", "n_words": "bigint", "n_removed": "bigint", "kept_sha256": "string", "kept_text": "string"})
