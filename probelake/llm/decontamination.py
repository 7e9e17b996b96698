"""Benchmark items inside long documents, by size-partitioned MinHash containment search.

The smallest value of a random hash over an item's shingles belongs to a
shingle that a document holds with probability equal to the containment, no
matter how long the document is.  Items are partitioned by the number of
their shingles; a document searches only the partitions that it is large
enough to contain, looks up their min-hashed shingles among its own, and
verifies each hit by exact shingle containment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial, reduce
from math import ceil, log

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.llm.tables import map_rows, saved
from probelake.llm.words import folded, mix, ngrams, shingle_set, word_hashes

WORDS = 5
CONTAINMENT = 0.8
# Chance that all min-hashes of an item miss a document at the threshold.
MISS = 1e-9
# Shingles of items that a task holds at a time; more items take further passes over the documents.
PASS_SHINGLES = 4_000_000
_FILTER_BITS = 20


def _probes(shingles: np.ndarray, threshold: float, miss: float) -> np.ndarray:
    """The shingles that are smallest under as many hash functions as ``miss`` asks for."""
    count = ceil(log(miss) / log(1 - threshold)) if threshold < 1 else 1
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64))
    return np.unique([shingles[np.argmin(mix(shingles ^ seed))] for seed in seeds])


def _searcher(held: dict[int, tuple[int, np.ndarray]], threshold: float, miss: float) -> Callable[..., Iterable[tuple]]:
    """Search for items, given as the number of words in a shingle and the shingles."""
    items = {item: shingles for item, (words, shingles) in held.items() if words == WORDS}
    short = defaultdict(lambda: defaultdict(list))
    for item, (words, shingles) in held.items():
        if words < WORDS:
            short[words][int(shingles[0])].append(item)
    partitions = defaultdict(lambda: defaultdict(list))
    for item, shingles in items.items():
        size_class = len(shingles).bit_length()
        for probe in _probes(shingles, threshold, miss):
            partitions[size_class][int(probe)].append(item)
    tables = []
    for size_class, probes in sorted(partitions.items()):
        values = np.array(sorted(probes), dtype=np.uint64)
        seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        seen[values >> np.uint64(64 - _FILTER_BITS)] = True
        tables.append((threshold * 2 ** (size_class - 1), seen, values, probes))

    def search(doc_id: int, text: str | None) -> list[tuple]:
        hashes = word_hashes(folded(text))
        shingles = ngrams(hashes, WORDS)
        first_bits, found = shingles >> np.uint64(64 - _FILTER_BITS), set()
        for least, seen, values, probes in tables:
            if len(shingles) < least:
                break
            near = shingles[seen[first_bits]]
            for hit in np.intersect1d(near, values) if len(near) else ():
                found.update(probes[int(hit)])
        own = np.unique(shingles) if found else shingles
        shares = ((item, float(np.isin(items[item], own).mean())) for item in sorted(found))
        whole = [item for words, known in short.items()
                 for hit in np.intersect1d(ngrams(hashes, words), np.array(list(known), dtype=np.uint64)) for item in known[int(hit)]]
        return [(doc_id, item, share) for item, share in shares if share >= threshold] + [(doc_id, item, 1.0) for item in whole]

    return search


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = CONTAINMENT, miss: float = MISS,
                    pass_shingles: int = PASS_SHINGLES, least_words: int = 1) -> DataFrame:
    """``doc_id, item_id, containment`` of every (item_id, text) item found in a (doc_id, text) row.

    Containment is the share of the item's distinct five-word shingles (lower
    case, without ASCII punctuation) that the document holds; one of fewer than five
    words is found where these stand in a row.  Items with fewer than
    ``least_words``, without words or without an id are never found.
    """
    def shingled() -> Callable[..., Iterable[tuple]]:
        def shingle(item: int, text: str | None) -> list[tuple]:
            words = folded(text)
            return [(item, min(len(words), WORDS), shingle_set(words, WORDS).view(np.int64).tolist())] if len(words) >= least_words else []

        return shingle

    sets = saved(map_rows(items.where("item_id IS NOT NULL").select("item_id", "text").distinct(), ["item_id", "text"],
                          shingled, {"item_id": "bigint", "words": "bigint", "shingles": "array<bigint>"})
                 .where(F.size("shingles") > 0), "benchmark-shingles")
    passes = ceil((sets.agg(F.sum(F.size("shingles"))).first()[0] or 0) / pass_shingles)
    found = []
    for k in range(max(1, passes)):
        part = sets.where(F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes))) == k).toPandas()
        held = {int(item): (int(words), np.array(shingles, dtype=np.int64).view(np.uint64))
                for item, words, shingles in zip(part.item_id, part.words, part.shingles)}
        found.append(map_rows(docs, ["doc_id", "text"], partial(_searcher, held, threshold, miss),
                              {"doc_id": "bigint", "item_id": "bigint", "containment": "double"}))
    return reduce(DataFrame.unionAll, found)
