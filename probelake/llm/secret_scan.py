"""Credentials in text, judged by who else holds them.

Patterns find candidate spans.  The value of each is hashed, and the hashes
are counted over the whole corpus by distinct owner and repository: a value
that many owners share, or one owner repeats in many repositories, is a copied
example; one that few hold and that looks random is a live credential.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from hashlib import sha256
from math import log2

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.tables import map_rows, saved

# kind: (pattern, group that holds the value, least length of the value)
BASE = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
ADDED = {
    "code_host": (r"gh[opsur]_[A-Za-z0-9]{36,}", 0, 40),
    "chat": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    "signed": (r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+", 0, 30),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+[A-Za-z0-9+/=\s]{40,}", 0, 60),
}
# A value held by at least this many distinct owners is a copied example.
SHARED_BY = 3
# So is one that stands in at least this many repositories, whoever owns them.
COPIED_TO = 10
# Bits of entropy per character below which a value looks like a word or a placeholder.
LEAST_ENTROPY = 2.5


def _entropy(value: str) -> float:
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())


def _finder() -> Callable[..., Iterable[tuple]]:
    kinds = list(BASE) + list(ADDED)
    patterns = [(re.compile(p, re.ASCII), group, least) for p, group, least in (BASE | ADDED).values()]

    def joined(spans: list[tuple]) -> str:
        return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end, *_ in spans)

    def find(doc_id: int, owner: str | None, text: str | None) -> list[tuple]:
        text, spans = text or "", []
        for kind, (pattern, group, least) in enumerate(patterns):
            for match in pattern.finditer(text):
                if len(match[group]) >= least:
                    spans.append((match.start(), kind, match.end(), *match.span(group)))
        spans.sort()
        base = [span for span in spans if span[1] < len(BASE)]
        count = Counter(span[1] for span in base)
        values = [text[start:end] for *_, start, end in spans]
        return [(doc_id, owner, count[0], count[1], count[2], sha256(joined(base).encode()).hexdigest(), joined(spans),
                 [xxhash.xxh64_intdigest(value) - 2**63 for value in values], [start for *_, start, _ in spans],
                 [end for *_, end in spans], [int(_entropy(value) >= LEAST_ENTROPY) for value in values])]

    return find


def _judged(docs: DataFrame, owner: Column, shared_by: int, copied_to: int) -> tuple[DataFrame, DataFrame]:
    """(one row per input row with its spans, one row per span with ``owners``, ``repositories`` and ``live``)."""
    found = map_rows(docs, ["doc_id", owner.cast("string").alias("owner"), "text"], _finder, {
        "doc_id": "bigint", "owner": "string", "n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint",
        "base_sha256": "string", "spans": "string", "values": "array<bigint>", "starts": "array<bigint>",
        "ends": "array<bigint>", "random": "array<bigint>"})
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = found.select("row", "doc_id", "owner", F.explode(F.arrays_zip("values", "starts", "ends", "random")).alias("s"))
    each = each.select("row", "doc_id", F.coalesce("owner", F.lit("")).alias("owner"), "s.*")
    held = (each.groupBy("values", "owner", "doc_id").agg(F.lit(1).alias("one"))
            .groupBy("values", "owner").agg(F.count("*").alias("documents"))
            .groupBy("values").agg(F.count("*").alias("owners"), F.sum("documents").alias("repositories")))
    judged = each.join(held, "values").withColumn("shared", (F.col("owners") >= shared_by) | (F.col("repositories") >= copied_to))
    judged = judged.withColumn("live", ~F.col("shared") & (F.col("random") == 1))
    return found, judged


def scan(docs: DataFrame, owner: Column, shared_by: int = SHARED_BY, copied_to: int = COPIED_TO) -> DataFrame:
    """Credential spans per row of (doc_id, text), each document being one repository of its ``owner``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds,
    ``base_sha256`` digests their kind:start:end list, ``spans`` lists all
    kinds.  ``n_live`` of the spans look live; ``n_shared`` are held by
    ``shared_by`` owners or more, or stand in ``copied_to`` repositories or more.  A null text counts as empty, rows without
    an owner as one owner; rows that repeat an id each get a result.
    """
    found, judged = _judged(docs, owner, shared_by, copied_to)
    verdict = judged.groupBy("row").agg(F.count_if("live").alias("n_live"), F.count_if("shared").alias("n_shared"))
    return found.join(verdict, "row", "left").select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans",
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_shared", F.lit(0)).alias("n_shared"))


def mask(docs: DataFrame, owner: Column, shared_by: int = SHARED_BY, copied_to: int = COPIED_TO, put: str = "[SECRET]") -> DataFrame:
    """``docs`` with the value of every live-looking credential replaced; all rows and columns stay.

    Overlapping spans are replaced as one.  ``n_chars`` follows the new text if
    there is such a column.  Rows without an id keep their text.
    """
    _, judged = _judged(docs, owner, shared_by, copied_to)
    live = judged.where("live AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("starts", "ends"))).alias("cuts"))
    live = saved(live, "live-secrets").select(F.col("doc_id").alias("key"), "cuts")
    # From the last span to the first, so that earlier positions hold.
    text = F.aggregate(F.reverse("cuts"), F.struct(F.col("row.text").alias("text"), F.lit(2**62).alias("edge")),
                       lambda done, cut: F.struct(
                           F.when(cut.ends <= done.edge, F.concat(
                               F.substring(done.text, F.lit(1), cut.starts.cast("int")), F.lit(put),
                               F.substring(done.text, (cut.ends + 1).cast("int"), F.length(done.text))))
                           .otherwise(F.concat(F.substring(done.text, F.lit(1), cut.starts.cast("int")),
                                               F.substring(done.text, (done.edge + 1).cast("int"), F.length(done.text))))
                           .alias("text"),
                           cut.starts.cast("long").alias("edge")), lambda done: done.text)
    rows = docs.select(F.struct("*").alias("row")).join(live, F.col("row.doc_id") == F.col("key"), "left")
    new = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(text)
    values = [new.alias(c) if c == "text" else
              F.when(F.col("cuts").isNull(), F.col(f"row.`{c}`")).otherwise(F.length(new).cast(docs.schema[c].dataType)).alias(c)
              if c == "n_chars" else F.col(f"row.`{c}`") for c in docs.columns]
    return rows.select(*values)
