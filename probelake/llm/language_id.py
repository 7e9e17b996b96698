"""Language identification by compression.

Each language is represented by a raw-content dictionary of sample text.  A
text is compressed with every dictionary, in blocks, and gets the language
whose dictionary makes it smallest.  When the two smallest sizes are too
close, the text is not accepted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import partial

import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probelake.llm.tables import map_rows
from probelake.llm.words import folded

# Sample texts per language, and characters taken of each: the bound of the fitted model.
SAMPLES, EXCERPT = 50, 500
# Slots per sample text; with this many, two of the chosen texts rarely share one.
_SLOTS = 64
BLOCK = 8000
# Bytes that the best language must save per input byte for a text to be accepted.
MIN_MARGIN = 0.001
# Put before short blocks, which would otherwise be stored without compression.
_CARRIER = b"x" * 64


def fit(labelled: DataFrame, samples: int = SAMPLES, excerpt: int = EXCERPT) -> dict[str, bytes]:
    """Dictionaries by language from a bounded sample of (text, lang) rows.

    The sample is the distinct texts of lowest hash, up to ``samples`` a
    language, so copies count once and reruns agree.  Rows with a null text or
    language are ignored.  Only hashes are shuffled; excerpts are read for the
    chosen.  Each language keeps one text per slot of the hash range before
    they are ranked, so a language of any size is ranked from few rows.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("key"))
    order = Window.partitionBy("lang").orderBy("key")
    slots = rows.groupBy("lang", F.pmod("key", F.lit(_SLOTS * samples)).alias("slot")).agg(F.min("key").alias("key"))
    chosen = slots.withColumn("place", F.row_number().over(order)).where(F.col("place") <= samples).select("lang", "key")
    # At most `samples` rows a language, each of two short values.
    texts = (rows.join(F.broadcast(chosen), ["lang", "key"]).groupBy("lang", "key")
             .agg(F.min(F.substring("text", 1, excerpt)).alias("text")))
    found = defaultdict(list)
    for row in texts.orderBy("lang", "key").collect():
        found[row.lang].append(b" ".join(_letters(row.text)))
    return {lang: b" ".join(parts) for lang, parts in found.items()}


def _letters(text: str | None) -> list[bytes]:
    return [word for word in folded(text) if not word.isdigit()]


def _classifier(model: dict[str, bytes], min_margin: float) -> Callable[..., Iterable[tuple]]:
    coders = {}
    for lang, content in sorted(model.items()):
        how = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY, window_log=16, hash_log=14, chain_log=14, search_log=3, min_match=4,
            write_content_size=False, write_dict_id=False)
        words = zstandard.ZstdCompressionDict(content.rjust(8, b" "), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=how)
        coders[lang] = zstandard.ZstdCompressor(dict_data=words, compression_params=how)

    def classify(doc_id: int, text: str | None) -> list[tuple]:
        if not coders or not text or not any(map(str.isalpha, text)):
            return [(doc_id, "und", 0.0, False)]
        data = b" " + b" ".join(_letters(text)) + b" "
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        if len(blocks[-1]) < 300:
            blocks[-1] = _CARRIER + blocks[-1]
        sizes = sorted((sum(len(coder.compress(block)) for block in blocks), lang) for lang, coder in coders.items())
        best, lang = sizes[0]
        score = 1 / sum(2.0 ** -min(size - best, 1000) for size, _ in sizes)
        margin = (sizes[1][0] - best) / len(data) if len(sizes) > 1 else 1.0
        return [(doc_id, lang, score, margin >= min_margin)]

    return classify


def identify(docs: DataFrame, model: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Per row of (doc_id, text): ``doc_id, lang_pred, score, accepted``.

    A null text, or one without letters, is ``und`` with score 0, not accepted.
    Ties go to the first language by name and are not accepted.
    """
    return map_rows(docs, ["doc_id", "text"], partial(_classifier, model, min_margin),
                    {"doc_id": "bigint", "lang_pred": "string", "score": "double", "accepted": "boolean"})
