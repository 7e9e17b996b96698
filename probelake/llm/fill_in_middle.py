"""Fill-in-the-middle examples: cut each document twice and move its middle to the end.

A model that learns from such examples can complete code or text between two
given parts.  Cuts fall between units, lines by default.  Where a cut lies in
the text is looked up in an indexable skip list: links of the express lanes
carry how many units and how many code points they pass, so a descent from the
top lane reaches the cut without adding up the units before it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.tables import map_rows

LINES = r"[^\n]*\n|[^\n]+"
# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Links of a lane that one link of the next lane passes.
FAN = 8


class UnitIndex:
    """Skip list over the units of a text; every ``FAN``-th node of a lane also stands in the next one."""

    def __init__(self, lengths: list[int]) -> None:
        self.lanes = [([1] * len(lengths), lengths)]
        while len(self.lanes[-1][0]) > FAN:
            self.lanes.append(tuple([sum(widths[i:i + FAN]) for i in range(0, len(widths), FAN)]
                                    for widths in self.lanes[-1]))

    def offset(self, rank: int) -> int:
        """Code points before unit number ``rank``; units count from 0."""
        link = passed = chars = 0
        for units, widths in reversed(self.lanes):
            link *= FAN
            while link < len(units) and passed + units[link] <= rank:
                passed += units[link]
                chars += widths[link]
                link += 1
        return chars


def _cutter(seed: int, changed: int, suffix_first: int, unit: str) -> Callable[..., Iterable[tuple]]:
    units = re.compile(unit)
    marks = re.compile("|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))

    def cut(doc_id: int | None, text: str | None) -> Iterable[tuple]:
        text = text or ""
        lengths = [len(piece) for piece in units.findall(text)]
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        first, second, change, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        if not text or marks.search(text) or change % 100 >= changed:
            return [(doc_id, len(lengths), "plain", None, None, text)]
        index = UnitIndex(lengths)
        start, end = (index.offset(rank) for rank in sorted((first % (len(lengths) + 1), second % (len(lengths) + 1))))
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        if order % 100 < suffix_first:
            form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        else:
            form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
        return [(doc_id, len(lengths), form, start, end - start, output)]

    return cut


def fill_in_middle(docs: DataFrame, seed: int = 7, changed: int = 100, suffix_first: int = 50,
                   unit: str = LINES) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` of every document.

    ``n`` counts the units that the pattern ``unit`` finds; together its matches
    must make up the text.  ``changed`` percent of the documents are cut, of
    which ``suffix_first`` percent start with the suffix (form ``spm``, else
    ``psm``).  Cuts depend on the seed and the document's id alone, so
    repeated rows give the same example and a repeated run agrees.  The
    others keep their text (form ``plain``, no lengths), as do empty and null
    texts and those that hold one of the marks.  A null id counts as an empty one.
    """
    return map_rows(docs, ["doc_id", "text"], lambda: _cutter(seed, changed, suffix_first, unit), {
        "doc_id": "bigint", "n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint",
        "output": "string"})


def restored(output: Column, form: Column) -> Column:
    """The document's text, put together from its example."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
