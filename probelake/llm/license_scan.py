"""License notices in text: exact phrases, and short notices with a bounded number of edits.

A notice of length m that may hold e edits is cut into e + 1 pieces; at least
one piece of any occurrence is untouched.  One automaton finds all pieces in
a text, and a fuzzy regular expression verifies the surroundings of each hit.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from functools import partial
from itertools import takewhile

import ahocorasick
import regex
from pyspark.sql import DataFrame

from probelake.llm.tables import map_rows

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Sentences of short license notices, as folded text, with the license they stand for.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "you may not use this file except in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "the above copyright notice and this permission notice shall be included in all copies": "mit",
    "released under the terms of the gnu general public license": "gpl",
    "redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "use of this source code is governed by a bsd style license": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "made available under the terms of the eclipse public license": "epl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "distributed under the boost software license version 1 0": "bsl",
    "permission is granted to anyone to use this software for any purpose including commercial applications": "zlib",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this font software is licensed under the sil open font license": "ofl",
    "this work is licensed under a creative commons attribution": "cc",
    "waived all copyright and related or neighboring rights to": "cc0",
}
# Machine-readable license lines, and the first words of the license identifiers in them.
TAGGED = regex.compile(r"(?i)SPDX-License-Identifier:([^\r\n]*)")
IDENTIFIERS = {name: name for name in set(NOTICES.values())} | {"0bsd": "bsd"}
# Words that join identifiers or continue one, as in "GPL-2.0-or-later OR BSD-3-Clause".
_CONTINUED = {"or", "and", "only", "later", "clause", "by", "sa", "nc", "nd"}
# Characters of a notice per allowed edit.
CHARS_PER_EDIT = 12
# Least pieces of a run.
RUN = 3
# A-Z become lower case, other ASCII characters than digits and letters become blanks.
_FOLD = bytes(c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def _fuzzy(part: str, edits: int) -> regex.Pattern:
    return regex.compile(f"(?b)(?:{regex.escape(part, special_only=True)}){{e<={edits}}}")


def _near(pattern: regex.Pattern, text: str, start: int, length: int, edits: int) -> regex.Match | None:
    return pattern.search(text, max(0, start - edits), start + length + edits)


def _pieces(notice: str, edits: int) -> Iterable[tuple[str, int, int, int, int]]:
    """Each piece with its place, and the place, length and allowed edits of the run of pieces it belongs to."""
    cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
    runs = max(1, (edits + 1) // RUN)
    ends = [(edits + 1) * i // runs for i in range(runs + 1)]
    for first, last in zip(ends, ends[1:]):
        for i in range(first, last):
            yield notice[cuts[i]:cuts[i + 1]], cuts[i], cuts[first], cuts[last] - cuts[first], last - first - 1


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_FOLD).split()


def _tagged(text: str) -> set[str]:
    """Licenses named in machine-readable lines."""
    named = set()
    for line in TAGGED.finditer(text):
        words = [word.decode("utf-8", "replace") for word in _words(line[1])]
        expression = takewhile(lambda w: w in IDENTIFIERS or w in _CONTINUED or w.isdigit(), words)
        named |= {IDENTIFIERS[word] for word in expression if word in IDENTIFIERS}
    return named


def _scanner(phrases: dict[str, str], notices: dict[str, str], chars_per_edit: int) -> Callable[..., Iterable[tuple]]:
    seeds, patterns = {}, {}
    for notice in notices:
        edits = len(notice) // chars_per_edit
        patterns[notice] = _fuzzy(notice, edits), edits
        for piece, at, run_at, length, run_edits in _pieces(notice, edits):
            run = _fuzzy(notice[run_at:run_at + length], run_edits)
            seeds.setdefault(piece, []).append((notice, at, run, run_at, length, run_edits))
    automaton = ahocorasick.Automaton()
    for piece, uses in seeds.items():
        automaton.add_word(piece, (len(piece), uses))
    automaton.make_automaton()

    def verified(text: str) -> list[tuple[int, int, str, int]]:
        """(start, end, notice, edits) of each occurrence, in characters of the folded text."""
        found, done = [], {}
        for end, (length, uses) in automaton.iter(text) if seeds else ():
            for notice, at, run, run_at, run_length, run_edits in uses:
                pattern, edits = patterns[notice]
                start = end + 1 - length - at
                if start + len(notice) // 2 < done.get(notice, 0):
                    continue
                match = (_near(run, text, start + run_at, run_length, run_edits)
                         and _near(pattern, text, start, len(notice), edits))
                if match:
                    done[notice] = match.end()
                    found.append((match.start(), match.end(), notice, sum(match.fuzzy_counts)))
        return found

    def scan(doc_id: int, text: str | None) -> list[tuple]:
        words, tagged = _words(text or ""), _tagged(text or "")
        line = f" {b' '.join(words).decode('utf-8', 'replace')} "
        places = []
        for phrase in phrases:
            at = line.find(f" {phrase} ")
            while at >= 0:
                places.append((at, phrase))
                at = line.find(f" {phrase} ", at + 1)
        fuzzy = verified(line)
        blanks = [i for i, c in enumerate(line) if c == " "] if places or fuzzy else []
        starts = [bisect_left(blanks, at) for at, _ in places]
        base = {phrases[phrase] for _, phrase in places}
        quality = [1 - edits / len(notice) for _, _, notice, edits in fuzzy] + [1.0] * bool(places or tagged)
        spans = sorted({f"{notices[n]}:{bisect_left(blanks, a + 1)}:{bisect_left(blanks, b)}:{e}" for a, b, n, e in fuzzy})
        return [(doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                 ",".join(sorted(base)), ",".join(sorted(base | tagged | {notices[n] for _, _, n, _ in fuzzy})),
                 max(quality, default=0.0), spans)]

    return scan


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
         chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """License mentions per row of (doc_id, text), over whole texts.

    Words are runs of digits, lower-cased ASCII letters and non-ASCII
    characters.  ``n_base`` counts the places where the words of a phrase
    stand in a row, ``first_word`` and ``last_word`` are their smallest and
    largest word index (null without one), ``base_labels`` their labels.
    ``labels`` adds the licenses of machine-readable license lines and of the
    notices found with edits; ``notices`` lists the latter as label:first
    word:end word:edits.  ``score`` is 1 for an exact phrase or such a line,
    else the share of the best notice left unedited, else 0.  A null text
    counts as empty.
    """
    return map_rows(docs, ["doc_id", "text"], partial(_scanner, phrases, notices, chars_per_edit), {
        "doc_id": "bigint", "n_words": "bigint", "n_base": "bigint", "first_word": "bigint", "last_word": "bigint",
        "base_labels": "string", "labels": "string", "score": "double", "notices": "array<string>"})
