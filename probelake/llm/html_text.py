"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates.  The element tree of every page is
aligned with that of a reference page of its host by simple tree matching: of two lists of children, in
order, those are paired that give the most pairs in the whole trees.  Text that most pages of
the host, or of one layout of it, have at the same node belongs to the
template; the nodes whose text varies are slots.  Every page is then read
against the wrapper of its host, and what fills the slots is the content,
without elements that never hold main text.  Counts cover every page and every
element, and copies of one story count once.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html import unescape

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelake.llm.tables import map_rows, saved

# Different stories that a host needs for a wrapper.
LEAST_STORIES = 3
# Share of the stories of a host or layout that must have the same text at a place for it to be template.
CONSTANT = 0.6
# Two pages tell the same story if the longest texts that make up this share of each are the same.
STORY = 0.8
# Entry that stands for the page itself.
PAGE = 0
# Elements nested deeper than this count as children of the last one that is not.
DEEPEST = 200

SKIPPED = frozenset("script style noscript template head nav header footer aside button select textarea iframe"
                    " svg canvas object dialog menu".split())
IN_HEAD = frozenset("title meta link style script base noscript template".split())
RAW = frozenset("script style textarea title noscript iframe template svg".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("address article blockquote body br dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 hr"
                   " html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = frozenset("div section article main table".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CLOSES_P = BLOCKS - {"br"}
# What a class, id or role calls parts beside the article: reader comments, and others.
COMMENTS = frozenset("comment comments respond replies disqus".split())
BESIDE = COMMENTS | frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies"
                              " consent notice newsletter subscribe popup modal nav navbar navigation menu breadcrumb breadcrumbs"
                              " sidebar footer header masthead share sharing social related recommended pagination pager search"
                              " login widget widgets toolbar".split())
# Words of such names that only say what kind of box it is, and those that speak of the page around it.
BOX = frozenset("area bar block body box container content form group inner item items links list panel section slot unit wrap"
                " wrapper".split())
ABOUT = frozenset("no has with without hide show".split())
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)"
                  r"((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*+))*+)>", re.S)
_MARK = re.compile(r"(?i)(?<![\w-])(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)")
_HIDDEN = re.compile(r"(?i)\shidden(?=[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true")
_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")


@functools.lru_cache(maxsize=4096)
def beside(marks: str) -> str:
    """The word by which a class, id or role names a part beside the article, or ''.

    The last word of a name says what it is, but for those that only mean a
    box: ``cookie-banner``, ``ad-slot`` and ``post-comments-area`` are beside
    the article, ``no-sidebar`` and ``search-engine-history`` are not.
    """
    for name in marks.replace('"', " ").replace("'", " ").split():
        parts = [part.lower() for part in _PART.findall(name)]
        while len(parts) > 1 and parts[-1] in BOX:
            parts.pop()
        if parts and parts[-1] in BESIDE and not ABOUT.intersection(parts):
            return parts[-1]
    return ""


@dataclass(eq=False)
class Node:
    """An element.

    ``kept`` is false for kinds that never hold main text, ``beside`` the word that marks it as a part beside the
    article.  ``place`` names it and the elements around it, or the node of the reference page that it is aligned with.
    """

    tag: str
    above: Node | None = None
    marks: str = ""
    kept: bool = True
    beside: str = ""
    holds: set[str] = field(default_factory=set)
    chars: int = 0
    children: list[Node] = field(default_factory=list)
    containers: list[Node] = field(default_factory=list)
    place: str = ""
    skipped: bool = False
    story: Node | None = None

    def around(self) -> Iterable[Node]:
        node = self
        while node:
            yield node
            node = node.above


def _settle(nodes: list[Node]) -> None:
    """Decide which elements are skipped, once the whole page is known.

    A name or a form says little about an element that holds the article.  So
    one with an article or main element inside stays, and on pages without
    these one with most of the text.  Comments may be articles of their own.
    """
    stories = any(node.tag in ("article", "main") and all(n.kept for n in node.around()) for node in nodes)
    for node in nodes[1:]:
        holds_story = ("main" in node.holds or node.beside not in COMMENTS and (
            "article" in node.holds or not stories and 2 * node.chars > nodes[0].chars))
        node.skipped = node.above.skipped or not node.kept or bool(node.beside) and not holds_story
        node.story = node.above.story or (node if node.tag in ("article", "main") else None)


def parse(html: str | None) -> tuple[Node, list[tuple[Node, str]]]:
    """The element tree, and (element, text) of every text block in page order, without those of skipped elements.

    Unclosed elements end with the one around them, a new paragraph ends an
    open one, anything outside the head ends that, and what is not markup is text.
    """
    html = html or ""
    root = Node("")
    nodes, stack, blocks, run, at = [root], [root], [], [], 0
    markup_ends = html.rfind(">") + 1

    def end_block() -> None:
        text = " ".join("".join(run).split())
        if text:
            blocks.append((stack[-1], text))
            for node in stack:
                node.chars += len(text)
        run.clear()

    def close(tag: str, within: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag == tag:
                end_block()
                del stack[depth:]
                return
            if stack[depth].tag in within:
                return

    while match := _TAG.search(html, at, markup_ends):
        text = html[at:match.start()]
        if stack[-1].tag == "head" and text.strip():
            close("head")
        if all_kept(stack):
            run.append(unescape(text))
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if tag in BLOCKS or tag in SKIPPED:
                close(tag)
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            close("head")
        if tag in BLOCKS or tag in SKIPPED:
            end_block()
        if tag in CLOSES_P:
            close("p", frozenset({"table", "div", "section", "article", "li", "td"}))
        if tag in RAW:
            end = re.compile(rf"(?i)</{re.escape(tag)}\s*>").search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and (tag in BLOCKS or tag in SKIPPED) and len(stack) <= DEEPEST:
            above, marks = stack[-1], " ".join(_MARK.findall(match[3]))
            word = "" if tag in ("html", "body", "main") else beside(marks) or "form" * (tag == "form")
            if tag == "article" and word not in COMMENTS:
                word = ""
            in_story = any(node.tag == "article" for node in stack)
            node = Node(tag, above, marks, (tag not in SKIPPED or tag == "header" and in_story) and not (
                tag not in ("html", "body") and _HIDDEN.search(match[3])), word)
            if tag in ("article", "main"):
                for around in stack:
                    around.holds.add(tag)
            above.children.append(node)
            if tag in CONTAINERS:
                next(n for n in node.above.around() if n.tag in CONTAINERS or not n.above).containers.append(node)
            nodes.append(node)
            stack.append(node)
    if all_kept(stack):
        run.append(unescape(html[at:]))
    end_block()
    _settle(nodes)
    for node in nodes[1:]:
        node.place = node.above.place if node.tag in ("html", "body") else f"{node.above.place}/{node.tag}"
    return root, [(node, text) for node, text in blocks if not node.skipped]


def all_kept(stack: list[Node]) -> bool:
    return all(node.kept for node in stack)


def outline(root: Node) -> str:
    """The containers of a page with their names, as JSON."""
    def tree(node: Node) -> list:
        return [node.tag, node.marks, [tree(child) for child in node.containers]]

    return json.dumps(tree(root))


@functools.lru_cache(maxsize=64)
def _reference(text: str) -> list:
    """An outline with a number for each node."""
    tree, numbers = json.loads(text), iter(range(10 ** 9))

    def number(node: list) -> None:
        node.append(next(numbers))
        for child in node[2]:
            number(child)

    number(tree)
    return tree


def align(root: Node, reference: str) -> None:
    """Give each container the place of the reference node that simple tree matching pairs it with.

    Only nodes of the same kind are paired, and equal names count as two more
    pairs.  Elements without a partner are named after the one around them.
    """
    found: dict[tuple[int, int], tuple[int, list[tuple[Node, list]]]] = {}

    def best(node: Node, other: list) -> tuple[int, list[tuple[Node, list]]]:
        """Most pairs below two paired nodes, and the pairs of their children."""
        key = (id(node), other[3])
        if key not in found:
            ours, theirs = node.containers, other[2]
            table = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
            for i, mine in enumerate(ours):
                for j, its in enumerate(theirs):
                    pair = 1 + 2 * (mine.marks == its[1]) + best(mine, its)[0] if mine.tag == its[0] else 0
                    table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + pair)
            i, j, pairs = len(ours), len(theirs), []
            while i and j:
                if table[i][j] == table[i - 1][j]:
                    i -= 1
                elif table[i][j] == table[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((ours[i], theirs[j]))
            found[key] = table[-1][-1], pairs
        return found[key]

    waiting = [(root, _reference(reference))]
    while waiting:
        pairs = best(*waiting.pop())[1]
        for node, other in pairs:
            node.place = f"#{other[3]}"
        waiting += pairs
    todo = list(root.children)
    while todo:
        node = todo.pop()
        if not node.place.startswith("#") or node.tag not in CONTAINERS:
            node.place = node.above.place if node.tag in ("html", "body") else f"{node.above.place}/{node.tag}"
        todo += node.children


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - 2**63


def _path(node: Node) -> str:
    return "/".join(n.tag for n in node.around() if n.tag not in ("", "html", "body"))


def _layout(root: Node) -> int:
    """Names the kinds of elements that a page is divided into."""
    while len(root.children) == 1 or root.children and root.children[-1].tag in ("html", "body"):
        root = root.children[-1]
    return _hash(" ".join([_path(root), *sorted({child.tag for child in root.children if child.tag in CONTAINERS})]))


def _story(texts: list[str]) -> int:
    """Names the longest texts of a page, which copies of a story share whatever small texts are around it."""
    left, longest = STORY * sum(map(len, texts)), []
    for text in sorted(set(texts), key=lambda text: (-len(text), text)):
        if left <= 0:
            break
        longest.append(text)
        left -= len(text) * texts.count(text)
    return _hash("\n".join(longest))


def _outliner() -> Callable[..., Iterable[tuple]]:
    def outlined(site: int, html: str) -> list[tuple]:
        root = parse(html)[0]
        text = outline(root)
        return [(site, text, text.count("["))]

    return outlined


def _places() -> Callable[..., Iterable[tuple]]:
    def places(site: int, html: str, reference: str) -> list[tuple]:
        root, blocks = parse(html)
        align(root, reference)
        entries = {_hash(f"{node.place}\t{text}") for node, text in blocks}
        return [(site, _layout(root), _story([text for _, text in blocks]), [PAGE, *entries])]

    return places


def host(url: Column) -> Column:
    """Host name of a URL, '' where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))


def wrappers(pages: DataFrame) -> DataFrame:
    """``site, template, reference`` of every host with three or more different stories.

    ``template`` lists hashes of place and text.  Those of one layout only are
    combined with the hash of that layout.  ``reference`` outlines the page of
    the host with the fewest containers, so that aligning another page with it stays cheap.
    """
    rows = pages.where((host(F.col("url")) != "") & F.col("html").isNotNull()).select(
        F.xxhash64(host(F.col("url"))).alias("site"), "html")
    outlines = map_rows(rows, ["site", "html"], _outliner, {"site": "bigint", "outline": "string", "size": "bigint"})
    references = saved(outlines.groupBy("site").agg(F.min_by("outline", F.struct("size", "outline")).alias("reference")),
                       "reference-pages")
    found = map_rows(rows.join(references, "site"), ["site", "html", "reference"], _places, {
        "site": "bigint", "layout": "bigint", "story": "bigint", "entries": "array<bigint>"})
    counts = saved(found.select("site", "layout", "story", F.explode("entries").alias("entry")).distinct()
                   .groupBy("site", "layout", "entry").agg(F.count("*").alias("n")), "page-places")
    levels = counts.groupBy("site", F.lit(0).cast("bigint").alias("layout"), "entry").agg(F.sum("n").alias("n")).unionByName(counts)
    # A text on fewer than two stories is never template: that keeps the rows of the join few.
    often = levels.where(F.col("n") >= min(2, LEAST_STORIES * CONSTANT))
    stories = levels.where((F.col("entry") == PAGE) & (F.col("n") >= LEAST_STORIES)).select("site", "layout", F.col("n").alias("stories"))
    return (often.join(stories, ["site", "layout"]).where(F.col("n") >= CONSTANT * F.col("stories"))
            .groupBy("site").agg(F.collect_list(F.col("entry").bitwiseXOR(F.col("layout"))).alias("template"))
            .join(references, "site"))


def _own(blocks: list[tuple[Node, str]], template: list[int], layout: int) -> list[str]:
    """The texts that fill the slots.

    Headings that the stories share, such as "What comes next", stay between
    texts of the page's own, and so do single words at the place of such texts.
    """
    known = set(template)
    entries = [_hash(f"{node.place}\t{text}") for node, text in blocks]
    own = [entry not in known and entry ^ layout not in known for entry in entries]
    slots = {node.place for (node, _), fills in zip(blocks, own) if fills}
    inside = range(own.index(True), len(own) - own[::-1].index(True)) if any(own) else ()
    return [text for i, ((node, text), fills) in enumerate(zip(blocks, own))
            if fills or " " not in text and node.place in slots or i in inside and node.tag in HEADINGS]


def _likely(blocks: list[tuple[Node, str]]) -> list[str]:
    """Without a template: the only article or main element if it holds most of the text, else all text."""
    stories = {id(node.story) for node, _ in blocks if node.story}
    inside = [text for node, text in blocks if node.story]
    texts = [text for _, text in blocks]
    return inside if len(stories) == 1 and 2 * sum(map(len, inside)) >= sum(map(len, texts)) else texts


def _extractor() -> Callable[..., Iterable[tuple]]:
    def extract(page_id: int, url: str | None, html: str | None, template: list[int] | None,
                reference: str | None) -> list[tuple]:
        root, blocks = parse(html)
        if reference is not None:
            align(root, reference)
        text = "\n".join(_likely(blocks) if template is None else _own(blocks, template, _layout(root)))
        return [(page_id, url, text, len(text))]

    return extract


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` per row of (page_id, url, html).

    Blocks are joined by line ends in page order, with white space inside a
    block reduced to one space.  A null or empty page has the text ''.  Pages
    without a host, and hosts with fewer than three different stories, are read
    without a template.
    """
    templates = saved(wrappers(pages), "wrappers")
    rows = pages.select("page_id", "url", "html").join(templates, F.xxhash64(host(F.col("url"))) == F.col("site"), "left")
    return map_rows(rows, ["page_id", "url", "html", "template", "reference"], _extractor,
                    {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"})
