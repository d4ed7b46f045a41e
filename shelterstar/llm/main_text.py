"""The main text of web pages, by a minimum cut.

A page is cut into blocks of text.  A linear classifier gives each block a cost for either label,
content or boilerplate; these costs are the capacities to the two terminals.  Neighbours on the page and
blocks of one parent element are joined by smoothness edges, so a block that looks out of place goes with
those around it.  The maximum flow fills the cheapest cut, and what stays on the content side is the text.

How a block reads (its length, links, sentences and place) is weighed by a model fitted to the pages
themselves: blocks within article and main elements against those within menus, asides and footers.
What the page says about a block, by its elements and their names, is added as votes.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelterstar.llm.common import table, unit_hash

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*(?:>|\Z))|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements whose content is no text of the page, and those without content.
SKIPPED = frozenset("script style title noscript template svg math iframe object canvas audio video select datalist button textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no tags: whatever stands before their own closing tag is theirs.
_CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in ("script", "style", "title", "iframe", "textarea")}
#: Elements that stay within a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt rp s samp small span strike strong sub sup time tt u var br wbr img td th".split())
#: Elements that end an open paragraph, and items that end an open one of their kind.
_CLOSED_BY_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "p": {"p"}}
_KEEPS_ITEMS = frozenset(("ul", "ol", "dl", "table"))

#: Votes for content (above 0) or boilerplate of an element and of words in its class, id or role.
ELEMENT_VOTES = {"article": 5, "main": 4, "nav": -12, "aside": -12, "footer": -12, "form": -12, "dialog": -12, "menu": -12, "header": -7, "h1": 1, "p": 1, "blockquote": 1, "pre": 1}
NAME_VOTES = dict.fromkeys("article content entry post story body main text".split(), 2) | dict.fromkeys(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header login menu modal nav navbar navigation"
    " newsletter notice notices outbrain popup promo promoted recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget".split(),
    -12,
)
#: Names that only say what else there is, as in has-sidebar.
_ELSEWHERE = re.compile(r"\b(?:has|with|without|no|show|hide)[-_][\w-]+", re.I)
#: Votes against an element don't count if it holds this share of the page's text (links, menus and comments aside): it is the page.
WRAPPER_SHARE, WRAPPER_CHARS = 0.75, 200
_NEVER_WRAPS = frozenset("nav aside footer dialog menu".split())
_READERS = frozenset("comment comments disqus replies respond".split())
#: Cost of parting neighbours on the page, and neighbours of one parent.
ADJACENT, SIBLINGS = 1.0, 1.5
#: Pages that the model is fitted to, and the most that it says for or against a block.
TRAIN_PAGES = 20_000
MOST = 3.0
#: The weights of a block's features where no page marks its article.
WEIGHTS = (-0.5, 1.0, -4.0, 0.5, 0.0)


@dataclass
class Block:
    parent: int
    vote: float
    marked: int = 0  # 1 in an article, -1 in a menu or the like, 0 if the page doesn't say
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


@dataclass
class _Element:
    tag: str
    vote: float
    home: int  # number of the block element that it is or stands in, that one's parent and its vote
    parent: int
    home_vote: float
    marked: int = 0
    wraps: int = 0  # its number if it may turn out to be a wrapper, and the text counted before it
    before: int = 0


def _votes(tag: str, attributes: str, inside: float) -> tuple[float, bool]:
    """The votes of an element by itself, and whether it may be no more than a wrapper of the page."""
    own = ELEMENT_VOTES.get(tag, 0)
    if tag == "header" and inside > 0:
        own = 0  # the heading of an article, not of the page
    readers = False
    if attributes and tag not in ("head", "body", "html"):
        names = " ".join(m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(attributes))
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", _ELSEWHERE.sub("", names)).lower()))
        if inside > 0:
            words.discard("header")
        votes = [NAME_VOTES[w] for w in words if w in NAME_VOTES]
        own += min(votes) if votes else 0
        readers = bool(words & _READERS)
    return own, own < 0 and tag not in _NEVER_WRAPS and not readers


def blocks(html: str, wrappers: frozenset[int] = frozenset()) -> tuple[list[Block], frozenset[int]]:
    """The page's non-empty blocks of text in page order, and the numbers of elements found to be wrappers.

    Votes against the given wrappers don't count.  Unclosed and stray tags are allowed.
    """
    out, number, plain = [Block(0, 0)], 0, 0
    stack, skipped, at = [_Element("", 0.0, 0, 0, 0.0)], "", 0
    places: dict[str, list[int]] = {"": [0]}  # of each open tag in the stack; "" has those of all block elements
    sizes: dict[int, int] = {}

    def new_block() -> None:
        out.append(Block(stack[-1].parent, stack[-1].home_vote, stack[-1].marked))

    def close(first: int) -> None:
        while len(stack) > first:
            element = stack.pop()
            places[element.tag].pop()
            if element.tag not in INLINE:
                places[""].pop()
            if element.wraps:
                sizes[element.wraps] = plain - element.before

    last = lambda tags: max((places[t][-1] for t in tags if places.get(t)), default=0)
    while m := _TOKEN.match(html, at):
        at, tag = m.end(), (m[2] or "").lower()
        if tag in _CLOSING and not m[1] and not m[3].endswith("/>"):
            end = _CLOSING[tag].search(html, at)
            at = end.end() if end else len(html)
            continue
        if skipped:
            if m[1] and tag == skipped:
                skipped = ""
            continue
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                out[-1].parts.append(m[0])
                if any(e.tag == "a" for e in stack[-4:]):
                    out[-1].linked += len(m[0])
                elif stack[-1].marked >= 0:
                    plain += len(m[0])
            continue
        if tag in VOID:
            out[-1].parts.append(" ")
            if tag == "hr":
                new_block()
        elif m[1]:
            if places.get(tag):
                close(places[tag][-1])
            if tag not in INLINE:
                new_block()
            elif tag in ("td", "th"):
                out[-1].parts.append(" ")
        elif tag in SKIPPED:
            skipped = "" if m[3].endswith("/>") else tag
        else:
            if tag in _CLOSED_BY_KIND and tag != "p":
                if last(_CLOSED_BY_KIND[tag]) > last(_KEEPS_ITEMS):
                    close(last(_CLOSED_BY_KIND[tag]))
            elif tag not in INLINE and tag != "html" and last("p") == places[""][-1]:
                close(last("p") or len(stack))
            number += 1
            above = stack[-1]
            own, wraps = _votes(tag, m[3].rstrip(">"), above.vote)
            if number in wrappers:
                own = 0
            # boilerplate in an article is still boilerplate
            vote = max(-24.0, min(above.vote, 6 if own > -7 else 0) + own)
            marked = 1 if tag in ("article", "main") and above.marked >= 0 else -1 if own < -7 and not wraps else above.marked
            if tag in INLINE:
                stack.append(_Element(tag, vote, above.home, above.parent, above.home_vote, above.marked))
            else:
                places[""].append(len(stack))
                stack.append(_Element(tag, vote, number, above.home, vote, marked))
            stack[-1].wraps, stack[-1].before = number if wraps else 0, plain
            places.setdefault(tag, []).append(len(stack) - 1)
            if tag not in INLINE:
                new_block()
    close(1)
    least = max(WRAPPER_CHARS, WRAPPER_SHARE * plain)
    return [b for b in out if b.text], frozenset(n for n, size in sizes.items() if size >= least)


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page, with no votes against elements that hold most of it."""
    found, wrappers = blocks(html)
    return blocks(html, wrappers)[0] if wrappers else found


def features(found: list[Block]) -> np.ndarray:
    """How each block reads: a constant, its length, share of links, sentences, and distance from the page's middle."""
    texts = [b.text for b in found]
    linked = [min(b.linked / len(t), 1) for b, t in zip(found, texts)]
    middle = np.abs(np.arange(len(found)) / max(len(found) - 1, 1) - 0.5)
    return np.stack([np.ones(len(found)), [min(t.count(" ") / 10, 3) for t in texts], linked, [t[-1] in ".!?" for t in texts], middle], axis=1)


def fit(pages: DataFrame, most: int = TRAIN_PAGES) -> tuple[float, ...]:
    """The weights of a block's features by least squares, from about most pages that mark their articles.

    Both labels weigh the same.  Tasks sum up, so the driver sees a few numbers only.
    """
    share = most / max(pages.count(), 1)
    sample = pages.where(unit_hash(F.col("html")) < share).select("html")

    def sums(batches):
        for batch in batches:
            for label in (1, -1):
                total = np.zeros((len(WEIGHTS) + 1, len(WEIGHTS)))
                for html in batch.column(0).to_pylist():
                    found = page_blocks(html or "")
                    own = features(found)[[b.marked == label and b.vote * label > 0 for b in found]] if found else np.empty((0, len(WEIGHTS)))
                    total += np.concatenate([own.T @ own, own.sum(axis=0)[None]])
                yield pa.record_batch({"label": [label], "sums": pa.array([total.ravel().tolist()], pa.list_(pa.float64()))})

    width = (len(WEIGHTS) + 1) * len(WEIGHTS)
    rows = sample.mapInArrow(sums, "label long, sums array<double>").groupBy("label").agg(F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(width))).alias("sums"))
    totals = {r.label: np.reshape(r.sums, (len(WEIGHTS) + 1, -1)) for r in rows.collect()}
    if len(totals) < 2 or min(t[0, 0] for t in totals.values()) < 10:
        return WEIGHTS
    both = {label: t / t[0, 0] for label, t in totals.items()}  # the first feature is 1, so its square counts the blocks
    squares = both[1][:-1] + both[-1][:-1] + 1e-3 * np.eye(len(WEIGHTS))
    return tuple((MOST * np.linalg.solve(squares, both[1][-1] - both[-1][-1])).round(6).tolist())


def content_scores(found: list[Block], weights: tuple[float, ...] = WEIGHTS) -> list[float]:
    """The classifier: above 0 for content.  Its size is the cost of the other label."""
    return [b.vote + float(x) for b, x in zip(found, np.clip(features(found) @ np.array(weights), -MOST, MOST))] if found else []


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are on the source's side of the cheapest cut (Dinic's maximum flow).

    A node above 0 costs its score if cut from the source, one below 0 if cut from the sink;
    edges cost their weight if their ends part.
    """
    n = len(scores)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    leaving: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, forth: float, back: float) -> None:
        for x, y, capacity in ((a, b, forth), (b, a, back)):
            leaving[x].append(len(to))
            to.append(y)
            room.append(capacity)

    for node, score in enumerate(scores):
        join(source, node, score, 0) if score > 0 else join(node, sink, -score, 0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level, queue = [-1] * (n + 2), deque([source])
        level[source] = 0
        while queue:
            node = queue.popleft()
            for e in leaving[node]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[node] >= 0 for node in range(n)]
        tried, path, node = [0] * (n + 2), [], source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                node = to[path[full] ^ 1]
                del path[full:]
            elif tried[node] < len(leaving[node]):
                e = leaving[node][tried[node]]
                if room[e] > 1e-9 and level[to[e]] == level[node] + 1:
                    path.append(e)
                    node = to[e]
                else:
                    tried[node] += 1
            elif path:
                node = to[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def main_text(html: str | None, weights: tuple[float, ...] = WEIGHTS) -> str:
    """The content blocks of a page, joined by empty lines; null and empty pages have none."""
    found = page_blocks(html or "")
    scores = content_scores(found, weights)
    if not scores or max(scores) <= 0:
        return ""
    edges, last = [(k, k + 1, ADJACENT) for k in range(len(found) - 1)], {}
    for k, block in enumerate(found):
        if block.parent in last:
            edges.append((last[block.parent], k, SIBLINGS))
        last[block.parent] = k
    return "\n\n".join(b.text for b, content in zip(found, minimum_cut(scores, edges)) if content)


def extracted(html: Column, weights: tuple[float, ...] = WEIGHTS) -> Column:
    @F.arrow_udf("string")
    def of_page(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page, weights) for page in pages.to_pylist()), pa.string())

    return of_page.asNondeterministic()(html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length.

    Null and empty pages have an empty text; nulls in other columns and repeated rows stay as they are.
    An empty table gives no rows.
    """
    pages = table(spark, folder, "pages")
    text = extracted(F.col("html"), fit(pages)).alias("text")
    return pages.select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))
