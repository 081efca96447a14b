"""Main text of web pages by minimum cut.

A page becomes a row of text blocks.  Each block has a cost for being called
content and one for being called boilerplate.  They come from the elements
around it and from a classifier of its text, length and links.  That one learns
from the pages themselves: blocks in elements such as ``article`` and ``nav``
show what content and boilerplate look like where no element tells.  Neighbouring blocks pay for different labels, the more the closer they
are in the page's tree.  The cheapest labelling is a minimum cut between the two
labels, so a short paragraph goes with the long ones around it, while an advert
between them still falls out.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.common import read_table, slices
from civicspark.session import ship_package

_TAG = re.compile(r"""<(?:!--(?:.*?-->|.*)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>|[!?/][^>]*>)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("script style template noscript title textarea select datalist option button svg iframe object math".split())
#: Those that hold characters only: without an end tag, they reach to the end of the page.
RAW = frozenset("script style textarea title".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others start and end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements, and words in class, id or role, that speak for or against the text inside.
AGAINST_TAGS = frozenset("nav aside footer menu dialog".split())
FOR_TAGS = frozenset("article main".split())
AGAINST = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie "
                    "cookies consent dialog disqus footer form login menu modal nav navbar navigation newsletter notice "
                    "popup promo promotion related replies reply search share sharing sidebar signup social sponsor "
                    "sponsored subscribe toolbar widget alert complementary contentinfo".split())
FOR = frozenset("article articlebody content entry main post story".split())
#: Against the text, unless an article holds it: there it is the article's own heading.
HEADER = frozenset("header masthead topbar".split())

#: What an element and what a name costs, and what neighbours pay.  A long text between others outweighs a name.
SURE, NAMED, NEAR = 60, 26, (12, 6, 3)
#: What the text tells for each unit of its log odds, up to four.
TOLD = 5
#: An element with most of the page's text, and so many times the text that no name speaks against elsewhere, is no boilerplate.
#: Elsewhere counts as this many characters at least: in a shorter one the name tells more than the text.
BULK, ELSEWHERE = 3, 100


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    path: tuple[int, ...]  # numbers of the open elements, outermost first
    mark: int  # 1 inside content, -1 inside boilerplate, 0 unknown
    named: int  # number of the innermost element whose name speaks against the text, negative if an article is inside, or 0
    heading: bool


def _mark(tag: str, attributes: str, number: int, outer: tuple[int, int]) -> tuple[int, int]:
    """``mark`` and ``named`` of the text in element ``number``; ``outer`` has those of its parent."""
    if tag in ("html", "body"):
        return 0, 0  # their names tell what else the page has
    mark, named = outer
    names = set(re.split(r"[^a-z]+", " ".join(_NAMES.findall(attributes)).lower())) if attributes else set()
    if tag in AGAINST_TAGS or mark == 0 and tag in HEADER:
        return -1, named
    if tag in FOR_TAGS and mark >= 0 and (tag == "main" or named <= 0 or not names & AGAINST):
        return 1, 0 if tag == "main" else -abs(named)
    if tag == "form" or names & AGAINST or mark == 0 and names & HEADER:
        return mark, number
    # Boilerplate stays what it is, whatever the elements inside are called.
    return 1 if mark >= 0 and names & FOR else mark, named


def _tags(page: str) -> tuple[list[re.Match], dict[int, int]]:
    """The page's tags, and for each unseen element where the text after it goes on.

    An element without an end tag of its own is empty if it closes itself, and
    otherwise ends where the next block starts or an outer one ends.
    """
    tags: list[re.Match] = []
    after: dict[int, int] = {}
    open_: list[tuple[str, int]] = []
    depth: Counter[str] = Counter()
    waiting: list[int] = []
    at = 0
    while tag := _TAG.search(page, at):
        at = tag.end()
        if not tag[2]:
            tags.append(tag)
            continue
        name, start = tag[2].lower(), tag.start()
        empty = not tag[1] and page[at - 2] == "/"
        drawn = depth["svg"] or depth["math"]
        if name not in INLINE and name not in VOID:
            for k in waiting:
                after[k] = start
            waiting.clear()
        tags.append(tag)
        if tag[1]:
            if name not in INLINE and depth[name]:
                while True:
                    inner, k = open_.pop()
                    depth[inner] -= 1
                    if inner == name:
                        break
                if name in UNSEEN:
                    after[k] = at
        elif name in RAW and not (drawn and (empty or name == "title")):
            end = re.compile(f"</{name}[^>]*>", re.I).search(page, at)
            at = after[start] = end.end() if end else len(page)
        elif name in VOID or name in INLINE:
            continue
        elif empty and (drawn or name in ("svg", "math")):
            after[start] = at
        else:
            while name not in UNSEEN and open_ and open_[-1][0] == "p":
                depth[open_.pop()[0]] -= 1
            open_.append((name, start))
            depth[name] += 1
            if name in UNSEEN:
                after[start] = at if empty else len(page)
                if not empty:
                    waiting.append(start)
    return tags, after


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order; white space inside each is one space."""
    found: list[Block] = []
    open_: list[tuple[str, int, tuple[int, int]]] = []
    parts: list[str] = []
    linked = at = number = links = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            outer = [x for x in open_ if x[0] not in INLINE]
            found.append(Block(text, min(linked, len(text)), tuple(x[1] for x in outer), *(outer[-1][2] if outer else (0, 0)),
                               any(re.fullmatch("h[1-6]", x[0]) for x in outer[-2:])))
        parts.clear()
        linked = 0

    tags, after = _tags(page)
    for tag in (*tags, None):
        if tag and tag.start() < at:
            continue
        text = page[at:tag.start() if tag else len(page)]
        if text:
            parts.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if name not in INLINE:
                close_block()
            depth = next((k for k in range(len(open_) - 1, -1, -1) if open_[k][0] == name), None)
            if depth is not None:
                del open_[depth:]
            links = sum(x[0] == "a" for x in open_)
        elif name in UNSEEN:
            at = after[tag.start()]
        elif name in VOID:
            parts.append(" ")
            if name == "hr":
                close_block()
        else:
            if name not in INLINE:
                close_block()
                # An unclosed paragraph or item ends where the next block begins.
                while open_ and (open_[-1][0] in INLINE or open_[-1][0] == "p" or open_[-1][0] == name == "li"):
                    open_.pop()
                links = 0
            number += 1
            open_.append((name, number, _mark(name, tag[3] or "", number, open_[-1][2] if open_ else (0, 0))))
            links += name == "a"
    close_block()
    return found


def _bulk(found: list[Block]) -> set[int]:
    """The elements that hold the page's content whatever their name; links and sure boilerplate don't count."""
    if not any(block.named for block in found):
        return set()
    inside: Counter[int] = Counter()
    free: Counter[int] = Counter()  # text that no name speaks against; 0 stands for the page
    for block in found:
        if block.mark >= 0:
            size = len(block.text) - block.linked
            for number in (0, *block.path):
                inside[number] += size
                free[number] += size if block.named <= 0 else 0
    return {k for k, size in inside.items() if 2 * size > inside[0] and size > BULK * max(free[0] - free[k], ELSEWHERE)}


def text_features(found: list[Block]) -> np.ndarray:
    """What a block's text and its neighbours' tell, in a row per block; names of elements are left out."""
    sizes = np.log1p([0, *(len(b.text) - b.linked for b in found), 0])
    near = np.arange(len(found))
    return np.stack([
        np.ones(len(found)), sizes[1:-1], sizes[:-2], sizes[2:], [b.linked / len(b.text) for b in found], [b.heading for b in found],
        [b.text[-1] in ".!?:;\"”»…" for b in found], 1 / (1 + near), 1 / (1 + near[::-1])], axis=1)


#: Log odds of content per text feature, for pages from which nothing can be learned: long texts without links.
PLAIN = np.array([0, 0.5, 0, 0, -6, 1, 0.5, 0, 0])


def learn_costs(pages: Iterable[str], penalty: float = 1.0) -> np.ndarray:
    """The weight of each text feature, by logistic regression on the blocks in telling elements."""
    rows, labels = [np.zeros((0, len(PLAIN)))], []
    for page in pages:
        found = blocks(page)
        told = [k for k, block in enumerate(found) if block.mark and not block.named]
        if told:
            rows.append(text_features(found)[told])
            labels += [found[k].mark > 0 for k in told]
    x, y, at = np.concatenate(rows), np.array(labels, float), PLAIN.copy()
    if not 0 < y.sum() < len(y):
        return PLAIN
    # Content and boilerplate weigh the same, however many blocks of each there are.
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum())) * len(y)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (weight * chance * (1 - chance))[:, None]).T @ x + penalty * np.eye(len(at))
        at = at - np.linalg.solve(curve, x.T @ (weight * (chance - y)) + penalty * (at - PLAIN))
    return at


def _leaning(found: list[Block], costs: np.ndarray) -> list[int]:
    """How much cheaper it is to call each block content than boilerplate."""
    bulk = _bulk(found)
    told = np.clip(text_features(found) @ costs, -4, 4) * TOLD
    leaning = []
    for block, text in zip(found, told):
        mark = block.mark * SURE
        if block.named and block.mark >= 0 and abs(block.named) not in bulk:
            mark = -NAMED if block.named > 0 else 0  # an article inside may be the page's own or a teaser: its text tells
        leaning.append(mark + round(text))
    return leaning


def cut(leaning: list[int], edges: dict[tuple[int, int], int]) -> list[bool]:
    """The cheapest labelling: True costs ``-leaning``, each edge with two labels costs its weight."""
    near: list[dict[int, int]] = [{} for _ in leaning]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0) + weight
        near[b][a] = near[b].get(a, 0) + weight
    leaning, label = list(leaning), [None] * len(leaning)
    # A block that leans further than all its neighbours can pull is decided, and leans on them.
    queue = deque(range(len(leaning)))
    while queue:
        k = queue.popleft()
        if label[k] is None and abs(leaning[k]) >= sum(near[k].values()):
            label[k] = leaning[k] > 0
            for j, weight in near[k].items():
                del near[j][k]
                leaning[j] += weight if label[k] else -weight
                queue.append(j)
            near[k] = {}
    # Augmenting paths from blocks that lean to content to those that lean away settle the rest.
    left = {k: dict(near[k]) for k, x in enumerate(label) if x is None}
    spare = {k: leaning[k] for k in left}
    while True:
        back = {k: k for k in left if spare[k] > 0}
        queue, end = deque(back), None
        while queue and end is None:
            k = queue.popleft()
            for j, room in left[k].items():
                if room > 0 and j not in back:
                    back[j] = k
                    if spare[j] < 0:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            return [x if x is not None else k in back for k, x in enumerate(label)]
        path = [end]
        while back[path[-1]] != path[-1]:
            path.append(back[path[-1]])
        flow = min(spare[path[-1]], -spare[end], *(left[b][a] for a, b in zip(path, path[1:])))
        spare[path[-1]] -= flow
        spare[end] += flow
        for a, b in zip(path, path[1:]):
            left[b][a] -= flow
            left[a][b] += flow


def main_text(page: str, costs: np.ndarray = PLAIN) -> str:
    """The page's content blocks in order, one per line.

    A page that seems to have none, such as a short note, gives all that nothing speaks against.
    """
    found = blocks(page)
    if not found:
        return ""
    edges: dict[tuple[int, int], int] = {}
    latest: dict[tuple[int, ...], int] = {}
    for k, block in enumerate(found):
        if k:
            before = found[k - 1].path
            shared = sum(a == b for a, b in zip(before, block.path))
            edges[k - 1, k] = NEAR[min(2, (len(before) + len(block.path) - 2 * shared) // 2)]
        parent = block.path[:-1]
        if latest.get(parent, k - 1) != k - 1:
            edges[latest[parent], k] = NEAR[1]  # siblings, with something else between them
        latest[parent] = k
    kept = cut(_leaning(found, costs), edges)
    if not any(kept):
        kept = [b.mark >= 0 and b.named <= 0 and 2 * b.linked < len(b.text) for b in found]
    return "\n".join(b.text for b, content in zip(found, kept) if content)


def extract_text(pages: DataFrame, fit_pages: int = 500, fit_chars: int = 200_000) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Scripts, styles, forms, menus, page headers and footers, side bars,
    notices, adverts and reader comments are left out.  Character references
    are decoded.  A null or empty page, or one without content, has an empty
    text; cut-off pages are read as far as they go.  Repeated rows are each
    returned.  An empty table gives no rows.

    The text costs are learned from at most ``fit_pages`` pages of up to
    ``fit_chars`` characters each, in the order of a hash of the page.
    """
    short = pages.where(F.length("html") <= fit_chars).select("html", F.xxhash64("html").alias("order"))
    # Only hashes are compared across tasks; the pages chosen by them follow alone.
    last = short.select("order").orderBy("order").limit(fit_pages).agg(F.max("order")).first()[0]
    costs = learn_costs(r["html"] for r in short.where(F.col("order") <= last).limit(fit_pages).collect()) if last is not None else PLAIN

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(rows, "html"):
            text = pa.array([main_text(x, costs) for x in part.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), text], ["page_id", "url", "text"])

    ship_package(pages.sparkSession)
    return (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
            .mapInArrow(batches, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its main text and how many characters that has."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
