"""The main text of web pages, chosen by gradient-boosted trees over DOM nodes.

Every element of a page is described by its subtree (text, links, density of tags),
its attribute tokens, its depth and its siblings. Boosted trees give the odds that it
belongs to the article. A choice per node could contradict itself, an advert kept inside
a dropped menu, say; the hierarchical decoding therefore picks the most likely labelling
in which each path from the root enters the article at most once and leaves it at most
once.

Pages that mark their article serve as training data. Each is also laid out anew in other
markup, so that the trees do not depend on one site's tags. Where too few pages mark their
article, other pages lend their texts to such layouts.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clearstock.llm.links import frozen

#: A comment, a tag, or another declaration. A tag whose quotes do not match ends at its next
#: bracket, and one that is cut off at the end of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)(?:((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|([^>]*+)(?:>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+")
RAW = {"script", "style", "template", "noscript", "svg", "iframe", "object"}
PLAIN = {"title", "textarea"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: An opening tag ends an open element of these names, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"html", "body", "table", "ul", "ol", "dl", "select", "div", "article", "section", "main", "aside", "td", "th", "form"}
GOOD_NAMES = {"article", "body", "content", "entry", "main", "post", "story", "text"}
BAD_NAMES = {
    "ad", "ads", "advert", "banner", "breadcrumb", "comment", "comments", "consent", "cookie", "disqus", "footer",
    "form", "header", "login", "masthead", "menu", "nav", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "related", "reply", "replies", "respond", "search", "share", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "tags", "toolbar", "widget",
}
BAD_TAGS = {"nav", "footer", "aside", "form", "button", "select", "head", "dialog", "menu", "fieldset"}
GOOD_TAGS = {"article", "main"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "blockquote", "pre"}
FEATURES = 22


@dataclass
class Page:
    """Elements in page order, and the text segments between tags with their element and block."""

    tags: list[str] = field(default_factory=lambda: ["#root"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    texts: list[tuple[int, int, str]] = field(default_factory=list)


class OpenElements:
    """The elements open at a place in the page, with the depths at which each tag is open."""

    def __init__(self):
        self.nodes, self.tags = [0], ["#root"]
        self.depths: dict[str, list[int]] = {"": [0]}  # "": containers, which the root counts as

    def push(self, node: int, tag: str) -> None:
        for name in (tag, "") if tag in CONTAINERS else (tag,):
            self.depths.setdefault(name, []).append(len(self.nodes))
        self.nodes.append(node)
        self.tags.append(tag)

    def close(self, names: set[str], within_container: bool) -> None:
        """Close the innermost element of these names and all inside it, if there is one."""
        depth = max((self.depths[name][-1] for name in names if self.depths.get(name)), default=0)
        if depth == 0 or within_container and depth < self.depths[""][-1]:
            return
        for tag in self.tags[depth:]:
            self.depths[tag].pop()
            if tag in CONTAINERS:
                self.depths[""].pop()
        del self.nodes[depth:], self.tags[depth:]


def parse_page(source: str) -> Page:
    """Read HTML of any quality: unclosed, misnested and cut-off elements included."""
    page, stack, block, at = Page(), OpenElements(), 0, 0

    def add_text(raw: str) -> None:
        if raw:
            page.texts.append((stack.nodes[-1], block, html.unescape(raw)))

    while at < len(source):
        found = TOKEN.search(source, at)
        if found is None:
            add_text(source[at:])
            break
        add_text(source[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            block += 1
        if found[1]:
            stack.close({tag}, within_container=False)
            continue
        stack.close(ENDS.get(tag, set() if tag in INLINE or tag in VOID else {"p"}), within_container=True)
        page.tags.append(tag)
        page.parents.append(stack.nodes[-1])
        attributes = found[3] or found[4]
        named = ATTRIBUTE.findall(attributes) if attributes else ()
        page.names.append(" ".join("".join(a) for a in named))
        if tag in RAW or tag in PLAIN:
            end = re.compile(rf"</{tag}\b[^>]*>|\Z", re.I).search(source, at)
            if tag in PLAIN:
                page.texts.append((len(page.tags) - 1, block, html.unescape(source[at : end.start()])))
            at = end.end()
            block += 1
        elif tag not in VOID:  # HTML ignores the slash of a self-closing tag
            stack.push(len(page.tags) - 1, tag)
    return page


def node_features(page: Page) -> np.ndarray:
    """One row of FEATURES numbers per element."""
    n = len(page.tags)
    parents = np.array(page.parents)
    own_text, own_links = np.zeros(n), np.zeros(n)
    link = np.zeros(n, bool)
    depth = np.zeros(n)
    good, bad = np.zeros(n), np.zeros(n)
    good_above, bad_above = np.zeros(n), np.zeros(n)
    for i in range(n):
        tag, names = page.tags[i], {p.lower() for p in NAME_PART.findall(page.names[i])}
        good[i] = len(names & GOOD_NAMES) + (tag in GOOD_TAGS)
        bad[i] = len(names & BAD_NAMES) + (tag in BAD_TAGS)
        if i:
            p = parents[i]
            depth[i] = depth[p] + 1
            link[i] = link[p] or tag == "a"
            good_above[i] = good_above[p] + (good[p] > 0)
            bad_above[i] = bad_above[p] + (bad[p] > 0)
    starts = np.zeros(n)
    for node, _, text in page.texts:
        size = len(text.strip())
        own_text[node] += size
        own_links[node] += size * link[node]
    text, links, tags = own_text.copy(), own_links.copy(), np.ones(n)
    paragraphs = np.array([t in TEXT_TAGS for t in page.tags], float)
    good_below, bad_below = np.zeros(n), np.zeros(n)
    for i in range(n - 1, 0, -1):
        p = parents[i]
        text[p] += text[i]
        links[p] += links[i]
        tags[p] += tags[i]
        paragraphs[p] += paragraphs[i]
        good_below[p] += good_below[i] + (good[i] > 0)
        bad_below[p] += bad_below[i] + (bad[i] > 0)
    before = np.cumsum(own_text) - own_text
    above = np.maximum(parents, 0)
    siblings = np.bincount(above[1:], minlength=n)[above].astype(float)
    sibling_text = (text[above] - own_text[above]) / np.maximum(siblings, 1)
    total = max(text[0], 1)
    starts = before / total
    is_text = np.array([t in TEXT_TAGS for t in page.tags], float)
    is_item = np.array([t in ("li", "a", "td", "option") for t in page.tags], float)
    return np.stack(
        [
            np.log1p(text), text / total, np.log1p(own_text), links / np.maximum(text, 1), np.log1p(tags),
            text / tags, np.log1p(paragraphs), depth, good, bad, good_above, bad_above, good_below, bad_below,
            siblings, np.log1p(sibling_text), text / np.maximum(text[above], 1), starts,
            is_text, is_item, good[above], bad[above],
        ],
        axis=1,
    )


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as flat arrays: feature (-1: leaf), threshold or value, left and right child."""

    trees: tuple[tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray], ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for weight, feature, value, left, right in self.trees:
            node = np.zeros(len(rows), np.int64)
            while (feature[node] >= 0).any():
                f = feature[node]
                goes_left = rows[every, np.maximum(f, 0)] <= value[node]
                node = np.where(f < 0, node, np.where(goes_left, left[node], right[node]))
            total += weight * value[node]
        return 2 * total


def flatten_trees(model: GBTClassificationModel) -> BoostedTrees:
    """Copy a fitted Spark model, so that tasks can score whole pages without it."""
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        flat: list[list[float]] = []

        def visit(node) -> int:
            at = len(flat)
            flat.append([-1, node.prediction(), 0, 0])
            if node.subtreeDepth() > 0:
                split = node.split()
                flat[at][:2] = [split.featureIndex(), split.threshold()]
                flat[at][2] = visit(node.leftChild())
                flat[at][3] = visit(node.rightChild())
            return at

        visit(tree._call_java("rootNode"))
        feature, value, left, right = (np.array(c) for c in zip(*flat))
        trees.append((weight, feature.astype(int), value.astype(float), left.astype(int), right.astype(int)))
    return BoostedTrees(tuple(trees))


def decode(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """Which elements are article, as the best labelling without contradictions.

    Along each path from the root an element is before the article, in it, or cut out of
    it again, in this order.
    """
    n = len(page.tags)
    gain = np.clip(log_odds, -6, 6)
    gain[[i for i, t in enumerate(page.tags) if t in RAW or t in PLAIN or t == "head"]] = -1e6
    best = np.zeros((n, 3))  # before, in, cut out: sums over the children until the element itself is added
    for i in range(n - 1, -1, -1):
        best[i, 1] += gain[i]
        if i:
            p = page.parents[i]
            best[p, 0] += max(best[i, 0], best[i, 1])
            best[p, 1] += max(best[i, 1], best[i, 2])
    state = np.zeros(n, int)
    for i in range(1, n):
        above = state[page.parents[i]]
        if above == 0:
            state[i] = int(best[i, 1] > best[i, 0])
        else:
            state[i] = 2 if above == 2 or best[i, 2] > best[i, 1] else 1
    return state == 1


def main_text(page: Page, chosen: np.ndarray) -> str:
    """The chosen elements' text: blocks joined by one space, white space inside them reduced to one."""
    parts, last = [], None
    for node, block, text in page.texts:
        if chosen[node]:
            if last is not None and block != last:
                parts.append(" ")
            parts.append(text)
            last = block
    return " ".join("".join(parts).split())


def _marked(page: Page) -> np.ndarray | None:
    """Article membership by semantic tags, or None for a page that has no text in them."""
    inside = np.zeros(len(page.tags), bool)
    for i in range(1, len(page.tags)):
        tag = page.tags[i]
        names = {p.lower() for p in NAME_PART.findall(page.names[i])}
        out = tag in BAD_TAGS or tag in RAW or names & BAD_NAMES
        inside[i] = (inside[page.parents[i]] or tag in GOOD_TAGS) and not out
    return inside if any(inside[node] and text.strip() for node, _, text in page.texts) else None


def _marks_article(source: str) -> bool | None:
    """Whether a page marks its article, or None for a page without text."""
    page = parse_page(source)
    if _marked(page) is not None:
        return True
    return False if any(text.strip() and page.tags[node] not in PLAIN for node, _, text in page.texts) else None


def relaid_page(blocks: list[str], notes: list[str], rng: random.Random) -> str:
    """The same article in other markup, among other page furniture; ``data-main`` marks it.

    The layouts follow common patterns: named or nameless containers, side columns,
    notices, forms, share links, reader comments, with or without class names.
    """

    def note() -> str:
        return html.escape(rng.choice(notes))

    def links(k: int) -> str:
        return "".join(f'<li><a href="/{i}">{note()[:30]}</a></li>' for i in range(k))

    tag = rng.choice(["div", "section", "article", "main", "td"])
    name = rng.choice(["content", "post-body", "entry-content", "story", "articleText", "main", "", ""])
    inner = [f"<p>{html.escape(b)}</p>" for b in blocks]
    if rng.random() < 0.4:
        inner.insert(rng.randrange(len(inner) + 1), f'<div class="{rng.choice(["ad", "promo", "share", "related"])}">{note()}</div>')
    if rng.random() < 0.3:
        inner.insert(0, f"<h2>{html.escape(blocks[0][:60])}</h2>")
    article = f'<{tag} class="{name}" data-main="1">{"".join(inner)}</{tag}>'
    furniture = [
        f'<div class="{rng.choice(["menu", "navbar", "top-nav", ""])}"><ul>{links(rng.randint(3, 9))}</ul></div>',
        f'<header class="site-header"><h1>{note()[:40]}</h1><p>{note()}</p></header>',
        f'<div class="cookie-notice"><p>{note()}</p><button>OK</button></div>',
        f'<aside><h3>{note()[:25]}</h3><p>{note()}</p><ul>{links(4)}</ul></aside>',
        f'<div id="sidebar"><p>{note()}</p><ul>{links(5)}</ul></div>',
        f'<form action="/s"><label>{note()[:20]}</label><input name="q"><button>Go</button></form>',
    ]
    below = [
        '<section class="comments">' + "".join(f'<div class="comment"><p>{note()} {note()}</p></div>' for _ in range(rng.randint(1, 6))) + "</section>",
        f'<div class="{rng.choice(["footer", "bottom", "site-footer"])}"><p>&copy; {note()}</p></div>',
        f"<footer><p>{note()}</p></footer>",
        f'<div class="related"><ul>{links(6)}</ul></div>',
    ]
    rng.shuffle(furniture)
    rng.shuffle(below)
    top, end = furniture[: rng.randint(1, 4)], below[: rng.randint(1, 3)]
    wrap = rng.choice(["<div>{}</div>", '<div class="wrapper">{}</div>', "{}", "<div><div>{}</div></div>"])
    return "<html><body>" + wrap.format("".join([*top, article, *end]).replace("{", "(").replace("}", ")")) + "</body></html>"


def training_rows(source: str, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels from one page: as it is if it marks its article, and in new layouts.

    Without a mark, the texts of average length or more make up the article of the new layouts.
    """
    page = parse_page(source)
    inside = _marked(page)
    found = [] if inside is None else [(node_features(page), inside)]
    blocks: dict[tuple[bool, int], str] = {}
    for node, block, text in page.texts:
        if page.tags[node] not in (RAW if found else PLAIN) and text.strip():
            main = bool(found) and bool(inside[node])
            blocks[main, block] = blocks.get((main, block), "") + text
    if found:
        article = [t for (main, _), t in blocks.items() if main]
        notes = [t for (main, _), t in blocks.items() if not main]
    else:
        average = sum(map(len, blocks.values())) / max(len(blocks), 1)
        article = [t for t in blocks.values() if len(t) >= average]
        notes = [t for t in blocks.values() if len(t) < average] or article
    rng = random.Random(seed)
    for _ in range(2 if article and notes else 0):
        new = parse_page(relaid_page(article, notes, rng).replace(' data-main="1"', ' role="is-the-target"'))
        start = next(i for i, x in enumerate(new.names) if "is-the-target" in x)
        new.names[start] = new.names[start].replace("is-the-target", "")
        within = np.zeros(len(new.tags), bool)
        for i in range(start, len(new.tags)):
            names = {p.lower() for p in NAME_PART.findall(new.names[i])}
            within[i] = i == start or (within[new.parents[i]] and not (names & BAD_NAMES))
        found.append((node_features(new), within))
    return found


def _teaching_pages(pages: DataFrame, wanted: int, marked: bool) -> DataFrame:
    """The ``wanted`` different pages with the smallest hash that mark their article, or that only have text.

    A page must be parsed to tell, so growing shares of the table are searched until one holds enough.
    """
    sources = pages.select(F.xxhash64("html").alias("place"), "html").where("html IS NOT NULL")
    if marked:
        sources = sources.where(F.col("html").rlike("(?i)<(article|main)"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            fits = []
            for place, source in zip(*(c.to_pylist() for c in batch.columns)):
                fits.append(place not in seen and _marks_article(source) is marked)
                seen.add(place)
            yield batch.filter(pa.array(fits, pa.bool_()))

    share = 2 * wanted / max(pages.count(), 1)
    while True:
        part = sources.where(F.col("place") / 2.0**64 + 0.5 < share) if share < 1 else sources
        found = frozen(part.mapInArrow(run, "place long, html string").dropDuplicates(["place"]))
        if share >= 1 or found.count() >= wanted:
            return found.orderBy("place").limit(wanted)
        share *= 16


def learn_extraction(pages: DataFrame, max_pages: int = 100, trees: int = 10, depth: int = 5) -> BoostedTrees:
    """Fit the trees on ``max_pages`` pages that mark their article, those with the smallest hash.

    If the table has fewer, other pages with text make up the number. Only a table without
    any text gives no trees.
    """
    sample = _teaching_pages(pages, max_pages, True)
    missing = max_pages - sample.count()
    if missing:
        sample = sample.union(_teaching_pages(pages, missing, False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, source in zip(*(c.to_pylist() for c in batch.columns)):
                for rows, labels in training_rows(source, place):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(rows), pa.list_(pa.float64())), pa.array(labels.astype(float))],
                        names=["numbers", "label"],
                    )

    rows = frozen(sample.repartition(2).mapInArrow(run, "numbers array<double>, label double"))
    if rows.select("label").distinct().count() < 2:
        return BoostedTrees(())
    examples = rows.select(array_to_vector("numbers").alias("features"), "label")
    return flatten_trees(GBTClassifier(maxIter=trees, maxDepth=depth, seed=3, stepSize=0.3).fit(examples))


def extract_main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """The article of every page, read whole.

    Returns one row per input row: ``page_id``, ``url`` and ``text``, the article without
    menus, headers, footers, side columns, notices, adverts, forms, scripts and reader
    comments. Character references are decoded. A null, empty or article-free page has
    an empty text. Repeated rows give repeated results; other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def text_of(source: str | None) -> str:
        if not source:
            return ""
        page = parse_page(source)
        return main_text(page, decode(page, shared.value.log_odds(node_features(page))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_of(x.as_py()) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return pages.mapInArrow(run, "page_id long, url string, text string")
