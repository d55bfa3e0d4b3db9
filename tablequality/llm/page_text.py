"""Extract the main text of web pages by wrapper induction.

Pages of one host share a template. Each page is aligned with a few others of its
host by simple tree matching: the largest set of node pairs that keeps the order
and nesting of both trees. A text that stands unchanged in the same place of the
other pages belongs to the template; one that varies fills a slot and is content.
Parts that HTML itself marks as no article (navigation, forms, scripts, and
elements named as adverts, notices or comments) are left out on every page, so
that a host with a single page works too. A name is only a hint: an element that
holds the article or most of the text stays, whatever it is called.

Every page is parsed once. What meets the other pages of its host is only a
skeleton of tags and text checksums, against a few reference skeletons, so pages
themselves are not shuffled and no host is gathered in one task.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablequality.sources.store import materialize

#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text runs on within the block around them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article.
ASIDE = frozenset(
    "aside button datalist dialog embed footer form head iframe input link menu meta nav noscript object option script "
    "select style svg template textarea title".split()
)
#: Those of them that stand inside a line, so the text around them stays one block.
ASIDE_INLINE = frozenset("button datalist embed iframe noscript object script select style svg template textarea".split())
#: Elements that end where a sibling of the same kind begins, and the parents beyond which that doesn't reach.
LISTED = {
    "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"),
}
#: Words in a class, id or role that mark a part as no article. They count only as a whole name, alone or with a word for
#: a part of a page: "site-footer" and "comments-area" are such parts, "no-sidebar" and "comments-open" describe a page.
_PLACES = "area|bar|block|box|buttons?|container|entry|form|global|icons?|inner|links?|list|main|page|posts?|primary|section|site|top|wrap|wrapper"
_PARTS = (
    r"ads?|advert[^\W_]*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo[^\W_]*|related|replies|respond|search|share|sharing|sidebar|social|sponsor[^\W_]*|subscribe|toolbar|widget"
)


def _names(parts: str) -> re.Pattern:
    return re.compile(rf"(?<!\S)(?:(?:{_PLACES})[_-]+)*(?:{parts})(?:[_-]+(?:{parts}|{_PLACES}|\d+))*(?!\S)", re.I)


ASIDE_NAMES = _names(_PARTS)
#: Those whose own <article> elements are by readers or about other pages.
OTHERS_NAMES = _names("comments?|disqus|related|replies|respond")
#: Those that do so only outside an article, whose own header holds its title.
HEADER_NAMES = _names("header|masthead|topbar")
#: Why an element is left out: by its kind, or by a name that its content can overrule.
KIND, NAME, OTHERS = 1, 2, 3
#: Elements nested deeper than this hold their text in place of an element of their own, much as browsers do it.
DEEPEST = 200
WHITE = re.compile(r"\s+")


class Node:
    """An element or, with ``tag`` ``#``, one block of text."""

    __slots__ = ("tag", "children", "text", "aside", "size", "mains", "articles", "doubtful")

    def __init__(self, tag: str, text: str = "", aside: int = 0):
        self.tag, self.children, self.text, self.aside = tag, [], text, aside
        self.size, self.mains, self.articles, self.doubtful = len(text), int(tag == "main"), int(tag == "article"), False


class _Builder(HTMLParser):
    """Builds a tree of block elements; text between two block boundaries is one leaf."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.open_tags: dict[str, int] = {}
        self.pieces: list[str] = []
        self.muted: list[str] = []

    def flush(self) -> None:
        text = WHITE.sub(" ", "".join(self.pieces)).strip()
        self.pieces.clear()
        if text:
            self.open[-1].children.append(Node("#", text))

    def handle_starttag(self, tag, attrs):
        if self.muted and tag in ("article", "main") and self.muted[0] not in ASIDE_INLINE:
            self.muted = []
        if self.muted:
            if tag == self.muted[0]:
                self.muted.append(tag)
            return
        if tag in VOID:
            self.pieces.append(" " if tag == "br" else "")
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        in_article = tag in ("article", "main") or self.is_open("article") or self.is_open("main")
        aside = KIND if tag in ASIDE or (tag == "header" and not in_article) else 0
        if tag == "form":
            aside = NAME  # some sites put the whole page in one
        if named and aside != KIND and tag not in ("html", "body", "article", "main"):
            if OTHERS_NAMES.search(named):
                aside = OTHERS
            elif ASIDE_NAMES.search(named) or (not in_article and HEADER_NAMES.search(named)):
                aside = NAME
        if tag in INLINE or tag in ASIDE_INLINE:
            if aside:
                self.muted.append(tag)
            return
        self.flush()
        self._close_implied(tag)
        node, parent = Node(tag, aside=aside), self.open[-1]
        if len(self.open) < DEEPEST:
            parent.children.append(node)
        elif aside:
            self.muted.append(tag)
            return
        else:
            node.children = parent.children
        self.open.append(node)
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def is_open(self, tag: str) -> bool:
        return self.open_tags.get(tag, 0) > 0

    def _close(self, at: int) -> None:
        """Close the open element number ``at`` and all within it."""
        for node in self.open[at:]:
            self.open_tags[node.tag] -= 1
        del self.open[at:]

    def _close_implied(self, tag: str) -> None:
        if self.open[-1].tag == "p":
            self._close(-1)
        for at in range(len(self.open) - 1, 0, -1) if tag in LISTED else ():
            if self.open[at].tag == tag:
                self._close(at)
                break
            if self.open[at].tag in LISTED[tag]:
                break

    def handle_endtag(self, tag):
        is_open = self.is_open(tag)
        if self.muted and (tag == self.muted[-1] or is_open):
            # An inline part that is never closed ends with the block around it.
            self.muted = [] if is_open else self.muted[:-1]
        if is_open:
            self.flush()
            at = len(self.open) - 1
            while self.open[at].tag != tag:
                at -= 1
            self._close(at)
        elif tag not in INLINE and tag not in VOID and tag not in ASIDE_INLINE and not self.muted:
            self.flush()

    def handle_data(self, data):
        if not self.muted:
            self.pieces.append(data)


def _settle(root: Node) -> None:
    """Decide which elements are left out, and mark all that they hold.

    An element stays if it holds the only <main>, or if it is left out for its name and holds every <article> or most of
    the text.
    """
    nodes = [root]
    for node in nodes:
        nodes.extend(node.children)
    for node in reversed(nodes):
        for child in node.children:
            node.mains += child.mains
            node.size += child.size if child.aside != KIND else 0
            node.articles += child.articles if child.aside in (0, NAME) else 0
    for node in nodes:
        if node.aside and node.mains and node.mains == root.mains:
            node.aside = 0
        elif node.aside in (NAME, OTHERS) and 2 * node.size > root.size:
            node.aside = 0
        elif node.aside == NAME and node.articles and node.articles == root.articles:
            node.aside, node.doubtful = 0, True
    for node in nodes:
        for child in node.children:
            child.aside, child.doubtful = node.aside or child.aside, node.doubtful or child.doubtful


def parse(html: str) -> Node:
    """The tree of a page; unclosed elements end with their parent."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    builder.flush()
    _settle(builder.root)
    return builder.root


def content_root(root: Node) -> Node:
    """The page's only <main> or <article> outside any left-out part, else the whole page.

    An <article> in a part named as something else may be a teaser, so it doesn't stand for the page.
    """
    for tag in ("main", "article"):
        found, stack = [], [root]
        while stack:
            node = stack.pop()
            if node.tag == tag and not node.aside:
                found.append(node)
            else:
                stack.extend(node.children)
        if len(found) == 1 and not (tag == "article" and found[0].doubtful):
            return found[0]
    return root


def skeleton(node: Node) -> list:
    """The tree as nested lists of tag and children, a text as its checksum, its length and whether it is left out."""
    if node.tag == "#":
        return [zlib.crc32(node.text.encode("utf-8", "surrogatepass")), len(node.text), int(node.aside > 0)]
    return [node.tag, *map(skeleton, node.children)]


def _shape(tree: list) -> tuple | int:
    """The tags of a skeleton without its texts."""
    return 0 if isinstance(tree[0], int) else (tree[0], *map(_shape, tree[1:]))


def match(a: list, b: list) -> tuple[int, list[tuple[list, list]]]:
    """Simple tree matching: the greatest number of node pairs in order, and the pairs of texts among them.

    Children that are equal, and then those of equal shape, pair from both ends of the two lists, which leaves the number
    unchanged and most pages little to align. So a list of thousands of like items costs no more than its length. Dynamic
    programming aligns the rest; how many nodes two children have in common depends only on their shapes.
    """
    if isinstance(a[0], int) or isinstance(b[0], int):
        return (1, [(a, b)]) if isinstance(a[0], int) and isinstance(b[0], int) else (0, [])
    if a[0] != b[0]:
        return 0, []
    together, xs, ys = [], a[1:], b[1:]
    for same in (lambda x: x, _shape):
        for end in (0, -1):
            while xs and ys and same(xs[end]) == same(ys[end]):
                together.append((xs.pop(end), ys.pop(end)))
    together += _aligned(xs, ys) if xs and ys else []
    size, pairs = 1, []
    for x, y in together:
        n, found = match(x, y)
        size, pairs = size + n, pairs + found
    return size, pairs


def _aligned(xs: list[list], ys: list[list]) -> list[tuple[list, list]]:
    """The pairs of two lists of subtrees, in order, that have most nodes in common."""
    shapes_x, shapes_y, common = [_shape(x) for x in xs], [_shape(y) for y in ys], {}
    best = [[0] * (len(ys) + 1)]
    for x, shape_x in zip(xs, shapes_x):
        above, row = best[-1], [0]
        for j, shape_y in enumerate(shapes_y):
            n = common.get((shape_x, shape_y))
            if n is None:
                n = common[shape_x, shape_y] = match(x, ys[j])[0]
            row.append(max(above[j + 1], row[j], above[j] + n))
        best.append(row)
    i, j, pairs = len(xs), len(ys), []
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((xs[i], ys[j]))
    return pairs


def content_leaves(tree: list) -> list[list]:
    """The texts of a skeleton that are not left out, in page order."""
    if isinstance(tree[0], int):
        return [] if tree[2] else [tree]
    return [leaf for child in tree[1:] for leaf in content_leaves(child)]


def template_blocks(page: list, others: list[tuple[list, set]]) -> list[int]:
    """Numbers of the page's content blocks that most comparable pages repeat in the same place.

    Each other page comes with the checksums of its texts; one that has none of the page's needs no matching.
    What the most different page does not repeat is the page's own text, and a page that repeats half of that or more is
    a copy and says nothing about the template. Where all pages repeat nine tenths of the text, all are copies. One
    comparable page is too few to tell a template from a coincidence.
    """
    leaves = content_leaves(page)
    whole = sum(leaf[1] for leaf in leaves)
    # A text left out of either page is no evidence.
    own = {leaf[0] for leaf in leaves}
    repeated = [
        [] if own.isdisjoint(sums) else [x for x, y in match(page, other)[1] if x == y and not x[2]] for other, sums in others
    ]
    shared = [sum(x[1] for x in same) for same in repeated]
    least = min(shared, default=whole)
    if 10 * least >= 9 * whole:
        return []
    witnesses = [same for same, n in zip(repeated, shared) if 2 * (n - least) < whole - least]
    votes = Counter(id(x) for same in witnesses for x in same)
    return [i for i, leaf in enumerate(leaves) if len(witnesses) > 1 and 2 * votes[id(leaf)] > len(witnesses)]


def read_page(html: str) -> tuple[list[str], str]:
    """The content blocks of a page before its template is known, and its skeleton as JSON."""
    root = content_root(parse(html))
    blocks, stack = [], [root]
    while stack:
        node = stack.pop()
        if node.tag == "#" and not node.aside:
            blocks.append(node.text)
        stack.extend(reversed(node.children))
    return blocks, json.dumps(skeleton(root), separators=(",", ":"))


@lru_cache(maxsize=256)
def _load(references: tuple[str, ...]) -> list[tuple[list, set]]:
    return [(tree, {leaf[0] for leaf in content_leaves(tree)}) for tree in map(json.loads, references)]


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", references: int = 10
) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Up to ``references`` different pages of every host, chosen by a hash, serve as witnesses for its template.
    A null page counts as empty and has the text "". Pages without an address form one host. Repeated rows each get
    their own result and other columns are not read.
    """
    slim = pages.select(
        F.col(f"`{html_col}`").cast("string").alias("html"), F.col(f"`{id_col}`").alias("id"),
        F.col(f"`{url_col}`").cast("string").alias("url"),
    )
    id_type = slim.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                blocks, trees = zip(*(read_page(html or "") for html in part.column(0).to_pylist()))
                columns = [*part.columns[1:], pa.array(blocks, pa.list_(pa.string())), pa.array(trees, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "url", "blocks", "tree"])

    parsed = slim.mapInArrow(read, f"id {id_type}, url string, blocks array<string>, tree string")
    parsed = materialize(parsed.withColumn("row", F.monotonically_increasing_id()), "pages", compression="zstd")

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    trees = parsed.select("row", "tree", host.alias("host"))
    # Equal pages count once. Each task passes on only its own first pages of a host.
    different = trees.groupBy("host", F.xxhash64("tree").alias("order")).agg(F.min("row").alias("row"))
    place = F.row_number().over(Window.partitionBy("host").orderBy("order"))
    chosen = different.withColumn("place", place).where(F.col("place") <= references).select("row")
    witnesses = trees.join(chosen, "row")
    hosts = witnesses.groupBy("host").agg(F.sort_array(F.collect_list("tree")).alias("trees")).where(F.size("trees") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (row, template)
                for row, tree, others in zip(*(c.to_pylist() for c in batch.columns))
                if (template := template_blocks(json.loads(tree), _load(tuple(others))))
            ]
            rows, blocks = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(blocks, pa.list_(pa.int32()))], ["row", "template"])

    compared = trees.join(hosts, "host").select("row", "tree", "trees").mapInArrow(compare, "row long, template array<int>")
    template = materialize(compared, "templates")
    kept = F.when(F.col("template").isNull(), F.col("blocks")).otherwise(
        F.filter("blocks", lambda _, i: ~F.array_contains("template", i))
    )
    text = F.array_join(kept, "\n")
    return parsed.join(template, "row", "left").select(
        F.col("id").alias(id_col), "url", text.alias("text"), F.length(text).cast("long").alias("n_chars")
    )
