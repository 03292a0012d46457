"""Main text of web pages by site style trees.

The pages of a host share a template.  Their documents are merged into one tree,
whose nodes are told apart by tag and class.  A node that looks the same on every
page (presentation) and repeats the same text (content) has a low entropy-based
importance; blocks below such a node are left out of each page.  Hosts with few
pages use the tree merged over all hosts, of which only common nodes are kept.
Equal pages count as one, and a node is judged only if it is on enough
different pages, so copies of a page don't look like a template.

Names help where they are clear.  Menus, footers, sidebars, notices, adverts, forms
and comments are never content.  Inside an article or main element only what is the
same on nearly every page is left out, and where such elements hold most of a page's
important text, the rest of the page is left out too.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.llm.batches import slices
from reelgraph.operators.iteration import materialize
from reelgraph.operators.joins import broadcast_if_small
from reelgraph.sources.tables import read_table

MIN_PAGES = 20          # different pages with a node that is left out
COMMON = 1000           # nodes of the tree over all hosts are on one in so many pages at least
IMPORTANCE = 0.5
NAMED_IMPORTANCE = 0.2  # is enough inside an article or main element
CONTENT_SHARE = 0.9     # of a node's importance; the rest is presentation
ANY_HOST = ""

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rt rp s "
             "samp small span strike strong sub sup time tt u var wbr".split())
NO_TEXT = set("head script style noscript template svg math iframe object canvas audio video textarea select "
              "button map".split())
CONTENT = {"article", "main"}
NOISE = set("nav footer aside form menu dialog".split())
NOISE_NAMES = re.compile(
    r"(^|[-_\s])(ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|popup|modal|comments?|"
    r"disqus|respond|repl(y|ies)|sidebar|widget|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|footer|"
    r"masthead|share|sharing|social|related|recommend\w*|newsletter|subscri\w*|login|signup|search)($|[-_\s\d])", re.I)
NOISE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
#: Elements that end an open element of the same group when they begin.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "body"}


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


@lru_cache(maxsize=50_000)
def _child(node: int, tag: str, name: str) -> int:
    """The node of an element below ``node``; the pages of a site share most of theirs."""
    return _digest(f"{node}/{tag}.{name}")


class PageBlocks(HTMLParser):
    """Cuts a page into blocks of text: [node, verdict, text], the verdict being True
    for content by name, False for noise by name, None where names say nothing.

    A node is a hash of its parent, tag and class, so deep pages take no more room than flat ones.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, bool | None, str]] = []
        self.children: dict[int, list[str]] = {}
        self.inside: set[int] = set()           # nodes that are or lie in an article or main element
        self.open: list[tuple[str, int, bool | None, bool]] = [("", 0, None, False)]  # tag, node, verdict, silent
        self.n_open: Counter[str] = Counter()
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            block = next(x for x in reversed(self.open) if x[0] not in INLINE)
            self.blocks.append((block[1], block[2], text))

    def _close_to(self, depth: int) -> None:
        if any(x[0] not in INLINE for x in self.open[depth:]):
            self._end_block()
        self.n_open.subtract(x[0] for x in self.open[depth:])
        del self.open[depth:]

    def _innermost(self, tags: set[str], within: set[str]) -> int:
        for tag in tags:
            if self.n_open.get(tag, 0) > 0:
                break
        else:
            return 0
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                return depth
            if self.open[depth][0] in within:
                break
        return 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag in ("br", "wbr", "img"):
                self.text.append(" " if tag == "br" else "")
                return
        else:
            self._end_block()
            if depth := self._innermost({"p"}, HOLDERS | CONTENT | {"div", "section"}):
                self._close_to(depth)
            if tag in CLOSES and (depth := self._innermost(CLOSES[tag], HOLDERS)):
                self._close_to(depth)
        _, node, verdict, silent = self.open[-1]
        named = {k: v or "" for k, v in attrs}
        names = f"{named.get('class', '')} {named.get('id', '')}"
        if tag not in INLINE:
            self.children.setdefault(node, []).append(tag)
            parent, node = node, _child(node, tag, "".join(named.get("class", "").split()[:1]))
            if tag in CONTENT or parent in self.inside:
                self.inside.add(node)
        if verdict is not False:
            if (tag in NOISE or NOISE_NAMES.search(names) and tag not in {"html", "body"} | CONTENT
                    or named.get("role", "").lower() in NOISE_ROLES or tag == "header" and not verdict):
                verdict = False
            elif tag in CONTENT:
                verdict = True
        if tag not in VOID:
            self.n_open[tag] += 1
            self.open.append((tag, node, verdict, silent or tag in NO_TEXT or "hidden" in named))

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.text.append(" ")
        elif depth := self._innermost({tag}, set()):
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.text.append(data)


def _features(batches):
    """For each page and node: its presentation, each different text below it, and the node itself."""
    names = ["host", "weight", "node", "inside", "kind", "feature"]
    types = [pa.string(), pa.float64(), pa.int64(), pa.bool_(), pa.string(), pa.int64()]
    for batch in slices(batches):
        rows = []
        for host, html, weight in zip(*(c.to_pylist() for c in batch.columns)):
            page = PageBlocks(html or "")
            undecided = {node for node, verdict, _ in page.blocks if verdict is not False}
            found = {(node, "content", _digest(text)) for node, verdict, text in page.blocks if verdict is not False}
            found |= {(node, "look", _digest(" ".join(page.children.get(node, [])))) for node in undecided}
            found |= {(node, "page", 0) for node in undecided}
            rows += [(host, weight, node, node in page.inside, kind, feature) for node, kind, feature in found]
        columns = list(zip(*rows)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def host_of(url: str = "url"):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/:?#]*)", 1)), F.lit(ANY_HOST))


def _weighted_pages(pages: DataFrame) -> DataFrame:
    """host, html and weight: equal pages weigh 1 together, whatever their hosts."""
    keyed = pages.select(host_of().alias("host"), "html", F.xxhash64("html").alias("page"))
    copies = keyed.groupBy("page").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return (keyed.join(broadcast_if_small(copies), "page", "left")
                 .select("host", "html", (1 / F.coalesce("copies", F.lit(1))).alias("weight")))


def style_tree(pages: DataFrame) -> DataFrame:
    """host, node, inside, pages and importance of the merged nodes that aren't noise by name; the
    tree over all hosts has the host ``''``."""
    seen = _weighted_pages(pages).mapInArrow(
        _features, "host string, weight double, node bigint, inside boolean, kind string, feature bigint")
    own = seen.groupBy("host", "node", "inside", "kind", "feature").agg(F.sum("weight").alias("n"))
    # Where the host is unknown its pages count for the tree of all hosts only.
    every = (own.withColumn("host", F.explode(F.array_distinct(F.array("host", F.lit(ANY_HOST)))))
                .groupBy("host", "node", "inside", "kind", "feature").agg(F.round(F.sum("n"), 6).alias("n")))
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, value))
    n = F.col("n")
    # With m pages, a text on n of them has entropy log_m n, and a look on n of them adds
    # -(n/m) log_m (n/m) to the entropy of the node's presentation.
    nodes = every.groupBy("host", "node", "inside").agg(
        of("page", n).alias("m"), of("content", n).alias("texts"), of("content", n * F.log(n)).alias("repeated"),
        of("look", n * F.log(n)).alias("same_look"))
    scale = F.log(F.greatest("m", F.lit(2)))
    content = 1 - F.col("repeated") / F.col("texts") / scale
    look = 1 - F.col("same_look") / F.col("m") / scale
    return nodes.select("host", "node", "inside", F.col("m").alias("pages"),
                        (CONTENT_SHARE * content + (1 - CONTENT_SHARE) * look).alias("importance"))


def extract_text(html: str, unimportant: set[int]) -> str:
    """The important blocks of a page in page order, one per line."""
    blocks = [(verdict, text) for node, verdict, text in PageBlocks(html).blocks
              if verdict is not False and node not in unimportant]
    named = [text for verdict, text in blocks if verdict]
    texts = [text for _, text in blocks]
    return "\n".join(named if 2 * sum(map(len, named)) > sum(map(len, texts)) else texts)


def _extractor(other: set[int]):
    def run(batches):
        for batch in slices(batches):
            texts = [extract_text(html or "", other if own is None else set(own))
                     for html, own in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])
    return run


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages``.

    Null and empty pages have an empty text; repeated rows each get a row; pages with a
    null or odd url use the tree of all hosts.
    """
    enough = F.when(F.col("inside"), NAMED_IMPORTANCE).otherwise(IMPORTANCE)
    low = F.when(F.col("importance") < enough, F.col("node"))
    least = F.when(F.col("host") == ANY_HOST, F.lit(max(MIN_PAGES, pages.count() / COMMON))).otherwise(MIN_PAGES)
    trees = materialize(style_tree(pages).filter(F.col("pages") >= least)
                        .groupBy("host").agg(F.collect_set(low).alias("own")))
    # At most COMMON times the nodes of an average page, eight bytes each.
    everywhere = trees.filter(F.col("host") == ANY_HOST).collect()  # one row at most
    other = set(everywhere[0]["own"]) if everywhere else set()
    rows = (pages.select("page_id", "url", "html", host_of().alias("host"))
                 .join(broadcast_if_small(trees, 100_000), "host", "left"))
    return rows.select("page_id", "url", "html", "own").mapInArrow(
        _extractor(other), "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``extract_pages`` of the ``pages`` table."""
    return extract_pages(read_table(spark, folder, "pages", "page_id", "url", "html"))
