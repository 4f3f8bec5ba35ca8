"""The main text of web pages, told apart from templates by the style tree of their site.

Pages of one host share templates.  Their DOMs are merged into one tree: a node
is a container element with its path of tags and class names, and holds which
sequences of children (its presentation) and which text blocks (its content) the
pages have there.  What nearly all pages share has low entropy over the pages
and little importance, such as a notice or a list of links; an article differs
from page to page.  Branches of low importance are removed from each page,
besides elements whose tag or name says that they are no part of an article.

Only counts by host and node are shuffled.  A page meets the branches to remove
by its host; Spark sends those to every task if their measured size is small and
sorts both sides by host if not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeplan.session import stage

#: Branches less important than this are removed.
IMPORTANCE_LIMIT = 0.3
#: With fewer pages than this, repetition says less about a node.
FULL_EVIDENCE_PAGES = 8
#: Containers nested deeper than this count as part of the one at this depth.
TREE_DEPTH = 64

#: Elements that are nodes of the tree.
CONTAINERS = frozenset(
    "address article aside blockquote body details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split()
)
#: Other elements that begin and end a text block.
BLOCKS = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre summary tbody td tfoot th thead tr".split())
#: Elements whose text is never read.
UNREAD = frozenset("audio button canvas iframe noscript object script select style svg template textarea title video".split())
#: Containers that are no part of an article.
OTHER_PARTS = frozenset("aside dialog footer form menu nav".split())
#: Words in a class, id or role that say the same.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice pagination popup promo promotion related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_WORDS = re.compile(r"[a-z]+")


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


class Page(HTMLParser):
    """The containers of a page as a tree, and its text blocks in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # For each container: its tag, parent, node in the site's tree, the labels of its children, and whether it is named as another part.
        self.tags, self.parents, self.nodes = ["body"], [-1], [_number("body")]
        self.children: list[list[str]] = [[]]
        self.other = [False]
        self.blocks: list[tuple[int, str]] = []
        self._open = [0]
        self._unread: list[str] = []
        self._parts: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts.clear()
        if text:
            self.blocks.append((self._open[-1], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNREAD:
            self._unread.append(tag)
        elif tag == "br":
            self._parts.append(" ")
        elif tag in BLOCKS:
            self._end_block()
            self.children[self._open[-1]].append(tag)
        elif tag in CONTAINERS and tag != "body":
            self._end_block()
            names = _WORDS.findall(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
            parent = self._open[-1]
            label = ".".join([tag, *sorted(set(names))])
            self.children[parent].append(label)
            in_article = any(self.tags[k] in ("article", "main") for k in self._open)
            self.tags.append(tag)
            self.parents.append(parent)
            self.nodes.append(_number(f"{self.nodes[parent]}/{label}") if len(self._open) < TREE_DEPTH else self.nodes[parent])
            self.children.append([])
            heading = tag == "header" and not in_article
            self.other.append(heading or tag in OTHER_PARTS or not OTHER_NAMES.isdisjoint(names))
            self._open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNREAD:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unread:
            if tag in self._unread:
                del self._unread[self._unread.index(tag) :]
                return
            if tag not in CONTAINERS:
                return
        if tag in BLOCKS:
            self._end_block()
        elif tag in CONTAINERS and tag != "body":
            self._end_block()
            for k in range(len(self._open) - 1, 0, -1):
                if self.tags[self._open[k]] == tag:
                    del self._open[k:]
                    self._unread.clear()
                    break

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._parts.append(data)

    def _below(self, marked: list[bool]) -> list[bool]:
        """Which containers are marked or lie in a marked one."""
        out = marked.copy()
        for k in range(1, len(out)):
            out[k] |= out[self.parents[k]]
        return out

    def main_text(self, removed: set[int]) -> str:
        """The blocks of the article when the ``removed`` nodes of the site's tree are left out.

        Where a page has article or main elements, only they count.  Names that would
        leave no text are not trusted, and neither are removed nodes that would.
        """
        articles = self._below([t in ("article", "main") for t in self.tags])
        other = self._below(self.other)
        low = self._below([n in removed and t not in ("article", "main") for n, t in zip(self.nodes, self.tags, strict=True)])
        for rule in (
            lambda k: articles[k] and not other[k] and not low[k],
            lambda k: articles[k] and not other[k],
            lambda k: not other[k] and not low[k],
            lambda k: articles[k],
            lambda k: not other[k],
        ):
            kept = [text for k, text in self.blocks if rule(k)]
            if kept:
                return "\n\n".join(kept)
        return ""

    def features(self) -> list[dict]:
        """For each node of the site's tree: the branches it lies in, its presentation, and its text blocks."""
        found: dict[int, dict] = {}
        branches: list[list[int]] = []
        for k, node in enumerate(self.nodes):
            above = branches[self.parents[k]] if k else []
            branches.append(above if above and above[-1] == node else [*above, node])
            labels = self.children[k]
            shown = [label for at, label in enumerate(labels) if label != labels[at - 1] or not at]
            found.setdefault(node, {"node": node, "branches": branches[k], "style": _number(" ".join(shown)), "texts": set()})
        for k, text in self.blocks:
            found[self.nodes[k]]["texts"].add(_number(text))
        return [{**f, "texts": list(f["texts"])} for f in found.values()]


_FEATURES = "host string, version long, nodes array<struct<node: long, branches: array<long>, style: long, texts: array<long>>>"


def _host(url: str) -> F.Column:
    """The host of an address in lower case; pages without one share an empty host."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))


def site_style_trees(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every branch of every host's merged tree with the number of its pages and its importance from 0 to 1.

    Copies of a page count once.  Importance is the larger of two: how far the
    children of the branch's root differ between pages, and how few pages share a
    text block, on average over the blocks of the branch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = None
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                hosts, htmls = (c.to_pylist() for c in batch.slice(k, 256).columns)
                nodes = [Page(html or "").features() for html in htmls]
                versions = [_number(repr([(n["node"], n["style"], sorted(n["texts"])) for n in page])) for page in nodes]
                kinds = kinds or pa.schema(
                    [("host", pa.string()), ("version", pa.int64()), ("nodes", pa.list_(pa.struct([
                        ("node", pa.int64()), ("branches", pa.list_(pa.int64())), ("style", pa.int64()), ("texts", pa.list_(pa.int64()))
                    ])))]
                )
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip((hosts, versions, nodes), kinds, strict=True)], schema=kinds)

    found = pages.select(_host(url_col).alias("host"), html_col).mapInArrow(run, _FEATURES)
    distinct = found.groupBy("host", "version").agg(F.first("nodes").alias("nodes"))
    nodes = distinct.select("host", F.explode("nodes").alias("n")).select("host", "n.*")
    values = F.concat(
        F.array(F.struct(F.lit(False).alias("is_text"), F.col("style").alias("value"))),
        F.transform("texts", lambda t: F.struct(F.lit(True).alias("is_text"), t.alias("value"))),
    )
    counted = (
        nodes.select("host", "node", "branches", F.explode(values).alias("v"))
        .groupBy("host", "node", "branches", "v")
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    text, pages_of = F.col("v.is_text"), F.col("pages")
    by_node = counted.groupBy("host", "node", "branches").agg(
        F.sum(F.when(~text, pages_of)).alias("pages"),
        F.sum(F.when(~text, pages_of * F.log(pages_of))).alias("style_log"),
        F.count_if(text).alias("texts"),
        F.coalesce(F.sum(F.when(text, F.log(pages_of))), F.lit(0.0)).alias("text_log"),
    )
    evidence = F.log(F.greatest(F.col("pages"), F.lit(FULL_EVIDENCE_PAGES)).cast("double"))
    own = F.when(F.col("branch") == F.col("node"), F.struct("pages", "presentation"))
    branches = (
        by_node.withColumn("presentation", (F.log("pages") - F.col("style_log") / F.col("pages")) / evidence)
        .withColumn("text_importance", F.col("texts") - F.col("text_log") / evidence)
        .withColumn("branch", F.explode("branches"))
        .groupBy("host", "branch")
        .agg(F.max(own).alias("own"), F.sum("texts").alias("texts"), F.sum("text_importance").alias("text_importance"))
    )
    content = F.when(F.col("texts") > 0, F.col("text_importance") / F.col("texts")).otherwise(0.0)
    return branches.select("host", F.col("branch").alias("node"), "own.pages", F.greatest("own.presentation", content).alias("importance"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every page's id and address with ``text``, its article, and ``n_chars``, the length of that.

    White space inside a block becomes one space, and blocks are joined by an
    empty line.  Null and empty pages, and pages without an article, have an empty
    text.  Pages without an address are taken for one site.  Repeated rows are kept,
    other columns are ignored.
    """
    low = site_style_trees(pages, url_col, html_col).filter(F.col("importance") < IMPORTANCE_LIMIT)
    removed = stage(low.groupBy("host").agg(F.collect_list("node").alias("removed")), "site_templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                htmls, nodes = part.column(2).to_pylist(), part.column(3).to_pylist()
                texts = [Page(html or "").main_text(set(drop or ())) for html, drop in zip(htmls, nodes, strict=True)]
                sizes = pa.array(list(map(len, texts)), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), sizes], names)

    fields = [StructField(c, pages.schema[c].dataType) for c in (id_col, url_col)]
    schema = StructType([*fields, *StructType.fromDDL("text string, n_chars long").fields])
    names = schema.fieldNames()
    read = pages.select(id_col, url_col, html_col, _host(url_col).alias("_host"))
    return read.join(removed.withColumnRenamed("host", "_host"), "_host", "left").select(id_col, url_col, html_col, "removed").mapInArrow(run, schema)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
