"""Main text of web pages with a site style tree.

Pages of one host are merged into a tree of layout branches.  Its presentation nodes record in
which rows of blocks a branch stands, its content nodes what the branch says.  A branch where
neither changes much from page to page (low entropy) is part of the site's furniture.  What a
branch is marked up as counts too: menus, footers and adverts start with a handicap, articles
with a bonus.  A class name is a weaker sign the more of the page's text it covers, as layouts are
often named after the sidebar beside the text.  Branches of low importance are cut from every
page, as are notices that most pages repeat between their own paragraphs; the rest is the text.
"""

from __future__ import annotations

import functools
import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.storage import long_texts, materialize

#: Comments, elements whose content is no text, other tags, declarations.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
Branch = tuple[str, ...]
WORDS = re.compile(r"[.\-_#]+")
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Tags that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Tags and class words of page furniture, and of main content.
FURNITURE = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments cookie cookies dialog footer "
    "form head menu nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar social "
    "sponsored subscribe toolbar widget".split()
)
CONTENT = frozenset(("article", "main"))
#: Inline elements of these tags or with these class words are furniture inside a block of text.
CONTROLS = frozenset(("button", "label", "legend"))
INLINE_FURNITURE = frozenset("ad ads advert advertisement button promo share sharing social sponsored subscribe".split())
#: Numbers in class names and ids, also hexadecimal ones, tell pages and comments apart, not layouts.
NUMBERS = re.compile(r"(?=[a-f]*[0-9])[0-9a-f]{8,}|[0-9]+")
#: A new tag of the first kind ends an open one of the second.
CLOSES = {tag: ("p",) for tag in BLOCKS} | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"),
}


def _element(tag: str, attributes: str) -> str:
    """An element's name in the style tree: its tag and its classes, id and role, without numbers.

    On html, body, article and main such names often describe the single page, so only names of furniture stay on articles.
    """
    if not attributes or tag in ("html", "body"):
        return tag
    names = NUMBERS.sub("#", " ".join(filter(None, (a or b or c for a, b, c in NAMES.findall(attributes)))).lower())
    kept = {n for n in names.split() if tag not in CONTENT or FURNITURE.intersection(WORDS.split(n))}
    return ".".join([tag, *sorted(kept)])


def blocks_of(page: str) -> Iterator[list[tuple[Branch, str]]]:
    """Every block of text in page order, as pieces (branch, raw text); a branch is the chain of block elements.

    Inline tags do not divide a block.  Only buttons, labels and inline adverts are pieces of
    their own, in a branch below the block's.  Unclosed and stray tags are put up with.
    """
    branch: list[tuple[str, str]] = []
    pieces: list[tuple[tuple[str, ...], list[str]]] = []
    aside: list[str] = []  # the open inline furniture: its name, then its tag once per open element
    at = 0

    def add(text: str) -> None:
        own = (*(name for _, name in branch), *aside[:1])
        if not pieces or pieces[-1][0] != own:
            pieces.append((own, []))
        pieces[-1][1].append(text)

    def block() -> list[list[tuple[Branch, str]]]:
        found = [(own, "".join(texts)) for own, texts in pieces]
        pieces.clear()
        aside.clear()
        return [found] if any(not text.isspace() for _, text in found) else []

    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            add(" ")
        if tag not in BLOCKS:
            if aside:
                if tag == aside[1] and not token[4].endswith("/"):
                    aside.pop() if token[2] else aside.append(tag)
                    if len(aside) == 1:
                        aside.clear()
            elif tag and not token[2] and (tag in CONTROLS or token[4]):
                name = _element(tag, token[4])
                if tag in CONTROLS or INLINE_FURNITURE.intersection(WORDS.split(name)[1:]):
                    aside += [name, tag]
            continue
        yield from block()
        if token[2]:
            if any(tag == open_tag for open_tag, _ in branch):
                while branch.pop()[0] != tag:
                    pass
        elif tag != "hr":
            while branch and branch[-1][0] in CLOSES.get(tag, ()):
                branch.pop()
            branch.append((tag, _element(tag, token[4])))
    rest = page[at:]
    rest = html.unescape(rest[: rest.rfind("<")] if re.search(r"<[a-zA-Z/!][^>]*\Z", rest) else rest)
    if rest:
        add(rest)
    yield from block()


@functools.lru_cache(1 << 16)
def _marks(name: str) -> tuple[str, bool, bool]:
    """An element's tag, and whether its tag, class, id or role names furniture and main content."""
    words = set(WORDS.split(name))
    return name.split(".")[0], bool(words & FURNITURE), bool(words & CONTENT)


def leanings(lengths: dict[Branch, int]) -> dict[Branch, float]:
    """From -1 for page furniture to 1 for main content: what the markup says of each branch of a page.

    ``lengths`` is the length of text per branch.  Furniture tags count in full, also inside an
    article; so does a header, unless it heads an article.  Furniture named by class, id or role
    (and a form, which may wrap a whole page) counts less the more of the page's text it holds
    beyond what articles elsewhere hold.  Such names say nothing on html, body and elements that
    are or hold an article; but where the page has other articles too, these get no bonus.
    """
    # Per element: its text, its text in articles anywhere, and in articles that it is or holds.
    text, marked, held = Counter(), Counter(), Counter()
    for branch, n in lengths.items():
        articles = [i for i, name in enumerate(branch) if _marks(name)[0] in CONTENT]
        for i in range(len(branch) + 1):
            text[branch[:i]] += n
            if articles:
                marked[branch[:i]] += n
                held[branch[:i]] += n * (i <= articles[-1] + 1)

    def lean(branch: Branch) -> float:
        found, most, against = 0, 1, 0.0
        start = max((i + 1 for i, name in enumerate(branch) if _marks(name)[0] in ("html", "body")), default=0)
        for i in range(start, len(branch)):
            at = branch[: i + 1]
            tag, furniture, content = _marks(branch[i])
            if (tag in FURNITURE and tag != "form") or tag in CONTROLS or (tag == "header" and found < 1):
                return -1.0
            if furniture:
                elsewhere = marked[()] - marked[at]
                if not held[at]:
                    against = min(against, max(0, text[at] - elsewhere) / text[()] - 1.0)
                elif elsewhere:
                    most = 0
            if tag in CONTENT or (content and not furniture):
                found = 1
        return against or float(min(found, most))

    return {branch: lean(branch) for branch in lengths}


def hash_text(*parts: str) -> int:
    """A 63-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest()) >> 1


@functools.lru_cache(1 << 16)
def _branch_id(host: str, branch: Branch) -> int:
    return hash_text(host, *branch)


def _block_id(branch: int, text: str) -> int:
    return hash_text(str(branch), text)


def _squeeze(text: str) -> str:
    return " ".join(text.split())


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The style tree nodes of every page (page, host, html): its branches, each with its values.

    Kinds of value are ``content`` (all that the branch says), ``layout`` (the row of blocks it
    stands in) and ``block`` (the id of one block of its text).
    """
    for batch in batches:
        rows = []
        for page, host, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            contents: dict[Branch, list[str]] = {}
            layouts: dict[Branch, list[str]] = {}
            for pieces in blocks_of(text or ""):
                for branch, raw in pieces:
                    if piece := _squeeze(raw):
                        contents.setdefault(branch, []).append(piece)
                        layouts.setdefault(branch[:-1], []).append(branch[-1] if branch else "")
            marks = leanings({b: sum(map(len, t)) for b, t in contents.items()})
            rows_of = {above: hash_text(*row) for above, row in layouts.items()}
            for branch, texts in contents.items():
                node, lean = _branch_id(host, branch), marks[branch]
                rows.append((page, node, "content", hash_text(*texts), lean))
                rows.append((page, node, "layout", rows_of[branch[:-1]], lean))
                rows += [(page, node, "block", _block_id(node, t), lean) for t in set(texts)]
        if rows:
            kinds = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.float64()
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["page", "branch", "kind", "value", "leaning"])


def host_of(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _keyed(pages: DataFrame) -> DataFrame:
    """Host and html of every page; ``page`` is equal for copies of a page on one host."""
    return long_texts(pages).select(F.xxhash64(host_of("url"), "html").alias("page"), host_of("url").alias("host"), "html")


def _page_nodes(pages: DataFrame) -> DataFrame:
    return _keyed(pages).mapInArrow(_nodes, "page long, branch long, kind string, value long, leaning double")


def _node_counts(pages: DataFrame) -> DataFrame:
    """How many pages have which value of a branch, and their leanings in all.

    Copies of a whole page on one host count as one page, as they say nothing about its parts.
    Blocks on fewer than three pages are left out: no majority repeats them.
    """
    copies = materialize(_keyed(pages).groupBy("page").agg(F.count("*").alias("copies")).where("copies > 1"), "page-copies")
    part = 1 / F.coalesce("copies", F.lit(1))
    counted = _page_nodes(pages).join(copies, "page", "left").groupBy("branch", "kind", "value")
    counts = counted.agg(F.round(F.sum(part)).alias("n"), F.sum(F.col("leaning") * part).alias("leaning"))
    return materialize(counts.where("kind != 'block' or n >= 3"), "style-tree")


def _importance(counts: DataFrame, layout_weight: float) -> DataFrame:
    def entropy(kind: str) -> Column:
        repeated = F.sum(F.when(F.col("kind") == kind, F.col("n") * F.log("n")).otherwise(0.0))
        return F.when(pages <= 1, 1.0).otherwise(1 - repeated / (pages * F.log(pages)))

    content = F.col("kind") == "content"
    pages = F.sum(F.when(content, F.col("n")).otherwise(0.0))
    leaning = F.sum(F.when(content, F.col("leaning")).otherwise(0.0)) / pages
    own = (1 - layout_weight) * entropy("content") + layout_weight * entropy("layout")
    return counts.groupBy("branch").agg(pages.alias("pages"), leaning.alias("leaning"), (own + leaning).alias("importance"))


def style_tree(pages: DataFrame, layout_weight: float = 0.1) -> DataFrame:
    """Every branch of every host (an id) with its number of pages, mean leaning and importance.

    The importance is the entropy of what the branch says over the pages that have it, from 0
    (always the same) to 1 (never twice the same; also for a single page), mixed with that of the
    rows of blocks it stands in by ``layout_weight``, plus the branch's mean leaning.
    """
    return _importance(_node_counts(pages), layout_weight)


def extract_text(pages: DataFrame, least_importance: float = 0.3, layout_weight: float = 0.1) -> DataFrame:
    """The main text of every page (page_id, url, html), its blocks joined by line feeds.

    Branches below ``least_importance`` in their host's style tree are left out.  So are blocks
    that more than half of the pages with their branch repeat word for word, three pages at least,
    unless the branch is marked up as main text.  White space in a block becomes one space.
    NULL and empty pages and pages without main text give an empty text; pages without a usable
    url share one tree.  Repeated rows are kept, other columns ignored.

    Each page is sent only those nodes to cut that it has itself, however many its host has.
    """
    counts = _node_counts(pages)
    tree = materialize(_importance(counts, layout_weight), "importance")
    low = tree.where(F.col("importance") < least_importance).select(F.col("branch").alias("cut"))
    blocks = counts.where("kind = 'block'").select("branch", "value", "n")
    notices = blocks.join(tree.where("leaning <= 0"), "branch").where("n > pages / 2").select(F.col("value").alias("cut"))
    cuts = materialize(low.union(notices), "unimportant-nodes")
    nodes = _page_nodes(pages).where("kind != 'layout'")
    held = nodes.select("page", F.when(F.col("kind") == "block", F.col("value")).otherwise(F.col("branch")).alias("cut"))
    held = held.join(cuts, "cut").groupBy("page").agg(F.collect_set("cut").alias("cuts"))
    held = materialize(held, "cuts-of-pages").withColumnRenamed("page", "_page")
    page = F.xxhash64(host_of("url"), "html")
    joined = pages.select("page_id", "url", "html").join(held, page == F.col("_page"), "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for host, text, cuts in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                texts.append(_main_text(host, text or "", set(cuts or ())))
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", host_of("url").alias("host"), "html", "cuts").mapInArrow(
        extract, f"page_id {kind}, url string, text string, n_chars long"
    )


def _main_text(host: str, page: str, cuts: set[int]) -> str:
    """A page's blocks without the branches and blocks to cut."""
    kept = []
    for pieces in blocks_of(page):
        text = []
        for branch, raw in pieces:
            node = _branch_id(host, branch)
            if node not in cuts and _block_id(node, _squeeze(raw)) not in cuts:
                text.append(raw)
        if joined := _squeeze("".join(text)):
            kept.append(joined)
    return "\n".join(kept)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
