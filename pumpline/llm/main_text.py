"""Main text of web pages by removing what a site repeats.

A site's templates are the same element subtrees on most of its pages.  Every
page is parsed into a tree; the hashes of all its subtrees are counted per host,
and block subtrees on a good share of the different articles of a host, or of one
layout there (the pages of the same outer structure), are deleted.  A large host has
many sections, so longer blocks on fewer articles are deleted too, but only beside
the article: within it, a step that many recipes share is text.

Of the rest, what differs from page to page but is marked as menu, footer, sidebar,
form, advert, notice or reader comment by its tag, role or class is deleted by that
mark, unless it holds the article or most of the text: a page's frame may be named
after a sidebar in it.  Within the article a name counts only if all its words say
so: "comment-list" does, "ad-hoc" doesn't.  Copies of one article count once, so that
a page published at several addresses keeps its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Set
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.llm.common import Staging, map_batches
from pumpline.tables import read_table

TOKEN = re.compile(r"<!--.*?(?:--!?>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
                   r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.DOTALL)
ATTRIBUTE = re.compile(r"""(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes noscript".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
UNWANTED_TAGS = RAW | set("aside audio button canvas datalist dialog footer form head input menu nav object option "
                          "select svg template video".split())
UNWANTED_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
                     "search toolbar".split())
UNWANTED_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                     "consent cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter "
                     "notice notices pager pagination popup promo promotion related replies search share sharing "
                     "sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
#: Words that say where or what an element is, and leave the meaning to the words beside them.
NEUTRAL_NAMES = set("area bar block body bottom box column container content count desktop entry feed global group "
                    "head heading holder inner item items left link links list main mobile outer page panel post "
                    "posts primary reader row secondary section site slot text thread title top unit user wrap "
                    "wrapper right zone".split())
#: A start tag closes open elements of these kinds, up to the nearest element that contains them.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"})}
KEEPS_PARAGRAPH = INLINE | {"br", "img"}
CONTAINERS = set("article main section div body td th li blockquote".split())
#: Elements that make up a page's layout, and how deep they are looked for.
FRAMES, DEPTH = set("article aside div footer form header main nav section table".split()), 4
#: Words from which a block doesn't recur by chance.
LONG = 5
#: An article or main element with less of the page's text than this is a teaser.
LEAST_SHARE = 0.1


class Element:
    """An element with its children: elements and texts."""

    __slots__ = ("tag", "names", "role", "children", "parent", "digest", "size")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes else {}
        self.tag, self.parent, self.children, self.digest, self.size = tag, parent, [], 0, 0
        self.names = f"{found.get('class', '')} {found.get('id', '')}".lower() if found else ""
        self.role = found.get("role", "").lower()

    def unwanted(self, in_article: bool) -> bool:
        if self.tag in ("html", "body", "main"):
            return False
        if self.tag == "header" and not _inside(self, ("article", "main")):
            return True
        return self.tag in UNWANTED_TAGS or self.role in UNWANTED_ROLES or bool(self.names) and self._named(in_article)

    def _named(self, in_article: bool) -> bool:
        if not in_article:
            # An article called "comment" is one; "comments-open" only says something about it.
            parts = r"\s+" if self.tag == "article" else r"[^a-z0-9]+"
            return not UNWANTED_NAMES.isdisjoint(re.split(parts, self.names))
        for name in self.names.split():
            words = set(re.findall("[a-z]+", name))
            if words & UNWANTED_NAMES and words <= UNWANTED_NAMES | NEUTRAL_NAMES:
                # Highlighters name the parts of program code: "comment", "widget".
                return not _inside(self, ("pre", "code"))
        return False

    def can_frame(self, blocks: bool) -> bool:
        """Whether main text may stand in it in spite of its name; with ``blocks`` only if it holds other blocks."""
        return (self.tag == "form" or self.tag not in UNWANTED_TAGS) and (
            not blocks or any(isinstance(c, Element) and c.tag not in INLINE for c in self.children))


def parse(html: str) -> Element:
    """The page as a tree; unclosed and stray tags are tolerated."""
    root = here = Element("#page", "", None)
    at, skip = 0, None
    while match := TOKEN.search(html, at):
        if match.start() > at:
            here.children.append(html[at:match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if match[1] or match[4]:
            node = here
            while node is not None and node.tag != tag:
                # A stray end tag inside a block doesn't close what lies around the block.
                node = None if tag in INLINE and node.tag not in INLINE else node.parent
            if node is not None and node.parent is not None:
                here = node.parent
            continue
        if tag in CLOSES or tag not in KEEPS_PARAGRAPH:
            kinds, limits = CLOSES.get(tag, ({"p"}, CONTAINERS))
            node = here
            while node.parent is not None and node.tag not in kinds and node.tag not in limits:
                node = node.parent
            if node.tag in kinds:
                here = node.parent
        element = Element(tag, match[3] or match[6] or "", here)
        here.children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, at)
            close = html.find(">", end.start()) if end else -1
            at = close + 1 if close >= 0 else len(html)
        elif tag not in VOID:
            here = element
    if at < len(html):
        here.children.append(html[at:])
    return root


def _inside(element: Element, tags: tuple[str, ...]) -> bool:
    while element := element.parent:
        if element.tag in tags:
            return True
    return False


def _text_holder(page: Element) -> Element:
    """The innermost element with blocks in it that holds most of the page's text."""
    holder = page
    while True:
        blocks = [c for c in holder.children if isinstance(c, Element) and c.tag not in INLINE]
        inner = max(blocks, key=lambda e: e.size, default=None)
        if inner is None or 2 * inner.size <= page.size or not inner.can_frame(True):
            return holder
        holder = inner


def cut(elements: list[Element], templates: Set[int], frequent: Set[int] = frozenset()) -> Element | None:
    """Cut templates, then marked elements, off a page given in page order; its article or main element, if any.

    Subtrees in ``frequent`` are cut only beside the article.
    """
    for element in reversed(elements):
        element.children = [c for c in element.children
                            if isinstance(c, str) or c.tag in INLINE or c.digest not in templates]
        element.size = sum(len(c.strip()) if isinstance(c, str) else c.size for c in element.children)
    page = elements[0]
    core, stack = None, [page]
    found = {"article": [], "main": []}
    while stack:
        element = stack.pop()
        stack.extend(c for c in reversed(element.children) if isinstance(c, Element))
        if element.size >= max(1, LEAST_SHARE * page.size):
            kind = "main" if element.role == "main" else element.tag
            found.get(kind, []).append(element)
    if any(found.values()):
        core = max(found["article"] or found["main"], key=lambda e: e.size)
    text = above = core or _text_holder(page)
    around = set()
    while above is not None:
        around.add(id(above))
        above = above.parent

    def stays(c: Element, within: bool, in_article: bool) -> bool:
        if id(c) in around and core is not None:
            return True
        if not in_article and id(c) not in around and c.tag not in INLINE and c.digest in frequent:
            return False
        # What holds most of the article, or of a page without one, is no menu or advert whatever its name.
        return within and 2 * c.size > (core or page).size and c.can_frame(teasers) or not c.unwanted(in_article)

    teasers = core is None and any(e.tag in ("article", "main") for e in elements)
    stack = [(page, core is None, False)]
    while stack:
        element, within, in_article = stack.pop()
        within, in_article = within or element is core, in_article or element is text
        element.children = [c for c in element.children if isinstance(c, str) or stays(c, within, in_article)]
        stack.extend((c, within, in_article) for c in element.children if isinstance(c, Element))
    return core


def _walk(root: Element) -> Iterator[Element]:
    """Elements in page order."""
    stack = [root]
    while stack:
        element = stack.pop()
        yield element
        stack.extend(c for c in reversed(element.children) if isinstance(c, Element))


def add_digests(root: Element) -> list[Element]:
    """Hash every subtree by its tag, names and contents, and count its words; white space doesn't count."""
    elements = list(_walk(root))
    for element in reversed(elements):
        parts = [c.digest.to_bytes(8, "little") if isinstance(c, Element) else " ".join(c.split()).encode()
                 for c in element.children]
        element.size = sum(c.size if isinstance(c, Element) else len(c.split()) for c in element.children)
        element.digest = xxhash.xxh64_intdigest(b"\0".join([f"{element.tag} {element.names}".encode(), *parts]))
    return elements


def text_of(root: Element) -> str:
    """The blocks' texts joined by one space."""
    parts, stack = [], [root]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        else:
            edge = [] if item.tag in INLINE else [" "]
            stack += [*edge, *reversed([unescape(c) if isinstance(c, str) else c for c in item.children]), *edge]
    return " ".join("".join(parts).split())


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def layout(page: Element) -> int:
    """Hash of the page's outer structure: which elements with which names, without numbers in them."""
    found, level = set(), [page]
    for depth in range(DEPTH):
        level = [c for e in level for c in e.children if isinstance(c, Element)]
        found.update(f"{depth} {e.tag} {re.sub('[0-9]+', '', e.names)}" for e in level if e.tag in FRAMES)
    return _signed(xxhash.xxh64_intdigest("\n".join(sorted(found)).encode(errors="replace")))


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        rows, counts = [], []
        for html in batch.column("html").to_pylist():
            elements = add_digests(parse(html or ""))
            own = {_signed(e.digest): e.size >= LONG for e in elements[1:] if e.size and e.tag not in INLINE}
            own[0] = False  # 0 counts the article itself
            group = layout(elements[0])
            core = cut(elements, set())
            article = _signed(xxhash.xxh64_intdigest(text_of(core or elements[0]).encode(errors="replace")))
            rows += [(article, group, digest, long) for digest, long in own.items()]
            counts.append(len(own))
        at = pa.array([i for i, n in enumerate(counts) for _ in range(n)], pa.int32())
        kinds = [pa.int64()] * 3 + [pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("site").take(at), batch.column("page").take(at),
             *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
            ["site", "page", "article", "layout", "digest", "long"])


def _extract(shared: Broadcast | None):
    """Texts of pages; templates come from ``shared``, sorted keys of the templates of all sites, or with each page."""
    def own_templates(elements: list[Element], site: int) -> list[set[int]]:
        digests = np.array([e.digest for e in elements], np.uint64)
        scopes = np.array([[site], [site ^ layout(elements[0])]], np.int64).view(np.uint64)
        return [set(digests[_contains(keys, digests ^ scopes).any(axis=0)].tolist()) for keys in shared.value]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, known = [], batch.column("site" if shared else "templates").to_pylist()
            for html, own in zip(batch.column("html").to_pylist(), known, strict=True):
                elements = add_digests(parse(html or ""))
                if shared:
                    cut(elements, *own_templates(elements, own))
                else:
                    cut(elements, *({t["digest"] % (1 << 64) for t in own or () if t["most"] == most}
                                    for most in (True, False)))
                texts.append(text_of(elements[0]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])
    return run


def _contains(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    return keys[np.minimum(np.searchsorted(keys, values), len(keys) - 1)] == values if len(keys) else values != values


def extract_main_text(pages: DataFrame, min_share: float = 0.5, min_articles: int = 5,
                      many_articles: int = 20, most_shared: int = 4_000_000) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page (``page_id``, ``url``, ``html``).

    A subtree is a template where it recurs in at least ``min_share`` of the
    different articles of its host, or of one layout there, and in at least
    ``min_articles`` of them.  Beside the article, one of five words or more is
    a template where it recurs in ``many_articles`` different articles.
    Up to ``most_shared`` templates (8 bytes each) are sent to all workers, so
    that the pages stay where they are; more are joined to the pages that hold them.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space.  A null or empty page has an
    empty text; pages without an address count as one host; repeated rows get
    the same text; an empty table gives no rows; other columns are ignored.
    """
    spark = pages.sparkSession
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1),
                              F.lit("")))
    staging = Staging(spark, "templates")
    pages = pages.select("page_id", "url", "html", F.xxhash64(host).alias("site"), F.xxhash64("html").alias("page"))
    seen = staging.store(map_batches(pages.select("site", "page", "html"), _subtrees, "site long, page long, "
                                     "article long, layout long, digest long, long boolean"), "subtrees")
    # A scope is a whole host or one layout of it.
    seen = seen.withColumn("scope", F.explode(F.array("site", F.col("site").bitwiseXOR(F.col("layout")))))
    counts = seen.select("scope", "digest", "long", "article").distinct().groupBy("scope", "digest", "long").count()
    scopes = counts.where("digest = 0").select("scope", F.col("count").alias("articles"))
    most = F.col("count") >= min_share * F.col("articles")
    templates = staging.store(
        counts.where((F.col("digest") != 0) & (F.col("count") >= min_articles)).join(scopes, "scope")
        .where(most | F.col("long") & (F.col("count") >= many_articles)).select("scope", "digest", most.alias("most")),
        "found")
    schema = "page_id long, url string, text string"
    if templates.count() <= most_shared:
        found = templates.select(F.col("scope").bitwiseXOR(F.col("digest")).alias("key"), "most").toArrow()
        keys, often = (found.column(c).to_numpy() for c in ("key", "most"))
        often = often.astype(bool)
        shared = spark.sparkContext.broadcast([np.sort(keys[x].view(np.uint64)) for x in (often, ~often)])
        return map_batches(pages.select("page_id", "url", "html", "site"), _extract(shared), schema)
    # Each page gets only its own templates, as a large host may have very many.
    known = staging.store(seen.join(templates, ["scope", "digest"]).groupBy("site", "page")
                          .agg(F.collect_set(F.struct("digest", "most")).alias("templates")), "pages")
    return map_batches(pages.join(known, ["site", "page"], "left").select("page_id", "url", "html", "templates"),
                       _extract(None), schema)


def run_extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """Main text and its length in code points for every page."""
    return extract_main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
