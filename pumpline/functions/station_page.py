"""Name and brand of a station, read from its public web page.

The page is parsed into a small tree with the standard library's
``html.parser`` (entities decoded, void elements closed, an end tag closes
the nearest open element of that name, stray end tags ignored).  Then:

* name: the first ``<p>`` whose class list holds the token ``fr-h2``; its
  descendant text pieces are each stripped and joined with no separator;
  ``N/A`` when there is none.
* brand: the first ``<strong>`` whose sole text contains ``Marque``.  Its
  next sibling decides: none gives ``Indépendant``; text is stripped, rid
  of every ``:`` and stripped again (possibly empty); an element means the
  page cannot be read and the station is skipped.  No such ``<strong>``
  gives ``Indépendant``.

This runs inside a pandas UDF on executors, one Arrow batch of pages at a
time.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Page markers and the values stored when a page has no name or no brand.
NAME_CLASS = "fr-h2"
BRAND_LABEL = "Marque"
NO_NAME = "N/A"
NO_BRAND = "Indépendant"
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent


class _Text(str):
    """A text piece of the tree."""


class _Comment(str):
    """A comment; not part of the visible text."""


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("[document]", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(_Node(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        kids = self.cur.children
        if kids and type(kids[-1]) is _Text:
            kids[-1] = _Text(kids[-1] + data)
        else:
            kids.append(_Text(data))

    def handle_comment(self, data):
        self.cur.children.append(_Comment(data))


def _descendants(node):
    """Everything below a node in page order; a stack, since pages may nest without end."""
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        yield child
        if isinstance(child, _Node):
            stack.extend(reversed(child.children))


def _walk(node):
    return (child for child in _descendants(node) if isinstance(child, _Node))


def _classes(node):
    tokens = []
    for key, value in node.attrs:
        if key == "class" and value:
            tokens.extend(value.split())
    return tokens


def _texts(node):
    return (child for child in _descendants(node) if type(child) is _Text)


def _sole_string(node):
    """The single string under a chain of only children, else None."""
    while True:
        if len(node.children) != 1:
            return None
        child = node.children[0]
        if isinstance(child, _Node):
            node = child
        else:
            return child


def extract(html: str | None):
    """(name, brand, readable) for one page."""
    if html is None:
        return None, None, False
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    name, strong = None, None
    for node in _walk(builder.root):
        if name is None and node.tag == "p" and NAME_CLASS in _classes(node):
            name = "".join(piece.strip() for piece in _texts(node))
        if strong is None and node.tag == "strong":
            text = _sole_string(node)
            if text and BRAND_LABEL in text:
                strong = node
        if name is not None and strong is not None:
            break
    brand = NO_BRAND
    if strong is not None:
        siblings = strong.parent.children
        at = next(i for i, c in enumerate(siblings) if c is strong)
        if at + 1 < len(siblings):
            nxt = siblings[at + 1]
            if isinstance(nxt, _Node):
                return (name if name is not None else NO_NAME), None, False
            brand = nxt.strip().replace(":", "").strip()
    return (name if name is not None else NO_NAME), brand, True


PAGE_FIELDS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("readable", T.BooleanType()),
])


@F.pandas_udf(PAGE_FIELDS)
def extract_station_fields(pages: pd.Series) -> pd.DataFrame:
    """Struct of name, brand and whether the page could be read."""
    rows = [extract(p) for p in pages]
    return pd.DataFrame(rows, columns=["name", "brand", "readable"])


# A filter on the result would otherwise run the function a second time.
extract_station_fields = extract_station_fields.asNondeterministic()
