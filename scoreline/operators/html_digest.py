"""Per-page HTML digests, computed inside Arrow batches.

Captured pages are not well-formed XML (unclosed ``<p>`` and ``<td>``, ``</div>`` inside
scripts), so Spark's ``xpath`` cannot read them. Each Arrow UDF here runs a lenient parser
over one batch of pages and returns only the few values a job
needs (texts, attributes, table cells) as nested Spark types; every rule that turns
those values into result rows is a Spark expression in :mod:`scoreline.operators.extract`.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# The UDFs below travel to the Python workers by value, together with the small tree
# builder they use, so executors run them without this package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content or an end tag.
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
             "param", "source", "track", "wbr"}
# Elements whose text is not visible.
HIDDEN_TAGS = {"script", "style", "template", "noscript"}
# Start tags that end an open element of the same row/cell structure.
CELL_TAGS = {"td", "th"}
SECTION_TAGS = {"thead", "tbody", "tfoot"}
# A start tag of the structure closes the second set of open elements, up to one of the first.
CLOSES = {**dict.fromkeys(CELL_TAGS, ({"tr", "table"}, CELL_TAGS)),
          "tr": ({"table", *SECTION_TAGS}, CELL_TAGS | {"tr"}),
          **dict.fromkeys(SECTION_TAGS, ({"table"}, CELL_TAGS | {"tr"} | SECTION_TAGS))}

LINE_BREAK = "\ue000"  # stands for <br> until lines are split
WHITESPACE = re.compile(r"\s+")
ASCII_BLANKS = " \t\n\r\f\v"


class Node:
    __slots__ = ("tag", "attrs", "children", "kids", "parent", "_classes")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []  # elements and text, in document order
        self.kids = []  # elements only
        self.parent = parent
        self._classes = None

    def add(self, node):
        self.children.append(node)
        self.kids.append(node)

    def classes(self):
        if self._classes is None:
            self._classes = (self.attrs.get("class") or "").split() if self.attrs else ()
        return self._classes

    def elements(self):
        return self.kids

    def iter(self):
        """All descendant elements in document order, without the bare cells of a plain row."""
        stack = self.kids[::-1]
        while stack:
            node = stack.pop()
            yield node
            if type(node) is not PlainRow and node.kids:
                stack.extend(node.kids[::-1])

    def cells(self):
        """Tag and text of the cells of a row."""
        return [(c.tag, c.text()) for c in self.kids if c.tag in CELL_TAGS]

    def text(self, line_break=" "):
        if len(self.children) == 1 and isinstance(self.children[0], str) and self.tag not in HIDDEN_TAGS:
            return self.children[0]  # most table cells
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            elif node.tag == "br":
                parts.append(line_break)
            elif node.tag not in HIDDEN_TAGS:
                stack.extend(reversed(node.children))
        return "".join(parts)


class PlainRow(Node):
    """A table row whose cells have text only. It is kept as markup, and made into elements only if they are asked for."""

    __slots__ = ("markup", "_made")

    def __init__(self, markup, parent):
        self.tag, self.attrs, self.parent, self._classes = "tr", {}, parent, ()
        self.markup, self._made = markup, None

    def cells(self):
        found = PLAIN_CELL.findall(self.markup)
        return [(tag, unescape(text)) for tag, text in found] if "&" in self.markup else found

    def _row(self):
        if self._made is None:
            self._made = Node("tr", {}, self.parent)
            builder = _TreeBuilder()
            builder.stack.append(self._made)
            builder.feed(self.markup)
            for node in self._made.kids:
                node.parent = self
        return self._made

    @property
    def children(self):
        return self._row().children

    @property
    def kids(self):
        return self._row().kids


# Elements that an end tag of a paragraph opened outside them leaves open.
PARAGRAPH_SCOPE = {"div", "section", "article", "ul", "ol", "li", "table", *CELL_TAGS}


NAME, VALUE = "[a-zA-Z][a-zA-Z0-9-]*", '[^"&]*(?:&#?[a-zA-Z0-9]+;[^"&]*)*'
ATTRIBUTE = re.compile(f'({NAME})="({VALUE})"')
# One piece of plain markup and the text after it: an end tag, a start tag whose values are
# all in double quotes, a script, a title, or a document type or comment.
PLAIN_MARKUP = re.compile(
    r"<(?:/([a-zA-Z][a-zA-Z0-9]*)>"
    r"|(?!(?:script|style|title|textarea|xmp|iframe|noembed|noframes|noscript|plaintext)\b)([a-z][a-z0-9]*)"
    rf'((?:[ \t\n\r\f]+{NAME}="{VALUE}")*)[ \t\n\r\f]*(/?)>'
    r"|script>([^<]*(?:<(?!!--|/\s|/(?i:script))[^<]*)*)</script>|title>([^<]*)</title>"
    r"|!(?:DOCTYPE|doctype) [^<>\[]*>|!--[^<>-]*-->)([^<]*)")

# A row of cells without attributes that hold text only, and the text after it.
PLAIN_ROW = re.compile(r"<tr>((?:[ \t\n\r\f]*<(?:td>[^<]*(?:</td>)?|th>[^<]*(?:</th>)?))++[ \t\n\r\f]*)</tr>([^<]*)")
PLAIN_CELL = re.compile("<(t[dh])>([^<]*)")


class _TreeBuilder(HTMLParser):
    """Lenient tree builder: unknown end tags are ignored, cells and rows close implicitly.

    Plain markup, most of every page, is taken apart by one pattern. From the first piece that
    isn't plain on, the standard parser reads the rest of the page; both build the same tree.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def feed(self, html):
        at = max(html.find("<"), 0)
        if at:
            self.handle_data(unescape(html[:at]))
        while True:
            while html.startswith("<tr>", at) and (row := PLAIN_ROW.match(html, at)):
                self._close_until(*CLOSES["tr"])
                cells, text = row.groups()
                self.stack[-1].add(PlainRow(cells, self.stack[-1]))
                if text:
                    self.handle_data(unescape(text))
                at = row.end()
            if not (piece := PLAIN_MARKUP.match(html, at)):
                break
            end, start, attrs, closed, script, title, text = piece.groups()
            if end:
                if self.stack[-1].tag == end:
                    self.stack.pop()
                else:
                    self.handle_endtag(end.lower())
            elif start:
                found = [(k.lower(), unescape(v)) for k, v in ATTRIBUTE.findall(attrs)] if attrs else ()
                (self.handle_startendtag if closed else self.handle_starttag)(start, found)
            elif script is not None or title is not None:
                tag = "title" if script is None else "script"
                self.handle_starttag(tag, ())
                if inside := script or unescape(title or ""):
                    self.handle_data(inside)
                self.handle_endtag(tag)
            if text:
                self.stack[-1].children.append(unescape(text) if "&" in text else text)
            at = piece.end()
        super().feed(html[at:])

    def _close_until(self, stop_tags, close_tags):
        while len(self.stack) > 1 and self.stack[-1].tag not in stop_tags:
            if self.stack[-1].tag in close_tags:
                self.stack.pop()
            else:
                break

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES:
            self._close_until(*CLOSES[tag])
        elif tag == "p" and self.stack[-1].tag == "p":
            self.stack.pop()
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs} if attrs else {}, self.stack[-1])
        self.stack[-1].add(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].add(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if tag == "p" and self.stack[i].tag in PARAGRAPH_SCOPE:
                return  # a stray end of a paragraph does not close the box around it
            if self.stack[i].tag == "table" and tag in CELL_TAGS | {"tr"} | SECTION_TAGS:
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def collapse(text: str) -> str:
    """Visible text: every run of white space (nbsp included) becomes one space, trimmed."""
    return WHITESPACE.sub(" ", text).strip()


def trim(text: str) -> str:
    return text.strip(ASCII_BLANKS)


def first_with_class(root: Node, cls: str):
    for node in root.iter():
        if cls in node.classes():
            return node
    return None


PAGES_AT_ONCE = 100


def _digest_udf(digest, schema, broken):
    """An Arrow UDF over page HTML that the optimizer evaluates exactly once per page.

    ``digest`` makes the fields of a page; one that it can't read gets those of ``broken`` and
    its error. Marked non-deterministic so Catalyst neither pushes a filter on its result below
    the projection that computes it (nor below a repartition) nor inlines it into
    several expressions: any of those would parse each page more than once. The parse
    itself is a pure function of the page. Pages are taken from their batch, and digests handed
    on, a few at a time, so a task's memory doesn't grow with the number of pages that arrive together.
    """
    def fields(html):
        try:
            return digest(html or "")
        except Exception as exc:  # a broken page becomes a row with its error
            return {**broken, "error": f"parse_error: {type(exc).__name__}"}

    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = to_arrow_type(schema)
        for pages in batches:
            for at in range(0, len(pages), PAGES_AT_ONCE):
                yield pa.array([fields(html) for html in pages[at:at + PAGES_AT_ONCE].tolist()], kind)

    return F.arrow_udf(digests, schema).asNondeterministic()


# ---------------------------------------------------------------- listing pages

LISTING_LINK = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("podio", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("address", T.StringType()),
])
LISTING_DIGEST = T.StructType([
    T.StructField("links", T.ArrayType(LISTING_LINK)),
    T.StructField("error", T.StringType()),
])


def listing_links(html: str, link_class: str = "quizBlock-returned",
                  column_classes: tuple = ("find__col", "find__col--list")) -> list:
    root = parse_html(html)
    out = []
    for node in root.iter():
        if node.tag != "a" or link_class not in node.classes():
            continue
        parent = node.parent
        inside = False
        while parent is not None:
            if parent.tag == "div" and all(c in parent.classes() for c in column_classes):
                inside = True
                break
            parent = parent.parent
        if inside:
            a = node.attrs
            out.append({"position": len(out) + 1, "podio": a.get("data-podio"), "href": a.get("href"),
                        "lat": a.get("data-lat"), "lon": a.get("data-lon"),
                        "title": a.get("data-title"), "address": a.get("data-address")})
    return out


listing_digest = _digest_udf(lambda html: {"links": listing_links(html)}, LISTING_DIGEST, {"links": []})


# ---------------------------------------------------------------- result pages

REQUIRED_HEADERS = ("Place Ranking", "Team Name", "Score")

RESULT_TABLE = T.StructType([
    T.StructField("table_no", T.IntegerType()),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
])
RESULT_DIGEST = T.StructType([
    T.StructField("dates", T.ArrayType(T.StringType())),
    T.StructField("tables", T.ArrayType(RESULT_TABLE)),
    T.StructField("pagination", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])


def _own_rows(table: Node):
    """Rows of a table, not of tables nested inside it."""
    stack = list(reversed(table.elements()))
    while stack:
        node = stack.pop()
        if node.tag == "tr":
            yield node
        elif node.tag != "table":
            stack.extend(reversed(node.elements()))


def result_tables(root: Node, headers=REQUIRED_HEADERS, tables=None) -> list:
    """Result tables of the page (``tables``: its table elements, if already found)."""
    out = []
    for table in tables if tables is not None else (n for n in root.iter() if n.tag == "table"):
        header, all_th, data = None, set(), []
        for row in _own_rows(table):
            cells = row.cells()
            names = [trim(text) for tag, text in cells if tag == "th"]
            if names:
                all_th.update(names)
                header = header or cells
            elif cells:
                data.append([trim(text) for _, text in cells])
        if header is None or not all_th.issuperset(headers):
            continue
        names = [trim(text) for _, text in header]
        positions = [names.index(h) if h in names else None for h in headers]
        out.append({"table_no": len(out) + 1,
                    "rows": [[texts[p] if p is not None and p < len(texts) else None for p in positions] for texts in data]})
    return out


def result_page(html: str) -> dict:
    """Dates, result tables and pagination texts, found in one walk over the page."""
    root = parse_html(html)
    dates, tables, pagination = [], [], None
    for node in root.iter():
        classes = node.classes()
        if "quiz__title" in classes:
            dates.append(trim(node.text()))
        if node.tag == "table":
            tables.append(node)
        if pagination is None and "quiz__pag" in classes:
            pagination = [trim(c.text()) for c in node.elements()]
    return {"dates": dates, "tables": result_tables(root, tables=tables), "pagination": pagination,
            "error": None}


result_page_digest = _digest_udf(result_page, RESULT_DIGEST, {})


# ---------------------------------------------------------------- venue pages

VENUE_DIGEST = T.StructType([
    T.StructField("has_block", T.BooleanType()),
    T.StructField("lines", T.ArrayType(T.StringType())),
    T.StructField("hrefs", T.ArrayType(T.StringType())),
    T.StructField("title", T.StringType()),
    T.StructField("error", T.StringType()),
])


def venue_page(html: str, block_class: str = "venueHero__address") -> dict:
    root = parse_html(html)
    block = first_with_class(root, block_class)
    h1 = next((n for n in root.iter() if n.tag == "h1"), None)
    title = collapse(h1.text(" ")) if h1 is not None else None
    if block is None:
        return {"has_block": False, "lines": None, "hrefs": None, "title": title, "error": None}
    lines = [collapse(x) for x in block.text(LINE_BREAK).split(LINE_BREAK)]
    hrefs = [n.attrs.get("href") for n in block.iter() if n.tag == "a"]
    return {"has_block": True, "lines": lines, "hrefs": hrefs, "title": title, "error": None}


venue_page_digest = _digest_udf(venue_page, VENUE_DIGEST, {})
