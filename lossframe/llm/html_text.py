"""Visible text of web pages, laid out as a browser would place it.

A page is read tag by tag into a stack of open elements, with the closings that HTML implies (a
paragraph ends at the next block, a list item at the next item, a cell at the next cell or row) and
the row that it puts around cells without one.
Text in hidden elements is left out; all other text is kept, that of drawings and formulas too.  A
head without an end tag ends where the first text or element of the body stands.  Blocks start on lines of their own,
paragraphs and headings stand apart by an empty line, list items get a bullet or number and their
depth's indent, and the columns of a table are aligned.

A null or empty page has an empty text.  Broken markup never fails: stray closings are ignored, a tag whose
quotes do not close ends at the next ``>``, and what is still open at the end is closed.  The time that a page
takes grows with its length, however deep its elements lie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossframe.llm.tables import read_table

#: Up to so many characters a table column is padded; longer cells stick out but stay whole.
COLUMN_WIDTH = 40

MARKUP = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
UNQUOTED_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
HIDDEN_ATTRIBUTE = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.I)
QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
STYLE = re.compile(r"""(?:^|\s)style\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
NUMBER = re.compile(r"""(?:^|\s)(colspan|start)\s*=\s*["']?(\d{1,4})""", re.I)
SPACES = re.compile(r"[ \t\n\r\f]+")

RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")}
INVISIBLE = {"head", "script", "style", "title", "template", "iframe", "noembed", "noframes", "datalist", "object", "audio", "video", "canvas"}
#: What a head can hold; anything else ends a head that is still open.
IN_HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
#: Parts of a drawing or formula that are not shown in place.
UNDRAWN = {"desc", "metadata", "defs", "symbol", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figure", "table", "dl", "ul", "ol", "menu"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "dd", "details", "dialog", "div", "dt", "fieldset", "figcaption", "footer",
                   "form", "header", "hgroup", "hr", "legend", "li", "main", "nav", "option", "search", "section", "summary"}
#: Which open elements a start tag closes, and the elements that it does not look beyond.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select", "datalist"}),
          "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr", "caption"}, {"table"}),
          **{name: ({"tr", "thead", "tbody", "tfoot", "caption"}, {"table"}) for name in ("thead", "tbody", "tfoot")},
          **{name: ({"p"}, {"table", "td", "th", "button", "caption"}) for name in BLOCKS - {"li", "dt", "dd", "option", "body", "caption"}}}


class _Flow:
    """The lines of a page, or of one table cell."""

    def __init__(self):
        # The line being written is kept in parts, so that adding to a long one costs no more.
        self.lines, self.parts, self.gap, self.indent, self.mark = [], [], 0, 0, ""

    def write(self, text: str, as_is: bool = False) -> None:
        if as_is:
            for i, part in enumerate(text.expandtabs(8).split("\n")):
                if i:
                    self.end_line(keep=True)
                if part:
                    self.parts.append(part)
            return
        text = SPACES.sub(" ", text)
        if not self.parts or self.parts[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.parts.append(text)

    def end_line(self, gap: int = 0, keep: bool = False) -> None:
        """Finishes the line; the next one comes after ``gap`` empty ones."""
        line, self.parts = "".join(self.parts).rstrip(), []
        if line or keep:
            if self.lines:
                self.lines += [""] * self.gap
            self.gap = 0
            self.lines.append(((" " * max(0, self.indent - len(self.mark)) + self.mark if line else "") + line).rstrip())
            if line:
                self.mark = ""
        self.gap = max(self.gap, gap)


def _table_lines(rows: list[list[tuple[list[str], int]]]) -> list[str]:
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for lines, span in row:
            if span == 1:
                widths[column] = max([widths.get(column, 0), *(min(len(line), COLUMN_WIDTH) for line in lines)])
            column += span
    out = []
    for row in rows:
        for i in range(max((len(lines) for lines, _ in row), default=0)):
            text, column = "", 0
            for lines, span in row:
                width = sum(widths.get(c, 0) + 2 for c in range(column, column + span))
                text += (lines[i] if i < len(lines) else "").ljust(width - 2) + "  "
                column += span
            out.append(text.rstrip())
    return out


class _Page:
    """Open elements as (name, hidden), and the flow that each open table and cell writes to."""

    def __init__(self):
        self.open, self.hidden, self.pre = [], 0, 0
        self.depths: dict[str, list[int]] = {}
        self.flows, self.tables, self.lists = [_Flow()], [], []

    def last(self, *names: str) -> int:
        """How deep the innermost open element of these names lies; -1 if none is open."""
        return max((self.depths[name][-1] for name in names if self.depths.get(name)), default=-1)

    def write(self, text: str, as_is: bool = False) -> None:
        if self.hidden and text.strip(" \t\n\r\f"):
            self.end_head()
        if not self.hidden:
            self.flows[-1].write(unescape(text), as_is or self.pre > 0)

    def end_head(self) -> None:
        """Closes a head whose content ends here without </head>."""
        depth = len(self.open) - 1
        if depth > 0 and self.open[depth][0] == "noscript":
            depth -= 1
        if depth >= 0 and self.open[depth][0] == "head":
            self.close_to(depth)

    def start(self, name: str, attributes: str) -> None:
        if self.hidden and name not in IN_HEAD:
            self.end_head()
        drawn = self.last("svg", "math") > self.last("foreignobject")
        if (drawn or name in ("svg", "math")) and attributes.endswith("/"):
            return
        if name in ("td", "th") and self.tables and not self.hidden:
            if self.last("table") > self.last("tr"):
                self.start("tr", "")
        if name in CLOSES:
            closed, fence = CLOSES[name]
            while (depth := self.last(*closed)) > self.last(*fence):
                self.close_to(depth)
                if name not in ("tr", "thead", "tbody", "tfoot"):
                    break
        style = STYLE.search(attributes) if attributes else None
        hidden = name in INVISIBLE or drawn and name in UNDRAWN or bool(attributes) and bool(
            HIDDEN_ATTRIBUTE.search(QUOTED.sub("", attributes)) or style and HIDDEN_STYLE.search(style[1]))
        if name in VOID:
            if name in ("br", "hr") and not self.hidden and not hidden:
                self.flows[-1].end_line(keep=name == "br")
            return
        self.depths.setdefault(name, []).append(len(self.open))
        self.open.append((name, hidden))
        self.hidden += hidden
        if self.hidden:
            return
        flow = self.flows[-1]
        if drawn and name == "text":
            flow.write(" ")
        if name in BLOCKS:
            flow.end_line(gap=name in SPACED and not (self.lists and name in ("ul", "ol", "menu")))
        number = {key.lower(): int(value) for key, value in NUMBER.findall(attributes)}
        if name == "pre":
            self.pre += 1
        elif name in ("ul", "ol", "menu"):
            self.lists.append(number.get("start", 1) if name == "ol" else None)
            flow.indent += 4 if name == "ol" else 2
        elif name == "li":
            count = self.lists[-1] if self.lists else None
            flow.mark = "* " if count is None else f"{count}. "
            if count is not None:
                self.lists[-1] += 1
        elif name == "table":
            self.tables.append([])
        elif name == "tr" and self.tables:
            self.tables[-1].append([])
        elif name in ("td", "th") and self.tables:
            self.tables[-1][-1].append(([], max(1, number.get("colspan", 1))))
            self.flows.append(_Flow())

    def end(self, name: str) -> None:
        across = name in ("tr", "thead", "tbody", "tfoot", "table", "body", "html")
        depth = self.last(name)
        if depth >= 0 and (across or depth >= self.last("td", "th", "table")):
            self.close_to(depth)

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            name, hidden = self.open.pop()
            self.depths[name].pop()
            if self.hidden:
                self.hidden -= hidden
                continue
            flow = self.flows[-1]
            if name in BLOCKS:
                flow.end_line(gap=name in SPACED and not (len(self.lists) > 1 and name in ("ul", "ol", "menu")))
            if name == "pre":
                self.pre -= 1
            elif name in ("ul", "ol", "menu"):
                flow.indent -= 2 if self.lists.pop() is None else 4
            elif name == "li":
                flow.mark = ""
            elif name in ("td", "th") and self.tables:
                flow.end_line()
                self.flows.pop()
                self.tables[-1][-1][-1][0].extend(flow.lines)
            elif name == "table":
                for line in _table_lines(self.tables.pop()):
                    flow.write(line, as_is=True)
                    flow.end_line()
                flow.end_line(gap=1)


def visible_text(page: str | None) -> str:
    """The text that a reader of the page sees."""
    page, state, at = page or "", _Page(), 0
    last = page.rfind(">")
    while found := MARKUP.search(page, at):
        if found[0] != "<!--" and found.start() > last:
            break
        if found.start() > at:
            state.write(page[at:found.start()])
        if found[0] == "<!--":
            end = page.find("-->", found.end())
            at = len(page) if end < 0 else end + 3
            continue
        if found[0] in ("<!", "<?"):
            at = page.index(">", found.start()) + 1
            continue
        tag = TAG.match(page, found.start()) or UNQUOTED_TAG.match(page, found.start())
        at, name = tag.end(), tag[2].lower()
        if tag[1]:
            state.end(name)
            continue
        state.start(name, tag[3])
        if name in RAW and state.open and state.open[-1][0] == name:
            close = RAW[name].search(page, at)
            end = close.start() if close else len(page)
            if not state.hidden:
                state.write(page[at:end], as_is=True)
            at = end
    state.write(page[at:])
    state.close_to(0)
    state.flows[0].end_line()
    return "\n".join(state.flows[0].lines).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible text of column ``html`` in ``text``."""
    def render(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([visible_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn("text", F.arrow_udf(render, "string")(F.col("html").cast("string")))


def html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text")
