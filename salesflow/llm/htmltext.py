"""The visible text of HTML pages, laid out much as a browser shows it.

A tree is built first, with the tags that HTML lets authors leave out.  Then everything that is not hidden is written:
paragraphs and headings stand apart, list items have their mark and depth, and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import textbytes
from salesflow.sources.tables import read_table

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head title script style template noscript iframe object audio video canvas svg datalist".split())
#: Tags that can stand in a head; any other ends it.
IN_HEAD = set("head base link meta noframes noscript script style template title".split())
#: Blocks with an empty line around them, and those that only begin a line.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = APART | set("html body div section article header footer main nav aside address form fieldset li dt dd tr caption "
                     "thead tbody tfoot figcaption details summary legend option".split())
#: What a start tag closes if it is open, and where the search for it ends.
LISTS, TABLE = {"ul", "ol", "dl", "table", "body"}, {"table"}
CLOSES = {"li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, LISTS), "dd": ({"dt", "dd"}, LISTS),
          "option": ({"option"}, {"select", "datalist"}), "td": ({"td", "th"}, TABLE | {"tr"}), "th": ({"td", "th"}, TABLE | {"tr"}),
          "tr": ({"tr"}, TABLE), "thead": ({"thead", "tbody", "tfoot"}, TABLE), "tbody": ({"thead", "tbody", "tfoot"}, TABLE),
          "tfoot": ({"thead", "tbody", "tfoot"}, TABLE), "body": ({"head"}, set())}
CLOSES |= {tag: ({"p"}, {"td", "th", "table", "button"}) for tag in BLOCKS - CLOSES.keys() - {"html"}}

#: What decides whether an element shows, in a rule or a style attribute.
SHOWING = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?", re.I)
#: A part of a selector, such as ``div.ad``; others, such as ``a:hover``, don't tell how a page looks at rest.
COMPOUND = re.compile(r"\*?([\w-]*)((?:[.#][\w-]+)*)")
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
MEDIA = re.compile(r"(?:(not|only)\s+)?([\w-]+)?(.*)", re.S)
WIDTH = re.compile(r"\(\s*(min|max)-width\s*:\s*(\d*\.?\d+)(px|r?em)\s*\)")
#: Style sheets are read for a screen of this width in pixels.
SCREEN = 1280
#: Cells are filled up with spaces to the width of their column, up to this many characters.
WIDEST = 40


def on_screen(media: str) -> bool:
    """Whether a list of media queries holds on a screen; one that asks for more than a medium and a width does not."""
    for query in media.lower().split(","):
        negated, medium, rest = MEDIA.fullmatch(query.strip()).groups()
        holds = medium in (None, "all", "screen")
        if holds and re.sub(r"\band\b|\s", "", WIDTH.sub("", rest)):
            continue
        for bound, size, unit in WIDTH.findall(rest):
            pixels = float(size) * (1 if unit == "px" else 16)
            holds &= SCREEN >= pixels if bound == "min" else SCREEN <= pixels
        if holds != (negated == "not"):
            return True
    return False


class Rule:
    """A selector of a style sheet, as parts from the outermost element to the one it styles, and what it says."""

    def __init__(self, selector: str, style: dict[str, tuple[bool, str]], order: int):
        pieces = re.sub(r"\s*>\s*", " >", selector.strip().lower()).split()
        self.child = [piece.startswith(">") for piece in pieces]
        found = [COMPOUND.fullmatch(piece.lstrip(">")) for piece in pieces]
        self.parts = [{m[1], *re.findall(r"[.#][\w-]+", m[2])} - {""} for m in found] if all(found) else []
        names = [name for part in self.parts for name in part]
        self.weight = (sum(n[0] == "#" for n in names), sum(n[0] == "." for n in names), len(names), order)
        self.style = style


def declared(style: str) -> dict[str, tuple[bool, str]]:
    """The last word of a style on ``display`` and ``visibility``, and whether it is marked important."""
    out: dict[str, tuple[bool, str]] = {}
    for name, value, important in SHOWING.findall(style):
        if important or not out.get(name.lower(), (False,))[0]:
            out[name.lower()] = bool(important), value.lower()
    return out


def showing_rules(css: str, order: int) -> list[Rule]:
    """The rules of a style sheet that decide on a screen whether something shows; ``order`` counts those before."""
    found: list[Rule] = []
    around = [("", True)]
    pieces = re.split("([{}])", COMMENT.sub("", css))
    for text, brace in zip(pieces[::2], pieces[1::2], strict=False):
        if brace == "{":
            _, at, media = text.lower().rpartition("@media")
            around.append((text.rpartition(";")[2], around[-1][1] and (not at or ";" in media or on_screen(media))))
        elif len(around) > 1:
            selectors, applies = around.pop()
            if applies and (style := declared(text)):
                rules = [Rule(selector, style, order + len(found)) for selector in selectors.split(",")]
                found += [rule for rule in rules if rule.parts]
    return found


class Rules:
    """All rules of a page, applied from the root down."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        self.by_name: dict[str, set[tuple[int, int]]] = {}
        for k, rule in enumerate(rules):
            for n, part in enumerate(rule.parts):
                # Under its rarest name; a bare * is looked at for every element.
                self.by_name.setdefault(min(part, key=lambda name: (name[0] not in "#.", name), default="*"), set()).add((k, n))

    def style(self, node: Node, above: frozenset, parent: frozenset) -> tuple[dict[str, str], frozenset, frozenset]:
        """What the rules and the style attribute say of a node.

        ``above`` has the (rule, part) that some element around it matches, ``parent`` those of its parent; returned as for
        its children.
        """
        found = {name: ((*value, (9, 0, 0, 0))) for name, value in declared(node.attrs.get("style") or "").items()}
        matched = set()
        if self.rules:
            names = {node.tag, "#" + (node.attrs.get("id") or "").lower(), *("." + c for c in (node.attrs.get("class") or "").lower().split())}
            for k, n in set().union(*(self.by_name.get(name, ()) for name in (*names, "*"))):
                rule = self.rules[k]
                if rule.parts[n] <= names and (n == 0 or (k, n - 1) in (parent if rule.child[n] else above)):
                    if n < len(rule.parts) - 1:
                        matched.add((k, n))
                        continue
                    for name, (important, value) in rule.style.items():
                        old = found.get(name)
                        if old is None or (important, rule.weight) > (old[0], old[2]):
                            found[name] = important, value, rule.weight
        here = frozenset(matched)
        return {name: value for name, (_, value, _) in found.items()}, above if here <= above else above | here, here


class Node:
    __slots__ = ("tag", "attrs", "parts")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag, self.attrs, self.parts = tag, attrs, []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, and collects the ``rules`` of its style sheets."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", {})
        self.open, self.rules = [self.root], []
        self.opened = Counter()  # tags in self.open, so that deep pages aren't searched for tags that aren't there

    def close_open(self, tags: set[str], bounds: set[str]) -> None:
        if not any(self.opened[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self.opened.subtract(node.tag for node in self.open[k:])
                del self.open[k:]
                return
            if self.open[k].tag in bounds:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_open({"head"}, set())
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        node = Node(tag, dict(attrs))
        self.open[-1].parts.append(node)
        if tag not in EMPTY:
            self.open.append(node)
            self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.close_open({tag}, set() if tag == "table" else TABLE if tag in ("td", "th", "tr") else {"td", "th", "table"} - {tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "style":
            if on_screen(self.open[-1].attrs.get("media") or ""):
                self.rules += showing_rules(data, len(self.rules))
        else:
            if self.open[-1].tag == "head" and data.strip(" \t\n\f\r"):
                self.close_open({"head"}, set())
            self.open[-1].parts.append(data)


class Writer:
    """Lines of one page or table cell."""

    def __init__(self):
        self.lines, self.line, self.mark, self.gap = [], [], "", False
        self.as_typed = 0

    def write(self, text: str) -> None:
        """Add text to the line; inside ``pre``, line feeds and spaces stay."""
        first, *rest = text.split("\n") if self.as_typed else [text]
        self.line.append(first)
        for line in rest:
            self.add(["".join(self.line).rstrip()])
            self.line = [line]

    def end_line(self, apart: bool = False) -> None:
        text = "".join(self.line).rstrip() if self.as_typed else " ".join("".join(self.line).split())
        self.line = []
        if text:
            self.add([self.mark + text])
            self.mark = " " * len(self.mark) if self.mark.strip() else self.mark
        self.gap |= apart

    def add(self, lines: list[str]) -> None:
        if self.gap and self.lines:
            self.lines.append("")
        self.gap = False
        self.lines += lines


class Table:
    """Rows of cells, each cell a list of lines; cells that reach over more rows leave room in them."""

    def __init__(self):
        self.rows: list[list[list[str]]] = []
        self.taken: dict[int, int] = {}  # columns that a cell from above takes, and for how many rows

    def _skip(self) -> None:
        while self.taken.get(len(self.rows[-1])):
            self.taken[len(self.rows[-1])] -= 1
            self.rows[-1].append([])

    def start_row(self) -> None:
        if self.rows:
            ended = len(self.rows[-1])
            self.taken = {k: n - (k >= ended) for k, n in self.taken.items() if n > (k >= ended)}
        self.rows.append([])

    def add(self, lines: list[str], columns: int, rows: int) -> None:
        if not self.rows:
            self.start_row()
        self._skip()
        if rows > 1:
            self.taken |= dict.fromkeys(range(len(self.rows[-1]), len(self.rows[-1]) + columns), rows - 1)
        self.rows[-1] += [lines, *([] for _ in range(columns - 1))]

    def aligned(self) -> list[str]:
        """The rows as lines, their cells in columns."""
        widths = [min(WIDEST, max((len(line) for row in self.rows if k < len(row) for line in row[k]), default=0))
                  for k in range(max(map(len, self.rows), default=0))]
        out = []
        for row in self.rows:
            for k in range(max(map(len, row), default=0)):
                cells = (cell[k] if k < len(cell) else "" for cell in row)
                out.append("  ".join(cell.ljust(width) for cell, width in zip(cells, widths, strict=False)).rstrip())
        return [line for line in out if line]


def whole_number(text: str | None, default: int, most: int = 1000) -> int:
    return min(int(text), most) if text and text.isascii() and text.isdigit() else default


def visible_text(html: str | None) -> str:
    """All text of a page that a reader sees; an empty page or a null has none."""
    page = TreeBuilder()
    page.feed((html or "").replace("\0", ""))
    page.close()
    writers, tables, lists = [Writer()], [], []
    rules, nothing = Rules(page.rules), frozenset()
    # Each with whether it is being left, whether text in it is visible, and what the rules match around it.
    todo: list[tuple[Node | str, bool, bool, frozenset, frozenset]] = [(page.root, False, True, nothing, nothing)]
    while todo:
        node, leaving, visible, above, parent = todo.pop()
        out = writers[-1]
        if isinstance(node, str):
            if visible:
                out.write(node)
            continue
        tag = node.tag
        if not leaving:
            if tag in UNSEEN:
                continue
            style, above, parent = rules.style(node, above, parent)
            if style.get("display", "none" if "hidden" in node.attrs else "") == "none":
                continue
            visible = style.get("visibility", "visible" if visible else "hidden") not in ("hidden", "collapse")
            if tag == "br":
                out.end_line()
                continue
            if tag in BLOCKS:
                out.end_line(tag in APART and not (tag in ("ul", "ol") and lists))
            if tag in ("ul", "ol"):
                lists.append([tag, whole_number(node.attrs.get("start"), 1, 10**9) - 1])
            elif tag == "li" and lists:
                lists[-1][1] += 1
                out.mark = "  " * (len(lists) - 1) + ("- " if lists[-1][0] == "ul" else f"{lists[-1][1]}. ")
            elif tag == "pre":
                out.as_typed += 1
            elif tag == "table":
                tables.append(Table())
            elif tag == "tr" and tables:
                tables[-1].start_row()
            elif tag in ("td", "th") and tables:
                writers.append(Writer())
            todo.append((node, True, visible, above, parent))
            todo += [(part, False, visible, above, parent) for part in reversed(node.parts)]
            continue
        if tag in BLOCKS:
            out.end_line(tag in APART and not (tag in ("ul", "ol") and len(lists) > 1))
        if tag in ("ul", "ol"):
            lists.pop()
        if tag in ("ul", "ol", "li"):
            out.mark = ""
        elif tag == "pre":
            out.as_typed -= 1
        elif tag == "table":
            out.gap |= bool(out.lines)
            if lines := tables.pop().aligned():
                out.add(lines)
                out.gap = True
        elif tag in ("td", "th") and tables:
            out.end_line()
            writers.pop()
            tables[-1].add([line for line in out.lines if line], max(1, whole_number(node.attrs.get("colspan"), 1)),
                           max(1, whole_number(node.attrs.get("rowspan"), 1)))
    writers[0].end_line()
    return "\n".join(writers[0].lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the column ``html`` of ``pages`` by ``text`` (which is replaced if there is one), the page's visible text.

    A null or empty page has an empty text.  Rows keep their number; an empty table stays empty.
    """
    columns = [c for c in pages.columns if c not in ("html", "text")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in textbytes.slices(batches, "html"):
            texts = [visible_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(part.column, columns), pa.array(texts, pa.string())], [*columns, "text"])

    return pages.select(*columns, "html").mapInArrow(work, pages.select(*columns, F.lit("").alias("text")).schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Visible text of all pages."""
    return extract_text(read_table(spark, sf_dir, "pages"))
