"""The visible text of web pages, laid out as a browser would show it.

A tree builder reads tags leniently: elements whose end tags are optional are
closed where the next one begins, stray end tags are ignored, and whatever is
open at the end is closed. A renderer then walks the tree, leaves out what is
not shown, and writes paragraphs apart, list items with their marks and
numbers, preformatted text as it stands, and table cells in aligned columns.
Of a drop-down menu the chosen option is shown, of a list box every option, and
of a drawing its labels.

Cases: a null page has null text, an empty one empty text; broken markup is
rendered as far as it can be read; nesting of any depth is followed; repeated
rows are rendered alike; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title xmp iframe noembed noframes".split())
HIDDEN = set("head script style template noscript iframe noembed noframes datalist audio video object canvas".split())
UNDRAWN = HIDDEN | set("title desc metadata defs symbol clippath mask marker pattern".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure hr".split())
BLOCKS = SPACED | set("""html body div section article aside header footer main nav address form fieldset legend li dt dd
tr td th thead tbody tfoot caption figcaption details summary option""".split())
# An opening tag closes these open elements, up to the nearest of the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select", "datalist"})}
CLOSES |= {tag: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for tag in ("thead", "tbody", "tfoot")}
CLOSES |= {tag: ({"p"}, {"td", "th", "table", "button"}) for tag in BLOCKS - set(CLOSES) - {"html", "body"}}

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")
DEEPEST_TABLE = 8


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def get(self, name: str) -> str | None:
        if name not in self.attributes.lower():
            return None
        for key, *values in _ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return html.unescape("".join(values))
        return None

    def visible(self) -> bool:
        if self.tag in HIDDEN:
            return False
        return not self.attributes or (self.get("hidden") is None and not _UNSEEN.search(self.get("style") or ""))


def parse(page: str) -> Node:
    """The page's tree; text is held as strings among the children."""
    root = Node("#root")
    stack, at, size = [root], 0, len(page)
    open_tags: dict[str, int] = {}

    def pop_to(depth: int) -> None:
        while len(stack) > depth:
            open_tags[stack.pop().tag] -= 1

    while at < size:
        token = _TOKEN.search(page, at)
        text = page[at:token.start() if token else size]
        if text:
            stack[-1].children.append(html.unescape(text))
        if not token:
            break
        at = token.end()
        closing, tag, attributes = token.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if open_tags.get(tag):
                pop_to(max(i for i, node in enumerate(stack) if node.tag == tag))
            elif tag == "br":
                stack[-1].children.append(Node("br"))
            continue
        closes, limits = CLOSES.get(tag, ((), ()))
        if any(open_tags.get(name) for name in closes):
            first = None
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in limits:
                    break
                if stack[i].tag in closes:
                    first = i
            if first:
                pop_to(first)
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            inner = page[at:end.start() if end else size]
            node.children.append(html.unescape(inner) if tag in ("title", "textarea") else inner)
            at = (page.find(">", end.start()) + 1 or size) if end else size
        elif tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
            open_tags[tag] = open_tags.get(tag, 0) + 1
    return root


def width(text: str) -> int:
    """Columns the text takes up: wide characters two, combining ones none."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


class Layout:
    """Collects lines; white space is folded except in preformatted text."""

    def __init__(self):
        self.lines: list[str] = []
        self.line, self.mark = "", ""
        self.indents: list[str] = []
        self.gap = False

    def write(self, text: str, keep: bool) -> None:
        if keep:
            first, *rest = text.split("\n")
            self.line += first
            for part in rest:
                self.end(keep=True)
                self.line = part
            return
        text = _SPACES.sub(" ", text)
        self.line += text[1:] if text[:1] == " " and (not self.line or self.line[-1] == " ") else text

    def end(self, keep: bool = False) -> None:
        """Finish the line, if there is anything on it."""
        text = self.line.rstrip() if not keep else self.line
        self.line = ""
        if text or keep or self.mark:
            if self.gap and self.lines and self.lines[-1]:
                self.lines.append("")
            self.gap = False
            lead = "".join(self.indents)
            if self.mark:
                lead = lead[:len(lead) - len(self.mark)] + self.mark
                self.mark = ""
            self.lines.append((lead + text).rstrip())

    def text(self) -> str:
        self.end()
        return "\n".join(self.lines).strip("\n")


def _inner_text(node: Node, unseen: set[str]) -> str:
    parts, todo = [], [node]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            parts.append(node)
        elif node.tag not in unseen:
            todo += reversed(node.children)
    return _SPACES.sub(" ", "".join(parts)).strip()


def _options(select: Node) -> list[str]:
    """The options on display: all of a list box, else the last one marked as
    selected, or the first that can be chosen."""
    size = (select.get("size") or "").strip()
    listed = select.get("multiple") is not None or (re.fullmatch(r"\d{1,9}", size) is not None and int(size) > 1)
    shown, chosen, first = [], None, None
    todo = [(child, False) for child in reversed(select.children)]
    while todo:
        node, disabled = todo.pop()
        if isinstance(node, str) or (listed and not node.visible()):
            continue
        disabled = disabled or (node.tag in ("option", "optgroup") and node.get("disabled") is not None)
        if node.tag == "option":
            text = _SPACES.sub(" ", node.get("label") or "").strip() or _inner_text(node, HIDDEN)
            shown.append(text)
            if node.get("selected") is not None:
                chosen = text
            if first is None and not disabled:
                first = text
            continue
        if node.tag == "optgroup" and node.get("label"):
            shown.append(_SPACES.sub(" ", node.get("label")).strip())
        todo += [(child, disabled) for child in reversed(node.children)]
    return shown if listed else [first or "" if chosen is None else chosen]


def _labels(drawing: Node) -> list:
    """The texts in a drawing, and the parts of it that hold a page of their own."""
    found, todo = [], list(reversed(drawing.children))
    while todo:
        node = todo.pop()
        if isinstance(node, str) or node.tag in UNDRAWN or not node.visible():
            continue
        if node.tag == "text":
            found.append(_inner_text(node, UNDRAWN))
        elif node.tag == "foreignobject":
            found.append(node)
        else:
            todo += reversed(node.children)
    return found


def render(root: Node, tables: int = 0) -> str:
    layout, pre = Layout(), 0
    counters: list[int | None] = []
    todo: list = [(child, False) for child in reversed(root.children)]
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            layout.write(node, pre > 0)
            continue
        tag = node.tag
        if leaving:
            layout.end()
            if tag == "pre":
                pre -= 1
            if tag in ("ul", "ol"):
                counters.pop()
            if tag in ("li", "dd", "blockquote"):
                layout.indents.pop()
                layout.mark = ""
            layout.gap |= tag in SPACED and not (tag in ("ul", "ol") and counters)
            continue
        if not node.visible():
            continue
        if tag == "br":
            layout.end(keep=True)
        elif tag == "img":
            layout.write(node.get("alt") or "", False)
        elif tag == "input" and (node.get("type") or "text").lower() in ("button", "submit", "reset", "text"):
            layout.write(node.get("value") or "", False)
        if tag in VOID and tag != "hr":
            continue
        if tag == "select":
            first, *others = _options(node) or [""]
            layout.write(first, False)
            for option in others:
                layout.end()
                layout.write(option, False)
            continue
        if tag == "svg":
            todo += [(part, False) for label in reversed(_labels(node)) for part in (" ", label, " ")]
            continue
        if tag in BLOCKS:
            layout.end()
            layout.gap |= tag in SPACED and not (tag in ("ul", "ol") and counters)
            if tag == "table" and tables < DEEPEST_TABLE:
                for line in _table(node, tables + 1):
                    layout.line = line
                    layout.end()
                layout.gap = True
                continue
            if tag == "pre":
                pre += 1
            if tag in ("ul", "ol"):
                start = node.get("start") or "1"
                counters.append(int(start) if tag == "ol" and re.fullmatch(r"-?\d{1,9}", start) else 1 if tag == "ol" else None)
            if tag == "li":
                mark = "- "
                if counters and counters[-1] is not None:
                    mark = f"{counters[-1]}. "
                    counters[-1] += 1
                layout.mark = mark
                layout.indents.append(" " * len(mark))
            if tag in ("dd", "blockquote"):
                layout.indents.append("  ")
            todo.append((node, True))
        todo += [(child, False) for child in reversed(node.children)]
    return layout.text()


def _framed(node: Node) -> Node:
    """Menus and drawings are shown as a whole, other elements by what they hold."""
    if node.tag not in ("select", "svg"):
        return node
    frame = Node("#frame")
    frame.children.append(node)
    return frame


def _table(table: Node, depth: int) -> list[str]:
    """The table's lines, its cells in columns as wide as their widest line."""
    rows: list[list[list[str]]] = []
    before: list[str] = []
    todo = list(reversed(table.children))
    while todo:
        node = todo.pop()
        if isinstance(node, str) or not node.visible():
            if isinstance(node, str) and node.strip():
                before.append(_SPACES.sub(" ", node).strip())
        elif node.tag == "tr":
            cells = [c for c in node.children if isinstance(c, Node) and c.visible()]
            before += [_SPACES.sub(" ", c).strip() for c in node.children if isinstance(c, str) and c.strip()]
            row = []
            for cell in cells:
                row.append(render(_framed(cell), depth).split("\n"))
                span = cell.get("colspan") or "1"
                row += [[""]] * (min(int(span), 1000) - 1 if re.fullmatch(r"\d{1,4}", span) and int(span) else 0)
            rows.append(row)
        elif node.tag in ("thead", "tbody", "tfoot"):
            todo += reversed(node.children)
        elif node.tag not in ("colgroup", "col"):
            before += [line for line in render(_framed(node), depth).split("\n") if line]
    widths = [max(width(line) for row in rows if i < len(row) for line in row[i]) for i in range(max(map(len, rows), default=0))]
    lines = before
    for row in rows:
        for k in range(max(map(len, row), default=0)):
            parts = [cell[k] if k < len(cell) else "" for cell in row]
            lines.append("  ".join(part + " " * (w - width(part)) for part, w in zip(parts, widths)).rstrip())
    return lines


def page_text(page: str) -> str:
    return render(parse(page))


def page_title(root: Node) -> str:
    todo = [root]
    while todo:
        node = todo.pop()
        if node.tag == "title":
            return _SPACES.sub(" ", "".join(c for c in node.children if isinstance(c, str))).strip()
        todo += [c for c in reversed(node.children) if isinstance(c, Node)]
    return ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, title, text)`` for each page of ``(page_id, url, html)``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [None if page is None else parse(page) for page in batch.column("html").to_pylist()]
            yield pa.record_batch({
                "page_id": batch.column("page_id").cast(pa.int64()), "url": batch.column("url").cast(pa.string()),
                "title": pa.array([tree and page_title(tree) for tree in trees], pa.string()),
                "text": pa.array([tree and render(tree) for tree in trees], pa.string())})

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, title string, text string")
