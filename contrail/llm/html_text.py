"""Visible text of HTML pages, laid out as a reader sees it.

A small tree builder repairs real-world markup: it closes paragraphs, list
items and table cells where the next tag implies it and ignores stray end
tags.  The tree is then rendered: hidden elements are skipped, as the page's style
sheets say, blocks keep their spacing, list items their markers and indents, and table cells line up
in columns.  Nothing visible is judged to be clutter; all of it is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_START = re.compile(r"<(?=[!?]|/?[a-zA-Z])")
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    # A quote opens a value only behind "=", and only if it is closed again.
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_STYLE_MARK = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->|\"(?:[^\"\\\n]|\\.)*+\"|'(?:[^'\\\n]|\\.)*+'|[{};]", re.DOTALL)
_DECLARATION = re.compile(r"\s*(display|visibility)\s*:\s*([\w-]+)[^!]*(!\s*important)?\s*", re.IGNORECASE)
_MEDIA_PART = re.compile(r"[()]|[<>]=?|=|:|[^\s()<>=:]+")
_LENGTH = re.compile(r"([\d.]+)(px|em|rem|)")
_COMPOUND = re.compile(r"(>?)(\*|[\w-]+)?((?:[.#][\w-]+)*)")
_SPACE = re.compile(r"[ \t\r\n\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style textarea title".split())
NEVER_SHOWN = frozenset("head script noscript style title template link meta object iframe audio video canvas datalist".split())
BUTTONS = {"submit": "Submit", "reset": "Reset", "button": ""}  # inputs that show a label, and which without a value
NEVER_DRAWN = frozenset("desc defs metadata".split())  # the same inside svg
# Blocks with an empty line around them, and blocks that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body caption center details dialog dd div dt fieldcaption figcaption footer form header "
    "hgroup html legend li main menu nav option section summary tbody tfoot thead tr".split()
)
# An opening tag closes the nearest open element of the first set, unless one of the second stands between.
_CELLS, _PARTS = frozenset(("td", "th")), frozenset(("thead", "tbody", "tfoot"))
_LISTS, _TABLE = frozenset(("ul", "ol", "menu")), frozenset(("table",))
IMPLIED_ENDS = {
    "li": [(frozenset(("li",)), _LISTS)],
    "dt": [(frozenset(("dt", "dd")), frozenset(("dl",)))],
    "dd": [(frozenset(("dt", "dd")), frozenset(("dl",)))],
    "td": [(_CELLS, _TABLE | {"tr"})],
    "th": [(_CELLS, _TABLE | {"tr"})],
    "tr": [(frozenset(("tr",)), _TABLE)],
    "thead": [(_PARTS, _TABLE)],
    "tbody": [(_PARTS, _TABLE)],
    "tfoot": [(_PARTS, _TABLE)],
    "option": [(frozenset(("option",)), frozenset(("select", "datalist")))],
    "body": [(frozenset(("head",)), frozenset())],
}
_CLOSES_PARAGRAPH = SPACED | frozenset(
    "address article aside center details dialog dd div dt figcaption footer form header hgroup li main menu nav section summary".split()
)
_PARAGRAPH = (frozenset(("p",)), frozenset("td th li button object caption table".split()))
# The screen that pages are read on: sizes in pixels, other features by their value.
SCREEN_SIZES = {"width": 1280.0, "height": 800.0, "device-width": 1280.0, "device-height": 800.0}
SCREEN = {
    "orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine", "scripting": "enabled",
    "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference", "prefers-contrast": "no-preference", "forced-colors": "none",
}
# Table cells with longer lines, or more of them, are laid out as blocks.
CELL_WIDTH, CELL_LINES = 60, 8
MAX_DEPTH = 150  # deeper elements are placed at this depth, as browsers do


class Element:
    """A tag with its attributes and children (elements and strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []


def _close(path: list[Element], wanted: frozenset[str], barrier: frozenset[str]) -> None:
    """Close the innermost open element named in ``wanted``, if no ``barrier`` is met before it."""
    for k in range(len(path) - 1, 0, -1):
        if path[k].tag in wanted:
            del path[k:]
            return
        if path[k].tag in barrier:
            return


def build_tree(html: str) -> tuple[Element, list[str]]:
    """The repaired element tree of a page, and its style sheets."""
    path, styles, at = [Element("", {})], [], 0
    root = path[0]
    while start := _START.search(html, at):
        if start.start() > at:
            path[-1].children.append(html[at : start.start()])
        match = _TOKEN.match(html, start.start())
        if not match:  # what follows an unfinished tag belongs to it, as in browsers
            at = len(html)
            break
        at = match.end()
        if not match["name"]:
            continue
        tag = match["name"].lower()
        if match["close"]:
            if tag == "br":
                path[-1].children.append(Element("br", {}))
            else:
                _close(path, frozenset((tag,)), frozenset() if tag in ("table", "body", "html") else _TABLE | (_CELLS - {tag} if tag not in ("tr", *_PARTS) else frozenset()))
            continue
        if tag in _CLOSES_PARAGRAPH:
            _close(path, *_PARAGRAPH)
        for rule in IMPLIED_ENDS.get(tag, ()):
            _close(path, *rule)
        raw = match["attributes"]
        attributes = {}
        if raw.strip():
            for name, *values in _ATTRIBUTE.findall(raw):
                attributes.setdefault(name.lower(), unescape("".join(values)))
        element = Element(tag, attributes)
        path[-1].children.append(element)
        if raw.endswith("/") and (tag == "svg" or any(e.tag == "svg" for e in path)):
            continue  # only drawings have elements that close themselves
        if tag in RAW_TEXT:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.IGNORECASE).search(html, at)
            if tag == "style" and _on_screen(attributes.get("media", "")):
                styles.append(html[at : end.start()])
            element.children.append(html[at : end.start()])
            at = end.end()
        elif tag not in VOID and len(path) < MAX_DEPTH:
            path.append(element)
    path[-1].children.append(html[at:])
    return root, styles


def _feature(parts: list[str]) -> bool | None:
    """Whether the screen has a media feature such as ``min-width : 600px`` or ``400px <= width``; None if unknown."""
    if len(parts) == 5:  # a range with two ends
        ends = _feature(parts[:3]), _feature(parts[2:])
        return None if None in ends else all(ends)
    if len(parts) == 1:
        return True if parts[0] in SCREEN_SIZES or parts[0] == "color" else SCREEN[parts[0]] != "none" if parts[0] in SCREEN else None
    if len(parts) != 3:
        return None
    name, sign, value = parts
    if value in SCREEN_SIZES:
        name, sign, value = value, sign.translate(str.maketrans("<>", "><")), name
    if sign == ":" and name in SCREEN:
        return SCREEN[name] == value
    if sign == ":" and name[:4] in ("min-", "max-"):
        name, sign = name[4:], ">=" if name[:4] == "min-" else "<="
    length = _LENGTH.fullmatch(value)
    if name not in SCREEN_SIZES or not length or length[1].count(".") > 1 or length[1] == ".":
        return None
    have, limit = SCREEN_SIZES[name], float(length[1]) * (16 if "em" in length[2] else 1)
    return (have > limit and ">" in sign) or (have < limit and "<" in sign) or (have == limit and sign in (":", "=", "<=", ">="))


def _condition(parts: list[str]) -> bool | None:
    """Whether one media query holds; takes its words from the end of ``parts``, up to a closing bracket."""
    result, joint, negated, feature = None, "", False, []
    while parts and (part := parts.pop()) != ")":
        if part in ("and", "or", "not", "only"):
            joint, negated = (joint, not negated) if part == "not" else (part, negated)
            continue
        if part == "(":
            value = _condition(parts)
        elif part in ("all", "screen", "print", "speech"):
            value = part in ("all", "screen")
            if negated:  # "not" before a medium turns the whole query round
                rest = _condition(parts[:-1]) if parts else True  # without the "and"
                parts.clear()
                return None if value and rest is None else not (value and rest)
        else:
            feature.append(part)
            continue
        value = value if value is None or not negated else not value
        negated = False
        if joint == "and":
            result = False if False in (result, value) else None if None in (result, value) else True
        elif joint == "or":
            result = True if True in (result, value) else None if None in (result, value) else False
        else:
            result = value
    return _feature(feature) if feature else result


def _on_screen(media: str) -> bool:
    """Whether a list of media queries holds for a normal screen; what is unknown does not."""
    queries = [_MEDIA_PART.findall(query)[::-1] for query in media.lower().split(",")]
    return not media.strip() or any(query.count("(") < 100 and _condition(query) for query in queries)


def _selector(text: str) -> tuple[tuple[bool, frozenset[str]], ...] | None:
    """Parts of a selector such as ``#a div.b > .c``: whether each is a child of the one before, and the names it asks for."""
    parts = []
    for part in re.sub(r"\s*>\s*", " >", text.strip()).split():
        found = _COMPOUND.fullmatch(part)
        if not found:
            return None  # rules for states such as :hover, or for attributes
        names = re.findall(r"[.#][\w-]+", found[3])
        parts.append((bool(found[1]), frozenset(names + ([found[2].lower()] if found[2] and found[2] != "*" else []))))
    return tuple(parts) or None


def _open_block(head: str, outer: list | None, applies: bool) -> tuple[list | None, bool]:
    """Selectors of a block (None outside of rules), and whether it applies."""
    if not head.startswith("@"):
        return [found for s in head.split(",") if (found := _selector(s))] if outer is None else [], applies
    name, condition = re.fullmatch(r"@([\w-]*)(.*)", head, re.DOTALL).groups()
    if name.lower() == "media":
        return outer, applies and _on_screen(condition)
    return outer, applies and (name.lower() == "layer" or (name.lower() == "supports" and not condition.lower().strip().startswith("not")))


def _names(element: Element) -> frozenset[str]:
    """Tag, id and classes of an element, as selectors write them."""
    if not element.attributes:
        return frozenset((element.tag,))
    classes = ["." + name for name in element.attributes.get("class", "").split()]
    return frozenset((element.tag, f"#{element.attributes.get('id')}", *classes))


class StyleRules:
    """The rules of a page that decide what a normal screen shows."""

    def __init__(self, sheets: list[str]):
        # By one name that an element must have: selector, property, weight and value.
        self.rules: dict[str, list[tuple]] = defaultdict(list)
        order = 0
        for sheet in sheets:
            blocks: list[tuple[list | None, bool]] = [(None, True)]
            text, at = "", 0
            for mark in _STYLE_MARK.finditer(sheet + "}"):
                text += sheet[at : mark.start()]
                at = mark.end()
                if mark[0] == "{":
                    blocks.append(_open_block(text.strip(), *blocks[-1]))
                elif mark[0] in (";", "}"):
                    selectors, applies = blocks[-1]
                    if selectors and applies and (found := _DECLARATION.fullmatch(text)):
                        order += 1
                        for selector in selectors:
                            names = [name for _, part in selector for name in part]
                            ids, classes = (sum(name[0] == sign for name in names) for sign in "#.")
                            weight = (bool(found[3]), ids, classes, len(names), order)
                            key = min(selector[-1][1], default="*")  # ids and classes sort before tags
                            self.rules[key].append((selector, found[1].lower(), weight, found[2].lower()))
                    if mark[0] == "}" and len(blocks) > 1:
                        blocks.pop()
                else:
                    text += mark[0] if mark[0][0] in "\"'" else ""
                    continue
                text = ""

    def style(self, element: Element, path: list[frozenset[str]]) -> dict[str, str]:
        """``display`` and ``visibility`` of the innermost element of ``path``, as far as they are set."""
        best: dict[str, tuple[tuple, str]] = {}
        if self.rules:
            for name in (*path[-1], "*"):
                for selector, what, weight, value in self.rules.get(name, ()):
                    if (what not in best or weight > best[what][0]) and _applies(selector, path):
                        best[what] = weight, value
        if "style" in element.attributes:
            for text in element.attributes["style"].split(";"):
                if found := _DECLARATION.fullmatch(text):
                    weight = (bool(found[3]), 1000)
                    if weight >= best.get(found[1].lower(), (weight,))[0]:
                        best[found[1].lower()] = weight, found[2].lower()
        if "hidden" in element.attributes:
            best.setdefault("display", ((), "none"))
        return {what: value for what, (_, value) in best.items()}


def _applies(selector: tuple[tuple[bool, frozenset[str]], ...], path: list[frozenset[str]]) -> bool:
    """Whether a selector fits the innermost element of ``path``."""
    if not selector[-1][1] <= path[-1]:
        return False
    reached = None  # places in the path where the parts so far end
    for is_child, names in selector:
        fits = [k for k, found in enumerate(path) if names <= found]
        if reached is not None:
            fits = [k for k in fits if (k - 1 in reached if is_child else reached and k > min(reached))]
        reached = set(fits)
    return len(path) - 1 in reached


class _View:
    """What is open while a page is walked: names of the open elements, and whether text is visible there."""

    def __init__(self, rules: StyleRules):
        self.rules, self.path, self.visible = rules, [], True

    def children(self, parent: Element) -> Iterator[Element | str]:
        """Texts and elements that take up room; each element is open until the next one is asked for."""
        summary = None
        if parent.tag == "details" and "open" not in parent.attributes:
            summary = next((c for c in parent.children if not isinstance(c, str) and c.tag == "summary"), parent)
        for child in parent.children:
            if summary is not None and child is not summary:
                continue
            if isinstance(child, str):
                if self.visible:
                    yield child
                continue
            if child.tag in NEVER_SHOWN or (child.tag == "dialog" and "open" not in child.attributes):
                continue
            self.path.append(_names(child))
            style = self.rules.style(child, self.path) if self.rules.rules or child.attributes else {}
            if style.get("display") != "none":
                before = self.visible
                if "visibility" in style:
                    self.visible = style["visibility"] not in ("hidden", "collapse") and (self.visible or style["visibility"] != "inherit")
                yield child
                self.visible = before
            self.path.pop()


def _text(raw: str) -> str:
    return _SPACE.sub(" ", unescape(raw)).strip(" ")


class _Page:
    """Lines of one block under construction."""

    def __init__(self, view: _View):
        self.view, self.lines, self.inline, self.gap = view, [], [], False

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.inline)).strip(" ")
        self.inline = []
        if text:
            self.add([text])

    def add(self, lines: list[str]) -> None:
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines += lines
            self.gap = False

    def block(self, element: Element, whole: bool = False) -> list[str]:
        """The lines of an element's content, or of the element as a ``whole``."""
        inner = _Page(self.view)
        (inner.element if whole else inner.walk)(element)
        inner.end_line()
        return inner.lines

    def drawing(self, parent: Element) -> None:
        """The labels of an svg element; those with a place of their own stand apart."""
        for child in self.view.children(parent):
            if isinstance(child, str):
                self.inline.append(unescape(child))
            elif child.tag not in NEVER_DRAWN:
                if child.attributes.get("display") == "none" or child.attributes.get("visibility") in ("hidden", "collapse"):
                    continue
                apart = " " if child.tag in ("text", "foreignobject") or not child.attributes.keys().isdisjoint(("x", "y", "dy")) else ""
                self.inline.append(apart)
                (self.walk if child.tag == "foreignobject" else self.drawing)(child)
                self.inline.append(apart)

    def walk(self, parent: Element) -> None:
        if parent.tag == "svg":
            self.drawing(parent)
            return
        for child in self.view.children(parent):
            if isinstance(child, str):
                self.inline.append(unescape(child) if "&" in child else child)
            else:
                self.element(child)

    def element(self, element: Element) -> None:
        tag = element.tag
        if tag == "br":
            self.end_line()
        elif tag == "input":
            kind = element.attributes.get("type", "").lower()
            if kind in BUTTONS and self.view.visible:
                self.inline.append(f" {element.attributes.get('value', BUTTONS[kind])} ")
        elif tag not in BLOCKS:
            self.walk(element)
        else:
            self.end_line()
            self.gap |= tag in SPACED
            if tag in ("ul", "ol", "menu"):
                self.add(self.items(element))
            elif tag == "table":
                self.add(self.table(element))
            elif tag == "pre":
                self.add(self.plain(element).strip("\n").split("\n"))
            elif tag in ("blockquote", "dd"):
                self.add([f"    {line}" if line else "" for line in self.block(element)])
            else:
                self.walk(element)
                self.end_line()
            self.gap |= tag in SPACED

    def items(self, element: Element) -> list[str]:
        number = _whole(element.attributes.get("start"), 1)
        lines: list[str] = []
        for child in self.view.children(element):
            if isinstance(child, str):
                lines += [_text(child)] if child.strip() else []
                continue
            content = self.block(child, whole=True)
            if child.tag != "li":
                lines += [f"  {line}" for line in content]
                continue
            number = _whole(child.attributes.get("value"), number)
            marker = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            lines += [(marker if k == 0 else " " * len(marker)) + line if line else "" for k, line in enumerate(content)]
        return lines

    def table(self, element: Element) -> list[str]:
        """The rows of a table, short cells below each other; text outside of cells comes first."""
        before: list[str] = []
        rows: list[list[list[str]]] = []

        def collect(part: Element) -> None:
            for child in self.view.children(part):
                if isinstance(child, str):
                    before.extend([_text(child)] if child.strip() else [])
                elif child.tag in _PARTS:
                    collect(child)
                elif child.tag == "tr":
                    rows.append(self.cells(child))
                elif child.tag in _CELLS:  # cells without a row
                    rows.append([self.block(child)])
                else:
                    before.extend(self.block(child, whole=True))

        collect(element)
        aligned = [all(len(cell) <= CELL_LINES and all(len(line) <= CELL_WIDTH for line in cell) for cell in row) for row in rows]
        short = [row for row, fits in zip(rows, aligned) if fits]
        widths = [max((len(line) for cell in column for line in cell), default=0) for column in zip_longest(*short, fillvalue=[])]
        lines = before
        for row, fits in zip(rows, aligned):
            if fits:
                for line in zip_longest(*row, fillvalue=""):
                    lines.append("  ".join(text.ljust(width) for text, width in zip(line, widths)).rstrip(" "))
            else:
                lines += [line for cell in row for line in cell]
        return lines

    def cells(self, row: Element) -> list[list[str]]:
        found: list[list[str]] = []
        for cell in self.view.children(row):
            if isinstance(cell, str):
                found += [[_text(cell)]] if cell.strip() else []
            else:
                found.append(self.block(cell))
                found += [[]] * (min(_whole(cell.attributes.get("colspan"), 1), 100) - 1)
        return found

    def plain(self, element: Element) -> str:
        """Text whose spaces and line breaks are kept."""
        parts = []
        for child in self.view.children(element):
            if isinstance(child, str):
                parts.append(unescape(child))
            elif child.tag == "svg":
                parts.append("\n".join(self.block(child)))
            else:
                parts.append("\n" if child.tag == "br" else self.plain(child))
        return "".join(parts)


def _whole(value: str | None, default: int) -> int:
    """An attribute that holds a whole number."""
    return int(value) if value and re.fullmatch(r"-?\d{1,9}", value.strip()) else default


def visible_text(html: str) -> str:
    """The visible text of one page; lines are separated by newlines."""
    root, styles = build_tree(html)
    page = _Page(_View(StyleRules(styles)))
    page.walk(root)
    page.end_line()
    return "\n".join(page.lines)


def extract_text(html: str | Column) -> Column:
    """The visible text of a string column of HTML pages; NULL and empty pages give an empty text."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([visible_text(page) if page else "" for page in batch], dtype=object)

    return text(F.col(html) if isinstance(html, str) else html)
