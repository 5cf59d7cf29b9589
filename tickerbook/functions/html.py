"""Small HTML readers used inside Arrow-batched UDFs.

Landed pages are parsed with the standard library's ``html.parser`` because no
third-party HTML library is assumed on executors. Each reader turns one page
body into plain Python lists; Spark does every later step (trimming, typing,
joins). A page they cannot read yields no table, no select or no list, never a
part of it, so the page checks report it and nothing of it is loaded.
"""

from __future__ import annotations

from html.parser import HTMLParser


def _classes(attrs) -> list[str]:
    for name, value in attrs:
        if name == "class" and value:
            return value.split()
    return []


class _Reader(HTMLParser):
    """Skips sections such as ``<![if x]>`` up to their ``>``, as browsers do."""

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


class _TableReader(_Reader):
    """Collects every ``<table>`` in document order as rows of raw cell text.

    Nested tables are counted as tables of their own; a cell's text includes
    the text of everything nested inside it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables: list[dict] = []
        self._stack: list[dict] = []  # open tables, innermost last
        self._cells: list[list] = []  # open cells: [table, text parts]

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            table = {"classes": _classes(attrs), "rows": [], "row": None}
            self.tables.append(table)
            self._stack.append(table)
        elif tag == "tr" and self._stack:
            table = self._stack[-1]
            self._close_cell(table)
            table["row"] = []
            table["rows"].append(table["row"])
        elif tag in ("td", "th") and self._stack:
            table = self._stack[-1]
            self._close_cell(table)
            if table["row"] is None:
                table["row"] = []
                table["rows"].append(table["row"])
            self._cells.append([table, []])
        elif tag == "br" and self._cells:
            self._cells[-1][1].append(" ")

    def handle_endtag(self, tag):
        if tag == "table" and self._stack:
            table = self._stack.pop()
            self._close_cell(table)
            table["row"] = None
        elif tag in ("td", "th") and self._stack:
            self._close_cell(self._stack[-1])
        elif tag == "tr" and self._stack:
            table = self._stack[-1]
            self._close_cell(table)
            table["row"] = None

    def _close_cell(self, table):
        if self._cells and self._cells[-1][0] is table:
            _, parts = self._cells.pop()
            if table["row"] is not None:
                table["row"].append("".join(parts))

    def handle_data(self, data):
        for _, parts in self._cells:
            parts.append(data)


class _SelectReader(_Reader):
    """Collects the raw text of the options of every named ``<select>``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.selects: dict[str, list[str]] = {}
        self._current: list[str] | None = None
        self._option: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "select":
            name = dict(attrs).get("name") or ""
            self._current = self.selects.setdefault(name, [])
        elif tag == "option" and self._current is not None:
            self._close_option()
            self._option = []

    def handle_endtag(self, tag):
        if tag == "option":
            self._close_option()
        elif tag == "select":
            self._close_option()
            self._current = None

    def _close_option(self):
        if self._option is not None and self._current is not None:
            self._current.append("".join(self._option))
        self._option = None

    def handle_data(self, data):
        if self._option is not None:
            self._option.append(data)


class _ListReader(_Reader):
    """Collects, per list item inside a container, its descendant div texts.

    The container is any element carrying ``container_class``; an item is an
    ``<li>`` carrying ``item_class``. Every ``<div>`` below an item, nested ones
    included, gives one text: all of its descendant text joined, in document
    order of the opening tags.
    """

    _VOID = {"br", "img", "hr", "meta", "input", "link", "wbr", "col", "area", "base", "source"}

    def __init__(self, container_class: str, item_class: str):
        super().__init__(convert_charrefs=True)
        self.container_class = container_class
        self.item_class = item_class
        self.found = False
        self.items: list[list[str]] = []
        self._depth = 0
        self._container_depth: list[int] = []
        self._item_depth: int | None = None
        self._divs: list[list] = []  # open divs: [depth, parts]
        self._item_divs: list[list[str]] | None = None

    def handle_starttag(self, tag, attrs):
        if tag in self._VOID:
            return
        self._depth += 1
        classes = _classes(attrs)
        if self.container_class in classes:
            self.found = True
            self._container_depth.append(self._depth)
        if tag == "li" and self._container_depth and self._item_depth is None and self.item_class in classes:
            self._item_depth = self._depth
            self._item_divs = []
        elif tag == "div" and self._item_depth is not None:
            parts: list[str] = []
            self._item_divs.append(parts)
            self._divs.append([self._depth, parts])

    def handle_startendtag(self, tag, attrs):
        # A self-closed element opens and closes nothing that holds text.
        return

    def handle_endtag(self, tag):
        if tag in self._VOID:
            return
        while self._divs and self._divs[-1][0] >= self._depth:
            self._divs.pop()
        if self._item_depth is not None and self._depth == self._item_depth:
            self.items.append(["".join(p) for p in self._item_divs])
            self._item_depth = None
            self._item_divs = None
            self._divs = []
        if self._container_depth and self._container_depth[-1] == self._depth:
            self._container_depth.pop()
        self._depth = max(self._depth - 1, 0)

    def handle_data(self, data):
        for _, parts in self._divs:
            parts.append(data)

    def close(self):
        super().close()
        if self._item_depth is not None and self._item_divs is not None:
            self.items.append(["".join(p) for p in self._item_divs])
            self._item_depth = None


def read_tables(body: str | None) -> list[dict]:
    """All tables of a page: ``[{"classes": [...], "rows": [[cell, ...], ...]}]``."""
    if not body:
        return []
    reader = _TableReader()
    try:
        reader.feed(body)
        reader.close()
    except Exception:
        return []
    return [{"classes": t["classes"], "rows": t["rows"]} for t in reader.tables]


def read_select_options(body: str | None, name: str) -> list[str] | None:
    """Raw option texts of the ``<select>`` with that name, or None if absent."""
    if not body:
        return None
    reader = _SelectReader()
    try:
        reader.feed(body)
        reader.close()
    except Exception:
        return None
    return reader.selects.get(name)


def read_list_items(body: str | None, container_class: str, item_class: str) -> list[list[str]] | None:
    """Div texts of each list item in the container, or None without a container."""
    if not body:
        return None
    reader = _ListReader(container_class, item_class)
    try:
        reader.feed(body)
        reader.close()
    except Exception:
        return None
    return reader.items if reader.found else None
