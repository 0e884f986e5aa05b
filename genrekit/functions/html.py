"""Extraction from stored HTML pages, using the standard library's tolerant parser.

Regular expressions cannot match a ``div`` that nests other ``div``s, nor decode every
character reference, so these two extractors run the stdlib ``html.parser`` inside
Arrow functions on the executors, a few pages at a time. Script, style and comment contents are never
taken as markup, so a ``<tbody>`` or ``<div id=...>`` written inside a script string is ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genrekit.functions import slices
from genrekit.functions.slices import in_slices

# The parsers below run on the executors; ship their code with each task so that workers
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(slices)

#: Pages that a task holds as Python objects at a time.
PAGES_AT_ONCE = 64
_RAW_TEXT_TAGS = ("script", "style")


class _ElementText(HTMLParser):
    """Collects the text of the first ``<tag id=element_id>`` element, nested ones included."""

    def __init__(self, tag: str, element_id: str):
        super().__init__(convert_charrefs=True)
        self.tag = tag
        self.element_id = element_id
        self.depth = 0          # open ``tag`` elements inside the target, the target included
        self.found = False
        self.done = False
        self.raw_depth = 0      # inside script/style below the target
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if not self.found:
            if tag == self.tag and any(k == "id" and v == self.element_id for k, v in attrs):
                self.found = True
                self.depth = 1
            return
        if tag == self.tag:
            self.depth += 1
        if tag in _RAW_TEXT_TAGS:
            self.raw_depth += 1

    def handle_endtag(self, tag):
        if not self.found or self.done:
            return
        if tag in _RAW_TEXT_TAGS and self.raw_depth:
            self.raw_depth -= 1
        if tag == self.tag:
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.found and not self.done and not self.raw_depth:
            self.parts.append(data)


def element_text_of(html: str | None, tag: str = "div", element_id: str = "lyric-content"):
    """Text of the first matching element, or None when there is none (or no page)."""
    if html is None:
        return None
    parser = _ElementText(tag, element_id)
    parser.feed(html)
    parser.close()
    return "".join(parser.parts) if parser.found else None


def element_text(html: Column, tag: str = "div", element_id: str = "lyric-content") -> Column:
    """Column of the text of the first ``<tag id=element_id>`` in each page.

    Tags vanish with no separator (so ``<br>`` glues lines), newlines in the source stay,
    character references are decoded, and an element left unclosed runs to the page's end.
    """

    @F.arrow_udf(T.StringType())
    def _extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for pages in in_slices(batch, PAGES_AT_ONCE):
                yield pa.array([element_text_of(h, tag, element_id) for h in pages.to_pylist()], pa.string())

    # Catalyst would move a filter on the result below joins, and so parse pages nobody needs.
    return _extract.asNondeterministic()(html)


class _TableRows(HTMLParser):
    """Rows of the first ``tbody``: per ``tr``, the first ``span`` of a class and its links."""

    def __init__(self, span_class: str, title_tag: str, link_tag: str):
        super().__init__(convert_charrefs=True)
        self.span_class = span_class
        self.title_tag = title_tag
        self.link_tag = link_tag
        self.state = "before"   # before -> inside -> after (first tbody only)
        self.tbody_depth = 0
        self.row_pos = -1
        self.row: dict | None = None
        self.span_depth = 0     # >0 while inside the row's first matching span
        self.span_seen = False
        self.rows: list[tuple[int, str, str]] = []

    def _finish_row(self):
        if self.row is not None:
            title, href = self.row.get("title"), self.row.get("href")
            if title is not None and href is not None:
                self.rows.append((self.row_pos, title, href))
        self.row = None
        self.span_depth = 0
        self.span_seen = False

    def handle_starttag(self, tag, attrs):
        if self.state == "after":
            return
        if tag == "tbody":
            if self.state == "before":
                self.state = "inside"
            self.tbody_depth += 1
            return
        if self.state != "inside":
            return
        if tag == "tr":
            self._finish_row()
            self.row_pos += 1
            self.row = {}
            return
        if self.row is None:
            return
        if self.span_depth:
            if tag == "span":
                self.span_depth += 1
            elif tag == self.title_tag and "b_seen" not in self.row:
                self.row["b_seen"] = True
                title = dict(attrs).get("title")
                if title is not None:
                    self.row["title"] = title
            elif tag == self.link_tag and "a_seen" not in self.row:
                self.row["a_seen"] = True
                href = dict(attrs).get("href")
                if href is not None:
                    self.row["href"] = href
            return
        if tag == "span" and not self.span_seen:
            classes = (dict(attrs).get("class") or "").split()
            if self.span_class in classes:
                self.span_seen = True
                self.span_depth = 1

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag == "tbody":
            self.tbody_depth -= 1
            if self.tbody_depth == 0:
                self._finish_row()
                self.state = "after"
            return
        if tag == "tr":
            self._finish_row()
            return
        if tag == "span" and self.span_depth:
            self.span_depth -= 1

    def close(self):
        super().close()
        if self.state == "inside":
            self._finish_row()


def table_rows_of(html: str | None, span_class: str = "txt", title_tag: str = "b",
                  link_tag: str = "a") -> list[tuple[int, str, str]]:
    """``(row_pos, title, href)`` of the kept rows of the first ``tbody``; [] without one."""
    if html is None:
        return []
    parser = _TableRows(span_class, title_tag, link_tag)
    parser.feed(html)
    parser.close()
    return parser.rows


LINK_SCHEMA = "page_id bigint, row_pos int, title string, href string"
LINK_NAMES = ["page_id", "row_pos", "title", "href"]
LINK_TYPES = [pa.int64(), pa.int32(), pa.string(), pa.string()]


def playlist_links(pages: DataFrame, span_class: str = "txt", title_tag: str = "b",
                   link_tag: str = "a") -> DataFrame:
    """``(page_id, html)`` pages -> one ``(page_id, row_pos, title, href)`` row per kept row.

    Rows of the first ``tbody`` are numbered 0, 1, 2, ... in order; in each, the first
    ``span`` whose class list holds ``span_class`` gives the ``title`` attribute of its first
    ``title_tag`` and the ``href`` of its first ``link_tag``. Rows lacking any of these are
    skipped (their number is not reused).
    """

    def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(batch, PAGES_AT_ONCE):
                rows = [(page["page_id"], *row) for page in part.to_pylist()
                        for row in table_rows_of(page["html"], span_class, title_tag, link_tag)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), LINK_TYPES)], LINK_NAMES)

    return pages.select("page_id", "html").mapInArrow(_rows, LINK_SCHEMA)
