"""Extract anchors from saved listing pages on the executors, since Spark has no HTML reader."""

import contextlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitloom.partitioning import repartition_for_parsing

# Elements whose content is code rather than text.
_CODE_ELEMENTS = ("script", "style")

_ANCHOR_SCHEMA = "pos INT, href STRING, css_class STRING, text STRING"


def read_anchors(pages: DataFrame, block_class: str = "row") -> DataFrame:
    """Return one row per ``a`` element in each page's first ``div`` with the class ``block_class``.

    ``html`` is replaced by ``pos`` (zero-based), ``href``, ``css_class`` and ``text``; other columns pass
    through. Pages without a matching block produce no rows.
    """
    passthrough_schema = pages.drop("html").schema
    anchor_schema = StructType.fromDDL(_ANCHOR_SCHEMA)
    output_schema = StructType(passthrough_schema.fields + anchor_schema.fields)
    passthrough_columns = passthrough_schema.names
    output_columns = output_schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = [
                (page_index, pos, *anchor)
                for page_index, html in enumerate(batch["html"])
                for pos, anchor in enumerate(
                    _BlockAnchorParser(block_class).read(html.as_py() or "")
                )
            ]
            if anchors:
                page_index, pos, *string_fields = zip(*anchors)
                passthrough_arrays = (
                    batch.select(passthrough_columns).take(pa.array(page_index)).columns
                )
                anchor_arrays = [
                    pa.array(pos, pa.int32()),
                    *(pa.array(values, pa.string()) for values in string_fields),
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *anchor_arrays], names=output_columns
                )

    return repartition_for_parsing(pages).mapInArrow(parse_batches, output_schema)


def register_anchor_function(spark: SparkSession, name: str = "page_anchors") -> None:
    """Expose `read_anchors` as a UDTF: ``SELECT * FROM pages, LATERAL page_anchors(html, block_class => 'row')``."""

    @F.udtf(returnType=_ANCHOR_SCHEMA, useArrow=True)
    class PageAnchors:
        def eval(self, html: str | None, block_class: str = "row") -> Iterator[tuple]:
            for pos, anchor in enumerate(
                _BlockAnchorParser(block_class).read(html or "")
            ):
                yield pos, *anchor

    spark.udtf.register(name, PageAnchors.asDeterministic())


class _BlockClosed(Exception):
    """Raised at the target block's end tag to stop parsing early."""


class _BlockAnchorParser(HTMLParser):
    """Collects ``(href, class, text)`` for each anchor in a page's target block.

    An end tag closes all elements opened since its start tag. Unmatched end tags are ignored.
    """

    def __init__(self, block_class: str):
        super().__init__()
        self._block_class = block_class
        self._open: list[str] = []
        self._open_count: Counter[str] = Counter()
        self._anchors: list[tuple[str | None, str | None, list[str]]] = []
        self._listening: list[list[str]] = []

    def read(self, html: str) -> list[tuple[str | None, str | None, str]]:
        with contextlib.suppress(_BlockClosed):
            self.feed(html)
            self.close()
        return [
            (href, css_class, "".join(text_parts).strip())
            for href, css_class, text_parts in self._anchors
        ]

    def parse_html_declaration(self, start: int) -> int:
        """Skip a declaration up to its first ``>``, as browsers do; the base class mishandles ``<![``."""
        return self.parse_bogus_comment(start)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        classes = attributes.get("class", "")
        if not self._open and not (
            tag == "div" and self._block_class in classes.split()
        ):
            return
        self._open.append(tag)
        self._open_count[tag] += 1
        if tag == "a":
            self._listening.append([])
            self._anchors.append(
                (attributes.get("href"), classes.strip() or None, self._listening[-1])
            )

    def handle_endtag(self, tag: str) -> None:
        if not self._open_count[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop()
            self._open_count[closed_tag] -= 1
            if closed_tag == "a":
                self._listening.pop()
        if not self._open:
            raise _BlockClosed

    def handle_data(self, data: str) -> None:
        if self._listening and self._open[-1] not in _CODE_ELEMENTS:
            for text_parts in self._listening:
                text_parts.append(data)
