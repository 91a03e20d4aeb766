"""Extract HTML table body rows from stored web pages."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casetide.functions.text import WHITE_SPACE
from casetide.operators.groups import latest_per_key, spread
from casetide.workspace import log

# A table with more cells than this would not fit in a single DataFrame row.
_MAX_CELLS = 1 << 24
_WHITESPACE_PATTERN = re.compile(f"[{WHITE_SPACE}]+")
_SECTION_TAGS = ("thead", "tbody", "tfoot")


class OversizedTableError(ValueError):
    """Raised when a table's row and column spans are too large to expand in memory."""


def read_pages(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """Read saved HTML files into the same columns as the stored pages, one row per file."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("page_id"),
        F.col("_metadata.file_path").alias("url"),
        F.lit(topic).alias("topic"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("html"),
    )


def with_parsed_table(pages: DataFrame, attribute: Column, value: Column) -> DataFrame:
    """Replace ``html`` with ``table``, the body rows of the first table whose ``attribute`` equals ``value``.

    Each row is an array of cell strings, with spans expanded, padded to the table's width. Pages with
    no such rows are dropped; those with no table at all are filtered out before reaching Python.
    Pages are first repartitioned evenly, which is cheap compared with parsing them.

    Rows are never truncated: ``table`` is null for a page whose spans are too large to expand.
    """
    return _extract_tables(spread(pages, "page_id"), attribute, value)


def get_latest_pages_with_table(
    pages: DataFrame,
    attribute: Column,
    value: Column,
    key_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Parse pages like :func:`with_parsed_table`, keeping the latest valid page per ``key_col`` by ``order_cols``.

    Parsing costs far more than sorting, so each task reads pages newest first and skips the rest of a key
    after its first valid page. Range partitioning avoids skew from keys with many fetches.
    """
    sort_cols = [F.col(key_col), *map(F.desc, order_cols)]
    sorted_pages = pages.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    valid_pages = _extract_tables(
        sorted_pages, attribute, value, first_per=key_col
    ).where(F.col("table").isNotNull())
    return latest_per_key(valid_pages, [key_col], order_cols)


def explode_table_rows(pages: DataFrame, *id_cols: str) -> DataFrame:
    """Explode each page's ``table`` into rows of ``row_no`` and ``cells``."""
    rows = pages.select(*id_cols, F.posexplode("table").alias("row_no", "cells"))
    return rows.withColumn("row_no", F.col("row_no").cast("long"))


def parse_body_rows(html: str, attribute: str, value: str) -> list[list[str]]:
    """Parse the first matching table's rows, excluding its ``thead`` or, if it has none, leading all-``th`` rows."""
    parser = _TableParser(attribute.lower(), value)
    parser.feed(html)
    parser.close()
    grid = _expand_spans(parser.rows)
    if parser.has_head:
        return [
            cell_texts for row, cell_texts in zip(parser.rows, grid) if not row.in_head
        ]
    header_rows = takewhile(
        lambda row: all(cell.tag == "th" for cell in row.cells), parser.rows
    )
    return grid[len(list(header_rows)) :]


def _extract_tables(
    pages: DataFrame, attribute: Column, value: Column, first_per: str | None = None
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_parsed_key = object()
        for batch in batches:
            parsed_pages = []
            for page in batch.to_pylist():
                if first_per and page[first_per] == last_parsed_key:
                    continue
                try:
                    table = parse_body_rows(
                        page["html"], page["_attribute"], page["_value"]
                    )
                except OversizedTableError as error:
                    log.warning("page %s cannot be used: %s", page["page_id"], error)
                    table = None
                if table != []:
                    parsed_pages.append({**page, "table": table})
                if table:
                    last_parsed_key = page.get(first_per)
            yield pa.RecordBatch.from_pylist(parsed_pages, arrow_schema)

    schema = StructType(
        [*pages.drop("html").schema, *StructType.fromDDL("table ARRAY<ARRAY<STRING>>")]
    )
    arrow_schema = to_arrow_schema(schema)
    candidates = pages.where(F.col("html").rlike("(?i)<table"))
    return candidates.withColumns(
        {"_attribute": attribute, "_value": value}
    ).mapInArrow(parse_batches, schema)


@dataclass
class _Cell:
    tag: str
    columns: int
    rows: int
    pieces: list[str] = field(default_factory=list)


@dataclass
class _Row:
    in_head: bool
    cells: list[_Cell] = field(default_factory=list)


class _TableParser(HTMLParser):
    """Collect the rows of the first matching table. Nested tables are flattened into the enclosing cell's text."""

    def __init__(self, attribute: str, value: str):
        super().__init__()
        self.rows: list[_Row] = []
        self.has_head = False
        self._wanted: tuple[str, str] | None = (attribute, value)
        self._depth = 0
        self._in_head = False
        self._row: _Row | None = None
        self._cell: _Cell | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "table" and (self._depth or self._wanted in attrs):
            self._depth += 1
            self._wanted = None
        elif self._depth != 1:
            return
        elif tag in _SECTION_TAGS:
            self._row = self._cell = None
            self._in_head = tag == "thead"
            self.has_head |= self._in_head
        elif tag == "tr":
            self._open_row()
        elif tag in ("td", "th"):
            row = self._row or self._open_row()
            cell_attrs = dict(attrs)
            self._cell = _Cell(
                tag,
                _parse_span(cell_attrs.get("colspan")),
                _parse_span(cell_attrs.get("rowspan")),
            )
            row.cells.append(self._cell)

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" and self._depth:
            self._depth -= 1
        elif self._depth != 1:
            return
        elif tag in ("td", "th"):
            self._cell = None
        elif tag == "tr" or tag in _SECTION_TAGS:
            self._row = self._cell = None
            self._in_head &= tag == "tr"

    def handle_data(self, data: str) -> None:
        if self._depth and self._cell:
            self._cell.pieces.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def _open_row(self) -> _Row:
        self._row, self._cell = _Row(self._in_head), None
        self.rows.append(self._row)
        return self._row


def _parse_span(text: str | None) -> int:
    digits = re.match(r"\s*([0-9]+)", text) if text else None
    return max(int(Decimal(digits[1])), 1) if digits else 1


def _expand_spans(rows: list[_Row]) -> list[list[str]]:
    """Build a rectangular grid, copying each cell's text to every position its rowspan and colspan cover."""
    grid: list[dict[int, str]] = [{} for _ in rows]
    for row_idx, row in enumerate(rows):
        col_idx = 0
        for cell in row.cells:
            while col_idx in grid[row_idx]:
                col_idx += 1
            if (col_idx + cell.columns) * len(rows) > _MAX_CELLS:
                raise OversizedTableError(
                    f"the spans make a table of more than {_MAX_CELLS} cells"
                )
            text = _WHITESPACE_PATTERN.sub(" ", "".join(cell.pieces)).strip(" ")
            for spanned_row in grid[row_idx : row_idx + cell.rows]:
                spanned_row.update(
                    dict.fromkeys(range(col_idx, col_idx + cell.columns), text)
                )
            col_idx += cell.columns
    width = max((max(grid_row) + 1 for grid_row in grid if grid_row), default=0)
    return [
        [grid_row.get(col_idx, "") for col_idx in range(width)] for grid_row in grid
    ]
