"""Table extraction from saved HTML pages."""

from __future__ import annotations

from collections.abc import Sequence
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, as_column


class _CellCollector(HTMLParser):
    """Collects the text of every ``td`` in the page's n-th table, including nested tables."""

    def __init__(self, table_number: int) -> None:
        super().__init__()
        self.cells: list[list[str]] = []
        self._tables_to_go = table_number
        self._open_cells: list[list[str]] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "table":
            self._tables_to_go -= 1
            if self._tables_to_go == 0 or self._open_cells:
                self._open_cells.append([])
        elif self._open_cells and tag in ("td", "th", "tr"):
            self._open_cells[-1] = []
            if tag == "td":
                self.cells.append(self._open_cells[-1])

    def handle_endtag(self, tag: str) -> None:
        if self._open_cells and tag == "table":
            self._open_cells.pop()
        elif self._open_cells and tag in ("td", "tr"):
            self._open_cells[-1] = []

    def handle_data(self, data: str) -> None:
        for cell in self._open_cells:
            cell.append(data)


def _extract_cell_texts(html: str, table_number: int) -> list[str]:
    collector = _CellCollector(table_number)
    try:
        collector.feed(html)
        collector.close()
    except AssertionError:
        # HTMLParser raises AssertionError on a malformed declaration; treat the page as having no usable table.
        return []
    return ["".join(cell) for cell in collector.cells]


def extract_table_cells(
    pages: DataFrame,
    html: ColumnLike,
    table_number: int,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per data cell of each page's n-th table, with a 1-based ``cell_number`` and plain ``text``."""

    @F.pandas_udf("array<string>")
    def parse_cells(documents: pd.Series) -> pd.Series:
        return documents.map(lambda page: _extract_cell_texts(page or "", table_number))

    exploded_df = pages.select(
        *keep_columns,
        F.posexplode(parse_cells(as_column(html))).alias("cell_number", "text"),
    )
    return exploded_df.withColumn("cell_number", F.col("cell_number") + 1)
