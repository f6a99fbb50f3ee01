"""Tables in stored web pages, extracted with Spark's own regular expressions.

Each page is one row with its HTML text; extraction runs inside the task that holds the
page, with no Python in the loop. Scope: flat, well-formed tables. Nested tables and cells
spanning several rows or columns are not handled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_PATTERN = r"(?is)<table\b[^>]*>(.*?)</table>"
ROW_PATTERN = r"(?is)<tr\b[^>]*>(.*?)</tr>"
CELL_PATTERN = r"(?is)<t[hd]\b[^>]*>(.*?)</t[hd]>"
HEADER_CELL = r"(?is)<th\b"
DATA_CELL = r"(?is)<td\b"


def cell_text(cell: Column) -> Column:
    """Visible text of a cell: tags removed, entities decoded, white space collapsed.

    Each run of white space becomes one blank, and the
    ends are trimmed, so a cell padded with a line break and blanks gives its bare text.
    Entities (``&amp;``, ``&#39;``, ...) are decoded by the JVM's HTML unescaper.
    """
    text = F.regexp_replace(cell, r"(?s)<[^>]*>", "")
    text = F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), text)
    text = F.regexp_replace(text, r"\s+", " ")
    return F.trim(text)


def _cells(row_html: Column) -> Column:
    return F.transform(F.regexp_extract_all(row_html, F.lit(CELL_PATTERN), 1), cell_text)


def html_table_extract(
    pages: DataFrame,
    columns: Sequence[str],
    html_col: str = "html",
    table_index: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per data row of each page's ``table_index``-th table (0-based).

    The header is the table's first row holding ``<th>`` cells; ``columns`` name the header
    cells to return, each as a column of the same name (null when the page's header lacks
    it). Data rows are the rows holding ``<td>`` cells. ``keep`` columns of the page are
    carried along, with ``row_number`` (1-based position among the data rows). A page
    without such a table gives no rows.
    """
    tables = F.regexp_extract_all(F.col(html_col), F.lit(TABLE_PATTERN), 1)
    rows = F.regexp_extract_all(F.try_element_at(tables, F.lit(table_index + 1)), F.lit(ROW_PATTERN), 1)
    framed = pages.select(*keep, rows.alias("_rows"))
    framed = framed.withColumn(
        "_header", _cells(F.try_element_at(F.filter("_rows", lambda r: r.rlike(HEADER_CELL)), F.lit(1)))
    ).withColumn("_data", F.filter("_rows", lambda r: r.rlike(DATA_CELL)))
    exploded = framed.select(*keep, "_header", F.posexplode("_data").alias("_pos", "_row"))
    cells = exploded.select(*keep, "_header", (F.col("_pos") + 1).alias("row_number"), _cells(F.col("_row")).alias("_cells"))

    def pick(name: str) -> Column:
        at = F.array_position(F.col("_header"), F.lit(name))
        return F.when(at > 0, F.try_element_at(F.col("_cells"), at.cast("int"))).alias(name)

    return cells.select(*keep, "row_number", *[pick(c) for c in columns])
