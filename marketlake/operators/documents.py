"""Unpacking of stored price documents into typed price cells.

A document is one trading day of a group of tickers: ``Date`` plus one key per
ticker holding ``open//high//low//close//volume//dividend//split`` (or its
first four or five parts).  Everything is done with ``explode`` over a map and
``split`` over the cell, one pass, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.parsing import to_number, to_utc_day
from marketlake.functions.text import strip_text

DATE_KEY = "Date"
CELL_SEPARATOR = "//"
PACKED_FIELDS = ["open", "high", "low", "close", "volume"]


def unnest_price_documents(docs: DataFrame) -> DataFrame:
    """One row per key other than ``Date`` of every non-null document map.

    ``docs`` has ``doc_row`` (the document's position) and ``data_map``;
    returns (doc_row, date_text, ticker, cell) with keys and values as stored."""
    m = F.col("data_map")
    cells = F.map_filter(m, lambda k, v: k != F.lit(DATE_KEY))
    return docs.where(m.isNotNull()).select(
        F.col("doc_row"),
        m.getItem(DATE_KEY).alias("date_text"),
        F.explode(cells).alias("ticker", "cell"),
    )


def valid_price_cells(cells: DataFrame, min_ticker_length: int = 2, min_parts: int = 4) -> DataFrame:
    """Keep cells with a parseable date, a key of ``min_ticker_length`` or more
    characters (so real one-letter tickers are lost too), a cell that is not
    '0' and at least ``min_parts`` '//'-separated parts."""
    return cells.where(~(_no_day() | _short_ticker(min_ticker_length) | _no_prices(min_parts)))


def _no_day() -> Column:
    return to_utc_day(F.col("date_text")).isNull()


def _short_ticker(min_length: int) -> Column:
    return F.length("ticker") < min_length


def _no_prices(min_parts: int) -> Column:
    cell = F.col("cell")
    return cell.isNull() | (cell == "0") | (F.size(F.split(cell, CELL_SEPARATOR, -1)) < min_parts)


def cell_fault(min_ticker_length: int = 2, min_parts: int = 4) -> Column:
    """Why an unnested price cell gives no historical price, or null if it gives one:
    'date', 'ticker', 'cell' (as in ``valid_price_cells``) or 'close' (not a number)."""
    return (
        F.when(_no_day(), "date")
        .when(_short_ticker(min_ticker_length), "ticker")
        .when(_no_prices(min_parts), "cell")
        .when(_metric(PACKED_FIELDS.index("close")).isNull(), "close")
    )


def _metric(position: int) -> Column:
    """The number at a 0-based position of the packed cell."""
    return to_number(F.try_element_at(F.split(F.col("cell"), CELL_SEPARATOR, -1), F.lit(position + 1)))


def split_packed_metrics(cells: DataFrame) -> DataFrame:
    """Typed (doc_row, ticker, trade_date, open, high, low, close, volume) per valid cell.

    The ticker is stripped and upper-cased, trade_date is the UTC-midnight
    timestamp of the document date, and each of the first five parts goes
    through to_number (a four-part cell has null volume); later parts are
    ignored.  Rows with null close are kept.  The stored key is carried as
    ``key`` for ordering cells within a document."""
    return cells.select(
        "doc_row",
        F.upper(strip_text(F.col("ticker"))).alias("ticker"),
        to_utc_day(F.col("date_text")).alias("trade_date"),
        *[_metric(i).alias(name) for i, name in enumerate(PACKED_FIELDS)],
        F.col("ticker").alias("key"),
    )
