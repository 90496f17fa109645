"""Broadcast behind a size check."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are shipped to every task.
MAX_BROADCAST_ROWS = 2_000_000

# Bounded row counts of source tables, kept while the DataFrame object lives.
_counted: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def bounded_count(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> int:
    """Rows of ``df``, counted up to ``max_rows + 1`` (one job per DataFrame object)."""
    known = _counted.get(df)
    if known is None or known[0] < max_rows:
        known = (max_rows, df.limit(max_rows + 1).count())
        _counted[df] = known
    return min(known[1], max_rows + 1)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count runs on the (small, derived) table itself; a larger table is left
    to a shuffled join, and adaptive execution may still broadcast it if its
    shuffled size turns out small.
    """
    return F.broadcast(df) if bounded_count(df, max_rows) <= max_rows else df


def broadcast_if_bounded(derived: DataFrame, source: DataFrame, rows_per_source_row: int,
                         max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a table derived from ``source`` that has at most
    ``rows_per_source_row`` rows per row of ``source``, when that bound is small.

    One bounded count of the source proves the size of every table derived from
    it, so the lookup tables of one territory table cost a single count.
    """
    n = bounded_count(source, max_rows)
    return F.broadcast(derived) if n * rows_per_source_row <= max_rows else derived
