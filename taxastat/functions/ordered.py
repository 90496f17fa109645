"""Ordered string aggregation that survives hot keys.

The jobs join a group's values with a separator in input order, sometimes
keeping first occurrences only, sometimes skipping blanks. ``collect_list`` has
no order after a shuffle, so values travel with their ``ord`` and are sorted
inside the group.

A single taxon can hold a large share of the register. Collecting all its rows
in one task would make that task the whole job, so the aggregation runs in two
levels:

1. group by (keys, ord bucket): each bucket is a contiguous range of input
   positions, so the rows of a hot key spread over many tasks; each level-1
   group sorts only its own rows and emits one partial result;
2. group by keys: the partial results (one per bucket, ``bucket`` giving their
   order) are concatenated. First-occurrence de-duplication is exact because
   each partial keeps its distinct values in order and the merge de-duplicates
   the flattened, bucket-ordered list again.

Only level-2 rows (one per key and bucket) cross the second shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxastat.config import ORDERED_BUCKET_ROWS, YES
from taxastat.functions.sqltext import quoted_name, sql_literal


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Concat:
    """One concatenated output column.

    name: output column.
    value: the value to join.
    feed: rows of the group that take part (None: every row).
    distinct: keep the first occurrence of each value only.
    skip_blank: drop null and empty values.
    sep: separator.
    null_as: text written for a null value.

    The result is null when no row of the group feeds the column, and '' when
    rows feed it but no value is left.
    """

    name: str
    value: Column | str
    feed: Column | None = None
    distinct: bool = False
    skip_blank: bool = False
    sep: str = ", "
    null_as: str = "NA"


@dataclass(frozen=True)
class Flag:
    """``value`` when at least one row of the group feeds it, else null."""

    name: str
    feed: Column | None = None
    value: str = YES


@dataclass(frozen=True)
class RowCount:
    """Number of rows of the group that feed it (0 when none)."""

    name: str
    feed: Column | None = None


def concat_all(value, name, feed=None, sep=", ") -> Concat:
    """All values in input order, repeats and blanks kept, null written NA."""
    return Concat(name, value, feed, sep=sep)


def concat_distinct(value, name, feed=None, sep=", ") -> Concat:
    """First occurrences in input order; a null counts once, written NA."""
    return Concat(name, value, feed, distinct=True, sep=sep)


def concat_nonblank(value, name, feed=None, sep=", ") -> Concat:
    """Non-null, non-empty values in input order, repeats kept; '' if none."""
    return Concat(name, value, feed, skip_blank=True, sep=sep)


def concat_distinct_nonblank(value, name, feed=None, sep=" ; ") -> Concat:
    """Distinct non-null, non-empty values in order of first occurrence."""
    return Concat(name, value, feed, distinct=True, skip_blank=True, sep=sep)


def ordered_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[Concat | Flag | RowCount],
    order_col: str = "ord",
    bucket_rows: int | None = ORDERED_BUCKET_ROWS,
) -> DataFrame:
    """One row per distinct ``keys`` of ``df`` with every spec computed in input order.

    ``bucket_rows`` sets the size of the input ranges aggregated in parallel for
    one key; ``None`` aggregates each key in a single step (small inputs only).
    """
    keys = list(keys)
    if not bucket_rows:
        part = ordered_parts(df, keys, specs, order_col)
        return part.selectExpr(*[quoted_name(k) for k in keys], *[_finish_single(i, s) for i, s in enumerate(specs)])
    ranges = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_rows)).cast("bigint"))
    return merge_parts(ordered_parts(ranges, [*keys, "_bucket"], specs, order_col), keys, specs)


def ordered_parts(df: DataFrame, group: Sequence[str], specs: Sequence[Concat | Flag | RowCount],
                  order_col: str = "ord") -> DataFrame:
    """First level: one partial result per ``group``, which names the keys and the input range.

    A source column that feeds several specs is collected once.
    """
    fields = {order_col: F.col(order_col)}
    carried: dict[str, str] = {}
    held = []
    for i, s in enumerate(specs):
        fields[f"f{i}"] = F.lit(True) if s.feed is None else F.coalesce(s.feed, F.lit(False))
        field = f"v{i}"
        if isinstance(s, Concat):
            if isinstance(s.value, str):
                field = carried.setdefault(s.value, field)
            fields.setdefault(field, _col(s.value))
        held.append(field)
    item = F.struct(*[e.alias(n) for n, e in fields.items()])
    part = df.groupBy(*group).agg(F.array_sort(F.collect_list(item)).alias("_items"))

    # The per-spec array expressions are written as SQL text: one parse per
    # column instead of a client call per lambda and argument.
    partial = []
    for i, s in enumerate(specs):
        fed = f"filter(_items, x -> x.f{i})"
        partial.append(f"cast(size({fed}) as bigint) as n{i}")
        if isinstance(s, Concat):
            kept = fed
            if s.skip_blank:
                kept = f"filter({kept}, x -> x.{held[i]} is not null and x.{held[i]} != '')"
            vals = f"transform({kept}, x -> x.{held[i]})"
            if s.distinct:
                partial.append(f"array_distinct({vals}) as p{i}")
            else:
                partial.append(
                    f"case when size({vals}) > 0 then array_join({vals}, {sql_literal(s.sep)}, "
                    f"{sql_literal(s.null_as)}) end as p{i}"
                )
    return part.selectExpr(*[quoted_name(g) for g in group], *partial)


def merge_parts(part: DataFrame, keys: Sequence[str], specs: Sequence[Concat | Flag | RowCount],
                bucket: str = "_bucket") -> DataFrame:
    """Second level: the partial results of each key joined in the order of ``bucket``."""
    return finish_states(gather_parts(part, keys, specs, bucket), keys, specs)


def gather_parts(part: DataFrame, keys: Sequence[str], specs: Sequence[Concat | Flag | RowCount],
                 bucket: str = "_bucket") -> DataFrame:
    """One state per key: its partial results with their places in the input. States can be merged."""
    level2 = []
    for i, s in enumerate(specs):
        level2.append(F.sum(f"n{i}").alias(f"n{i}"))
        if isinstance(s, Concat):
            keep = f"size(p{i}) > 0" if s.distinct else f"p{i} is not null"
            level2.append(F.expr(
                f"array_sort(collect_list(case when {keep} then named_struct('b', {bucket}, 'p', p{i}) end))"
            ).alias(f"p{i}"))
    return part.groupBy(*keys).agg(*level2)


def merge_states(states: DataFrame, keys: Sequence[str], specs: Sequence[Concat | Flag | RowCount]) -> DataFrame:
    """One state per key from several of disjoint inputs."""
    merged = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(specs))]
    merged += [F.array_sort(F.flatten(F.collect_list(f"p{i}"))).alias(f"p{i}") for i, s in enumerate(specs) if isinstance(s, Concat)]
    return states.groupBy(*keys).agg(*merged)


def finish_states(states: DataFrame, keys: Sequence[str], specs: Sequence[Concat | Flag | RowCount]) -> DataFrame:
    """The values of each key, joined in the order of the input."""
    return states.selectExpr(*[quoted_name(k) for k in keys], *[_finish_merged(i, s) for i, s in enumerate(specs)])


def _finish_single(i: int, s) -> str:
    name = quoted_name(s.name)
    if isinstance(s, Flag):
        return f"case when n{i} > 0 then {sql_literal(s.value)} end as {name}"
    if isinstance(s, RowCount):
        return f"n{i} as {name}"
    if s.distinct:
        text = f"array_join(p{i}, {sql_literal(s.sep)}, {sql_literal(s.null_as)})"
    else:
        text = f"coalesce(p{i}, '')"
    return f"case when n{i} > 0 then {text} end as {name}"


def _finish_merged(i: int, s) -> str:
    name = quoted_name(s.name)
    if isinstance(s, Flag):
        return f"case when n{i} > 0 then {sql_literal(s.value)} end as {name}"
    if isinstance(s, RowCount):
        return f"n{i} as {name}"
    pieces = f"transform(p{i}, x -> x.p)"
    if s.distinct:
        text = f"array_join(array_distinct(flatten({pieces})), {sql_literal(s.sep)}, {sql_literal(s.null_as)})"
    else:
        text = f"array_join({pieces}, {sql_literal(s.sep)})"
    return f"case when n{i} > 0 then {text} end as {name}"
