"""Deduplication: folded DISTINCT and newest-row-per-key.

Both are aggregations.  The newest row of a key is found in every input split
before the shuffle, so a key holding a large share of the rows never reaches one
task whole; repeated rows are rare and meet after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from strata.functions.text import fold


def folded_groups(df: DataFrame, folded: Sequence[str], together: Sequence[str] = (),
                  columns: Sequence[str] = ()) -> GroupedData:
    """``df`` grouped by ``columns`` (all by default), the ``folded`` ones ignoring case and trailing spaces.

    Rows are dealt to their groups' tasks before anything is combined.  Hardly any are equal,
    so combining them in the input tasks would save nothing and sort a whole input split, which
    in a well compressed file is many times its size; a shuffle partition has a bounded one.
    They are sorted by the other columns first: numbers and dates compare faster than strings that begin alike."""
    keys = {c: fold(c) if c in folded else F.col(c) for c in sorted(columns or df.columns, key=lambda c: c in folded)}
    dealt = df.repartition(*[keys[c] for c in together or keys])
    return dealt.groupBy(*[k.alias(f"__f_{c}") if c in folded else k for c, k in keys.items()])


def distinct_rows(df: DataFrame, folded: Sequence[str] = (), keep_smallest: bool = True,
                  together: Sequence[str] = ()) -> DataFrame:
    """DISTINCT where the ``folded`` string columns compare ignoring case and
    trailing spaces; NULLs compare equal.

    Each folded column of a merged group keeps its smallest spelling (code-point
    order).  With no folded columns this is a plain ``distinct``.  Rows alike in the
    ``together`` columns (all by default) are shuffled to one task: neighbours that
    stay neighbours take less room, but no value of them may hold a large share of the rows.
    """
    folded = [c for c in folded if c in df.columns]
    if not folded:
        return df.distinct()
    pick = F.min if keep_smallest else F.max
    grouped = folded_groups(df, folded, together).agg(*[pick(c).alias(c) for c in folded])
    return grouped.select(*[F.col(c) for c in df.columns])


def count_folded_groups(df: DataFrame, folded: Sequence[str], name: str = "rows",
                        together: Sequence[str] = ()) -> DataFrame:
    """Like ``distinct_rows`` but also counts the input rows of every group."""
    folded = [c for c in folded if c in df.columns]
    grouped = folded_groups(df, folded, together).agg(*[F.min(c).alias(c) for c in folded],
                                                      F.count(F.lit(1)).alias(name))
    return grouped.select(*[F.col(c) for c in df.columns], name)


def keep_latest(df: DataFrame, key: Column | Sequence[Column], newest_first: Sequence[str],
                tie_break: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest by ``newest_first`` (each descending, NULL
    loses), then by the remaining columns, so the choice is deterministic.

    Implemented as ``max`` over a struct of the ordering columns followed by the
    whole row; struct comparison puts NULL below any value, which is what
    "NULL loses" means for a descending order.
    """
    keys = list(key) if isinstance(key, (list, tuple)) else [key]
    rest = [c for c in (tie_break if tie_break is not None else df.columns) if c not in newest_first]
    order = list(newest_first) + rest
    order += [c for c in df.columns if c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])
    best = df.groupBy(*[k.alias(f"__k{i}") for i, k in enumerate(keys)]).agg(F.max(packed).alias("__w"))
    pos = {c: i for i, c in enumerate(order)}
    return best.select(*[F.col("__w").getField(f"o{pos[c]}").alias(c) for c in df.columns])
