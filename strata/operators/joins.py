"""Join helpers: size-checked broadcasts, hot-key detection and salting, chained lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is copied to every task instead of shuffled.
BROADCAST_ROWS = 1_000_000
SALT = "__salt"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows;
    otherwise unchanged, leaving the join to a shuffle (and to adaptive
    execution, which may still broadcast it once it has measured it).

    Counting costs one pass over ``df``, so use this on lookups and on
    already materialized tables, not on large lazy plans.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def hot_keys(df: DataFrame, keys: dict, share: float, min_rows: int = 0,
             tracked: int = 16_384) -> dict[str, list]:
    """For each named key column, the values holding at least about ``share``
    of its non-NULL values and at least ``min_rows`` rows.

    One pass with a frequent-items sketch per column and task (fixed memory),
    merged after the shuffle; only the few heavy values come back to the
    driver (at most ``1 / share`` per column)."""
    k = max(1, int(1 / share))
    aggs = []
    for name, key in keys.items():
        col = F.col(key) if isinstance(key, str) else key
        aggs.append(F.count(col).alias(f"{name}__n"))
        aggs.append(F.call_function("approx_top_k", col, F.lit(k), F.lit(max(tracked, 4 * k)))
                    .alias(f"{name}__top"))
    row = df.agg(*aggs).first()
    out = {}
    for name in keys:
        n, top = row[f"{name}__n"], row[f"{name}__top"] or []
        out[name] = [t["item"] for t in top if n and t["item"] is not None
                     and t["count"] >= max(share * n, min_rows)]
    return out


def salted(df: DataFrame, key: str, hot: list, salts: int, spread: Sequence[str | Column]) -> DataFrame:
    """Adds the salt that ``salted_join`` needs: a hash of ``spread`` for rows of a hot key, 0 for all others."""
    salt = F.pmod(F.xxhash64(*spread), F.lit(salts))
    return df.withColumn(SALT, F.when(F.col(key).isin(hot), salt).otherwise(F.lit(0)).cast("int"))


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, hot: list,
                salts: int = 16, how: str = "inner", spread: Sequence[str] = ()) -> DataFrame:
    """Equi-join that spreads the rows of known hot keys over ``salts`` tasks.

    Rows of ``big`` with a hot key get a salt from a hash of their ``spread`` columns (all by
    default, and then every column is shuffled, needed later or not); the
    ``small`` rows of hot keys are repeated once per salt; every other row has
    salt 0.  The join is then on (key, salt), so no task receives all rows of a
    hot key, and only the hot keys' small-side rows are copied.  Rows of ``big`` that were
    ``salted`` before keep their salt, and are not shuffled again if they lie by key and salt."""
    if not hot:
        return big.join(small, big[big_key] == small[small_key], how)
    b = big if SALT in big.columns else salted(big, big_key, hot, salts, spread or big.columns)
    copies = F.when(F.col(small_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))) \
        .otherwise(F.array(F.lit(0)))
    s = small.withColumn("__s", F.explode(copies))
    joined = b.join(s, (b[big_key] == s[small_key]) & (b[SALT] == s["__s"]), how)
    return joined.drop(SALT, "__s")


def enrich_left(df: DataFrame, lookups: list, fold_keys: bool = True) -> DataFrame:
    """Chained LEFT JOINs: ``lookups`` holds (lookup, left_key, right_key,
    columns) tuples; each lookup's ``columns`` are added, NULL where nothing
    matches, and a key matching several lookup rows repeats the row.  With
    ``fold_keys`` string keys compare ignoring case and trailing spaces; NULL
    keys never match."""
    from strata.functions.text import fold

    out = df
    for i, (lookup, left_key, right_key, columns) in enumerate(lookups):
        lk = fold(left_key) if fold_keys else F.col(left_key)
        rk = fold(right_key) if fold_keys else F.col(right_key)
        right = lookup.select(rk.alias(f"__rk{i}"), *columns)
        out = out.withColumn(f"__lk{i}", lk)
        out = out.join(right, out[f"__lk{i}"] == right[f"__rk{i}"], "left").drop(
            f"__lk{i}", f"__rk{i}")
    return out
