"""Row-level guards evaluated inside the projection that produces a table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enforce_widths(df: DataFrame, widths: Mapping[str, int], table: str = "") -> DataFrame:
    """Fails the query when a string value is longer than its declared width
    (characters).  The check is an expression, so it stays in generated code."""
    out = []
    for c in df.columns:
        w = widths.get(c)
        if w is None:
            out.append(F.col(c))
            continue
        msg = F.concat(F.lit(f"value too long for {table}.{c} (max {w}): "), F.col(c))
        out.append(F.when(F.length(c) > w, F.raise_error(msg).cast("string"))
                   .otherwise(F.col(c)).alias(c))
    return df.select(*out)


def conform_schema(df: DataFrame, schema, widths: Mapping[str, int] | None = None,
                   table: str = "") -> DataFrame:
    """Columns of ``schema`` in its order and types (a missing column is
    NULL), with string widths enforced when given."""
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    out = df.select(*cols)
    return enforce_widths(out, widths, table) if widths else out
