"""Generic duplicate detection and by-name appends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from workline.functions.text import fold


def duplicate_rows(df: DataFrame, cols: list[str], fold_strings: bool = True) -> DataFrame:
    """Value combinations of ``cols`` occurring more than once, with ``dup_count``.

    With ``fold_strings``, string columns group ignoring case, accents and
    normalization form, and each group reports its smallest spelling by code
    point.  NULLs group together.  The count is combined map-side.
    """
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name in cols}
    keys, outs = [], []
    for c in cols:
        if fold_strings and c in strings:
            keys.append(fold(c).alias(f"_k_{c}"))
            outs.append(F.min(c).alias(c))
        else:
            keys.append(F.col(c).alias(f"_k_{c}"))
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("dup_count"), *outs)
    sel = [F.col(c) if (fold_strings and c in strings) else F.col(f"_k_{c}").alias(c) for c in cols]
    return g.where(F.col("dup_count") > 1).select(*sel, "dup_count")


def append_rows(rows: DataFrame, stored: DataFrame, path: str) -> None:
    """Append ``rows`` to the table at ``path``, matching columns by name, not position.

    Columns are cast to the stored types; a column the rows lack is NULL.
    """
    aligned = rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in stored.schema.fields])
    aligned.write.mode("append").parquet(path)
