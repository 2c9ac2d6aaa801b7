"""Ordered computations that stay parallel when one key holds many rows.

A running total over a whole table, or over one very large key, would put all
its rows into one window partition.  These operators split the order axis into
buckets of bounded width: each bucket computes its own running values, the
bucket totals (few rows) are prefix-summed, and the offsets are added back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum_by_value(df: DataFrame, keys: list[str], order_col: str, measures: dict[str, Column],
                         width: int = 1024) -> DataFrame:
    """Inclusive RANGE running sums of ``measures`` per key, ordered by an integer column.

    Returns one row per distinct ``(keys, order_col)``: for each measure name
    ``m``, ``m`` holds the sum over that exact value and ``cum_m`` the sum over
    all rows of the key whose ``order_col`` is at most this one, so ties share a
    total.  Rows are first combined per value (map-side), a bucket holds at most
    ``width`` distinct values, and only per-bucket totals are windowed per key.
    """
    names = list(measures)
    per_value = df.groupBy(*keys, order_col).agg(*[F.sum(e).alias(n) for n, e in measures.items()])
    bucket = F.floor(F.col(order_col) / F.lit(width)).cast("long")
    per_value = per_value.withColumn("_bucket", bucket)
    bucket_tot = per_value.groupBy(*keys, "_bucket").agg(*[F.sum(n).alias(f"_bt_{n}") for n in names])
    wb = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_tot.select(*keys, "_bucket",
                                *[F.coalesce(F.sum(f"_bt_{n}").over(wb), F.lit(0)).alias(f"_off_{n}")
                                  for n in names])
    wv = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    within = per_value.select(*keys, order_col, "_bucket", *names,
                              *[F.sum(n).over(wv).alias(f"_in_{n}") for n in names])
    out = within.join(offsets, [*keys, "_bucket"])
    return out.select(*keys, order_col, *names,
                      *[(F.col(f"_off_{n}") + F.col(f"_in_{n}")).alias(f"cum_{n}") for n in names])


def interval_coverage(df: DataFrame, groups: list[str], lo: str, hi: str, n_points: int,
                      measures: dict[str, Column] | None = None, entity: str | None = None) -> DataFrame:
    """Counts of rows covering each integer point ``0 <= p < n_points``.

    Each row covers the points ``lo <= p < hi``.  Instead of expanding rows into
    points, each row emits +1 at ``lo`` and -1 at ``hi`` and a running sum over
    the points (at most ``n_points`` per group) gives the coverage.  With
    ``entity``, ``entities`` counts distinct entities covering a point: the
    per-entity coverage is computed the same way (bounded by ``n_points`` rows
    per entity after combining), and only its 0 to positive transitions are
    summed.  Row totals are derived from the per-entity sums, so the input is
    read once.  Returns ``groups, point, rows, entities?, <measures>``.
    """
    measures = measures or {}
    ent = [entity] if entity else []
    r = df.select(*groups, *ent, F.greatest(F.col(lo), F.lit(0)).alias("_lo"),
                  F.least(F.col(hi), F.lit(n_points)).alias("_hi"),
                  *[e.alias(n) for n, e in measures.items()]).where(F.col("_lo") < F.col("_hi"))
    ev = F.explode(F.array(
        F.struct(F.col("_lo").alias("point"), F.lit(1).alias("_d"), *[F.col(n).alias(n) for n in measures]),
        F.struct(F.col("_hi").alias("point"), F.lit(-1).alias("_d"), *[(-F.col(n)).alias(n) for n in measures])))
    events = r.select(*groups, *ent, ev.alias("_e")).select(*groups, *ent, "_e.*")
    keyed = events.groupBy(*groups, *ent, "point").agg(F.sum("_d").alias("_d"),
                                                      *[F.sum(n).alias(n) for n in measures])
    per_point = keyed.groupBy(*groups, "point").agg(F.sum("_d").alias("_d"),
                                                     *[F.sum(n).alias(n) for n in measures]) if entity else keyed
    w = Window.partitionBy(*groups).orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
    cov = per_point.select(*groups, "point", F.sum("_d").over(w).alias("rows"),
                           *[F.sum(n).over(w).alias(n) for n in measures])
    if entity:
        we = Window.partitionBy(*groups, entity).orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
        lvl = keyed.select(*groups, entity, "point", F.sum("_d").over(we).alias("_lvl"))
        wp = Window.partitionBy(*groups, entity).orderBy("point")
        trans = lvl.select(*groups, "point",
                           (F.when(F.col("_lvl") > 0, 1).otherwise(0)
                            - F.when(F.coalesce(F.lag("_lvl").over(wp), F.lit(0)) > 0, 1).otherwise(0))
                           .alias("_t"))
        counts = trans.groupBy(*groups, "point").agg(F.sum("_t").alias("_t"))
        went = Window.partitionBy(*groups).orderBy("point").rowsBetween(Window.unboundedPreceding, 0)
        counts = counts.select(*groups, "point", F.sum("_t").over(went).alias("entities"))
        cov = cov.join(counts, [*groups, "point"], "left")
    return cov


def expand_points(cov: DataFrame, groups: list[str], n_points: int, value_cols: list[str]) -> DataFrame:
    """Fill the coverage of every point between event points.

    ``cov`` has a row only where some count changes; the points from one event
    point up to the next carry its values.  Each row is widened to the run of
    points it stands for (at most ``n_points`` per group), and points with no
    coverage are dropped.
    """
    w = Window.partitionBy(*groups).orderBy("point")
    nxt = F.coalesce(F.lead("point").over(w), F.lit(n_points))
    runs = cov.select(*groups, "point", nxt.alias("_next"), *value_cols)
    runs = runs.where(F.col("rows") > 0) if "rows" in value_cols else runs
    return (runs.select(*groups, F.explode(F.sequence(F.col("point"), F.col("_next") - 1)).alias("point"),
                        *value_cols))


def hot_keys(df: DataFrame, key: str | list[str], threshold: int) -> DataFrame:
    """Keys holding more than ``threshold`` rows.

    At most ``rows / threshold`` keys qualify, so the result is small by
    construction and safe to broadcast.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).count().where(F.col("count") > threshold).select(*keys, F.lit(True).alias("_hot"))


def with_previous(df: DataFrame, key: str, order: list[Column], carry: list[str],
                  hot: DataFrame | None = None, split: Column | None = None) -> DataFrame:
    """Attach to every row the ``carry`` columns of the row before it within ``key``.

    Rows are ordered by ``order`` (ascending, NULLs first); the previous values
    are named ``prev_<col>`` and are NULL on a key's first row.  Keys listed in
    ``hot`` (for example from :func:`hot_keys`) are split into sub-ranges by the
    integer ``split`` expression, which must not decrease along ``order``; each
    sub-range is windowed on its own and its first row takes the last row of
    the nearest earlier sub-range.  Other keys use a single range, so a key
    holding a large share of all rows never lands in one window partition.
    Last rows are looked up for ``hot`` keys only; all others are shuffled once.
    """
    before = lambda w: [F.lag(c).over(w).alias(f"prev_{c}") for c in carry]
    if hot is None or split is None:
        return df.select("*", *before(Window.partitionBy(key).orderBy(*order)))
    base = df.join(F.broadcast(hot), key, "left").withColumn(
        "_sub", F.when(F.col("_hot"), split).otherwise(F.lit(0)).cast("long"))
    w = Window.partitionBy(key, "_sub").orderBy(*order)
    inner = base.drop("_hot").select("*", F.row_number().over(w).alias("_rn"), *before(w))
    last = base.where(F.col("_hot")).groupBy(key, "_sub").agg(
        F.max(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)],
                       *[F.col(c).alias(f"_c_{c}") for c in carry])).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_sub")
    bridge = last.select(key, "_sub", F.lag("_last").over(wb).alias("_pl"))
    out = inner.join(bridge, [key, "_sub"], "left")
    first = F.col("_rn") == 1
    return out.select(*df.columns, *[F.when(first, F.col(f"_pl._c_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
                                     for c in carry])


def day_number(c: str | Column) -> Column:
    """Days since 1970-01-01 of a date column (an integer order key)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.datediff(col, F.lit("1970-01-01").cast("date"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, width: int = 1 << 16) -> DataFrame:
    """Largest ``value_col`` among rows with a smaller ``order_col``, over the whole table.

    ``order_col`` is an integer with distinct values.  Rows are split into
    ranges of ``width`` order values; each range takes a running maximum of its
    own, and the maxima of all earlier ranges (one row per range) supply the
    rest.  Adds ``prior_max`` (NULL for the first row).
    """
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(width)).cast("long"))
    w = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.withColumn("_in", F.max(value_col).over(w))
    tops = b.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offs = tops.select("_bucket", F.max("_bmax").over(wb).alias("_off"))
    out = inner.join(offs, "_bucket")
    return out.withColumn("prior_max", F.greatest("_in", "_off")).drop("_bucket", "_in", "_off")


def ordered_prefix(df: DataFrame, key: str, order_col: str, sums: dict[str, Column],
                   track: tuple[str, Column] | None = None, hot: DataFrame | None = None,
                   width: int = 1 << 12) -> DataFrame:
    """Exclusive running sums per key in ``order_col`` order, and optionally a running minimum.

    For each name ``n`` in ``sums`` adds ``n_before``: the sum of that delta over
    the key's earlier rows.  With ``track = (n, dip)``, adds ``min_before``: the
    minimum over earlier rows of (inclusive running sum of ``n``) minus ``dip``,
    NULL on a key's first row.  Keys listed in ``hot`` are split into ranges of
    ``width`` order values, each windowed separately and stitched with per-range
    offsets, so a key holding a large share of rows never fills one task.
    Without ``hot`` every key is windowed whole, for keys known to be of
    ordinary size.
    """
    names = list(sums)
    if hot is None:
        return _plain_prefix(df, key, order_col, sums, track)
    base = df.select("*", *[e.alias(f"_d_{n}") for n, e in sums.items()],
                     *( [track[1].alias("_dip")] if track else []))
    base = base.join(F.broadcast(hot), key, "left").withColumn(
        "_sub", F.when(F.col("_hot"), F.floor(F.col(order_col) / F.lit(width))).otherwise(F.lit(0)).cast("long")
    ).drop("_hot")
    w_ex = Window.partitionBy(key, "_sub").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    w_in = Window.partitionBy(key, "_sub").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    loc = base.select("*", *[F.coalesce(F.sum(f"_d_{n}").over(w_ex), F.lit(0)).alias(f"_le_{n}") for n in names],
                      *([(F.sum(f"_d_{track[0]}").over(w_in) - F.col("_dip")).alias("_v")] if track else []))
    if track:
        loc = loc.withColumn("_lm", F.min("_v").over(w_ex))
    subs = loc.groupBy(key, "_sub").agg(*[F.sum(f"_d_{n}").alias(f"_t_{n}") for n in names],
                                        *([F.min("_v").alias("_mn")] if track else []))
    wb = Window.partitionBy(key).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    subs = subs.select(key, "_sub", *[F.coalesce(F.sum(f"_t_{n}").over(wb), F.lit(0)).alias(f"_o_{n}") for n in names],
                       *([F.col("_mn")] if track else []))
    if track:
        subs = subs.withColumn("_mb", F.min(F.col(f"_o_{track[0]}") + F.col("_mn")).over(wb)).drop("_mn")
    out = loc.join(subs, [key, "_sub"])
    cols = [c for c in df.columns]
    extra = [(F.col(f"_o_{n}") + F.col(f"_le_{n}")).alias(f"{n}_before") for n in names]
    if track:
        extra.append(F.least(F.col("_mb"), F.col(f"_o_{track[0]}") + F.col("_lm")).alias("min_before"))
    return out.select(*cols, *extra)


def position_in_order(df: DataFrame, keys: list[str], date_col: str, tiebreak: list[Column],
                      name: str = "pos", hot_threshold: int = 100_000) -> DataFrame:
    """Number rows from 1 within ``keys``: latest ``date_col`` first, then by ``tiebreak``.

    Keys with more than ``hot_threshold`` rows are ranked in pieces: rows
    before a given start day are counted with a bucketed running sum over
    distinct days, so only rows sharing a key and a start day meet in one
    window partition.  Other keys use one ``row_number`` window each.  The
    list of hot keys is small by construction and checked on the driver.
    """
    w_all = Window.partitionBy(*keys).orderBy(F.col(date_col).desc(), *tiebreak)
    hot = hot_keys(df, keys, hot_threshold)
    if hot.isEmpty():
        return df.withColumn(name, F.row_number().over(w_all).cast("long"))
    hot = F.broadcast(hot.drop("_hot"))
    cold = df.join(hot, keys, "left_anti").withColumn(name, F.row_number().over(w_all).cast("long"))
    warm = df.join(hot, keys, "left_semi").withColumn("_day", -day_number(date_col))
    per_day = running_sum_by_value(warm, keys, "_day", {"_n": F.lit(1).cast("long")})
    before = per_day.select(*keys, "_day", (F.col("cum__n") - F.col("_n")).alias("_before"))
    w = Window.partitionBy(*keys, "_day").orderBy(*tiebreak)
    within = warm.withColumn("_rn", F.row_number().over(w))
    ranked = (within.join(before, [*keys, "_day"])
              .withColumn(name, (F.col("_before") + F.col("_rn")).cast("long")).drop("_day", "_before", "_rn"))
    return cold.unionByName(ranked)


def _plain_prefix(df: DataFrame, key: str, order_col: str, sums: dict[str, Column],
                  track: tuple[str, Column] | None) -> DataFrame:
    """:func:`ordered_prefix` for keys of ordinary size: windows over the key alone.

    Successive calls on the same key and order reuse one partitioning, so a
    chain of passes costs one shuffle.
    """
    w_ex = Window.partitionBy(key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    w_in = Window.partitionBy(key).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = df.select("*", *[F.coalesce(F.sum(e).over(w_ex), F.lit(0)).alias(f"{n}_before") for n, e in sums.items()],
                    *([(F.sum(sums[track[0]]).over(w_in) - track[1]).alias("_v")] if track else []))
    if track:
        out = out.withColumn("min_before", F.min("_v").over(w_ex)).drop("_v")
    return out
