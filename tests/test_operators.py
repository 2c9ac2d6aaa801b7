"""Bucketed ordered operators equal their plain-window definitions, including the hot-key split."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from workline.operators.sequence import (
    hot_keys, interval_coverage, ordered_prefix, running_max_before, running_sum_by_value, with_previous,
)


def _rows(n=400, keys=3, seed=7):
    rnd = random.Random(seed)
    # key 0 is deliberately hot: most rows belong to it
    return [(0 if rnd.random() < 0.7 else rnd.randint(1, keys), i, rnd.randint(-5, 5), rnd.randint(0, 3000))
            for i in range(n)]


def test_running_sum_ties_share_total(spark):
    df = spark.createDataFrame(_rows(), "k long, id long, d int, v long")
    got = running_sum_by_value(df, ["k"], "v", {"x": F.col("d").cast("long")}, width=64)
    w = Window.partitionBy("k").orderBy("v").rangeBetween(Window.unboundedPreceding, 0)
    want = df.select("k", "v", F.sum("d").over(w).alias("cum_x")).distinct()
    assert sorted(got.select("k", "v", "cum_x").collect()) == sorted(want.collect())


def test_ordered_prefix_with_hot_split(spark):
    df = spark.createDataFrame(_rows(), "k long, id long, d int, v long")
    hot = hot_keys(df, "k", 100)
    got = ordered_prefix(df, "k", "id", {"s": F.col("d")}, ("s", F.lit(0)), hot, width=16)
    w = Window.partitionBy("k").orderBy("id")
    incl = df.withColumn("_s", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = incl.select("k", "id", (F.col("_s") - F.col("d")).alias("s_before"),
                       F.min("_s").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("min_before"))
    assert sorted(got.select("k", "id", "s_before", "min_before").collect()) == sorted(want.collect())


def test_with_previous_hot_split(spark):
    df = spark.createDataFrame(_rows(), "k long, id long, d int, v long")
    got = with_previous(df, "k", [F.col("v"), F.col("id")], ["d"], hot_keys(df, "k", 100), F.floor(F.col("v") / 100))
    w = Window.partitionBy("k").orderBy("v", "id")
    want = df.select("k", "id", F.lag("d").over(w).alias("prev_d"))
    assert sorted(got.select("k", "id", "prev_d").collect()) == sorted(want.collect())


def test_raises_skip_copies_and_keep_rows_without_dates_or_number(spark):
    import datetime as dt
    from workline.plans.salary_reports import salary_raises
    rnd = random.Random(5)
    day = lambda: rnd.choice([None, *(dt.date(2020, 1, d) for d in range(1, 7))])
    rows = [(0 if rnd.random() < 0.6 else rnd.choice([None, 1, 2]), rnd.choice([None, 0, 10, 20, 30]), day(), day()) for _ in range(150)]
    df = spark.createDataFrame(rows + rows[::2], "emp_no long, salary long, from_date date, to_date date")
    order = lambda r: (r[2] is not None, r[2] or dt.date.min, r[3] is None, r[3] or dt.date.min, r[1])
    want = []
    for emp in {r[0] for r in rows}:
        own = sorted({r for r in rows if r[0] == emp and r[1] is not None}, key=order)
        want += [(emp, b[2], a[1], b[1]) for a, b in zip(own, own[1:])]
    for threshold in (20, 100_000):
        got = salary_raises(df, threshold).select("emp_no", "from_date", "old_salary", "new_salary").collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_running_max_before(spark):
    df = spark.createDataFrame(_rows(), "k long, id long, d int, v long")
    got = running_max_before(df, "id", "v", width=32)
    want = df.select("id", F.max("v").over(Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1))
                     .alias("prior_max"))
    assert sorted(got.select("id", "prior_max").collect()) == sorted(want.collect())


def test_interval_coverage_counts_distinct_entities(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(200):
        lo = rnd.randint(-3, 30)
        rows.append((rnd.randint(1, 2), rnd.randint(1, 15), lo, lo + rnd.randint(-2, 12)))
    df = spark.createDataFrame(rows, "g int, e int, lo int, hi int")
    cov = {(r.g, r.point): (r.rows, r.entities)
           for r in interval_coverage(df, ["g"], "lo", "hi", 25, entity="e").collect()}
    for (g, p), (n, ents) in cov.items():
        inside = [r for r in rows if r[0] == g and max(r[2], 0) <= p < min(r[3], 25)]
        assert n == len(inside) and ents == len({r[1] for r in inside})


def test_overlapping_pairs_both_paths_match_brute_force(spark):
    import datetime as dt
    from workline.plans.integrity import overlapping_pairs
    rnd = random.Random(11)
    base = dt.date(2020, 1, 1)
    rows = []
    for _ in range(300):
        emp = 0 if rnd.random() < 0.6 else rnd.randint(1, 4)
        a = base + dt.timedelta(days=rnd.randint(0, 400))
        rows.append((emp, a, a + dt.timedelta(days=rnd.randint(-3, 60))))
    df = spark.createDataFrame(rows, "emp_no long, from_date date, to_date date")
    want = {}
    for e in {r[0] for r in rows}:
        v = [r for r in rows if r[0] == e and r[1] < r[2]]
        want[e] = sum(1 for i in range(len(v)) for j in range(i + 1, len(v))
                      if v[i][1] < v[j][2] and v[j][1] < v[i][2])
    for threshold in (10, 100_000):
        got = {r.emp_no: r.overlap for r in overlapping_pairs(df, ("emp_no",), threshold).collect()}
        assert {e: got.get(e, 0) for e in want} == want


def test_interval_defects_match_brute_force(spark):
    import datetime as dt
    from itertools import combinations
    from workline.plans.integrity import interval_defects
    rnd = random.Random(13)
    base, as_of = dt.date(2020, 1, 1), dt.date(2020, 3, 1)
    rows = []
    for _ in range(400):
        emp = 0 if rnd.random() < 0.4 else rnd.randint(1, 60)
        start = base + dt.timedelta(days=rnd.randint(0, 90))
        end = rnd.choice([None, *[start + dt.timedelta(days=rnd.randint(-2, 25))] * 9])
        rows.append((rnd.choice(["salaries", "titles"]), emp, rnd.choice([None, "a", "b"]), rnd.choice([None, *[start] * 9]), end))
    rows += rows[::5] + [("titles", 99, None, None, None)]
    want = {}
    for key in {r[:2] for r in rows}:
        own = [r for r in rows if r[:2] == key]
        once = set(own)
        dated = [(r[3], r[4]) for r in once if r[3] and r[4]]
        current = sum(r[4] is not None and r[4] > as_of for r in once)
        counts = {"REPEATED_ROW": len(own) - len(once), "NULL_TO_DATE": sum(r[4] is None for r in once),
                  "REVERSED": sum(b < a for a, b in dated), "ZERO_LENGTH": sum(a == b for a, b in dated),
                  "MULTIPLE_CURRENT": current if current > 1 else 0,
                  "OVERLAP": sum(a < d and c < b for (a, b), (c, d) in combinations([x for x in dated if x[0] < x[1]], 2))}
        want.update({(*key, issue): n for issue, n in counts.items() if n})
    df = spark.createDataFrame(rows, "table_name string, emp_no long, value string, from_date date, to_date date")
    for threshold in (30, 100_000):
        assert {tuple(r)[:3]: r.n for r in interval_defects(df, as_of, threshold).collect()} == want


def test_position_in_order_hot_path_matches_row_number(spark):
    import datetime as dt
    from workline.operators.sequence import position_in_order
    rnd = random.Random(5)
    rows = [(0 if rnd.random() < 0.7 else rnd.randint(1, 3), dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 30)),
             rnd.randint(0, 50), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, d date, v long, id long")
    tb = [F.col("v").asc(), F.col("id").asc()]
    w = Window.partitionBy("k").orderBy(F.col("d").desc(), *tb)
    want = sorted(df.select("id", F.row_number().over(w).alias("pos")).collect())
    for threshold in (10, 100_000):
        got = sorted(position_in_order(df, ["k"], "d", tb, hot_threshold=threshold).select("id", "pos").collect())
        assert got == want
