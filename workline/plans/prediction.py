"""Scoring current employees by how likely they are to leave within a year.

Features are built per employee from the history tables as of a reference
date: tenure, age, last known salary, number and size of past raises, and number
of department and title changes.  A logistic
regression (Spark ML) learns from the year before the reporting date which
employees left within that year, and then scores today's current employees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workline.functions.dates import as_of_date
from workline.operators.temporal import current_rows
from workline.session import stored
from workline.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2026, 1, 1)
FEATURES = ["tenure_years", "age_years", "log_salary", "raises", "avg_raise_pct", "years_since_raise",
            "dept_rows", "title_rows"]


def employee_features(employees: DataFrame, salaries: DataFrame, dept_emp: DataFrame, titles: DataFrame,
                      ref: dt.date, people: DataFrame | None = None) -> DataFrame:
    """One feature row per employee, using only history that started by ``ref``.

    ``people`` names the employees; by default those with a known salary on ``ref``.
    What is not known of an employee is NULL.
    """
    r = F.lit(ref)
    s = salaries.where(F.col("from_date") <= r).where(F.col("salary").isNotNull()).distinct()
    pay = F.struct("from_date", "salary")
    hist = s.groupBy("emp_no").agg(F.max(pay if people is not None else F.when(F.col("to_date") > r, pay)).alias("_c"),
                                   F.count(F.lit(1)).alias("raises"), F.min("salary").alias("_first"),
                                   F.max("from_date").alias("_last_change"))
    known = hist.where(F.col("_c").isNotNull()) if people is None else people.join(hist, "emp_no", "left")
    e = employees.select("emp_no", "birth_date", "hire_date").dropDuplicates(["emp_no"])
    d = dept_emp.where(F.col("from_date") <= r).groupBy("emp_no").agg(F.count(F.lit(1)).alias("dept_rows"))
    t = titles.where(F.col("from_date") <= r).groupBy("emp_no").agg(F.count(F.lit(1)).alias("title_rows"))
    j = known.join(e, "emp_no", "left").join(d, "emp_no", "left").join(t, "emp_no", "left")
    sal = F.col("_c.salary").cast("double")
    return j.select(
        "emp_no",
        (F.coalesce(F.datediff(r, F.col("hire_date")), F.lit(0)) / 365.25).alias("tenure_years"),
        (F.coalesce(F.datediff(r, F.col("birth_date")), F.lit(14600)) / 365.25).alias("age_years"),
        F.log1p(F.greatest(sal, F.lit(0.0))).alias("log_salary"),
        F.col("raises").cast("double").alias("raises"),
        F.when(F.col("_first") > 0, (sal - F.col("_first")) / F.col("_first") * 100 / F.col("raises"))
        .otherwise(0.0).alias("avg_raise_pct"),
        (F.datediff(r, F.col("_last_change")) / 365.25).alias("years_since_raise"),
        F.coalesce(F.col("dept_rows"), F.lit(0)).cast("double").alias("dept_rows"),
        F.coalesce(F.col("title_rows"), F.lit(0)).cast("double").alias("title_rows"))


def leaver_labels(salaries: DataFrame, ref: dt.date, horizon_days: int = 365) -> DataFrame:
    """1 for employees whose pay ended within ``horizon_days`` after ``ref``, else 0."""
    end = ref + dt.timedelta(days=horizon_days)
    g = salaries.groupBy("emp_no").agg(F.max(F.col("to_date") > F.lit(end)).alias("_stays"),
                                       F.max("to_date").alias("_last"))
    left = (~F.coalesce(F.col("_stays"), F.lit(False))) & (F.col("_last") > F.lit(ref)) & (F.col("_last") <= F.lit(end))
    return g.select("emp_no", left.cast("double").alias("label"))


def train_leaver_model(tables: dict[str, DataFrame], ref: dt.date):
    feats = employee_features(tables["employees"], tables["salaries"], tables["dept_emp"], tables["titles"], ref)
    # The fits read their rows several times, so these are made once.
    data = stored(feats.join(leaver_labels(tables["salaries"], ref), "emp_no").na.fill(0.0), "leaver-features")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_raw")
    scaled = assembler.transform(data)
    scaler = StandardScaler(inputCol="_raw", outputCol="features").fit(scaled)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(
        scaler.transform(scaled))
    return assembler, scaler, model


def leaver_prediction(tables: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF,
                      pooled: tuple[int, ...] = (10000,)) -> DataFrame:
    """Score every current employee: probability of leaving within the next year.

    Current means a salary row that ends after ``as_of``, even one without an amount or
    one that starts later.  ``pooled`` records stand for many people and get no score.
    """
    ref = as_of - dt.timedelta(days=365)
    assembler, scaler, model = train_leaver_model(tables, ref)
    people = current_rows(tables["salaries"], as_of).where(~F.col("emp_no").isin(*pooled)).select("emp_no").distinct()
    now = employee_features(tables["employees"], tables["salaries"], tables["dept_emp"], tables["titles"],
                            as_of, people).na.fill(0.0)
    scored = model.transform(scaler.transform(assembler.transform(now)))
    return scored.select("emp_no", vector_to_array("probability")[1].alias("leave_score"))


def leaver_prediction_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return leaver_prediction({n: t.get(n) for n in ("employees", "salaries", "dept_emp", "titles")},
                             as_of_date(as_of))
