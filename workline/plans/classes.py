"""Teachers' busiest days, and loading students class by class."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workline.plans.maintenance import new_batch_id
from workline.session import scratch_root, stored
from workline.sources.publish import publish_tables
from workline.sources.tables import Tables

MAX_TEXT = 255
CLASS = ["teacher_no", "course_no"]
KEY = ["student_no", "birth_date"]


def teacher_peak_load(teachers: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Each teacher's largest number of different students on one day, the first such day, and the courses running then.

    A student's courses with one teacher are cut so that they don't overlap; students then
    only count where their days begin and end, and no row is repeated for each day.
    """
    running = courses.where("start_date <= end_date").select("course_no", "start_date", "end_date")
    taught = students.select("teacher_no", "student_no", "course_no").distinct().join(running, "course_no")
    days = taught.groupBy("teacher_no", "student_no", "start_date").agg(F.max("end_date").alias("end_date"))
    earlier = Window.partitionBy("teacher_no", "student_no").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    free = days.withColumn("_busy", F.max("end_date").over(earlier)).where("_busy is null or end_date > _busy")
    change = lambda day, sign: free.select("teacher_no", day.alias("day"), F.lit(sign).alias("n"))
    changes = (change(F.greatest("start_date", F.date_add("_busy", 1)), 1).unionAll(change(F.date_add("end_date", 1), -1))
               .groupBy("teacher_no", "day").agg(F.sum("n").alias("n")))
    load = changes.select("teacher_no", "day", F.sum("n").over(Window.partitionBy("teacher_no").orderBy("day")).alias("load"))
    peak = load.groupBy("teacher_no").agg(F.max(F.struct("load", (-F.unix_date("day")).alias("early"), "day")).alias("_peak")).select(
        "teacher_no", F.col("_peak.load").alias("peak_students"), F.col("_peak.day").alias("peak_day"))
    held = (taught.select("teacher_no", "course_no", "start_date", "end_date").distinct().join(peak, "teacher_no")
            .where("peak_day between start_date and end_date").groupBy("teacher_no").agg(F.count("*").alias("peak_courses")))
    return teachers.select("teacher_no").join(peak, "teacher_no", "left").join(held, "teacher_no", "left").select(
        "teacher_no", F.coalesce("peak_students", F.lit(0)).cast("long").alias("peak_students"), "peak_day",
        F.coalesce("peak_courses", F.lit(0)).cast("long").alias("peak_courses"))


def refused_classes(keys: DataFrame) -> DataFrame:
    """Classes that share a student key with an earlier class that is stored; ``keys`` has a row per class and key.

    Classes count as loaded one after another, by ``CLASS``.  Each pass stores every class
    that comes first among those left in all of its keys, and refuses those that share one of
    its keys.  Classes without shared keys are settled before the first pass; the number of
    passes is at most the longest chain of classes that wait for each other.
    """
    shared = keys.groupBy(*KEY).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    left = stored(keys.join(shared, KEY, "left_semi"), "shared-keys")
    refused = []
    while not left.isEmpty():
        first = left.groupBy(*KEY).agg(F.min(F.struct(*CLASS)).alias("_first"))
        ranked = left.join(first, KEY).withColumn("_leads", F.col("_first") == F.struct(*CLASS))
        loaded = ranked.groupBy(*CLASS).agg(F.min("_leads").alias("_loaded")).where("_loaded").select(*CLASS)
        loaded = stored(loaded, "loaded-classes")
        taken = left.join(loaded, CLASS, "left_semi").select(*KEY)
        out = left.join(loaded, CLASS, "left_anti")
        refused.append(stored(out.join(taken, KEY, "left_semi").select(*CLASS).distinct(), "refused-classes"))
        left = stored(out.join(refused[-1], CLASS, "left_anti"), "shared-keys")
    return reduce(DataFrame.unionAll, refused, left.select(*CLASS))


def enrol_whole_classes(students: DataFrame, out_root: str, version: str) -> DataFrame:
    """Store the students of each class in full or not at all; returns each class with its rows and first failed test.

    Publishes ``students``, the stored rows, and ``rejects``, the rows of refused classes with ``error_code``.
    """
    lacks = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in students.columns])
    long = F.coalesce(F.greatest(F.length("student_name"), F.length("email")) > MAX_TEXT, F.lit(False))
    keys = stored(students.groupBy(*CLASS, *KEY).agg(F.count("*").alias("rows"), F.max(lacks).alias("lacks"), F.max(long).alias("long")), "class-keys")
    code = (F.when(F.max("lacks"), F.lit("NULL_VALUE")).when(F.max("long"), F.lit("TOO_LONG"))
            .when(F.max("rows") > 1, F.lit("DUPLICATE_KEY")))
    own = keys.groupBy(*CLASS).agg(F.sum("rows").alias("rows"), code.alias("_own"))
    sound = keys.join(own.where("_own is null"), CLASS, "left_semi").select(*CLASS, *KEY)
    late = refused_classes(sound).withColumn("_late", F.lit("DUPLICATE_KEY"))
    classes = stored(own.join(late, CLASS, "left").select(*CLASS, "rows", F.coalesce("_own", "_late").alias("error_code")), "classes")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}")) for c in CLASS]
    marked = students.alias("s").join(classes.alias("c"), same).select("s.*", "c.error_code")
    publish_tables({"students": marked.where("error_code is null").drop("error_code"), "rejects": marked.where("error_code is not null")},
                   out_root, version)
    return classes


def teacher_peak_load_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return teacher_peak_load(t.teachers, t.students, t.courses)


def enrol_whole_classes_job(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return enrol_whole_classes(Tables(spark, root).students, out_root or f"{scratch_root(spark)}/enrol_whole_classes", new_batch_id())
