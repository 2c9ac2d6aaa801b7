"""The course database: validated loads, birth-year ranges, lookups and enrollment reports."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from workline.functions.dates import as_of_date, birth_range
from workline.functions.text import fold
from workline.operators.keys import any_null, assign_next_keys, first_per_key, too_long
from workline.operators.quality import duplicate_rows
from workline.session import scratch_root
from workline.sources.layout import (
    read_by_text, read_folders, read_partition_pruned, write_for_lookup, write_range_partitioned,
)
from workline.sources.publish import (
    all_versions, files_version, is_published, publish_tables, published_paths, read_manifest,
)
from workline.sources.schemas import SCHEMAS
from workline.sources.tables import Tables, table_path

STUDENT_COLS = ["student_no", "teacher_no", "course_no", "student_name", "email", "birth_date"]
RANGE_NAMES = ["p2000", *[f"p{y}" for y in range(2001, 2011)], "pother"]


# Version name of the empty first version that creates a table.
CREATED = "00000000T000000000000"


def _load_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def _ensure_created(spark: SparkSession, table_dir: str, name: str, writer) -> None:
    """Create the table with its declared schema unless a version of it exists."""
    if not all_versions(spark, table_dir):
        empty = spark.createDataFrame([], SCHEMAS[name])
        publish_tables({"accepted": lambda path: writer(empty, path)}, table_dir, CREATED, spark=spark)


def stored_rows(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The accepted rows of every published load of a course table."""
    schema = StructType(list(SCHEMAS[name].fields))
    if name == "students":
        schema = schema.add("birth_range", "string")
    return read_folders(spark, published_paths(spark, table_dir, "accepted"), schema)


class RefusedRows(ValueError):
    """A strict load held rows that fail their checks; nothing was written."""


def _publish_load(tagged: DataFrame, table_dir: str, name: str, load_id: str | None, accepted_writer, strict: bool) -> DataFrame:
    """Tag a load once, then publish accepted and rejected rows together; reruns apply nothing twice.

    The table is created if absent.  With ``strict``, ``RefusedRows`` is raised before anything
    is written if any row would be rejected; such a load checks its rows twice.
    """
    spark, load_id = tagged.sparkSession, load_id or _load_id()
    if is_published(spark, table_dir, load_id):
        return spark.read.parquet(read_manifest(spark, table_dir, load_id)["result"])
    if strict:
        codes = tagged.where("error_code is not null").groupBy("error_code").count().orderBy("error_code").collect()
        if codes:
            raise RefusedRows(", ".join(f"{r['count']} {r.error_code}" for r in codes))
    _ensure_created(spark, table_dir, name, accepted_writer)
    run = f"{table_dir}/runs/{uuid.uuid4().hex}"
    tagged.write.parquet(run)
    result = spark.read.parquet(run)
    ok = F.col("error_code").isNull()
    publish_tables({"accepted": lambda path: accepted_writer(result.where(ok).drop("error_code"), path),
                    "rejects": result.where(~ok)}, table_dir, load_id, extra=lambda _p: {"result": run})
    return result


def duplicate_students(students: DataFrame) -> DataFrame:
    """Student value combinations, ignoring the student number, that occur more than once.

    Strings match ignoring case, accents and normalization form; blanks count.
    Each group reports the smallest spelling by code point.
    """
    return duplicate_rows(students, ["teacher_no", "course_no", "student_name", "email", "birth_date"])


def validate_students(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Tag every raw student row with ``birth_range`` and ``error_code`` (NULL when accepted).

    Tests, first failing wins: NULL_VALUE, TOO_LONG, DUPLICATE_KEY on
    (student_no, birth_date) against stored rows and earlier rows of the batch,
    where rows are ordered by teacher_no, course_no, student_name, email.
    """
    pre = raw.withColumn("_pre", F.when(any_null(STUDENT_COLS), F.lit("NULL_VALUE"))
                         .when(too_long(["student_name", "email"]), F.lit("TOO_LONG")))
    failed = pre.where(F.col("_pre").isNotNull()).select(*STUDENT_COLS, F.col("_pre").alias("error_code"))
    passing = pre.where(F.col("_pre").isNull()).select(*STUDENT_COLS)
    ranked = first_per_key(passing, ["student_no", "birth_date"], ["teacher_no", "course_no", "student_name", "email"],
                           stored)
    keyed = ranked.select(*STUDENT_COLS, F.when(~F.col("_first"), F.lit("DUPLICATE_KEY")).alias("error_code"))
    out = keyed.unionByName(failed)
    return out.select(*STUDENT_COLS, F.when(F.col("error_code").isNull(), birth_range("birth_date")).alias("birth_range"),
                      "error_code")


def load_students(raw: DataFrame, table_dir: str, load_id: str | None = None, strict: bool = False) -> DataFrame:
    """Load raw students into ``table_dir``: accepted rows by birth-year range, rejects beside them.

    The table is created with its declared schema if absent, and stored rows
    count as earlier rows for the key check.  Each load publishes its accepted
    and rejected rows as one version, so a stopped load leaves nothing half
    written and rerunning the same ``load_id`` applies nothing twice.  Accepted
    rows are clustered by email within each range, so that
    :func:`stored_students_by_email` reads little.  With ``strict`` a row that fails
    its checks raises ``RefusedRows`` before anything is written.
    """
    spark = raw.sparkSession
    write = lambda df, path: write_range_partitioned(df, path, sort_col="email")
    stored = stored_rows(spark, table_dir, "students")
    return _publish_load(validate_students(raw, stored), table_dir, "students", load_id, write, strict)


def _tag_taken(rows: DataFrame, stored: DataFrame, key: str, code: str) -> DataFrame:
    """Set ``_pre`` to ``code`` where no earlier test failed and a stored row holds the same ``key``."""
    taken = stored.select(F.col(key).alias("_taken")).distinct()
    return (rows.join(taken, F.col(key) == F.col("_taken"), "left")
            .withColumn("_pre", F.coalesce("_pre", F.when(F.col("_taken").isNotNull(), F.lit(code)))).drop("_taken"))


def validate_teachers(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Tag teacher rows: NULL_VALUE, TOO_LONG, OUT_OF_RANGE, DUPLICATE_KEY, DUPLICATE_PHONE.

    Numbers and phones of stored rows are taken.  Within the load a phone belongs
    to the smallest teacher_no holding it among rows passing the earlier tests.
    """
    pre = raw.withColumn("_pre", F.when(any_null(["teacher_name", "phone_no"]), F.lit("NULL_VALUE"))
                         .when(too_long(["teacher_name"]), F.lit("TOO_LONG"))
                         .when((F.col("phone_no") < -2147483648) | (F.col("phone_no") > 2147483647),
                               F.lit("OUT_OF_RANGE")))
    if stored is not None:
        pre = _tag_taken(_tag_taken(pre, stored, "teacher_no", "DUPLICATE_KEY"), stored, "phone_no", "DUPLICATE_PHONE")
    holders = pre.where(F.col("_pre").isNull()).select("teacher_no", "phone_no")
    owner = holders.groupBy("phone_no").agg(F.min("teacher_no").alias("_owner"))
    j = pre.join(owner, "phone_no", "left")
    code = F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(
        F.col("teacher_no") != F.col("_owner"), F.lit("DUPLICATE_PHONE"))
    return j.select("teacher_no", "teacher_name", "phone_no", code.alias("error_code"))


def load_teachers(raw: DataFrame, table_dir: str, load_id: str | None = None, strict: bool = False) -> DataFrame:
    """Load raw teachers: accepted rows laid out for phone lookups, rejects kept with error_code.

    Phone numbers already stored in ``table_dir`` count for uniqueness; each
    load is published as one version like :func:`load_students`, which also explains ``strict``.
    """
    spark = raw.sparkSession
    write = lambda df, path: write_for_lookup(df, path, "phone_no")
    stored = stored_rows(spark, table_dir, "teachers")
    result = _publish_load(validate_teachers(raw, stored), table_dir, "teachers", load_id, write, strict)
    return result.select("teacher_no", "phone_no", "error_code")


def add_teachers(rows: DataFrame, table_dir: str, order_col: str, load_id: str | None = None) -> DataFrame:
    """Load teachers that carry no number: each gets the next teacher_no after the largest stored one.

    Numbers follow ``order_col`` (an integer insert order) and continue across
    loads; the numbered rows then go through :func:`load_teachers`.
    """
    spark = rows.sparkSession
    numbered = assign_next_keys(stored_rows(spark, table_dir, "teachers"), rows, "teacher_no", order_col)
    return load_teachers(numbered.select("teacher_no", "teacher_name", "phone_no"), table_dir, load_id)


def validate_courses(raw: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Tag course rows: NULL_VALUE if any column is NULL, TOO_LONG for names over 255 characters, DUPLICATE_KEY for stored numbers."""
    code = (F.when(any_null(["course_no", "course_name", "start_date", "end_date"]), F.lit("NULL_VALUE"))
            .when(too_long(["course_name"]), F.lit("TOO_LONG")))
    if stored is None:
        return raw.withColumn("error_code", code)
    return _tag_taken(raw.withColumn("_pre", code), stored, "course_no", "DUPLICATE_KEY").withColumnRenamed("_pre", "error_code")


def load_courses(raw: DataFrame, table_dir: str, load_id: str | None = None, strict: bool = False) -> DataFrame:
    """Load raw courses, publishing accepted and rejected rows together, or with ``strict`` all or none."""
    spark = raw.sparkSession
    write = lambda df, path: df.write.parquet(path)
    stored = stored_rows(spark, table_dir, "courses")
    result = _publish_load(validate_courses(raw, stored), table_dir, "courses", load_id, write, strict)
    return result.select("course_no", "error_code")


def redeliver_course_tables(courses: DataFrame, teachers: DataFrame, students: DataFrame, table_root: str) -> DataFrame:
    """Load the tables, then load them again with renumbered copies of every row; count the outcomes of both deliveries.

    Shows what a repeated delivery does to stored tables: known keys and phone numbers are refused.
    """
    counts = []
    for name, raw, load, key in (("courses", courses, load_courses, "course_no"), ("teachers", teachers, load_teachers, "teacher_no"),
                                 ("students", students, load_students, "student_no")):
        raised = raw.withColumn(key, F.col(key) + F.lit(raw.agg(F.max(key)).first()[0]))
        for delivery, rows in ((1, raw), (2, raw.unionAll(raised))):
            result = load(rows, f"{table_root}/{name}", f"{delivery:021d}")
            counts.append(result.groupBy(F.coalesce("error_code", F.lit("ACCEPTED")).alias("outcome"))
                          .agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(delivery).alias("delivery"), F.lit(name).alias("table_name"), "outcome", "rows"))
    return reduce(DataFrame.unionAll, counts)


def students_by_birth_date(spark: SparkSession, partitioned_dir: str, day: dt.date) -> DataFrame:
    """Students born on ``day``, reading only the birth-year range directory holding it."""
    return read_partition_pruned(spark, partitioned_dir, day).select(*STUDENT_COLS)


def teacher_by_phone(spark: SparkSession, lookup_dir: str | list[str], phone: int) -> DataFrame:
    """Teachers with a given phone number; files and row groups that cannot hold it are skipped."""
    paths = [lookup_dir] if isinstance(lookup_dir, str) else lookup_dir
    return (spark.read.schema(SCHEMAS["teachers"]).parquet(*paths)
            .where(F.col("phone_no") == F.lit(phone)).select("teacher_no", "teacher_name", "phone_no"))


def students_by_email(students: DataFrame, email: str) -> DataFrame:
    """Students whose email equals ``email`` ignoring case and accents (blanks count)."""
    return students.where(fold("email") == fold(F.lit(email))).select(*STUDENT_COLS)


def stored_students_by_email(spark: SparkSession, table_dir: str, email: str) -> DataFrame:
    """Like :func:`students_by_email` over all loads stored in ``table_dir``, reading only parts that can hold the email."""
    return read_by_text(spark, published_paths(spark, table_dir, "accepted"), "email", email,
                        SCHEMAS["students"]).select(*STUDENT_COLS)


def student_birth_range_counts(students: DataFrame) -> DataFrame:
    """Rows and distinct students in each birth-year range."""
    s = students.where(F.col("birth_date").isNotNull())
    return s.groupBy(birth_range("birth_date").alias("birth_range")).agg(
        F.count(F.lit(1)).alias("students"), F.countDistinct("student_no").alias("distinct_students"))


def students_per_course(courses: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct students enrolled in each course (0 if none)."""
    c = students.where(F.col("course_no").isNotNull()).groupBy("course_no").agg(
        F.countDistinct("student_no").alias("students"))
    return courses.select("course_no", "course_name").join(c, "course_no", "left").select(
        "course_no", "course_name", F.coalesce(F.col("students"), F.lit(0)).cast("bigint").alias("students"))


def students_per_teacher(teachers: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct students per teacher, plus one row for students whose teacher is unknown."""
    known = teachers.select("teacher_no", "teacher_name")
    per = students.groupBy("teacher_no").agg(F.countDistinct("student_no").alias("students"))
    listed = known.join(per, "teacher_no", "left").select(
        "teacher_no", "teacher_name", F.coalesce(F.col("students"), F.lit(0)).cast("bigint").alias("students"))
    unknown = (students.join(known.select("teacher_no"), "teacher_no", "left_anti")
               .agg(F.countDistinct("student_no").alias("students"))
               .where(F.col("students") > 0)
               .select(F.lit(None).cast("bigint").alias("teacher_no"), F.lit(None).cast("string").alias("teacher_name"),
                       "students"))
    return listed.unionByName(unknown)


def duplicate_teacher_phones(teachers: DataFrame) -> DataFrame:
    """Phone numbers held by more than one teacher row."""
    return (teachers.where(F.col("phone_no").isNotNull()).groupBy("phone_no")
            .agg(F.count(F.lit(1)).alias("teachers"), F.min("teacher_no").alias("first_teacher_no"))
            .where(F.col("teachers") >= 2))


def active_courses_on_date(courses: DataFrame, students: DataFrame, day: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Courses running on ``day`` with their distinct enrolled students."""
    d = F.lit(day)
    active = courses.where((F.col("start_date") <= d) & (d <= F.col("end_date")))
    c = students.where(F.col("course_no").isNotNull()).groupBy("course_no").agg(
        F.countDistinct("student_no").alias("students"))
    return active.join(c, "course_no", "left").select(
        "course_no", "course_name", "start_date", "end_date",
        F.coalesce(F.col("students"), F.lit(0)).cast("bigint").alias("students"))


def teacher_course_enrollment(students: DataFrame) -> DataFrame:
    """Distinct students and rows for every teacher and course pair that occurs."""
    return (students.where(F.col("course_no").isNotNull()).groupBy("teacher_no", "course_no")
            .agg(F.countDistinct("student_no").alias("students"), F.count(F.lit(1)).alias("rows")))


# ---- jobs over a folder of tables -------------------------------------------------------------


def _run_dir(spark: SparkSession, name: str) -> str:
    return f"{scratch_root(spark)}/{name}/{uuid.uuid4().hex}"


def _laid_out(spark: SparkSession, root: str, name: str, writer) -> str:
    """Folder of a table laid out for lookups; written once, then again only when the table's files change."""
    table = Tables(spark, root).get(name)
    return publish_tables({name: lambda path: writer(table, path)}, f"{scratch_root(spark)}/lookups/{name}",
                          files_version(spark, table_path(root, name)), spark=spark)[name]


def duplicate_students_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_students(Tables(spark, root).students)


def load_students_job(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    return load_students(Tables(spark, root).students, table_dir or _run_dir(spark, "students"))


def load_teachers_job(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    return load_teachers(Tables(spark, root).teachers, table_dir or _run_dir(spark, "teachers"))


def load_courses_job(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    return load_courses(Tables(spark, root).courses, table_dir or _run_dir(spark, "courses"))


def redeliver_course_tables_job(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return redeliver_course_tables(t.courses, t.teachers, t.students, table_root or _run_dir(spark, "redelivered"))


def students_by_birth_date_job(spark: SparkSession, root: str, day=dt.date(2005, 1, 29)) -> DataFrame:
    """Look one birth date up in its range of the laid-out student table."""
    path = _laid_out(spark, root, "students", lambda df, at: write_range_partitioned(df, at, sort_col="email"))
    return students_by_birth_date(spark, path, as_of_date(day))


def teacher_by_phone_job(spark: SparkSession, root: str, phone: int | None = None) -> DataFrame:
    """Look one phone number up in the laid-out teacher table (by default the first teacher's)."""
    teachers = Tables(spark, root).teachers
    path = _laid_out(spark, root, "teachers", lambda df, at: write_for_lookup(df, at, "phone_no"))
    if phone is None:
        phone = (teachers.where(F.col("phone_no").isNotNull()).orderBy("teacher_no", "phone_no")
                 .select("phone_no").first()[0])
    return teacher_by_phone(spark, path, phone)


def students_by_email_job(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    """Look an email up ignoring case and accents (by default the lowest student number's, upper-cased)."""
    students = Tables(spark, root).students
    if email is None:
        email = (students.where(F.col("email").isNotNull()).orderBy("student_no", "email")
                 .select("email").first()[0].upper())
    return students_by_email(students, email)


def student_birth_range_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return student_birth_range_counts(Tables(spark, root).students)


def students_per_course_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return students_per_course(t.courses, t.students)


def students_per_teacher_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return students_per_teacher(t.teachers, t.students)


def duplicate_teacher_phones_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_teacher_phones(Tables(spark, root).teachers)


def active_courses_on_date_job(spark: SparkSession, root: str, day=dt.date(2024, 3, 1)) -> DataFrame:
    t = Tables(spark, root)
    return active_courses_on_date(t.courses, t.students, as_of_date(day))


def teacher_course_enrollment_job(spark: SparkSession, root: str) -> DataFrame:
    return teacher_course_enrollment(Tables(spark, root).students)
