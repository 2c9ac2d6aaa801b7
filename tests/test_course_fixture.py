"""The course database on a small hand-made fixture with birth dates on the range boundaries."""

import datetime as dt
import tempfile


from workline.operators.keys import assign_next_keys
from workline.plans import courses
from workline.sources.layout import write_for_lookup, write_range_partitioned
from workline.sources.publish import published_paths
from workline.sources.schemas import SCHEMAS

D = dt.date
# Made-up students; two of them were entered again under further numbers.
_ONE = {"Bo": (31, 8, "Bo", "bo@school.test", D(2001, 1, 1)), "Cy": (32, 7, "Cy", "cy@school.test", D(2004, 2, 29))}
STUDENTS = [(210, 33, 7, "Ada", "ada@school.test", D(2000, 12, 31)), (240, 33, 8, "Di", "di@school.test", D(2010, 12, 31)),
            (250, 32, 8, "Ed", "ed@school.test", D(2011, 1, 1)),
            *((220 + k, *_ONE["Bo"]) for k in range(2)), *((230 + k, *_ONE["Cy"]) for k in range(3))]
TEACHERS = [("Wren", 7001), ("Yara", 7002), ("Zeno", 7003)]
COURSES = [("Pottery", D(2025, 2, 3), D(2025, 5, 30)), ("Sailing", D(2025, 6, 2), D(2025, 8, 29))]


def _students(spark, rows=STUDENTS):
    return spark.createDataFrame(rows, SCHEMAS["students"])


def _teachers(spark):
    rows = spark.createDataFrame([(i + 1, n, p) for i, (n, p) in enumerate(TEACHERS)],
                                 "_order long, teacher_name string, phone_no long")
    empty = spark.createDataFrame([], "teacher_no bigint")
    return assign_next_keys(empty, rows, "teacher_no", "_order").drop("_order")


def test_copies_form_groups(spark):
    got = courses.duplicate_students(_students(spark)).collect()
    assert sorted((r.student_name, r.dup_count) for r in got) == [("Bo", 2), ("Cy", 3)]


def test_range_buckets_and_pruned_lookup(spark):
    path = tempfile.mkdtemp(prefix="ranges-") + "/students"
    write_range_partitioned(_students(spark), path, sort_col="email")
    counts = dict(spark.read.parquet(path).groupBy("birth_range").count().collect())
    assert counts == {"p2000": 1, "p2001": 2, "p2004": 3, "p2010": 1, "pother": 1}
    found = courses.students_by_birth_date(spark, path, D(2010, 12, 31))
    assert [r.student_no for r in found.collect()] == [240]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "p2010" in plan and "PartitionFilters" in plan


def test_email_lookup_reads_only_parts_that_can_hold_it(spark):
    d = tempfile.mkdtemp(prefix="emails-")
    # made-up addresses; one is entered in three spellings
    rows = [(300 + i, 31, 7, "Al", f"{chr(97 + i % 26)}{i}@school.test", D(2000 + i % 14, 5, 5)) for i in range(200)]
    spelled = [(600 + i, 31, 7, "Lo", e, D(2003, 1, 1)) for i, e in enumerate(["lo@x.test", "LÓ@x.test", "Lo@X.test", " lo@x.test"])]
    courses.load_students(_students(spark, rows), d)
    courses.load_students(_students(spark, spelled), d)
    found = courses.stored_students_by_email(spark, d, "lO@x.test")
    assert sorted(r.student_no for r in found.collect()) == [600, 601, 602]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(part" in plan or "PushedFilters: [IsNotNull(part), EqualTo(part" in plan
    assert courses.stored_students_by_email(spark, d, "nobody@x.test").count() == 0
    assert [r.student_no for r in courses.stored_students_by_email(spark, d, "C2@School.test").collect()] == [302]


def test_one_range_is_written_by_many_tasks(spark):
    path = tempfile.mkdtemp(prefix="ranges-") + "/students"
    rows = [(i, 31, 7, "Al", "same@school.test", D(2012, 5, 5)) for i in range(400)]
    write_range_partitioned(_students(spark, rows), path, sort_col="email", files=4)
    assert spark.read.parquet(path).select("part").distinct().count() > 1


def test_lookup_layout_is_written_once_per_state_of_the_table(spark):
    root = tempfile.mkdtemp(prefix="lookup-")
    table = spark.createDataFrame([(1, "Wren", 7001)], SCHEMAS["teachers"])
    table.write.parquet(f"{root}/teachers.parquet")
    look = lambda phone: courses.teacher_by_phone_job(spark, root, phone)
    assert look(7001).inputFiles() == look(7001).inputFiles()
    spark.createDataFrame([(2, "Yara", 7002)], SCHEMAS["teachers"]).write.mode("append").parquet(f"{root}/teachers.parquet")
    assert [r.teacher_no for r in look(7002).collect()] == [2]


def test_generated_keys_and_phone_lookup(spark):
    t = _teachers(spark)
    assert sorted((r.teacher_no, r.teacher_name) for r in t.collect()) == [(1, "Wren"), (2, "Yara"), (3, "Zeno")]
    more = spark.createDataFrame([(1, "Abe", 7010)], "_order long, teacher_name string, phone_no long")
    assert assign_next_keys(t, more, "teacher_no", "_order").first().teacher_no == 4
    path = tempfile.mkdtemp(prefix="phones-") + "/teachers"
    write_for_lookup(t.select("teacher_no", "teacher_name", "phone_no"), path, "phone_no", files=2)
    hit = courses.teacher_by_phone(spark, path, 7003).collect()
    assert [(r.teacher_no, r.teacher_name) for r in hit] == [(3, "Zeno")]
    cs = spark.createDataFrame([(i + 1, *c) for i, c in enumerate(COURSES)], "_order long, course_name string, "
                                                                              "start_date date, end_date date")
    numbered = assign_next_keys(spark.createDataFrame([], "course_no bigint"), cs, "course_no", "_order")
    assert sorted(r.course_no for r in numbered.collect()) == [1, 2]


def test_key_unique_and_column_checks(spark):
    d = tempfile.mkdtemp(prefix="load-")
    base = courses.load_students(_students(spark), d)
    assert base.where("error_code IS NULL").count() == 8
    again = courses.load_students(_students(spark, [(210, 31, 7, "Ada", "ada@school.test", D(2000, 12, 31)),
                                                    (210, 31, 7, "Ada", "ada@school.test", D(2002, 1, 1))]), d)
    codes = {r.birth_date: r.error_code for r in again.collect()}
    assert codes == {D(2000, 12, 31): "DUPLICATE_KEY", D(2002, 1, 1): None}
    teachers = spark.createDataFrame([(1, "Wren", 7001), (2, "Yara", 7002), (5, "Vic", 7001),
                                      (6, None, 7006), (7, "W" * 256, 7007), (8, "Xu", 2147483648)],
                                     SCHEMAS["teachers"])
    tcodes = {r.teacher_no: r.error_code for r in courses.validate_teachers(teachers).collect()}
    assert tcodes == {1: None, 2: None, 5: "DUPLICATE_PHONE", 6: "NULL_VALUE", 7: "TOO_LONG", 8: "OUT_OF_RANGE"}
    odd = courses.validate_students(_students(spark, [(20, 1, 1, "Yan", None, D(2003, 1, 1)),
                                                      (21, 1, 1, "Z" * 256, "z@example.com", D(2003, 1, 1))]))
    assert {r.student_no: r.error_code for r in odd.collect()} == {20: "NULL_VALUE", 21: "TOO_LONG"}


def test_teacher_numbers_continue_after_stored(spark):
    d = tempfile.mkdtemp(prefix="teachers-")
    first = spark.createDataFrame([(i + 1, n, p) for i, (n, p) in enumerate(TEACHERS)],
                                  "_order long, teacher_name string, phone_no long")
    out1 = courses.add_teachers(first, d, "_order").collect()
    assert sorted(r.teacher_no for r in out1) == [1, 2, 3] and all(r.error_code is None for r in out1)
    # made-up new teachers: one reuses a stored phone number
    second = spark.createDataFrame([(1, "Abe", 7010), (2, "Vic", 7001)], "_order long, teacher_name string, phone_no long")
    out2 = {r.teacher_no: r.error_code for r in courses.add_teachers(second, d, "_order").collect()}
    assert out2 == {4: None, 5: "DUPLICATE_PHONE"}
    hit = courses.teacher_by_phone(spark, published_paths(spark, d, "accepted"), 7010).collect()
    assert [(r.teacher_no, r.teacher_name) for r in hit] == [(4, "Abe")]


def test_stored_numbers_and_phones_are_taken(spark):
    d = tempfile.mkdtemp(prefix="taken-")
    rows = spark.createDataFrame([(3, "Wren", 7001), (5, "Yara", 7002)], SCHEMAS["teachers"])
    assert courses.load_teachers(rows, d).where("error_code is null").count() == 2
    more = rows.unionAll(spark.createDataFrame([(1, "Low", 7002), (6, "New", 7009)], SCHEMAS["teachers"]))
    codes = {r.teacher_no: r.error_code for r in courses.load_teachers(more, d).collect()}
    assert codes == {3: "DUPLICATE_KEY", 5: "DUPLICATE_KEY", 1: "DUPLICATE_PHONE", 6: None}
    assert courses.stored_rows(spark, d, "teachers").count() == 3
    course = spark.createDataFrame([(1, *COURSES[0])], SCHEMAS["courses"])
    d = tempfile.mkdtemp(prefix="taken-")
    assert [courses.load_courses(course, d).first().error_code for _ in range(2)] == [None, "DUPLICATE_KEY"]


def test_rerunning_a_load_applies_it_once(spark):
    d = tempfile.mkdtemp(prefix="rerun-")
    raw = _students(spark)
    a = courses.load_students(raw, d, load_id="20260101T000000000001").collect()
    b = courses.load_students(raw, d, load_id="20260101T000000000001").collect()
    assert sorted(a) == sorted(b)
    assert courses.stored_rows(spark, d, "students").count() == 8
    created = courses.stored_rows(spark, tempfile.mkdtemp(prefix="empty-"), "students")
    assert created.count() == 0 and "birth_range" in created.columns
