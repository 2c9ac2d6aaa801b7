"""Strict loads of the course tables: all rows or nothing."""

import os

import pytest

from workline.plans import courses
from workline.sources.tables import Tables


@pytest.mark.parametrize("name", ["students", "teachers", "courses"])
def test_strict_load_stores_all_rows_or_nothing(spark, name, tmp_path):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    load, validate = getattr(courses, f"load_{name}"), getattr(courses, f"validate_{name}")
    raw, folder = t.get(name), f"{tmp_path}/{name}"
    good = validate(raw).where("error_code is null").select(raw.columns)
    text = {"students": "student_name", "teachers": "teacher_name", "courses": "course_name"}[name]
    bad = good.limit(2).selectExpr(*(f"cast(null as string) {c}" if c == text else c for c in raw.columns))
    with pytest.raises(courses.RefusedRows, match="2 NULL_VALUE"):
        load(bad, folder, "1", strict=True)
    assert not os.path.exists(folder)
    load(good, folder, "1", strict=True)
    assert courses.stored_rows(spark, folder, name).count() == good.count()
    with pytest.raises(courses.RefusedRows, match="DUPLICATE_KEY"):
        load(good, folder, "2", strict=True)
    assert courses.stored_rows(spark, folder, name).count() == good.count()
