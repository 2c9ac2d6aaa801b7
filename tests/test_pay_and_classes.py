"""Expected pay against a plain fit over all staff, and classes against loading them one by one."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from workline.plans import classes
from workline.plans.headcount import current_employee_profile_job
from workline.sources.publish import read_published
from workline.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def one_by_one(rows) -> tuple[dict, list]:
    """Load classes in order, each in full or not at all."""
    held, stored, codes = set(), [], {}
    groups: dict = {}
    for r in rows:
        groups.setdefault((r[1], r[2]), []).append(r)
    for key in sorted(groups, key=lambda k: (k[0], k[1] is None, k[1] or 0)):
        group = groups[key]
        keys = [(r[0], r[5]) for r in group]
        if any(v is None for r in group for v in r):
            code = "NULL_VALUE"
        elif any(len(r[3]) > 255 or len(r[4]) > 255 for r in group):
            code = "TOO_LONG"
        elif len(set(keys)) < len(keys) or held & set(keys):
            code = "DUPLICATE_KEY"
        else:
            code = None
            held |= set(keys)
            stored += group
        codes[key] = (len(group), code)
    return codes, stored


def check_classes(spark, students, out):
    codes, kept = one_by_one([tuple(r) for r in students.collect()])
    found = classes.enrol_whole_classes(students, out, "1").collect()
    assert {(r.teacher_no, r.course_no): (r.rows, r.error_code) for r in found} == codes and len(found) == len(codes)
    in_order = lambda rows: sorted(map(repr, map(tuple, rows)))
    assert in_order(read_published(spark, out, "students").collect()) == in_order(kept)
    assert read_published(spark, out, "rejects").count() == students.count() - len(kept)


def test_classes_equal_loading_them_one_by_one(spark, folder, tmp_path):
    check_classes(spark, Tables(spark, folder).students, f"{tmp_path}/out")


def test_classes_that_wait_for_each_other(spark, root, tmp_path):
    """Made-up classes, most of which share students with others, in chains."""
    rng, day = random.Random(3), dt.date(2001, 1, 1)
    rows = [(k + step, k // 4, k % 4, "n", "e", day) for k in range(12) for step in (0, 1)]  # each shares a student with the next
    rows += [(100 + rng.randrange(60), 10 + k // 5, k % 5, "n", "x" * 256 if rng.random() < 0.02 else "e", day) for k in range(25) for _ in range(3)]
    check_classes(spark, spark.createDataFrame(rows, Tables(spark, root).students.schema), f"{tmp_path}/out")
