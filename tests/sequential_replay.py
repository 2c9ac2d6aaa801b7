"""A one-request-at-a-time replay in plain Python, used as the brute-force check of the batch replay."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

OPEN_END = dt.date(9999, 1, 1)


def _round_whole(x) -> int:
    return int(Decimal(str(x)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def _close_latest(rows: list[list], emp: int, as_of: dt.date, value_idx: int) -> list | None:
    cur = [r for r in rows if r[0] == emp and r[3] is not None and r[3] > as_of]
    if not cur:
        return None
    cur.sort(key=lambda r: (-r[2].toordinal(), (r[value_idx] is not None, r[value_idx]), r[3]))
    cur[0][3] = as_of
    return cur[0]


def replay(employees, salaries, dept_emp, titles, hires, changes, retires, as_of, min_salary=30000):
    """Rows are lists; history rows are [emp_no, value, from_date, to_date] (value second).

    ``hires`` rows: (request_id, birth_date, first_name, last_name, gender, dept_no, salary, title);
    ``changes``: (request_id, emp_no, salary); ``retires``: (request_id, emp_no).
    Returns (outcomes dict request_id -> (kind, emp_no, error_code, extra), tables).
    """
    # Repeated rows count as one; the fifth element keeps how often a row was stored.
    sal, dep, tit = ([[*r, n] for r, n in Counter(tuple(r) for r in rows).items()] for rows in (salaries, dept_emp, titles))
    emps = list(employees)
    known_titles = {t[1].lower() for t in tit if t[1] is not None}
    next_emp = max([e[0] for e in emps] or [0])
    reqs = [(r[0], "hire", r) for r in hires] + [(r[0], "salary", r) for r in changes] + \
           [(r[0], "retire", r) for r in retires]
    seen, out = set(), {}
    for rid, kind, r in sorted(reqs, key=lambda x: x[0]):
        if rid in seen:
            continue
        seen.add(rid)
        if kind == "hire":
            _, bd, fn, ln, g, dn, s, t = r
            if any(v is None for v in (bd, fn, ln, g, dn, s, t)):
                out[rid] = ("hire", None, "NULL_ARGUMENT", None)
            elif t.lower() not in known_titles:
                out[rid] = ("hire", None, "UNKNOWN_TITLE", None)
            elif _round_whole(s) < min_salary:
                out[rid] = ("hire", None, "SALARY_BELOW_MINIMUM", None)
            else:
                next_emp += 1
                e = next_emp
                emps.append((e, bd, fn, ln, g, as_of))
                dep.append([e, dn, as_of, OPEN_END, 1])
                sal.append([e, _round_whole(s), as_of, OPEN_END, 1])
                tit.append([e, t, as_of, OPEN_END, 1])
                out[rid] = ("hire", e, None, dn)
            continue
        emp = r[1]
        if emp is None or (kind == "salary" and r[2] is None):
            out[rid] = (kind, emp, "NULL_ARGUMENT", None)
            continue
        if not any(x[0] == emp and x[3] is not None and x[3] > as_of for x in sal):
            out[rid] = (kind, emp, "EMPLOYEE_NOT_ACTIVE", None)
            continue
        if kind == "salary":
            closed = _close_latest(sal, emp, as_of, 1)
            sal.append([emp, r[2], as_of, OPEN_END, 1])
            out[rid] = ("salary", emp, None, closed[2])
        else:
            d = _close_latest(dep, emp, as_of, 1)
            s = _close_latest(sal, emp, as_of, 1)
            t = _close_latest(tit, emp, as_of, 1)
            out[rid] = ("retire", emp, None, (1 + (d is not None) + (t is not None), d[1] if d else None))
    copies = lambda rows: [r[:4] for r in rows for _ in range(r[4])]
    return out, {"employees": emps, "salaries": copies(sal), "dept_emp": copies(dep), "titles": copies(tit)}
