"""Job functions by query name, found by their ``<name>_job`` convention."""

import importlib
from pathlib import Path

MODULES = ["salary_reports", "headcount", "integrity", "courses", "maintenance", "runs", "reports", "prediction", "table_ops", "staff", "kept_reports",
           "request_log", "classes"]
SQL_DIR = Path(__file__).resolve().parents[1] / "workline" / "plans" / "sql"


def jobs() -> dict:
    out = {}
    for m in MODULES:
        mod = importlib.import_module(f"workline.plans.{m}")
        out.update({n[:-4]: getattr(mod, n) for n in dir(mod) if n.endswith("_job")})
    st = importlib.import_module("workline.streaming.requests")
    out.update({n[:-4]: getattr(st, n) for n in dir(st) if n.endswith("_job")})
    return out


def reference_sql() -> dict:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
