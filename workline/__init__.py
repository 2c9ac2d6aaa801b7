"""workline: effective-dated workforce analytics and history maintenance on Spark.

The library answers salary, department, tenure and payroll questions over
effective-dated history tables, applies batches of hires, salary changes and
departures while keeping that history, and loads course tables with key
checks, duplicate detection and birth-year range partitioning.  Everything is
expressed with DataFrame and Spark SQL operations so Catalyst plans the work.
"""

from workline.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
