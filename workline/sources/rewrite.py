"""New versions of a stored table that rewrite only the files with changed rows.

The new version lists the untouched files where they are, next to the rewritten and the
added ones.  No file is changed or deleted, so the files of the version (or folder) that
a version was made from must stay as long as it is read.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workline.operators.temporal import close_rows, current_rows
from workline.session import stored


def _plain(uri: str) -> str:
    """A file's path as readers take it; ``inputFiles`` and ``_metadata`` write it differently."""
    return re.sub("^file:/+", "file:/", unquote(uri))


def rewritten(table: DataFrame, closed: DataFrame | None, added: DataFrame, as_of: dt.date, value_col: str | None,
              where: DataFrame | None = None) -> Callable[[str], list[str]]:
    """A writer for ``publish_tables``: closes the ``closed`` rows of ``table`` and appends ``added``.

    ``table`` must read whole Parquet files, without filters, and ``closed`` rows are current on ``as_of``.  ``where`` may narrow it to rows
    that include all closed ones, so that the search for their files can skip the rest.
    """
    def write(path: str) -> list[str]:
        spark, files = table.sparkSession, {_plain(f) for f in table.inputFiles()}
        touched: set[str] = set()
        if closed is not None:
            rows = stored(closed, "closed-rows")
            if rows.isEmpty():
                pass  # nothing to look for, as in a batch of hires
            elif len(files) > 1:
                hit = (current_rows(where if where is not None else table, as_of).withColumn("_file", F.col("_metadata.file_path")).alias("h")
                       .join(rows.alias("x"), [F.col("h.emp_no") == F.col("x.emp_no"), *(
                           F.col(f"h.{c}").eqNullSafe(F.col(f"x.{c}")) for c in ("from_date", "to_date", value_col))], "left_semi"))
                touched = {_plain(r[0]) for r in hit.select("_file").distinct().collect()}  # at most one name per file
            else:
                touched = files
        out = sorted(files - touched)
        new = added.select(table.columns)
        if touched:
            new = close_rows(read_files(table, sorted(touched)), rows, as_of, value_col).unionByName(new)
        elif new.isEmpty():
            return out
        new.write.parquet(path)
        return [*out, path]

    return write


def shared(table: DataFrame) -> Callable[[str], list[str]]:
    """A writer for ``publish_tables`` that copies nothing: the version lists the files that ``table`` reads in full."""
    return lambda path: sorted(_plain(f) for f in table.inputFiles())


def read_files(table: DataFrame, paths: list[str]) -> DataFrame:
    """Rows of some files and folders, with the columns of ``table``."""
    return table.sparkSession.read.schema(table.schema).option("recursiveFileLookup", True).parquet(*paths)
