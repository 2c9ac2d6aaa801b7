"""Column-level helpers built only from Spark's built-in expressions."""

from workline.functions.dates import (
    OPEN_END, as_of_date, birth_range, days_between, is_current, valid_on, year_of,
)
from workline.functions.numeric import exact_ratio, round_whole, sum_and_count

__all__ = [
    "OPEN_END", "as_of_date", "birth_range", "days_between", "is_current", "valid_on",
    "year_of", "exact_ratio", "round_whole", "sum_and_count",
    
]
