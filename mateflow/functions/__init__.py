"""Column expressions shared by the jobs. All are built-in Spark expressions, so they run in codegen."""

from mateflow.functions.dates import completed_years, month_start, month_text, yyyymmdd, days_between
from mateflow.functions.measures import per_hectare, bounded_decimal
from mateflow.functions.text import canonical_role, char_length, fold_description, strip_ws

__all__ = [
    "completed_years", "month_start", "month_text", "yyyymmdd", "days_between",
    "per_hectare", "bounded_decimal",
    "canonical_role", "char_length", "fold_description", "strip_ws",
    
]
