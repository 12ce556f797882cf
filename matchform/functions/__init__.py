"""Column functions: parsing, calendar, identity and outcome expressions.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
Spark's native expressions, so they run inside whole-stage code generation and
never call back into Python.
"""

from matchform.functions.calendar import infer_season, iso_utc_text, utc_date, utc_micros
from matchform.functions.outcome import (
    clean_sheet_flag,
    goal_difference,
    match_points,
    outcome_flags,
    result_label,
)
from matchform.functions.parsing import (
    coerce_goals,
    coerce_strings,
    coerce_utc,
    parse_date_strict,
)

__all__ = [
    "clean_sheet_flag",
    "coerce_goals",
    "coerce_strings",
    "coerce_utc",
    "goal_difference",
    "infer_season",
    "iso_utc_text",
    "match_points",
    "outcome_flags",
    "parse_date_strict",
    "result_label",
    "utc_date",
    "utc_micros",
]
