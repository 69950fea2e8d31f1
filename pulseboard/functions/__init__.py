"""Column expressions of the pulse survey: text rules, hashing, scores and weeks.

Every function takes and returns a ``Column`` built from Spark's own functions,
so it stays inside whole-stage code generation and can be applied to a whole
table at once.
"""

from pulseboard.functions.calendar import iso_week_label, iso_year, ntz_literal, week_label, week_start
from pulseboard.functions.text import (
    company_of,
    company_prefix,
    is_demo_team,
    is_reserved_team,
    is_valid_email,
    is_valid_name,
    is_valid_workload,
    pseudonymize,
    random_token,
    strip_ws,
)

__all__ = [
    "company_of",
    "company_prefix",
    "is_demo_team",
    "is_reserved_team",
    "is_valid_email",
    "is_valid_name",
    "is_valid_workload",
    "iso_week_label",
    "iso_year",
    "ntz_literal",
    "pseudonymize",
    "random_token",
    "strip_ws",
    "week_label",
    "week_start",
]
