"""Column expressions that read raw feed text into typed values.

Every function takes and returns a ``Column`` built only from Spark's own expressions, so
it runs inside whole-stage code generation, never fails a row, and does not depend on the
session time zone or ANSI setting.
"""

from feedforge.functions.parsing import (
    cast_amount,
    cast_int,
    normalize_status,
    parse_timestamp,
    reads_as_number,
    strip_blank,
    to_number,
    trim_label,
    utc_date,
)
from feedforge.functions.rules import (
    EXPECTATIONS,
    error_reason,
    expectation,
    missing_key,
    negative_amount,
)

__all__ = [
    "EXPECTATIONS",
    "cast_amount",
    "cast_int",
    "error_reason",
    "expectation",
    "missing_key",
    "negative_amount",
    "normalize_status",
    "parse_timestamp",
    "reads_as_number",
    "strip_blank",
    "to_number",
    "trim_label",
    "utc_date",
]
