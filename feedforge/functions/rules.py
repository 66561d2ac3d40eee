"""Quality rules of the feed: the two reject predicates and the two named expectations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedforge.functions.parsing import to_number

MISSING_ID = "missing_transaction_id"
NEGATIVE_AMOUNT = "negative_amount"
REASON_SEPARATOR = "; "

# Named SQL rules a declarative Silver row must satisfy; a row failing any is dropped.
EXPECTATIONS = {
    "valid_transaction_id": "transaction_id IS NOT NULL AND trim(transaction_id) <> ''",
    "non_negative_amount": "amount IS NULL OR amount >= 0",
}


def missing_key(c: Column | str = "transaction_id") -> Column:
    """True when the id is NULL, empty, or only spaces; never NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.trim(col) == F.lit(""))


def negative_amount(c: Column | str = "amount") -> Column:
    """True when the raw amount reads as a number below zero; unreadable or NULL is false."""
    return F.coalesce(to_number(c) < F.lit(0), F.lit(False))


def error_reason(missing: Column, negative: Column) -> Column:
    """Names of the failed rules joined with '; ' in fixed order; '' when none failed."""
    return F.concat_ws(
        REASON_SEPARATOR,
        F.when(missing, F.lit(MISSING_ID)),
        F.when(negative, F.lit(NEGATIVE_AMOUNT)),
    )


def expectation(sql: str) -> Column:
    """A named rule as a never-NULL predicate: a NULL outcome counts as failed."""
    return F.coalesce(F.expr(sql), F.lit(False))
