"""Reading numbers out of text columns.

The event export carries ids and lengths as text. Ids are compared as decimal
numbers, so ``'07'`` and ``'7.0'`` both mean user 7, while ``'anon-…'``,
``'n/a'`` and ``'undefined'`` mean nobody.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(38,9)"

# Plain decimal text: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def to_decimal(text: Column) -> Column:
    """Text as ``decimal(38,9)``, NULL when it is not a number."""
    return text.try_cast(DECIMAL)


def to_whole_id(text: Column) -> Column:
    """Text read as a decimal number, as a ``bigint`` id when it is whole.

    A fractional or out-of-range number can equal no integer id, so it maps to
    NULL. Joining on ``bigint`` instead of ``decimal(38,9)`` keeps hashing and
    sorting on the fast fixed-width path.
    """
    return whole_id_of(to_decimal(text))


def whole_id_of(number: Column) -> Column:
    """A decimal number as a ``bigint`` id when it is whole, else NULL."""
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def is_decimal_text(text: Column) -> Column:
    """True when the text is a plain decimal number (sign, digits, fraction)."""
    return text.rlike(DECIMAL_TEXT)


def strict_decimal(text: Column, what: str) -> Column:
    """Parse decimal text, failing the query on anything else.

    NULL stays NULL. Malformed text raises an error naming ``what`` instead of
    being dropped, because a silently skipped value would under-count totals.
    """
    return (
        F.when(text.isNull(), F.lit(None).cast(DECIMAL))
        .when(is_decimal_text(text), text.cast(DECIMAL))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: "), text)).cast(DECIMAL))
    )
