"""Share arithmetic on exact decimals with scale 9, so floating-point error cannot turn 50% into a majority."""

from __future__ import annotations

from decimal import Decimal

SHARE_TYPE = "decimal(18,9)"
HALF = Decimal("0.5")
MIN_SHARE = "0.000000001"
BILLION = 1_000_000_000

LOT_SCHEMA = f"src bigint, dst bigint, share {SHARE_TYPE}"
# Predicate for a valid lot. A null src, dst or share can make it evaluate to null rather than false.
IS_VALID_LOT = "src <> dst AND share BETWEEN 0 AND 1"

LOT_STATUS = """
    CASE WHEN src IS NULL OR dst IS NULL OR share IS NULL THEN 'incomplete'
         WHEN share < 0 OR share > 1 THEN 'out_of_range'
         WHEN src = dst THEN 'self'
         ELSE 'accepted' END"""

Threshold = Decimal | float | str


def cast_share(expression: object) -> str:
    """Return SQL that casts ``expression`` to ``SHARE_TYPE``; sums and differences widen the decimal precision."""
    return f"CAST({expression} AS {SHARE_TYPE})"


def total(expression: str, in_billionths: bool = False) -> str:
    """Return SQL for the exact sum of shares, or 0 if there are none.

    With ``in_billionths``, the result is the same, but the aggregation buffer holds a bigint instead of a wide decimal.
    """
    if in_billionths:
        return cast_share(
            f"coalesce(sum({to_billionths(cast_share(expression))}), 0) * {MIN_SHARE}"
        )
    return cast_share(f"coalesce(sum({expression}), 0)")


def to_billionths(expression: str) -> str:
    """Return SQL that converts a share to an integer number of billionths."""
    return f"bigint({expression} * {BILLION})"


def format_share(expression: str) -> str:
    """Return SQL that formats a non-negative share without an exponent or extra trailing zeros, e.g. 0.25 or 1.0."""
    integer_part = f"{to_billionths(expression)} DIV {BILLION}"
    fractional_part = f"lpad({to_billionths(expression)} % {BILLION}, 9, '0')"
    return f"concat({integer_part}, '.', left({fractional_part}, 1), trim(TRAILING '0' FROM substring({fractional_part}, 2)))"


def validate_threshold(threshold: Threshold) -> Decimal:
    """Validate the share that must be exceeded for control. Below 0.5, two holders could both control a company."""
    decimal_threshold = Decimal(str(threshold))
    if not HALF <= decimal_threshold < 1 or decimal_threshold % Decimal(MIN_SHARE):
        raise ValueError(
            f"threshold must be at least 0.5, below 1 and have at most nine places, not {threshold}"
        )
    return decimal_threshold
