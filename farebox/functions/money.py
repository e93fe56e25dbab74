"""Money is stored as doubles but computed in decimals, so that sums do not depend on row order.

An amount that does not fit the decimal type is an *overflow* amount. It is tracked separately as a
double, so it is never lost and does not affect the precision of sums that exclude it.
"""

from __future__ import annotations

MONEY = "decimal(28,2)"


def to_decimal(amount: str) -> str:
    """Cast a double to decimal using its printed value; null on overflow."""
    return f"try_cast({amount} AS decimal(30,12))"


def overflow_amount(amount: str) -> str:
    """Return SQL for the amount if it is NaN or its magnitude is at least 10^18, else null."""
    return f"IF(abs({amount}) >= 1e18, {amount}, NULL)"


def as_double(decimal_expr: str, overflow_expr: str) -> str:
    """Cast a decimal to double and add its overflow amount, if any."""
    return f"(CAST({decimal_expr} AS double) + coalesce({overflow_expr}, 0))"


def round_to_cents(amount: str) -> str:
    """Round a decimal half up to cents."""
    return f"CAST(round({amount}, 2) AS {MONEY})"


def round_double_to_cents(amount: str) -> str:
    """Round a double's printed value half up to cents. Values too large to cast are unchanged."""
    return f"coalesce(CAST(try_cast({amount} AS {MONEY}) AS double), {amount})"


def apply_discount(gross: str, percent: str) -> str:
    """Discount `gross` and round to cents: 50% off 30.05 is 15.03. A null `percent` counts as 0."""
    return round_to_cents(
        f"CAST({gross} AS {MONEY}) * (100BD - coalesce({percent}, 0)) * 0.01"
    )


def split_sum(amount: str, weight: str | None = None) -> tuple[str, str]:
    """Return SQL for a double column's decimal and overflow sums, counting rows `weight` times."""
    decimal_expr = to_decimal(amount)
    overflow_expr = overflow_amount(amount)
    if weight:
        # Spark would reduce a direct product to six decimal places. Multiplying the integer and
        # fractional parts separately preserves the full scale.
        integer_part = f"CAST({weight} * floor({decimal_expr}) AS decimal(37,12))"
        decimal_expr = f"{integer_part} + {weight} * CAST({decimal_expr} - floor({decimal_expr}) AS decimal(13,12))"
        overflow_expr = f"{weight} * {overflow_expr}"
    return f"coalesce(sum({decimal_expr}), 0)", f"sum({overflow_expr})"


def exact_sum(amount: str, weight: str | None = None) -> str:
    """Combine both parts of `split_sum` into one double; 0 if there are no values to sum."""
    return as_double(*split_sum(amount, weight))
