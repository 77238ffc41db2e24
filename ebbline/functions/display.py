"""Number formatting for reports.

Numbers are rounded half to even on their exact value before formatting. Null is formatted as
'nan' and infinity as 'inf'. A negative number that rounds to zero keeps its sign.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient(numerator: str, denominator: str, decimals: int) -> Column:
    """Divide two integers and round using integer arithmetic. Return null if `denominator` is 0.

    Floating-point division would lose exact ties such as 1/40. Values too large to be exact use plain division.
    """
    dividend = f"abs(cast({numerator} AS decimal(30, 0)) * {10**decimals})"
    divisor = f"nullif(abs(cast({denominator} AS decimal(30, 0))), 0)"
    quotient = f"({dividend} DIV {divisor})"
    rounds_up = f"2 * ({dividend} % {divisor}) + {quotient} % 2 > {divisor}"
    sign = f"if(signum({numerator}) * signum({denominator}) < 0, -1D, 1D)"
    is_exact = f"abs({numerator}) < least(1e30, 1e16 * abs({denominator})) AND abs({denominator}) < 1e30"
    rounded = f"{sign} * ({quotient} + int({rounds_up})) / {10**decimals}"
    return F.expr(f"if({is_exact}, {rounded}, try_divide({numerator}, {denominator}))")


def round_ratio(ratio: str) -> Column:
    """Round a ratio that involves a square root to two decimal places.

    Casting to twelve decimal places first removes floating-point noise, which preserves exact ties.
    """
    rounded = f"double(bround(try_cast(abs({ratio}) AS decimal(38, 12)), 2))"
    return F.expr(f"coalesce(if({ratio} < 0, -1D, 1D) * {rounded}, {ratio})")


def _text(value: Column, pattern: str) -> Column:
    formatted = F.call_function("format_number", value, F.lit(pattern))
    return F.coalesce(
        F.replace(formatted, F.lit("\N{INFINITY}"), F.lit("inf")), F.lit("nan")
    )


def format_decimal(value: Column) -> Column:
    """Format with two decimal places and no thousands separator, e.g. '1234.50'."""
    return _text(value, "0.00")


def format_money(value: Column) -> Column:
    """Format as a dollar amount, e.g. '$-1,234.50'."""
    return F.concat(F.lit("$"), _text(value, "#,##0.00"))


def format_percent(value: Column) -> Column:
    """Format with one decimal place and a percent sign, e.g. '62.5%'."""
    return F.concat(_text(value, "0.0"), F.lit("%"))


def pnl_class(amount: str) -> Column:
    """Return the CSS class for an amount: 'profit' if positive, otherwise 'loss' (including null)."""
    return F.expr(f"if({amount} > 0, 'profit', 'loss')")
