"""Cleaning, rounding and exact summation of monetary amounts.

Amounts are stored with two decimal places and summed as whole cents, so totals do not depend on
row order. Cents are also stored as doubles, which are exact up to 90 trillion dollars. An extreme
price only reduces the precision of the totals that include it and does not fail the job. Arguments
are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding is a no-op.
_CENT_PRECISION_LIMIT = 2**46


def finite_or_null(amount: str) -> Column:
    """Replace NaN and infinite values with null. Spark would otherwise sort NaN above every number."""
    return F.expr(f"CASE WHEN abs({amount}) < double('Infinity') THEN {amount} END")


def round_to_cent(amount: str) -> Column:
    """Round the exact binary value to two decimal places, half to even, matching float formatting."""
    return F.expr(round_to_cent_sql(amount))


def round_to_cent_sql(amount: str) -> str:
    """Return the SQL expression for `round_to_cent`.

    Spark's `round` and `bround` use the shortest decimal representation, so they treat 2.675
    (actually 2.67499...) as a tie. Scaling by 100 is safe unless the product ends in exactly .5. In
    that case its rounding error breaks the tie, and splitting 100 into 64 + 32 + 4 recovers that error exactly.
    """
    value = f"({amount})"
    scaled = f"({value} * 100)"
    error = f"{value} * 64 - {scaled} + {value} * 32 + {value} * 4"
    return f"""CASE WHEN abs({value}) >= {_CENT_PRECISION_LIMIT} THEN {value}
                    WHEN abs({scaled} - rint({scaled})) = 0.5 THEN rint({scaled} + signum({error}) / 4) / 100
                    ELSE rint({scaled}) / 100 END"""


def cents(amount: str) -> Column:
    """Convert an amount with at most two decimal places to whole cents, normalizing -0 to 0."""
    return F.expr(cents_sql(amount))


def cents_sql(amount: str) -> str:
    """Return the SQL expression for `cents`."""
    return f"(rint(({amount}) * 100) + 0D)"


def cents_to_dollars(amount_cents: str) -> Column:
    """Convert cents to dollars as the nearest double."""
    return F.expr(f"({amount_cents}) / 100")


def total_cents(amount: str) -> Column:
    """Aggregate function: sum two-decimal amounts exactly in cents, ignoring nulls. Return 0 if there are no values."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0.0))


def exact_sum(amount: str) -> Column:
    """Aggregate function: return `total_cents` converted to dollars."""
    return total_cents(amount) / 100
