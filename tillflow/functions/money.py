"""Exact money arithmetic on double amounts.

Amounts arrive as doubles with up to a few decimals. Summing doubles depends on
row order, so every money sum here is computed on decimals (the shortest
decimal text of each double, which is what was sent) and converted to double
once at the end. NaN and infinite amounts count as null.

Rounding comes in the two flavours the reports use: half away from zero
(``round``) for the batch report and half to even (``bround``) for the
dashboard, both applied to the exact decimal value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Holds amounts below 1e24, to twelve places. Their sums may reach 1e26.
MONEY = DecimalType(36, 12)
_TOTAL = DecimalType(38, 12)
# Sums to the place down to which a double holds whole numbers of ordinary size.
_IN_MICROS = DecimalType(38, 6)
_MICROS = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_or_null(c: str | Column = "amount") -> Column:
    """The double amount with NaN turned into null (max, min, ordering)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def money(c: str | Column = "amount") -> Column:
    """Amount as an exact decimal; NaN, infinity and amounts of 1e24 or more become null."""
    return _col(c).try_cast(MONEY)


def exact_sum(c: str | Column = "amount") -> Column:
    """Aggregate: exact decimal sum of the amounts, null when none is present."""
    return F.try_sum(money(c))


def or_zero(total: Column) -> Column:
    """An exact sum with null, the sum of no amounts, as zero."""
    return F.coalesce(total, F.lit(0).cast(_TOTAL))


def exact_count(c: str | Column = "amount") -> Column:
    """Aggregate: how many amounts take part in a sum (non-null, not NaN)."""
    return F.count(money(c))


def to_double(dec: Column) -> Column:
    """Decimal to the nearest double."""
    return dec.cast("double")


def mean_of(sum_dec: Column, count: Column) -> Column:
    """Mean as a double: the micro-unit sum over the micro-unit count.

    Both operands are integers held exactly in a double, so the one division
    rounds the exact quotient correctly. A sum with digits below a millionth is
    divided as it is. Null when the count is zero.
    """
    micros = sum_dec.try_cast(_IN_MICROS)
    num = F.try_multiply(micros, F.lit(_MICROS)).cast("double")
    den = (count * F.lit(_MICROS)).cast("double")
    return F.when(count > 0, F.when(micros.try_cast(_TOTAL) == sum_dec, num / den).otherwise(sum_dec.cast("double") / count))


def _mean_cents(sum_dec: Column, count: Column, half_even: bool) -> Column:
    """Size of the mean in whole cents by integer division on the exact sum.

    The mean plus half a cent, over one cent, is ``top / step`` with both whole
    numbers, so no intermediate quotient is rounded.
    """
    top = F.try_multiply(F.abs(sum_dec), F.lit(2_000_000)) + count * F.lit(10_000)
    step = F.nullif(count, F.lit(0)).cast("decimal(20,0)") * F.lit(20_000)
    cents = F.floor(F.try_divide(top - F.try_mod(top, step), step))
    if half_even:
        tie = (F.try_mod(top, step) == 0) & (cents % 2 == 1)
        cents = F.when(tie, cents - 1).otherwise(cents)
    return cents * F.when(sum_dec < 0, -1).otherwise(1)


def mean_half_up(sum_dec: Column, count: Column) -> Column:
    """Mean to two places, half away from zero, on the exact value; null without amounts."""
    return _mean_cents(sum_dec, count, half_even=False).cast("double") / F.lit(100.0)


def mean_half_even(sum_dec: Column, count: Column) -> Column:
    """Mean to two places, half to even, on the exact value; null without amounts."""
    return _mean_cents(sum_dec, count, half_even=True).cast("double") / F.lit(100.0)


def round_half_up(dec: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero, then give it as double."""
    return F.round(dec, places).cast("double")


def round_half_even(dec: Column, places: int = 2) -> Column:
    """Round a decimal half to even, then give it as double."""
    return F.bround(dec, places).cast("double")
