"""Business measures: derived kilos, days on hand, supply status, ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days in the commercial month used to turn monthly sell-out into a daily rate.
DAYS_PER_MONTH = 30
# Days on hand reported when there is stock but nothing was sold.
NO_SALES_DOH = 999.0

# Supply status labels: short (below one day), well supplied, over-stocked.
SHORT = "Falta"
WELL = "Bien"
OVER = "Sobre"


def derived_kilos(units: Column, weight: Column) -> Column:
    """units x unit weight, rounded half-even to 2 decimals.

    The product is exact, so that a tie such as 61 x 0.125 = 7.625 rounds to
    the even 7.62.  Whole units of a weight in whole grams, the usual case, are
    multiplied as whole numbers, which doubles hold exactly up to 2^53; anything
    else takes the slower decimal arithmetic.
    """
    grams = F.rint(weight * 1000)
    whole = ((F.rint(units) == units) & (F.abs(units) <= 1e6)
             & (grams / 1000 == weight) & (F.abs(weight) <= 1e4))
    exact = units.cast("decimal(24,8)") * weight.cast("decimal(24,8)")
    # adding 0 turns -0.0 into 0.0
    return F.when(whole, F.rint(units * grams / 10) / 100 + F.lit(0.0)).otherwise(F.bround(exact, 2).cast("double"))


def monthly_doh(closing: Column, sell_out: Column) -> Column:
    """Closing stock over monthly sell-out x 30; 999 when nothing sold."""
    return (F.when(sell_out > 0, closing / sell_out * DAYS_PER_MONTH)
            .otherwise(F.lit(NO_SALES_DOH)))


def daily_doh(closing: Column, sell_out: Column) -> Column:
    """As monthly_doh, but 0 when there is neither stock nor sales."""
    return (F.when(sell_out > 0, closing / sell_out * DAYS_PER_MONTH)
            .when(closing > 0, F.lit(NO_SALES_DOH))
            .otherwise(F.lit(0.0)))


def batch_status(doh: Column) -> Column:
    """Status of the monthly summary: <1 short, 1..7 well, >7 over, null well."""
    return (F.when(doh < 1, SHORT).when(doh <= 7, WELL).when(doh > 7, OVER)
            .otherwise(WELL))


def report_status(doh: Column) -> Column:
    """Status of the reports: <1 short, <=7 well, anything else (null too) over."""
    return F.when(doh < 1, SHORT).when(doh <= 7, WELL).otherwise(OVER)


def ratio_doh(stock: Column, daily_out: Column) -> Column:
    """Stock over daily sell-out; 999 with stock but no sales; 0 otherwise."""
    return (F.when(daily_out > 0, stock / daily_out)
            .when(stock > 0, F.lit(NO_SALES_DOH))
            .otherwise(F.lit(0.0)))


def sell_through(units_out: Column, units_in: Column) -> Column:
    """Sell-out units as a percentage of sell-in units, 0 without sell-in."""
    return F.when(units_in > 0, units_out / units_in * 100).otherwise(F.lit(0.0))


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))

