"""Exact decimal rounding and calendar helpers.

Reports round half away from zero on exact values.  Every rounded quotient is
computed by integer division on DECIMAL(38,0) operands, so no floating-point or
intermediate rounding step can move a result by one unit in the last place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE_INT = T.DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(num: Column | str, den: Column | str, places: int,
                precision: int) -> Column:
    """round(num / den, places), half away from zero, as DECIMAL(precision, places).

    ``num`` and ``den`` are integers of any sign; the result is NULL when
    ``den`` is 0 or NULL.  Computed as
    ``sign(num * den) * ((2 * |num| * 10^places + |den|) div (2 * |den|)) / 10^places``.
    """
    n = _col(num).cast(WIDE_INT)
    d = _col(den).cast(WIDE_INT)
    scale = F.lit(10 ** places).cast(WIDE_INT)
    q = F.call_function("div", F.abs(n) * scale * 2 + F.abs(d), F.abs(d) * 2).cast(WIDE_INT)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(f"{10 ** -places:.{places}f}" if places else "1").cast(T.DecimalType(places + 1, places))
    return F.when(d != 0, (signed * unit).cast(T.DecimalType(precision, places)))


def ratio_pct(part: Column | str, whole: Column | str, places: int = 2,
              precision: int = 5) -> Column:
    """round(100 * part / whole, places) half away from zero; NULL when whole is 0."""
    return round_ratio(_col(part).cast(WIDE_INT) * 100, whole, places, precision)


def cents(amount: Column | str) -> Column:
    """A DECIMAL(_, 2) money value as an exact whole number of cents."""
    return (_col(amount) * 100).cast(WIDE_INT)


def mean_money(total: Column | str, count: Column | str, places: int = 2,
               precision: int = 14) -> Column:
    """round(total / count, places) for a money total; NULL when count is 0."""
    return round_ratio(cents(total), _col(count).cast(WIDE_INT) * 100, places, precision)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a zone-free timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


# DuckDB spellings of the same exact rounding, for the SQL statements that tests
# compare the Spark jobs with.  DuckDB divides decimals as doubles, so these use
# HUGEINT integer division too.
def sql_round_ratio(num: str, den: str, places: int) -> str:
    unit = f"{10 ** -places:.{places}f}" if places else "1"
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** places} "
            f"+ abs({d})) // (2 * abs({d}))) END)::DECIMAL(38,0) * {unit}")


def sql_pct(part: str, whole: str, places: int = 2) -> str:
    return sql_round_ratio(f"100 * ({part})", whole, places)


def sql_mean_money(total: str, count: str, places: int = 2) -> str:
    return sql_round_ratio(f"({total}) * 100", f"({count}) * 100", places)


def ntz(value) -> Column:
    """A zone-free timestamp literal from a Python date or datetime.

    Built from text, so the session time zone never shifts it.
    """
    import datetime as dt

    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")
