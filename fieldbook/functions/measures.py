"""Derived measures as null-safe column arithmetic.

Spark runs with ANSI semantics, where a division by zero or a bad cast
raises. These helpers use the ``try_`` forms so an undefined value becomes
null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distance in feet from the pitching rubber to home plate, and the factor that
# turns miles per hour into feet per second (rounded as the model expects).
MOUND_TO_PLATE_FT = 60.5
MPH_TO_FT_PER_S = 1.46667


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; null when den is 0 or either side is null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den, with 0 for an empty denominator."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def flight_time(speed: Column | str, extension: Column | str) -> Column:
    """Seconds from release to the plate: (60.5 - extension) / (mph * 1.46667)."""
    return F.try_divide(
        F.lit(MOUND_TO_PLATE_FT) - _c(extension),
        _c(speed) * F.lit(MPH_TO_FT_PER_S),
    )


def per_100(count: Column | str, total: Column | str) -> Column:
    """Events per 100 of a total."""
    return ratio(count, total) * F.lit(100.0)


def innings_from_thirds(ip: Column | str) -> Column:
    """Innings written in thirds notation (4.1 is 4 1/3) as true innings.

    The tenths digit counts outs, so 4.1 -> 4 + 1/3 and 4.2 -> 4 + 2/3.
    """
    v = _c(ip)
    whole = F.floor(v)
    outs = F.round((v - whole) * 10.0)
    return whole + outs / F.lit(3.0)


def to_number(text: Column | str) -> Column:
    """Numeric text to double; sentinels such as '--' and other bad text are null."""
    return _c(text).try_cast("double")


def us_date(text: Column | str) -> Column:
    """Unpadded month/day/year text (3/7/2023) to a date; bad text is null."""
    return F.try_to_date(_c(text), "M/d/yyyy")


def nan_to_null(col: Column | str) -> Column:
    """Floating NaN becomes SQL null, which every aggregate then skips."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def format_measure(col: Column | str, digits: int, scale: float = 1.0, suffix: str = "") -> Column:
    """Report text: the value times ``scale``, rounded half to even at ``digits``, then ``suffix`` (null stays null).

    Shares shown as percentages use ``scale=100, digits=1, suffix='%'``.
    """
    v = F.bround(_c(col).cast("double") * F.lit(scale), digits)
    return F.when(v.isNotNull(), F.concat(F.format_string(f"%.{digits}f", v), F.lit(suffix)))
