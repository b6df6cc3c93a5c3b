"""Scalar ``Column`` expressions.

All of them are built from native Spark functions, so they stay inside
whole-stage code generation and never call into Python per row.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order time layout accepted by the cleaning step: date, a space or 'T', time,
# then an optional fraction of 1 to 6 digits. No zone, no surrounding spaces.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Decimal text: optional sign, digits, optional fraction, optional exponent. An exponent beyond
# three digits gives 0 either way and is not cast, which could take seconds.
DECIMAL_TEXT_PATTERN = r"^[+-]?\d+(\.\d*)?([eE][+-]?0*\d{1,3})?\z"
# Decimal text that is zero whatever its exponent, or has a very small one.
ZERO_BY_EXPONENT_PATTERN = r"^[+-]?(0+(\.0*)?[eE][+-]?\d+|\d+(\.\d*)?[eE]-0*[1-9]\d{3,})\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal holding the given wall-clock time."""
    if isinstance(value, datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def utc_literal(value: datetime | str) -> Column:
    """A TIMESTAMP literal for an instant; naive values are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value.astimezone(timezone.utc))


def days_before(as_of: datetime, days: int) -> datetime:
    """``as_of`` minus whole 24-hour days, folded in Python so it reaches the scan."""
    return as_of - timedelta(days=days)


def safe_div(n: Column | str, d: Column | str) -> Column:
    """``n / d`` as a double, or 0 when ``d`` is 0 or null."""
    num, den = _col(n).cast("double"), _col(d).cast("double")
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def number_or_zero(c: Column | str, dtype: str) -> Column:
    """Lenient number: the value cast to ``dtype``, or 0 when it is null or unusable."""
    return F.coalesce(_col(c).try_cast(dtype), F.lit(0).cast(dtype))


def _decimal_text(c: Column | str, dtype: str) -> Column:
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast(dtype))


def unusable_decimal_text(c: Column | str, dtype: str) -> Column:
    """Whether :func:`parse_decimal_text` gives 0 because the value is null, no decimal text or
    too large, not because it is (or rounds to) zero."""
    rounds_to_zero = F.trim(_col(c)).rlike(ZERO_BY_EXPONENT_PATTERN)
    return _decimal_text(c, dtype).isNull() & ~F.coalesce(rounds_to_zero, F.lit(False))


def parse_decimal_text(c: Column | str, dtype: str) -> Column:
    """Decimal text to ``dtype``, rounded half up; anything else becomes 0.

    Accepts an optional sign, digits, an optional fraction and an optional
    exponent, with surrounding spaces ignored. NaN, Infinity, comma decimals,
    letters, empty text and values too large for ``dtype`` all become 0.
    """
    return F.coalesce(_decimal_text(c, dtype), F.lit(0).cast(dtype))


def parse_wallclock(c: Column | str) -> Column:
    """Order time text to TIMESTAMP_NTZ, or null when it is not a real calendar time."""
    text = _col(c)
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """Clip into ``[lo, hi]``; null stays null (``greatest`` alone would skip it)."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def elapsed_days(start: Column | str, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (negative when ``start`` is later)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def shifted_date(ts: Column | str, days: int = 0) -> Column:
    """Calendar date of ``ts`` moved forward by whole 24-hour days."""
    t = _col(ts)
    if days:
        t = t + F.make_dt_interval(F.lit(days))
    return F.to_date(t)


def local_instant(ts: Column | str, zone: str = "America/Sao_Paulo") -> Column:
    """Read a naive wall-clock time as local time in ``zone`` and return the instant. A time that
    the clocks show twice, or skip, when summer time ends or starts is read in standard time."""
    local = _col(ts).cast("timestamp")
    first = F.to_utc_timestamp(local, zone)
    second = first + F.make_dt_interval(F.lit(0), F.lit(1))
    return F.when(F.from_utc_timestamp(second, zone) == local, second).otherwise(first)


def display_date(ts: Column | str) -> Column:
    """Day/month/year text with leading zeros."""
    return F.date_format(_col(ts), "dd/MM/yyyy")


def contains_ci(c: Column | str, text: str) -> Column:
    """Case-insensitive literal substring test; null counts as empty text."""
    return F.lower(F.coalesce(_col(c), F.lit(""))).contains(F.lower(F.lit(text)))


def flag_list(flags: list[tuple[Column | str, str]], empty: str = "-") -> Column:
    """Labels of the true flags joined by single spaces, or ``empty`` when none is true."""
    parts = [F.when(_col(flag), F.lit(label)) for flag, label in flags]
    joined = F.concat_ws(" ", *parts)
    return F.coalesce(F.nullif(joined, F.lit("")), F.lit(empty))


def display_amount(c: Column | str, kind: str) -> Column:
    """Human-readable KPI text: money as ``R$ 1,234.50``, a percentage with one decimal,
    days with one decimal, or a plain count."""
    x = _col(c).cast("double")
    if kind == "money":
        return F.concat(F.when(x < 0, F.lit("-R$ ")).otherwise(F.lit("R$ ")), F.format_number(F.abs(x), 2))
    if kind == "percent":
        return F.concat(F.format_number(x, 1), F.lit("%"))
    if kind == "days":
        return F.concat(F.format_number(x, 1), F.lit(" dias"))
    return F.format_number(x, 0)
