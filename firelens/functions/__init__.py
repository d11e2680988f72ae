"""Column expressions shared by the operators.

All of these are built from ``pyspark.sql.functions``, so they run inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fire flag threshold on the 21 micron brightness temperature, kelvin.
FIRE_T21_KELVIN = 325.0
# Fill value written where a vegetation or weather band has no data.
SENTINEL = -9999.0
# Raw NDVI is stored as index x 10,000.
NDVI_SCALE = 0.0001

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons never treat NaN as a value (in Spark NaN > 325 is true)."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def fire_flag(t21: str | Column, threshold: float = FIRE_T21_KELVIN) -> Column:
    """1 if the brightness temperature is strictly above the threshold, 0 if not, NULL when masked (NULL or NaN)."""
    t = nan_to_null(t21)
    return F.when(t > F.lit(threshold), F.lit(1)).when(t.isNotNull(), F.lit(0))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed hours between two timestamps, as a double."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(float(MICROS_PER_HOUR))


def period_label(year: str | Column, month: str | Column) -> Column:
    """Zero-padded ``yyyy-MM`` month label."""
    return F.format_string("%04d-%02d", col_of(year), col_of(month))


def period_of_date(d: str | Column) -> Column:
    d = col_of(d)
    return period_label(F.year(d), F.month(d))


def month_bounds(year: str | Column, month: str | Column) -> tuple[Column, Column]:
    """First day of the month and first day of the next month (December rolls over)."""
    start = F.make_date(col_of(year), col_of(month), F.lit(1))
    return start, F.add_months(start, 1)


def trim_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, including tabs and carriage returns."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def normalise_satellite(c: str | Column) -> Column:
    """'  AQUA ' -> 'Aqua': trimmed, first letter upper case and the rest lower case."""
    s = F.lower(trim_space(c))
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 20))


def seeded_unit(seed: int, *cols: str | Column) -> Column:
    """Deterministic pseudo-random number in [0, 1) from a seed and row values.

    It depends only on the values, never on row order or partitioning, so a
    split or sample built on it is reproducible on any cluster layout.
    """
    h = F.xxhash64(F.lit(seed), *[col_of(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def seeded_key(seed: int, *cols: str | Column) -> Column:
    """Deterministic 64-bit sort key from a seed and row values."""
    return F.xxhash64(F.lit(seed), *[col_of(c) for c in cols])


# Heat-map colour stops: an intensity takes the first stop at or above it.
HEAT_STOPS = ((0.2, "blue"), (0.4, "cyan"), (0.6, "yellow"), (0.8, "orange"), (1.0, "red"))


def heat_band(intensity: str | Column, stops=HEAT_STOPS) -> Column:
    """Colour band of an intensity: the first stop whose value is at or above it."""
    i = col_of(intensity)
    expr = None
    for value, name in stops[:-1]:
        expr = F.when(i <= F.lit(value), F.lit(name)) if expr is None else expr.when(i <= F.lit(value), F.lit(name))
    return expr.otherwise(F.lit(stops[-1][1]))
