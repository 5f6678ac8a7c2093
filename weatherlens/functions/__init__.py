"""Column expressions shared by every job.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path rule of the city files: the text after the last '/', less a lower-case
# '.csv' extension and one trailing '_<digits>' file number.
CITY_FILE_PATTERN = r"/([^/]+?)(?:_\d+)?\.csv$"

# A decimal number, optionally signed and with an exponent, with surrounding spaces.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_DATE_ONLY = r"^\s*\d{4}-\d{2}-\d{2}\s*$"
_DATE_TIME = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*$"
_DATE_TIME_ZONE = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})\s*$"

SECONDS_PER_DAY = 86400
# Fixed offset of Indian Standard Time, UTC+05:30.
IST_OFFSET_SECONDS = 19800


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_key(c: Column | str) -> Column:
    """Join key of a city name: '%20' to space, capitalise each word, drop spaces.

    The rule is applied once per table; it is not idempotent ('NewDelhi' gives
    'Newdelhi').
    """
    spaced = F.replace(_col(c), F.lit("%20"), F.lit(" "))
    return F.replace(F.initcap(spaced), F.lit(" "), F.lit(""))


def city_from_path(path: Column | str) -> Column:
    """City of a source file path; '' when the path does not fit the file rule."""
    return city_key(F.regexp_extract(_col(path), CITY_FILE_PATTERN, 1))


def parse_instant(text: Column | str) -> Column:
    """Reading time as an instant: stated offsets are honoured, none means UTC.

    A full date `YYYY-MM-DD` is required. A time may follow after a space or
    `T`, with or without seconds and their fraction, and then a zone: `Z`,
    `+HH:MM` or `+HHMM`. The text is read by Spark's own timestamp cast, which
    rejects impossible dates and hours; anything else gives null. The result
    does not depend on the session time zone.
    """
    t = _col(text)
    # Most texts have one of three lengths, told apart without a pattern.
    plain = (F.length(t) == 19) & (F.substring(t, 5, 1) == "-") & (F.substring(t, 14, 1) == ":") & (F.substring(t, 17, 1) == ":")
    spelt = F.regexp_replace(F.trim(t), r"^(.{13}:\d{2})(?!:)", "$1:00")  # the cast wants seconds in front of a zone
    zoned = F.regexp_replace(spelt, r"([+-]\d{2})(\d{2})$", "$1:$2")
    text_utc = (
        F.when(plain, F.concat(t, F.lit("Z")))
        .when(F.rlike(t, F.lit(_DATE_ONLY)), F.concat(F.trim(t), F.lit("T00:00:00Z")))
        .when(F.rlike(t, F.lit(_DATE_TIME_ZONE)), zoned)
        .when(F.rlike(t, F.lit(_DATE_TIME)), F.concat(spelt, F.lit("Z")))
    )
    return text_utc.try_cast("timestamp")


def decimal_number(text: Column | str) -> Column:
    """A decimal number as a double, spaces around it allowed; any other text, also 'NaN' or '1.5f', gives null."""
    t = _col(text)
    return F.when(F.rlike(t, F.lit(DECIMAL_TEXT)), F.trim(t).try_cast("double"))


def day_of(instant: Column | str, offset_seconds: int = 0) -> Column:
    """Calendar day of an instant in a fixed zone given as seconds east of UTC."""
    secs = F.unix_seconds(_col(instant)) + F.lit(offset_seconds)
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def hour_of(instant: Column | str, offset_seconds: int = 0) -> Column:
    """Hour of day (0-23) of an instant in a fixed zone."""
    secs = F.unix_seconds(_col(instant)) + F.lit(offset_seconds)
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def season_of(month: Column | str) -> Column:
    """Indian season of a month; a null month falls to 'Post-Monsoon'."""
    m = _col(month)
    return (
        F.when(m.isin(12, 1, 2), "Winter")
        .when(m.isin(3, 4, 5), "Summer")
        .when(m.isin(6, 7, 8, 9), "Monsoon")
        .otherwise("Post-Monsoon")
    )


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = _col(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def is_number(c: Column | str) -> Column:
    """True for a non-null, non-NaN value."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def zero_if_missing(c: Column | str) -> Column:
    """Replace null and NaN with 0."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def days_in_year(year: Column | str) -> Column:
    """365 or 366."""
    y = _col(year)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365))


# Fixed-point arithmetic for measures. Readings carry a few decimals, so sums
# and means are taken exactly in millionths, with one rounding at the end;
# a group holding any value that is not such a short decimal (more decimals,
# NaN, infinity or a huge magnitude) falls back to plain floating point.
SCALE = 1_000_000
_MAX_EXACT = 1e6


def fixed_point(c: Column | str) -> Column:
    """The value in millionths as a long, or null when it is not a short finite decimal."""
    x = _col(c)
    scaled = x * F.lit(float(SCALE))
    r = F.rint(scaled)
    ok = is_finite(x) & (F.abs(x) < _MAX_EXACT) & (F.abs(scaled - r) < 1e-3)
    return F.when(ok, r.cast("long"))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: sum of non-null values, exact for short decimals."""
    x = _col(c)
    q = fixed_point(x)
    return F.when(F.count(x) == F.count(q), F.sum(q) / F.lit(float(SCALE))).otherwise(F.sum(x))


def exact_avg(c: Column | str) -> Column:
    """Aggregate: mean of non-null values, exact before its one final rounding for short decimals."""
    x = _col(c)
    q = fixed_point(x)
    exact = F.count(x) == F.count(q)
    return F.when(exact, F.try_divide(F.sum(q).cast("double"), F.count(x) * F.lit(float(SCALE)))).otherwise(F.avg(x))
