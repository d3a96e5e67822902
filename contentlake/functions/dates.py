"""Date and timestamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_prefix(c: Column) -> Column:
    """The date written YYYY-MM-DD in the first ten characters; NULL when malformed."""
    written = F.left(c, F.lit(10))
    return F.when(written.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), written.try_cast("date"))


def strict_date_prefix(c: Column, what: str) -> Column:
    """The date written in the first ten characters; fails the job when malformed.

    The offset or time after the date is ignored (dates are taken as written, not
    converted to UTC). NULL input stays NULL.
    """
    d = date_prefix(c)
    return F.when(c.isNotNull() & d.isNull(), F.raise_error(F.concat(F.lit(f"malformed {what}: "), c))).otherwise(d)


# ISO 8601 as written by exports: a date, optionally a time with 'T' or a space,
# optional seconds and fraction, optional 'Z' or numeric offset.
_ISO = (
    r"\A(\d{4}-\d{2}-\d{2})"                   # 1 date
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?"  # 2 hh:mm, 3 :ss.fff
    r"(Z|[+-]\d{2}(?::?\d{2})?)?)?\z"           # 4 zone
)

# English month names, in calendar order, for 'Month D, YYYY' dates.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
_MONTH_DAY_YEAR = r"\A(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2}), ([0-9]{4})\z"


def parse_instant_utc(c: Column) -> Column:
    """Parse publication text into a UTC instant; NULL when it is not a known form.

    Accepts ISO 8601 (text without an offset is UTC) and 'Month D, YYYY' (midnight UTC).
    The normalised text always carries its zone, so the result does not depend on the
    session time zone.
    """
    date = F.regexp_extract(c, _ISO, 1)
    hm = F.regexp_extract(c, _ISO, 2)
    sec = F.regexp_extract(c, _ISO, 3)
    zone = F.regexp_extract(c, _ISO, 4)
    zone = (
        F.when(zone == "", F.lit("Z"))
        .when(zone == "Z", zone)
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
        .otherwise(zone)
    )
    time = F.when(hm == "", F.lit("00:00:00")).otherwise(
        F.concat(hm, F.when(sec == "", F.lit(":00")).otherwise(sec))
    )
    iso = F.when(c.rlike(_ISO), F.concat(date, F.lit("T"), time, zone).try_cast("timestamp"))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.regexp_extract(c, _MONTH_DAY_YEAR, 1))
    month_day = [F.lpad(part.cast("string"), 2, "0") for part in (month, F.regexp_extract(c, _MONTH_DAY_YEAR, 2))]
    mdy_date = F.concat_ws("-", F.regexp_extract(c, _MONTH_DAY_YEAR, 3), *month_day)
    mdy = F.when(c.rlike(_MONTH_DAY_YEAR), F.concat(mdy_date, F.lit("T00:00:00Z")).try_cast("timestamp"))
    return F.coalesce(iso, mdy)
