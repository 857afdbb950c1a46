"""Column expressions shared by the jobs: day slices, status, weights, demographics,
free-text numbers, vendor matching and time rendering.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and are pushed into scans where Spark can do so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session status codes meaning "in treatment", compared as text.
ACTIVE_STATUS_LOW = "2"
ACTIVE_STATUS_HIGH = "4"

# Height assumed when the intake record has none, in centimetres.
DEFAULT_HEIGHT_CM = 177

# Target arterial blood flow sent with every telemetry record, in mL/min.
TARGET_ARTERIAL_BLOOD_FLOW = 220.0

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(day)


def day_start(day: dt.date | str) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal."""
    return F.lit(as_date(day)).cast("timestamp_ntz")


def on_day(ts: str | Column, day: dt.date | str) -> Column:
    """``ts`` falls on calendar day ``day`` (00:00:00 to 23:59:59.999999).

    Written as a half-open range on the raw column so Parquet can skip row groups.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    d = as_date(day)
    return (c >= F.lit(d).cast("timestamp_ntz")) & (
        c < F.lit(d + dt.timedelta(days=1)).cast("timestamp_ntz"))


def slice_day(df, ts: str, day: dt.date | str, partition_col: str = "day"):
    """Rows of ``df`` whose ``ts`` falls on ``day``.

    When the table is stored partitioned by day (a ``day`` column from
    ``day=YYYY-MM-DD`` folders), the same day is also required of that column,
    so Spark skips every other day's folder instead of only its row groups.
    """
    out = df.where(on_day(ts, day))
    if partition_col in df.columns:
        out = out.where(F.col(partition_col) == F.lit(as_date(day)))
    return out


def calendar_day(ts: str | Column) -> Column:
    """Calendar day of a zone-less timestamp (no zone shift)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def next_day_start(day: str | Column) -> Column:
    """Midnight after the calendar day held in a date column."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_add(c, 1).cast("timestamp_ntz")


def in_treatment(status: str | Column = "rcdstatus") -> Column:
    """Status between '2' and '4' inclusive in text order ('25' passes, '40' does not)."""
    c = F.col(status) if isinstance(status, str) else status
    return c.between(F.lit(ACTIVE_STATUS_LOW), F.lit(ACTIVE_STATUS_HIGH))


def net_weight(gross: str, *tares: str) -> Column:
    """Gross weight minus tares; a NULL tare counts as 0, a NULL gross gives NULL."""
    out = F.col(gross)
    for tare in tares:
        out = out - F.coalesce(F.col(tare), F.lit(0))
    return out


def gender_code(sex: str | Column = "sex") -> Column:
    """Sex code '1' to 0 and '2' to 1 after trimming; anything else NULL."""
    c = F.col(sex) if isinstance(sex, str) else sex
    n = F.trim(c).try_cast("int")
    return F.when(n == 1, F.lit(0)).when(n == 2, F.lit(1)).cast("int")


def age_years(birthday: str | Column, as_of: dt.date | str | Column) -> Column:
    """Completed years from ``birthday`` to ``as_of`` (a 29 February birthday
    completes its year on 1 March in common years)."""
    b = F.col(birthday) if isinstance(birthday, str) else birthday
    d = as_of if isinstance(as_of, Column) else F.lit(as_date(as_of))
    not_yet = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")


def height_m(cm: str | Column = "sexamheight") -> Column:
    """Height in metres, with a NULL height taken as the default height."""
    c = F.col(cm) if isinstance(cm, str) else cm
    return (F.coalesce(c, F.lit(DEFAULT_HEIGHT_CM)) / 100).cast("double")


def number_in_text(text: str | Column) -> Column:
    """The number left after deleting every character but ASCII digits and '.'.

    Nothing left, NULL input, or a remainder that is not one decimal number
    (such as '1.2.3') gives NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    kept = F.regexp_replace(c, "[^0-9.]", "")
    valid = kept.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(valid, kept.try_cast("decimal(18,6)"))


def number_in_text_status(text: str | Column) -> Column:
    """Why ``number_in_text`` gives what it gives: null, empty, invalid or ok."""
    c = F.col(text) if isinstance(text, str) else text
    kept = F.regexp_replace(c, "[^0-9.]", "")
    return (F.when(c.isNull(), F.lit("null"))
            .when(kept == "", F.lit("empty"))
            .when(number_in_text(c).isNull(), F.lit("invalid"))
            .otherwise(F.lit("ok")))


def vendor_match(machineid: str | Column, prefix: str) -> Column:
    """Machine id, upper-cased, starts with the upper-cased vendor prefix.

    NULL or empty machine ids never match; a leading space or another leading
    word does not match either.
    """
    c = F.col(machineid) if isinstance(machineid, str) else machineid
    return F.coalesce(
        (F.length(c) > 0) & F.upper(c).startswith(prefix.upper()), F.lit(False))


def format_local(ts: str | Column, zone: str = "UTC") -> Column:
    """A zone-less UTC timestamp rendered as local wall time 'yyyy-MM-dd HH:mm:ss'."""
    c = F.col(ts) if isinstance(ts, str) else ts
    local = c if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), c)
    # The text form of a zone-less timestamp is already 'yyyy-MM-dd HH:mm:ss[.f]';
    # cutting it avoids any round trip through the session time zone.
    return F.substring(local.cast("timestamp_ntz").cast("string"), 1, 19)


def ts_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.to_timestamp_ntz(F.lit(text))
