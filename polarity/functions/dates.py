"""Column expressions that turn post date strings into times and calendar features.

Post dates look like ``Mon Apr 06 22:19:45 PDT 2024``. The zone word is deleted,
not applied, and the remaining wall-clock time is read as UTC. Hour, weekday and
calendar day are derived from epoch seconds, so they do not depend on the
session time zone and no daylight-saving gap can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ':' and two digits, then a space, an alphabetic zone word (possibly empty), a space and a digit.
ZONE_WORD_PATTERN = r"(?<=:\d\d) [A-Za-z]* (?=\d)"

WHITESPACE_RUN_PATTERN = r"[ \t\n\x0B\f\r]+"

# What is left after the weekday: month abbreviation, two-digit day, 24-hour time, year.
POST_DATE_FORMAT = "MMM dd HH:mm:ss yyyy"

MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# The usual post date. Its parts stand at fixed places, so it needs no formatter.
USUAL_DATE_PATTERN = (
    r"\A[A-Za-z]{3} (?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2}"
    r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?: [A-Za-z]*)? [1-9][0-9]{3}\z"
)

SECONDS_PER_DAY = 86400
# 1970-01-01 was a Thursday, day 5 when Sunday is 1.
EPOCH_WEEKDAY_OFFSET = 4


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_timezone(date: Column | str) -> Column:
    """Deletes the zone word between time and year, then collapses whitespace runs (no trim)."""
    no_zone = F.regexp_replace(_col(date), ZONE_WORD_PATTERN, " ")
    return F.regexp_replace(no_zone, WHITESPACE_RUN_PATTERN, " ")


def parse_post_date(date_no_zone: Column | str) -> Column:
    """Parses a zone-stripped post date into a timestamp, or NULL when it does not parse.

    The first four characters (weekday and space) are skipped unchecked and at most
    the next 24 are parsed; they must be exactly ``MMM dd HH:mm:ss yyyy`` naming a
    real calendar time. The explicit ``+0000`` pins the wall clock to UTC whatever
    the session time zone is.
    """
    piece = F.substring(_col(date_no_zone), 5, 24)
    # The format alone would also take years with a sign or a fifth digit.
    shaped = F.when(piece.rlike(r" [0-9]{4}\z"), piece)
    return F.try_to_timestamp(
        F.concat(shaped, F.lit(" +0000")), F.lit(POST_DATE_FORMAT + " Z")
    )


def post_time(date: Column | str) -> Column:
    """Zone stripping and parsing in one step.

    Dates of the usual form are put together as ISO times, which Spark parses several times
    faster than a pattern; all others take the two steps.
    """
    d = _col(date)
    month = F.lpad(((F.instr(F.lit(MONTHS), F.substring(d, 5, 3)) + 2) / 3).cast("int").cast("string"), 2, "0")
    iso = F.concat(F.right(d, F.lit(4)), F.lit("-"), month, F.lit("-"), F.substring(d, 9, 2), F.lit("T"), F.substring(d, 12, 8), F.lit("Z"))
    return F.when(d.rlike(USUAL_DATE_PATTERN), iso.try_cast("timestamp")).otherwise(parse_post_date(strip_timezone(d)))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0 to 23 of the UTC wall clock."""
    secs = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Day of week of the UTC wall clock, Sunday 1 to Saturday 7."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY)
    return (F.pmod(days + EPOCH_WEEKDAY_OFFSET, F.lit(7)) + 1).cast("int")


def utc_day(ts: Column | str) -> Column:
    """Calendar date of the UTC wall clock."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def whole_seconds(ts: Column | str) -> Column:
    """The timestamp cut to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(_col(ts)))


def default_timestamp(date: Column | str, fallback: Column) -> Column:
    """The parsed post date when one was sent, else ``fallback`` cut to whole seconds.

    A date that was sent but does not parse stays NULL; only a missing date falls back.
    ``fallback`` is typically the arrival time or a fixed as-of time.
    """
    return F.when(_col(date).isNull(), whole_seconds(fallback)).otherwise(post_time(date))
