"""Date parsing, truncation and formatting in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported date formats: ISO (2021-03-04, with optional time and zone), month-first (3/4/2021)
# and full month name (March 4, 2021).
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = (
    rf"{_YEAR}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{{1,3}})?(?:Z|[+-]\d\d:\d\d)?)?"
)
_SLASHED_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_NAMED_DATE = (
    "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
    rf" \d\d?, {_YEAR}"
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def parse_date(text: Column) -> Column:
    """Parse `text` as a timestamp; null unless all of it is a valid date in a supported format."""
    numeric_date = F.regexp_extract(text, rf"^(?:{_ISO_DATE}|{_SLASHED_DATE})\z", 0)
    year_first = F.regexp_replace(numeric_date, f"^{_SLASHED_DATE}", "$3-$1-$2")
    with_time = F.regexp_replace(year_first, r"^[\d-]+\z", "$0T00:00:00")
    with_zone = F.regexp_replace(with_time, r"[T ][\d:.]+\z", "$0Z")
    month_name_ts = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit("MMMM d, yyyy X")
    )
    return F.coalesce(
        with_zone.try_cast("timestamp"),
        F.when(text.rlike(rf"^{_NAMED_DATE}\z"), month_name_ts),
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of `instant`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate `instant` to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(instant) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)


def iso_text(instant: Column | str) -> Column:
    """Format `instant` as ISO 8601, truncated to milliseconds (2021-03-04T05:06:07.000Z).

    Null becomes an empty string.
    """
    # Unlike date_format, to_csv accepts an explicit time zone.
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"}
    return F.to_csv(F.struct(instant), options)
