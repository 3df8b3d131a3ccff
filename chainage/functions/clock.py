"""Date and time expressions for traffic counts and messages, independent of the session time zone and locale."""

# Ordered to match Spark's weekday(), where Monday = 0.
WEEKDAYS = (
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
)

MINUTES_PER_QUARTER_HOUR = 15
MINUTES_PER_HOUR = 60
HOURS_PER_DAY = 24
MINUTES_PER_DAY = HOURS_PER_DAY * MINUTES_PER_HOUR

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Predicate for traffic count rows with a non-null route, date and time.
HAS_ROUTE_AND_TIME = "linkid IS NOT NULL AND survey_date IS NOT NULL AND survey_hours IS NOT NULL AND survey_minute IS NOT NULL"

# A count row's time in minutes since the Unix epoch. This also normalizes 5:60, which some crews record for 6:00.
COUNT_EPOCH_MINUTE = f"(unix_date(survey_date) * {MINUTES_PER_DAY}L + survey_hours * {MINUTES_PER_HOUR}L + survey_minute)"

# Regex patterns for the local time and UTC offset of an ISO 8601 date-time.
_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?"
_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"


def epoch_minute_to_timestamp(epoch_minute: str) -> str:
    """Convert minutes since the Unix epoch to a timestamp."""
    return f"({EPOCH} + ({epoch_minute}) * INTERVAL 1 MINUTE)"


def to_utc_ntz(timestamp: str) -> str:
    """Convert a time-zone-aware timestamp to a UTC ``TIMESTAMP_NTZ``, as stored in the tables."""
    return f"({EPOCH} + unix_micros({timestamp}) * INTERVAL 1 MICROSECOND)"


def parse_iso_time(text: str) -> str:
    """Parse an ISO 8601 date-time to UTC, assuming UTC if it has no offset. Invalid input yields null."""
    with_offset = (
        rf"CASE WHEN {text} RLIKE r'\A{_LOCAL_TIME_PATTERN}(?:{_UTC_OFFSET_PATTERN})\z' THEN {text}"
        rf" WHEN {text} RLIKE r'\A{_LOCAL_TIME_PATTERN}\z' THEN {text} || 'Z' END"
    )
    # Spark's cast requires seconds before an offset, and a decimal point rather than a comma.
    normalized = rf"replace(regexp_replace({with_offset}, r'\A(.{{16}})(?!:)', '$1:00'), ',', '.')"
    return to_utc_ntz(f"try_cast({normalized} AS TIMESTAMP)")


def microseconds_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"bigint(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000000)"
