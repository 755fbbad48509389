"""Parse ISO 8601 press timestamps.

Spark's timestamp cast does not follow ISO 8601: it accepts `2025` and named zones, and rejects
week dates and the basic format. Instead, a regex parses the text into a *timestamp parts* struct:
`day`, `clock` as the integer HHMMSSffffff, and `utc_offset` as the signed integer HHMMSS.
"""

from datetime import time

from gallerypulse.functions import utc
from gallerypulse.functions.expressions import let, struct
from gallerypulse.functions.patterns import extract_groups

_YEAR = r"(?!0000)\d\d\d\d"
_HOUR = r"(?<hour>[01]\d|2[0-3])"
_MINUTE = r"(?<minute>[0-5]\d)"
_SECOND = r"(?<second>[0-5]\d)(?:[.,](?<fraction>\d+))?"
_OFFSET_MINUTE = r"(?<offsetMinute>[0-5]\d)"
_MAX_OFFSET_HHMMSS = 18_00_00

_DATE = (
    rf"(?<year>{_YEAR})(?<dash>-?)"
    r"(?:(?<month>\d\d)\k<dash>(?<day>\d\d)|W(?<week>\d\d)(?:\k<dash>(?<weekday>[1-7]))?)"
)
_TIME = rf"{_HOUR}(?:(?<colon>:?){_MINUTE}(?:\k<colon>{_SECOND})?)?"
_OFFSET = (
    rf"Z|(?<offsetHour>[+-]\d\d)(?:(?<offsetColon>:?){_OFFSET_MINUTE}"
    r"(?:\k<offsetColon>(?<offsetSecond>[0-5]\d))?)?"
)
_CLOCK_DIGITS = "{hour}{minute}{second}{fraction}"

# The format that nearly all kiosks use, and the capture templates for `build_timestamp_parts`.
COMMON_FORMAT_PATTERN = (
    rf"(?<date>{_YEAR}-\d\d-\d\d)T{_HOUR}:{_MINUTE}:{_SECOND}"
    rf"(?:(?<offsetHour>[+-]\d\d):{_OFFSET_MINUTE}|Z?)"
)
COMMON_FORMAT_TEMPLATES = ("{date}", _CLOCK_DIGITS, "{offsetHour}{offsetMinute}")


def build_timestamp_parts(date_text: str, clock_digits: str, offset_digits: str) -> str:
    """Build a timestamp parts struct from captured groups, padding missing digits with zeros."""
    return struct(
        day=f"try_cast({date_text} AS DATE)",
        clock=f"bigint(rpad({clock_digits}, 12, '0'))",
        utc_offset=f"int(rpad({offset_digits}, 7, '0'))",
    )


def parse_timestamp_parts(text: str) -> str:
    """Parse text into timestamp parts. `day` is null if the text is not valid ISO 8601."""
    templates = [
        "{year}-{month}-{day}",
        "{week}{weekday}",
        _CLOCK_DIGITS,
        "{offsetHour}{offsetMinute}{offsetSecond}",
    ]
    parts = extract_groups(text, rf"{_DATE}(?:\D{_TIME}(?:{_OFFSET})?)?", templates)
    date_text = f"""CASE
        WHEN parts[1] != '' THEN {_week_date_to_date("left(parts[0], 4)", "parts[1]")}
        WHEN parts[0] != '--' THEN parts[0] END"""
    return let("parts", parts, build_timestamp_parts(date_text, "parts[2]", "parts[3]"))


def _week_date_to_date(year: str, week_and_day: str) -> str:
    """Convert an ISO week date to a date string, or null if the year has no such week."""
    week = f"int(left({week_and_day}, 2))"
    weekday = f"int(rpad({week_and_day}, 3, '1')) % 10"
    first_monday = f"trunc(make_date(int({year}), 1, 4), 'WEEK')"
    day = f"date_add({first_monday}, 7 * ({week} - 1) + {weekday} - 1)"
    return let(
        "d", day, f"IF(weekofyear(d) = {week} AND year(d) <= 9999, string(d), NULL)"
    )


def _hhmmss_to_seconds(hhmmss: str) -> str:
    return f"({hhmmss} DIV 10000 * 3600 + {hhmmss} DIV 100 % 100 * 60 + {hhmmss} % 100)"


def timestamp_from_parts(day: str, clock: str, utc_offset: str) -> str:
    """Build a timestamp from its parts, or null if `day` is null or the offset is out of range."""
    seconds = f"{_hhmmss_to_seconds(f'({clock} DIV 1000000)')} - {_hhmmss_to_seconds(utc_offset)}"
    micros = f"unix_date({day}) * {utc.to_micros(utc.DAY)} + ({seconds}) * 1000000 + {clock} % 1000000"
    return f"IF(abs({utc_offset}) <= {_MAX_OFFSET_HHMMSS}, timestamp_micros({micros}), NULL)"


def clock_literal(moment: time) -> str:
    """Format a time of day as an HHMMSSffffff literal comparable with the `clock` field."""
    return f"{moment:%H%M%S%f}L"


def format_time_of_day(clock: str) -> str:
    """Format a `clock` value as HH:MM:SS.ffffff."""
    text = f"lpad(string({clock}), 12, '0')"
    for position, separator in ((3, ":"), (6, ":"), (9, ".")):
        text = f"overlay({text}, '{separator}', {position}, 0)"
    return text
