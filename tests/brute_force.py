"""Pure-Python reference parsers for JSON and timestamps, used to verify the Spark expressions."""

import json
import re
from datetime import UTC, date, datetime, time, timedelta

_DAY = re.compile(r"\d{4}(?:-\d\d-\d\d|\d{4}|-W\d\d(?:-\d)?|W\d\d\d?)", re.ASCII)
_CLOCK = r"\d\d(?::\d\d){0,2}|\d{4}|\d{6}"
_WITH_FRACTION = r"(?:\d\d:\d\d:\d\d|\d{6})[.,]\d+"
_TIME = re.compile(rf"\D({_WITH_FRACTION}|{_CLOCK})(?:Z|([+-])({_CLOCK}))?", re.ASCII)
_JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "float",
    str: "string",
    list: "array",
    dict: "object",
}


def parse_timestamp(text: str) -> tuple[int, str] | None:
    """Parse an ISO 8601 timestamp into epoch microseconds and local time of day.

    Tries every possible length for the date part, and returns None if none is valid.
    """
    for date_length in range(7, 11):
        time_match = _TIME.fullmatch(text[date_length:] or "T00")
        if not (time_match and _DAY.fullmatch(text[:date_length])):
            continue
        try:
            local_date, local_time = date.fromisoformat(
                text[:date_length]
            ), time.fromisoformat(time_match[1])
            offset = (
                datetime.combine(date.min, time.fromisoformat(time_match[3] or "00"))
                - datetime.min
            )
        except ValueError:
            continue
        if time_match[1] < "24" and offset <= timedelta(hours=18):
            since_epoch = datetime.combine(local_date, local_time, UTC) - datetime(
                1970, 1, 1, tzinfo=UTC
            )
            since_epoch += offset if time_match[2] == "-" else -offset
            return since_epoch // timedelta(microseconds=1), f"{local_time:%H:%M:%S.%f}"
    return None


def parse_json_object(payload: bytes | None) -> dict | str:
    """Return the decoded JSON object, or the rejection reason if the payload is not one."""
    if payload is None:
        return "null_message"
    try:
        document = json.loads(payload.decode())
    except ValueError:
        return "undecodable"
    return document if isinstance(document, dict) else "not_object"


def get_json_types(document: dict) -> dict[str, str]:
    return {name: _JSON_TYPE_NAMES[type(value)] for name, value in document.items()}
