"""Test the validation result for each kind of message. All payloads are synthetic."""

from datetime import UTC, datetime, time, timedelta

import pytest

from gallerypulse.operators.validation import REJECT_REASONS
from gallerypulse.plans.messages import (
    quarantine_rejects,
    open_quarantine_table,
    valid_events,
    validate_messages,
)
from gallerypulse.settings import Batching, Rules
from tests.builders import make_data_folder, with_midday_offset, messages, payload


def make_payloads_at(*times_of_day: str) -> list[bytes]:
    return [payload(at=f"2025-05-04T{time_of_day}") for time_of_day in times_of_day]


CASES = {
    None: [
        *(payload(site=site) for site in (0, 5, "0", "5", "005", "0" * 40)),
        *(payload(val=val) for val in range(5)),
        *(payload(val=-1, type=kind) for kind in (0, 1, 1.0, -0.0)),
        *(payload(type=ignored) for ignored in (None, 2, "garbage", True, [0], 1e300)),
        *make_payloads_at("08:45:00", "17:05:00", "18:15:00+02:00", "09:00:00+01:00"),
        b'{"val": 9, "at": "2025-W10-2T12", "site": "\\u0031", "val": 3, "battery": NaN}',
    ],
    "null_message": [None],
    "undecodable": [b"", b"{not json", b"\xff\xfe\x00", payload() + b" x"],
    "not_object": [b"[1, 2]", b'"text"', b"null"],
    "missing_field": [
        b"{}",
        b'{"at": 1, "site": 1}',
        b'{"AT": 1, "site": 1, "val": 1}',
    ],
    "bad_timestamp": [
        payload(at=text, val=9)
        for text in (
            "soon",
            "",
            None,
            20250304,
            "2025-13-45T10:00:00",
            "2025",
            " 2025-03-04T10",
        )
    ],
    "future": [
        *make_payloads_at("17:05:00.000001", "23:00:00", "12:00:00-06:00"),
        payload(at="2099-01-01T10"),
    ],
    "outside_hours": [
        *make_payloads_at("08:44:59.999999", "18:15:00.000001+02:00"),
        payload(at="2025-03-04"),
    ],
    "bad_val": [
        payload(val=val, site=9)
        for val in (
            -2,
            5,
            10**30,
            "3",
            "-1",
            2.5,
            3.0,
            None,
            [1],
            {},
            True,
            False,
            float("nan"),
        )
    ],
    "bad_type": [
        payload(val=-1),
        *(
            payload(val=-1, type=kind)
            for kind in (None, 2, -1, 0.5, 1e300, "0", [0], True, False)
        ),
    ],
    "site_bool": [payload(site=True), payload(site=False)],
    "site_not_numeric": [
        payload(site=site)
        for site in ("abc", "", " ", "-1", "1.5", " 1", "1\n", "+1", "²", "٣")
    ],
    "site_bad_type": [
        payload(site=site) for site in (1.0, 1.5, None, [1], {}, float("inf"))
    ],
    "site_out_of_range": [
        payload(site=site) for site in (-1, 6, "6", "99", 10**30, "9" * 30)
    ],
}


def get_reject_reasons(spark, folder, payloads, **settings) -> list[str | None]:
    source = make_data_folder(folder, kiosk_messages=messages(*payloads))
    rows = sorted(validate_messages(spark, source, **settings).collect())
    return [row.reject_reason for row in rows]


@pytest.fixture(scope="module")
def verdicts(spark, tmp_path_factory):
    payloads = [content for cases in CASES.values() for content in cases]
    reasons = get_reject_reasons(spark, tmp_path_factory.mktemp("cases"), payloads)
    return dict(zip(payloads, reasons, strict=True))


@pytest.mark.parametrize(
    ("content", "reason"),
    [(content, reason) for reason in CASES for content in CASES[reason]],
)
def test_reject_reason_is_first_failed_rule(verdicts, content, reason):
    assert verdicts[content] == reason


def test_cases_cover_all_reject_reasons():
    assert list(CASES) == [None, *REJECT_REASONS]


def test_valid_events_are_typed_and_ratings_have_no_request_type(spark, tmp_path):
    feed = messages(b"junk", payload(site="002", type=1), payload(val=-1, type=1.0))
    events = sorted(
        valid_events(spark, make_data_folder(tmp_path, kiosk_messages=feed)).collect()
    )
    assert [(row.site, row.val, row.request_type) for row in events] == [
        (2, 3, None),
        (1, -1, 1),
    ]


def test_future_check_defaults_to_current_time(spark, tmp_path):
    now = datetime.now(UTC)
    payloads = [
        payload(with_midday_offset(now + timedelta(minutes=minutes)))
        for minutes in (4, 30)
    ]
    assert get_reject_reasons(spark, tmp_path, payloads, rules=Rules()) == [
        None,
        "future",
    ]


def test_opening_hours_and_value_ranges_are_configurable(spark, tmp_path):
    rules = Rules(
        opens=time(6), closes=time(12), lowest_site=1, highest_site=20, highest_score=9
    )
    payloads = [
        *make_payloads_at("06:00", "12:00:01"),
        payload(site=20, val=9),
        payload(site=0),
    ]
    expected = [None, "outside_hours", None, "site_out_of_range"]
    assert get_reject_reasons(spark, tmp_path, payloads, rules=rules) == expected


@pytest.mark.parametrize(
    "make",
    [
        lambda: Rules(now=datetime(2025, 1, 1)),
        lambda: Rules(opens=time(19)),
        lambda: Rules(lowest_site=6),
        lambda: Batching(size=0),
        lambda: Batching(max_wait_seconds=0),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()


def test_quarantine_preserves_raw_payload_bytes(spark, tmp_path):
    rejected = [None, b"", b"\xff\xfe\x00", payload(val=9)]
    source = make_data_folder(
        tmp_path / "in", kiosk_messages=messages(*rejected, payload())
    )
    for _ in range(2):
        quarantine_rejects(spark, source, work_dir=str(tmp_path))
    quarantined = sorted(open_quarantine_table(spark, str(tmp_path)).read().collect())
    assert [row.payload for row in quarantined] == rejected
