"""Handwritten tests for boundary values and ties that random data rarely covers."""

from datetime import timedelta

from gallerypulse.plans.kiosks import (
    debounce_presses,
    kiosk_clock_faults,
    kiosk_delivery_delay,
    kiosk_silences,
)
from gallerypulse.plans.reports import request_spike_days, weekly_top_exhibitions
from tests.builders import (
    DIMENSIONS,
    MICROSECOND,
    NOON,
    NOW,
    RATING_IDS,
    make_data_folder,
    payload,
)

TWO_DAYS = timedelta(hours=48)


def numbered(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def test_gap_of_exactly_two_days_is_not_reported(spark, tmp_path):
    arrivals = {
        "just in time": [NOW - 2 * TWO_DAYS, NOW - TWO_DAYS],
        "was silent": [NOW - TWO_DAYS - MICROSECOND, NOW],
        "still silent": [NOW - TWO_DAYS - MICROSECOND],
    }
    feed = numbered(
        [(kiosk, ts, None, None) for kiosk in arrivals for ts in arrivals[kiosk]]
    )
    gaps_df = kiosk_silences(spark, make_data_folder(tmp_path, kiosk_messages=feed))
    actual = gaps_df.selectExpr(
        "kiosk_key", "silent_to IS NULL", "silent_seconds"
    ).collect()
    assert sorted(actual) == [
        ("still silent", True, 172_800),
        ("was silent", False, 172_800),
    ]


def test_delay_percentile_ranks_round_up_and_five_minute_skew_is_tolerated(
    spark, tmp_path
):
    delays = [-300_000_001, -300_000_000, *range(3, 22)]
    feed = numbered(
        [("k", NOON + delay * MICROSECOND, payload(), None) for delay in delays]
    )
    actual = kiosk_delivery_delay(
        spark, make_data_folder(tmp_path, kiosk_messages=feed * 2)
    ).collect()
    assert actual == [("k", 21, -300_000_001, 11, 20, 21, 1)]


def test_each_injected_clock_fault_yields_one_interval_and_correction(spark, tmp_path):
    to_1970, to_2000 = (NOON - NOON.replace(year, 1, 1) for year in (1970, 2000))
    to_midnight = to_2000 + timedelta(hours=12)
    year_ahead = timedelta(days=-365)
    on_time, late = timedelta(0), timedelta(days=9)
    offsets = [
        to_1970,
        to_1970,
        to_2000,
        late,
        to_2000,
        on_time,
        to_2000,
        year_ahead,
        to_midnight,
    ]
    arrivals = [NOON + timedelta(minutes=minute) for minute in range(len(offsets))]
    feed = numbered(
        [("k", ts, payload(ts - offset), None) for ts, offset in zip(arrivals, offsets)]
    )
    faults_df = kiosk_clock_faults(
        spark, make_data_folder(tmp_path, kiosk_messages=feed * 2)
    )
    actual_df = faults_df.orderBy("started_at").drop(
        "kiosk_key", "started_at", "ended_at"
    )
    assert [
        (*row[:3], row.correction_us * MICROSECOND) for row in actual_df.collect()
    ] == [
        ("reset", 2, 2, to_1970),
        ("reset", 2, 2, to_2000),
        ("reset", 1, 1, to_2000),
        ("ahead", 1, 0, year_ahead),
        ("reset", 1, 0, to_midnight),
    ]


def test_suppressed_presses_do_not_reset_debounce_window(spark, tmp_path):
    press_times = [NOON + timedelta(seconds=second) for second in (0, 2, 4, 6, 7)]
    feed = numbered([("k", NOON, payload(ts), None) for ts in press_times])
    debounced_df = debounce_presses(
        spark, make_data_folder(tmp_path, kiosk_messages=feed)
    )
    actual = debounced_df.selectExpr("second(time_at)", "suppressed").collect()
    assert sorted(actual) == [(0, 1), (4, 1), (7, 0)]


def test_z_score_of_exactly_three_is_not_a_spike(spark, tmp_path):
    # Two requests on every other day give a mean of 1 and a standard deviation of 1.
    baseline = [NOON - timedelta(days=days) for days in range(2, 29, 2)] * 2
    requests = [
        (ts, n_today, 21) for n_today in (4, 5) for ts in baseline + [NOON] * n_today
    ]
    source = make_data_folder(tmp_path, exhibition_requests=numbered(requests))
    assert request_spike_days(spark, source).collect() == [(5, NOON.date(), 5, 1, 1, 4)]


def test_tied_means_rank_by_count_then_id(spark, tmp_path):
    counts = {1: 5, 2: 5, 3: 6, 4: 5, 5: 4}
    exhibitions = [
        (exhibition_id, *DIMENSIONS["exhibitions"][2][1:]) for exhibition_id in counts
    ]
    ratings = [
        (NOON, n, RATING_IDS[3 if n < 5 else 4])
        for n in counts
        for _ in range(counts[n])
    ]
    source = make_data_folder(
        tmp_path, exhibitions=exhibitions, exhibition_ratings=numbered(ratings)
    )
    ranked = (
        weekly_top_exhibitions(spark, source).select("place", "exhibition_id").collect()
    )
    assert sorted(ranked) == [(1, 3), (2, 1), (3, 2)]
