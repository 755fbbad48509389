"""Test sketches, sampling and debouncing against exact results."""

import hashlib
import itertools
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from gallerypulse.plans import sketches
from gallerypulse.plans.kiosks import debounce_presses
from gallerypulse.plans.messages import sample_rejects
from tests.builders import make_data_folder, messages
from tests.support import run_sql, sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, samples) -> str:
    if request.param == "sample":
        return str(samples / "sf0.01")
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = run_sql(
        folder,
        """SELECT site, date_trunc('week', time_at)::DATE AS week_start, count(*),
                  count(DISTINCT (time_at, site, val, request_type)), count(DISTINCT kiosk_key)
           FROM {{valid_events}} GROUP BY ROLLUP (site, week_start) HAVING count(*) > 0""",
    )
    estimated = sorted_rows(sketches.approx_distinct_presses(spark, folder))
    for row, exact_row in zip(estimated, sorted_rows(exact), strict=True):
        assert row[:3] == exact_row[:3]
        assert row[3:] == pytest.approx(exact_row[3:], rel=0.04, abs=1)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, folder):
    exact = run_sql(
        folder,
        """SELECT site, date_trunc('week', received_at)::DATE, count(*),
                  list_sort(list(epoch_us(received_at) - epoch_us(time_at)))
           FROM {{valid_events}} WHERE received_at IS NOT NULL GROUP BY ALL""",
    )
    estimated = sorted_rows(sketches.approx_delay_quantiles(spark, folder))
    for row, (*group, delays) in zip(estimated, sorted_rows(exact), strict=True):
        assert list(row[:3]) == group
        for quantile, delay in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert delay in delays
            assert bisect_left(delays, delay) <= (quantile + 0.005) * len(delays) + 1
            assert bisect_right(delays, delay) >= (quantile - 0.005) * len(delays) - 1


def test_finds_frequent_payloads_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    payload_counts = {b"": 20_000, b"\xff stuck": 250, b"rare": 90}
    payloads = [
        *Counter(payload_counts).elements(),
        *(b"%d" % n for n in range(100_000)),
        None,
    ]
    source = make_data_folder(tmp_path, kiosk_messages=messages(*payloads))
    actual = {
        row[:2]: row[2:]
        for row in sketches.approx_frequent_payloads(spark, source).collect()
    }
    total = len(payloads) - 1
    assert actual == {
        (hashlib.sha256(content).hexdigest(), len(content)): (
            pytest.approx(count, abs=20),
            total,
        )
        for content, count in payload_counts.items()
        if count > 0.002 * total
    }


def test_payload_sketch_is_sized_from_frequency_threshold(spark, tmp_path):
    payloads = [b"%d" % n if n % 10_000 else b"rare" for n in range(120_000)]
    source = make_data_folder(tmp_path, kiosk_messages=messages(*payloads))
    actual = sketches.approx_frequent_payloads(spark, source, share=0.00008).collect()
    assert [(row.payload_bytes, row.estimated_rows) for row in actual] == [(4, 12)]
    with pytest.raises(ValueError, match="share"):
        sketches.approx_frequent_payloads(spark, source, share=1e-7)


def test_empty_feed_has_no_frequent_payloads(spark, empty):
    assert sketches.approx_frequent_payloads(spark, empty).collect() == []


def test_stored_rating_filter_has_no_false_negatives(spark, folder, tmp_path):
    exact = run_sql(
        folder,
        """SELECT time_at, exhibition_id, rating_id, count(exhibition_rating_id) > 0
           FROM rating_staging
           LEFT JOIN exhibition_ratings USING (time_at, exhibition_id, rating_id)
           WHERE time_at IS NOT NULL AND exhibition_id + rating_id IS NOT NULL GROUP BY ALL""",
    )
    estimated = sorted_rows(
        sketches.approx_already_stored(spark, folder, str(tmp_path))
    )
    confusion_matrix = Counter()
    for row, exact_row in zip(estimated, sorted_rows(exact), strict=True):
        assert row[:3] == exact_row[:3]
        confusion_matrix[exact_row[3], row[3]] += 1
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 5


def test_saved_filter_is_much_smaller_than_ratings_table(spark, samples, tmp_path):
    sketches.approx_already_stored(spark, str(samples / "sf0.01"), str(tmp_path))
    filter_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert (
        5 * filter_bytes
        < (samples / "sf0.01" / "exhibition_ratings.parquet").stat().st_size
    )


def test_sample_is_uniform_and_ignores_order_and_duplicates(spark, tmp_path):
    feed = messages(
        *[b"junk", b"[]", b"{}", None] * 500, *[b'{"at":1,"site":1,"val":1}'] * 3
    )
    variants = {"plain": feed, "stirred": feed[::-1] + feed[:100] * 20}
    sample, reordered_sample = (
        sorted(
            sample_rejects(
                spark, make_data_folder(tmp_path / name, kiosk_messages=rows)
            ).collect()
        )
        for name, rows in variants.items()
    )
    assert sample == reordered_sample
    sizes = Counter((row.reject_reason, row.reason_messages) for row in sample)
    assert sorted(sizes.values()) == [3, 20, 20, 20, 20]
    assert {size for _, size in sizes} == {3, 500}
    assert 800 < statistics.mean(row.message_id for row in sample[:-3]) < 1_200


def test_debouncing_matches_sequential_scan_per_kiosk(spark, cramped, folder, awkward):
    ordered = run_sql(
        folder,
        """SELECT DISTINCT kiosk_key, epoch_us(time_at), site, val, request_type
           FROM {{valid_events}} WHERE kiosk_key IS NOT NULL ORDER BY ALL""",
    )
    expected = []
    for _, presses in itertools.groupby(
        zip(*ordered.to_pydict().values()), lambda row: row[0]
    ):
        expected.append([*next(presses), 0])
        for press in presses:
            if press[1] - expected[-1][1] >= 3_000_000:
                expected.append([*press, 0])
            else:
                expected[-1][-1] += 1
    actual = sorted_rows(
        debounce_presses(cramped if folder == awkward else spark, folder)
    )
    assert Counter(actual) == Counter(map(tuple, expected))
