"""Test routing, deduplication and data loss severity on handwritten batches."""

import pyarrow.parquet as pq

from gallerypulse.plans.presses import (
    route_presses,
    transform_presses,
    transform_archive,
)
from gallerypulse.schema import FACTS, RATING, REQUEST
from tests.builders import make_data_folder

TIME = "2025-03-04T12:00:00"


def test_press_is_assigned_first_matching_route(spark, tmp_path):
    expected = {
        (None, None, 0): ("no_button", None),
        (4, -7, 0): ("unknown_site", None),
        (None, 3, 0): ("unknown_site", None),
        (1, -2, 0): ("unknown_button", None),
        (1, 5, 0): ("unknown_rating", None),
        (1, -1, None): ("unknown_request", None),
        (1, -1, 3): ("unknown_request", None),
        (1, 3, 1): ("rating", 12),
        (1, -1, 1): ("request", 21),
    }
    source = make_data_folder(
        tmp_path, button_presses=[(0, None, *press) for press in expected]
    )
    assert {
        row[2:5]: row[5:] for row in route_presses(spark, source).collect()
    } == expected


def test_ratings_and_requests_are_separate_outputs(spark, tmp_path):
    rows = [
        (0, TIME, 1, 3, None),
        (0, "2025-03-04T13:00+01:00", 1, 3, 1),
        (1, TIME, 1, 3, None),
        (0, "soon", 2, -1, 0),
        (0, None, 2, -1, 0),
    ]
    transformed = transform_archive(
        spark, make_data_folder(tmp_path, button_presses=rows)
    )
    ratings_df = transformed.fact_rows(RATING).drop("time_at")
    assert sorted(ratings_df.collect()) == [(0, 1, 12), (1, 1, 12)]
    assert transformed.fact_rows(REQUEST).collect() == [(0, None, 2, 22)]


def test_empty_input_preserves_output_columns(spark, empty):
    for fact in FACTS:
        df = transform_archive(spark, empty).fact_rows(fact)
        assert (df.columns, df.collect()) == (fact.staging.columns, [])


def test_severity_thresholds_are_exclusive_and_severity_is_recorded(spark, tmp_path):
    expected = {
        0: "INFO",
        1: "WARNING",
        2: "WARNING",
        3: "ERROR",
        5: "ERROR",
        6: "CRITICAL",
    }
    rows = [
        (rows_lost, f"{TIME}.{n}", 4 if n < rows_lost else 1, 3, None)
        for rows_lost in expected
        for n in range(10)
    ]
    transform_presses(
        spark, make_data_folder(tmp_path / "in", button_presses=rows), str(tmp_path)
    )
    loss_report = pq.read_table(tmp_path / "transform_losses" / "v000001").to_pylist()
    assert {row["rows_lost"]: row["severity"] for row in loss_report} == expected
