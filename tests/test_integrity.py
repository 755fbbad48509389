"""Test that the constraint report on stored tables flags exactly the injected violations."""

from datetime import date, timedelta

from gallerypulse.plans.integrity import stored_constraint_report
from tests.builders import DIMENSIONS, MICROSECOND, NOON, NOW, make_data_folder

MAX_VALID_TIME = NOW + timedelta(minutes=5)


def test_report_counts_violating_rows_per_constraint(spark, tmp_path, empty):
    injected_rows = {
        "floors": [
            (104, "Cellar"),
            (105, "  "),
            (106, "x" * 11),
            (107, "x" * 10 + " "),
        ],
        "departments": [(203, None), (204, None)],
        "rating_kinds": [(11, 9, "nine")],
        "exhibitions": [(9, "Nine", 999, None, date(2025, 5, 5), None, "X9")],
        "exhibition_ratings": [
            (n, ts, 1, 12) for n, ts in enumerate([NOON] * 3 + [None] * 2)
        ],
        "exhibition_requests": [
            (1, MAX_VALID_TIME, 1, 99),
            (2, MAX_VALID_TIME + MICROSECOND, 1, 99),
        ],
    }
    tables = {
        name: DIMENSIONS.get(name, []) + rows for name, rows in injected_rows.items()
    }
    report = stored_constraint_report(
        spark, make_data_folder(tmp_path, **tables)
    ).collect()
    assert {row[:2]: row.n_rows for row in report if row.n_rows} == {
        ("floors", "floor_name repeats"): 2,
        ("floors", "floor_name is blank"): 1,
        ("floors", "floor_name is too long"): 1,
        ("departments", "department_name is missing"): 2,
        ("rating_kinds", "rating_id repeats"): 2,
        ("exhibitions", "floor_id is unknown"): 1,
        ("exhibitions", "exhibition_start_date is in the future"): 1,
        ("exhibition_ratings", "time_at, exhibition_id, rating_id repeats"): 3,
        ("exhibition_requests", "time_at is in the future"): 1,
        ("exhibition_requests", "request_id is unknown"): 2,
    }
    clean_report = stored_constraint_report(spark, empty).collect()
    assert sorted(clean_report) == sorted((*row[:2], 0) for row in report)
