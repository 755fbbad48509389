"""Test CLI argument parsing and the end-to-end workflow from setup to reporting."""

import pyarrow.parquet as pq
import pytest

from gallerypulse.cli import build_parser, main
from tests.builders import write_feed_file, messages, payload

STREAM_ARGS = ["stream", "--topic", "t", "--warehouse", "w", "--work-dir", "d"]


def test_batching_defaults():
    options = build_parser().parse_args(STREAM_ARGS)
    assert (options.batch_size, options.max_wait) == (100, 5)


@pytest.mark.parametrize("option", ["--batch-size", "--max-wait"])
@pytest.mark.parametrize("value", ["0", "-1", "many"])
def test_rejects_invalid_batching_options(option, value):
    with pytest.raises(SystemExit):
        build_parser().parse_args([*STREAM_ARGS, option, value])


def test_stream_rejects_uninitialized_warehouse(spark, tmp_path):
    path_args = [
        f"--{name}={tmp_path}" for name in ("feed-folder", "warehouse", "work-dir")
    ]
    with pytest.raises(LookupError, match="has no table"):
        main(["stream", *path_args], spark)


def test_setup_stream_report_and_reset(spark, tmp_path):
    def run_cli(*args):
        main([*map(str, args), "--warehouse", str(tmp_path / "warehouse")], spark)

    def count_stored_presses(output) -> int:
        run_cli("run", "export_wide_facts", "--output", tmp_path / output)
        return pq.read_table(tmp_path / output).num_rows

    feed_args = ("--feed-folder", tmp_path / "feed", "--drain", "--work-dir")
    write_feed_file(
        tmp_path / "feed", messages(payload(), payload(val=-1, type=1), b"junk")
    )
    run_cli("setup", "--work-dir", tmp_path)
    run_cli("stream", *feed_args, tmp_path / "load")
    run_cli("stream", *feed_args, tmp_path / "load", "--compact")
    run_cli("compact")
    assert count_stored_presses("loaded") == 2

    run_cli("watch", "alerts", *feed_args, tmp_path / "watch")
    assert pq.read_table(tmp_path / "watch/alerts/v000001")[
        "floor_name"
    ].to_pylist() == ["Vault"]

    # The stream checkpoint survives a reset, so consumed messages are not reprocessed.
    run_cli("reset")
    run_cli("stream", *feed_args, tmp_path / "load")
    assert count_stored_presses("reset") == 0
