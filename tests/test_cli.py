"""Test the command-line interface."""

import inspect
from datetime import datetime, timedelta, timezone

import pytest

from tests.support import assert_same_rows
from viewtide import cli
from viewtide.jobs import JOBS
from viewtide.sources.datasets import read_result


def test_every_job_has_a_command_with_all_its_options():
    parser = cli.build_parser()
    assert "collect_snapshots" in parser.format_help()
    for name, job in JOBS.items():
        options = vars(parser.parse_args([name, "data"]))
        assert options.keys() >= inspect.signature(job).parameters.keys() - {"spark"}


def test_options_are_typed_and_now_defaults_to_current_time():
    parse = cli.build_parser().parse_args
    assert parse(
        "video_window_metrics data --window-hours 2 3".split()
    ).window_hours == [2, 3]
    assert parse(["forecast_first_day_views", "data", "--no-train"]).train is False
    assert datetime.now(timezone.utc) - parse(["top_channels", "data"]).now < timedelta(
        minutes=1
    )


def test_save_writes_result_and_refuses_to_overwrite(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_path = str(tmp_path / "top")
    now = "2025-03-06T00:00:00Z"
    arguments = [
        "top_channels",
        sample_dir,
        "--now",
        now,
        "--limit",
        "3",
        "--save",
        output_path,
    ]
    cli.main(arguments)
    saved_df = spark.read.parquet(output_path)
    assert saved_df.count() == 3
    assert_same_rows(saved_df, JOBS["top_channels"](spark, sample_dir, now, limit=3))
    with pytest.raises(Exception, match="already exists"):
        cli.main(arguments)


def test_compacts_and_exports_table(spark, rough_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output_dir, report_dir, export_dir = (
        str(tmp_path / name) for name in ("live", "spent", "export")
    )
    JOBS["store_snapshot_stream"](spark, rough_dir, output_dir)
    channel_count = read_result(spark, output_dir, "channels").count()
    cli.main(["compact_table", output_dir, "channels", "--save", report_dir])
    assert spark.read.parquet(report_dir).count() == 2
    csv_args = ["--format", "csv", "--option", "header=true"]
    cli.main(["show_table", output_dir, "channels", "--save", export_dir, *csv_args])
    assert (
        spark.read.csv(export_dir, header=True).select("channel_id").count()
        == channel_count
    )


@pytest.mark.parametrize("arguments", [["top_channels"], ["compact_table", "nothing"]])
def test_user_error_exits_with_one_line_message(
    spark, tmp_path, monkeypatch, arguments
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    command, *extra_args = arguments
    with pytest.raises(SystemExit, match=f"viewtide {command}: .*channel_stats"):
        cli.main([command, str(tmp_path), *extra_args])
