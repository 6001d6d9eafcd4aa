"""Tests for the CLI and the invariants shared by all of its jobs."""

import inspect

import pytest
from pyspark.sql import DataFrame

from tests.support import collect_rows
from wickline import cli
from wickline.sources.tables import read_table

BATCH_JOBS = [
    job
    for job in cli.discover_jobs().values()
    if inspect.signature(job).return_annotation is DataFrame
]


def test_job_parameters_are_parsed_as_typed_options():
    parse_args = cli.build_parser().parse_args
    dir_args = ["--data-dir", "in", "--output-dir", "out"]

    assert parse_args(["run_collector", *dir_args, "--symbols", " A, ,b "]).symbols == [
        "A",
        "b",
    ]
    assert parse_args(["walk_forward_tuning", *dir_args, "--depths", "1,3"]).depths == [
        1,
        3,
    ]
    scorer_args = parse_args(["run_scorer", *dir_args, "--high", "0.5", "--from-start"])
    assert (
        scorer_args.high,
        scorer_args.from_start,
        scorer_args.trigger,
        scorer_args.brokers,
    ) == (0.5, True, "1 minute", None)
    assert "trades_to_risk" in cli.build_parser().format_help()


def test_writes_job_output_to_result_dir(spark, small_tables, tmp_path):
    argv = [
        "ohlcv_candles",
        "--data-dir",
        small_tables,
        "--width",
        "3600",
        "--result-dir",
        str(tmp_path),
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    hourly_candles = collect_rows(read_table(spark, str(tmp_path), "ohlcv_candles"))
    assert hourly_candles
    assert all(
        row["interval_start"] % 3600 == 0 and row["low"] <= row["open"] <= row["high"]
        for row in hourly_candles
    )


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda job: job.__name__)
def test_job_handles_empty_tables(spark, empty_tables, job):
    assert [
        row
        for row in collect_rows(job(spark, empty_tables))
        if row.get("panel") != "kpi"
    ] == []
