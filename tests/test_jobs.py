"""Jobs that write outputs: layout, order and refusal to overwrite."""

import datetime

import pytest

from nearvote.plans import  resumed_runs
from nearvote.sources.tables import table


def test_resumed_stages_hold_the_expected_lines(spark, tmp_path):
    # made-up runs: 1 stopped after its scores, 2 after its votes, and 3 before its first commit
    saved = {
        (1, "name_sd"): ["3_a\t0.5", "3_b\t0.25", "7_a\t0.75", "7_b\tx"], (1, "name_sd_sorted"): ["9\t1.0"],
        (2, "gfk_res"): ["1\t0.5\t2", "4\t0.625\t2", "5\t0.875\t1"], (3, "name_sd"): ["8_a\t0.5"],
    }
    rows = [(run, stage, i + 1, value) for (run, stage), values in saved.items() for i, value in enumerate(values)]
    lines = spark.createDataFrame(rows, "run_id bigint, stage string, line_no int, value string")
    done = [(1, "name_sd"), (2, "name_sd"), (2, "name_sd_sorted"), (2, "gfk_res")]
    at = datetime.datetime(2026, 3, 2)
    commits = spark.createDataFrame([(*d, at) for d in done], "run_id bigint, stage string, committed_at timestamp")
    resumed_runs.finish_runs(lines, commits, str(tmp_path / "store"))
    assert {tuple(r) for r in resumed_runs.stored_stage_rows(spark, str(tmp_path / "store")).collect()} == {
        (1, "name_sd_sorted", 1, "7", 0.75, None), (1, "name_sd_sorted", 2, "3", 0.5, None), (1, "name_sd_sorted", 3, "3", 0.25, None),
        (1, "gfk_res", 1, "3", 0.375, 2), (1, "gfk_res", 2, "7", 0.75, 1),
        (1, "last_res", 1, "3", None, None), (2, "last_res", 1, "4", None, None),
    }
