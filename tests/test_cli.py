"""Tests for the command-line interface."""

import json

import pytest

from duebook.cli import build_parser, main
from tests.support import values


def test_runs_job_with_job_specific_options(spark, inputs, output_dir, tmp_path):
    inputs.add("prior_report", {"run_date": "2024-03-05", "colend_ratio": "80:20"})
    policy_path = tmp_path / "policy.json"
    policy_path.write_text(
        json.dumps({"colending_pool": "80:20", "deep_labels": ["H=OTR"]})
    )
    options = [
        "--output-dir",
        output_dir,
        "--run-date",
        "2024-03-05",
        "--policy",
        str(policy_path),
    ]

    main(["daily_report", inputs.path, *options, "--save", f"{tmp_path}/result"])
    for path in (f"{output_dir}/report/run_date=2024-03-05", f"{tmp_path}/result"):
        assert values(spark.read.parquet(path), "contract_id", "new_opening") == [
            ("CL1", 27)
        ]


def test_invalid_input_exits_with_error_message(spark, inputs):
    with pytest.raises(SystemExit, match="the manifest does not list 2024-06-24"):
        main(["run_inputs", inputs.path, "--run-date", "2024-06-24"])


def test_run_date_and_output_dir_are_required(capsys):
    with pytest.raises(SystemExit):
        main(["daily_report", "loans"])
    assert "required: --output-dir, --run-date" in capsys.readouterr().err


def test_help_lists_job_descriptions_and_excludes_helpers():
    help_text = build_parser().format_help()
    assert "Publish one day's resolution report" in help_text
    assert "correct_reports" in help_text and "stream_table" not in help_text
