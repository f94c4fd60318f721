"""Tests for the command-line interface."""

from datetime import datetime
from inspect import signature

import pandas as pd
import pytest

from staycurve.catalog import get_all_jobs
from staycurve.cli import build_parser, main
from staycurve.forest.settings import ForestSettings


def test_every_job_is_a_subcommand():
    parser = build_parser()
    for name, job in get_all_jobs().items():
        store_args = (
            ["--store-dir", "kept"] if "store_dir" in signature(job).parameters else []
        )
        assert (
            parser.parse_args([name, "tables", "--output", "results", *store_args]).job
            == name
        )


def test_options_are_parsed_into_typed_values():
    command_line = (
        "tables --output out --as-of 2024-06-01 --depths 2,4 --forest seed=1,n_bins=8"
    )
    options = build_parser().parse_args(["forest_tuning", *command_line.split()])
    assert (options.as_of, options.depths) == (datetime(2024, 6, 1), [2, 4])
    assert options.forest == ForestSettings(seed=1, n_bins=8)


@pytest.mark.usefixtures("spark")
def test_job_writes_result_and_side_outputs(tiny_data, tmp_path):
    assert (
        main(["cohort_study", tiny_data, "--output", str(tmp_path), "--alpha", "1"])
        == 0
    )
    assert pd.read_parquet(tmp_path / "cohort_study").significant.tolist() == [True] * 4
    assert pd.read_parquet(tmp_path / "cohort_curves").cohort.nunique() == 8
    assert "usable" in set(pd.read_parquet(tmp_path / "label_counts").status)
    assert main(["cohort_study", tiny_data, "--output", str(tmp_path)]) == 1


@pytest.mark.usefixtures("spark")
def test_missing_source_logs_error_and_exits_nonzero(tmp_path, caplog):
    assert main(["kaplan_meier", str(tmp_path), "--output", str(tmp_path)]) == 1
    assert "restaurants is missing" in caplog.text
