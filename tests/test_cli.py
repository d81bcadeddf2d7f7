"""Tests for the CLI argument parser."""

import pytest

from fitloom.cli import JOBS, build_parser
from fitloom.sources.outputs import read_table


def test_every_job_has_help(capsys):
    parser = build_parser()
    for job_name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out
