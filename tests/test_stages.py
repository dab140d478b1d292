"""Tests for the end-to-end pipeline and the CLI."""

import numpy as np
import pytest
from tests.support import column
from weekahead import cli


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    return lambda job, data_dir, out_dir, *extra_args: cli.main(
        [job, f"--input={data_dir}", f"--output={out_dir}", *extra_args]
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
