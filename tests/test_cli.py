"""Tests for running the pipeline jobs through the command-line interface."""

import shutil

import pytest

from reviewmill.cli import main
from reviewmill.features import sql
from tests.support.compare import stored


@pytest.mark.usefixtures("spark")
def test_logs_name_of_failed_step(tmp_path, caplog):
    assert main(["etl", "silver", "--lake", str(tmp_path)]) == 1
    assert "Step silver failed" in caplog.text


def test_rejects_unknown_step(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main(["etl", "platinum", "--lake", str(tmp_path)])
