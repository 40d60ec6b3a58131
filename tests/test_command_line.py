"""The command-line entry runs a named query and the whole pipeline."""

import os
import tempfile

from jobmarket.__main__ import main
from tests.conftest import data_dir


def test_pipeline(spark):
    root, work = tempfile.mkdtemp(prefix="jobmarket-test-"), tempfile.mkdtemp(prefix="jobmarket-test-")
    assert main(["pipeline", "--input", data_dir("sf0.001"), "--publish", root, "--work", work], spark) == 0
    assert sorted(os.listdir(root)) == ["exports", "processed", "raw"]
