"""Jobs run again: on changed tables, in a new process, after a write that was cut off."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
import tempfile

import pytest

from delayscope.plans import history as H
from delayscope.plans import training as T


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _own_copy(source: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("order_items", "order_events"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_results_of_earlier_calls_stay_readable(spark, small, odd_dir):
    first = H.export_ground_truth(spark, small)
    n = first.count()
    H.export_ground_truth(spark, odd_dir)
    assert first.count() == n
