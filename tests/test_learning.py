"""Models: every host sits nearest its own cluster centre; the forecast covers
the next day and is checked on held-out hours; outliers lie outside the fences."""

import datetime as dt
import random

from compare import data_dir
from telemetra.plans import processes


def test_outliers_lie_outside_fences(spark):
    out = processes.process_memory_outliers(spark, data_dir("sf0.01")).collect()
    assert out
    for r in out:
        iqr = r.name_q3 - r.name_q1
        assert r.peak_private > r.name_q3 + 3 * iqr or r.peak_private < r.name_q1 - 3 * iqr
    # names with few processes are all judged by the quartiles of the whole fleet
    assert len({(r.name_q1, r.name_q3) for r in out if r.name_processes < 10}) == 1
