"""Ingest jobs store exactly the reduced samples: one row per series and
instant, the highest seq (then greatest value) winning."""

import os

from pyspark.sql import functions as F

from compare import data_dir, diff, duck
from telemetra.plans import ingest
from telemetra.sources.history import read_history

STORED_HOST_SQL = """
SELECT metric, resource_type, job, instance, ts, max(struct_pack(s := seq, v := value)).v AS value,
       max(struct_pack(s := seq, v := value)).s AS seq
FROM ({q}) GROUP BY metric, resource_type, job, instance, ts
"""


def test_host_history_is_reduced_samples(spark, scratch):
    folder = data_dir("odd")
    path = os.path.join(scratch, "h")
    ingest.ingest_host_readings(spark, folder, history_path=path)
    got = read_history(spark, path).select("metric", "resource_type", "job", "instance", "ts", "value", "seq")
    assert diff(got, duck(folder), STORED_HOST_SQL.format(q=ingest.INGEST_HOST_READINGS_SQL)) is None


def test_process_history_is_reduced_samples(spark, scratch):
    folder = data_dir("odd")
    path = os.path.join(scratch, "p")
    ingest.ingest_process_readings(spark, folder, history_path=path, vanished_path=os.path.join(scratch, "v"))
    got = read_history(spark, path).select("metric", "resource_type", F.lit(None).cast("string").alias("job"),
                                           "instance", "ts", "value", "seq")
    sql = STORED_HOST_SQL.format(q="SELECT metric, resource_type, NULL::VARCHAR AS job, instance, ts, value, seq FROM ("
                                 + ingest.INGEST_PROCESS_READINGS_SQL + ")")
    assert diff(got, duck(folder), sql) is None


def test_side_outputs_never_replace_an_existing_folder(spark, scratch):
    import pytest
    folder = data_dir("sf0.001")
    taken = os.path.join(scratch, "taken")
    os.makedirs(taken)
    with open(os.path.join(taken, "keep.txt"), "w") as f:
        f.write("not ours\n")
    with pytest.raises(Exception):
        ingest.ingest_process_readings(spark, folder, history_path=os.path.join(scratch, "h"), vanished_path=taken)
    assert os.listdir(taken) == ["keep.txt"]
    assert not os.path.exists(os.path.join(scratch, "h"))
