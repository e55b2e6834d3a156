"""Round trips: rendered bodies parse back to the current values, process
labels parse back to their parts, assembled series explode back to samples."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from compare import data_dir
from telemetra import schemas
from telemetra.functions.labels import parse_process_label, process_label
from telemetra.operators import series as SR
from telemetra.operators.rows import distinct_rows
from telemetra.sources.tables import read_table


# names are made up for the test, including underscores, digits and spaces
names = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n"), max_size=30)


@settings(max_examples=25, deadline=None)
@given(name=names, pid=st.integers(0, 10**7), ct=st.one_of(st.just(0.0), st.floats(1e9, 2e9)),
       field=st.sampled_from(schemas.PROCESS_FIELDS))
def test_process_label_round_trip(spark, name, pid, ct, field):
    df = spark.createDataFrame([(name, pid, ct)], "n string, p long, c double")
    p = df.select(parse_process_label(process_label("n", "p", "c", field)).alias("x")).first().x
    assert (p.name, p.pid, p.create_time, p.field) == (name, pid, ct, field)


def test_assemble_then_explode(spark):
    s = read_table(spark, data_dir("odd"), "metric_samples")
    back = SR.explode_points(SR.assemble_series(s))
    a = distinct_rows(s).select("metric", "resource_type", "ts", "value", "seq")
    b = back.select("metric", "resource_type", "ts", "value", "seq")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
