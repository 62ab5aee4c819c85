"""Frame operators and the delimited-text source and sink on small rows built here."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tsfleet.operators import frames
from tsfleet.sources.sinks import write_csv
from tsfleet.sources.tables import read_csv


def _series(spark):
    rows = [("a", dt.date(2020, 1, d), float(d)) for d in range(1, 11)] + [("b", dt.date(2020, 1, 1), None), ("b", dt.date(2020, 1, 3), float("nan"))]
    return spark.createDataFrame(rows, "k string, d date, y double")


def test_slice_rows(spark):
    df = _series(spark)
    tail = frames.slice_rows(df, ["k"], "d", tail=3).where("k = 'a'").orderBy("d").collect()
    assert [r.y for r in tail] == [8.0, 9.0, 10.0]
    all_but = frames.slice_rows(df, ["k"], "d", stop=-5).where("k = 'a'").count()
    assert all_but == 5
    head_b = frames.slice_rows(df, ["k"], "d", head=1).where("k = 'b'").collect()
    assert len(head_b) == 1 and head_b[0].d == dt.date(2020, 1, 1)


def test_align_attach_append(spark):
    df = _series(spark)
    fc = spark.createDataFrame([("a", dt.date(2020, 1, 2), 2.5), ("a", dt.date(2020, 2, 1), 9.0)], "k string, d date, yhat double")
    assert frames.align(df, fc, ["k"], "d").count() == 1
    att = frames.attach(df, fc, ["k"], "d", ["yhat"])
    assert att.count() == df.count() and att.where(F.col("yhat").isNotNull()).count() == 1
    app = frames.append(df, fc)
    assert app.count() == df.count() + 2 and set(app.columns) == {"k", "d", "y", "yhat"}


def test_time_filter_and_drop_invalid(spark):
    df = _series(spark)
    assert frames.time_filter(df, "d", "2020-01-03", "2020-01-05").where("k = 'a'").count() == 3
    assert frames.time_filter(df, "d", "2020-01-03", "2020-01-05", closed="neither").where("k = 'a'").count() == 1
    kept = frames.drop_invalid(df, ["y"])
    assert kept.where("k = 'b'").count() == 0 and kept.count() == 10


def test_split_date_string(spark):
    df = spark.createDataFrame([("2015-11-02 00:00:00",), ("bad",)], "s string")
    out = {r.s: r for r in frames.split_date_string(df, "s").collect()}
    assert out["2015-11-02 00:00:00"].year == "2015" and out["2015-11-02 00:00:00"].month == 11
    assert out["2015-11-02 00:00:00"].day == "02 00:00:00"
    assert out["bad"].month is None


def test_csv_round_trip_with_semicolons(spark):
    df = _series(spark).where("k = 'a'")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "series")
    write_csv(df, path, sep=";")
    back = read_csv(spark, path, sep=";", schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
