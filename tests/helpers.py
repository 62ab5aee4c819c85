import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["air_hourly", "air_daily", "air_archive","areas", "networks", "holidays", "weather_outlook", "interventions"]


def _connect(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def duck(root: str, sql: str) -> pd.DataFrame:
    return _connect(root).execute(sql).df()


def duck_types(root: str, sql: str) -> list[str]:
    return [str(t) for t in _connect(root).sql(sql).types]


# Spark simple type names and the DuckDB types that state the same values.
SAME_TYPE = {
    "double": {"DOUBLE"},
    "bigint": {"BIGINT"},
    "int": {"INTEGER"},
    "string": {"VARCHAR"},
    "date": {"DATE"},
    "timestamp_ntz": {"TIMESTAMP"},
    "boolean": {"BOOLEAN"},
}


def assert_types_match(spark_df, types: list[str]):
    got = [f.dataType.simpleString() for f in spark_df.schema.fields]
    bad = [(f.name, g, t) for f, g, t in zip(spark_df.schema.fields, got, types) if t not in SAME_TYPE.get(g, {g.upper()})]
    assert not bad, bad


def assert_frames_match(spark_df, expected: pd.DataFrame, keys, rtol=1e-9, atol=1e-9):
    from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

    date_cols = {f.name for f in spark_df.schema.fields if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))}
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    got = got.sort_values(keys).reset_index(drop=True)
    exp = expected.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        a, b = got[c], exp[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            b = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            assert np.array_equal(np.isnan(a), np.isnan(b)), c
            ok = np.isnan(a) | np.isclose(a, b, rtol=rtol, atol=atol)
            assert ok.all(), (c, a[~ok][:5], b[~ok][:5])
        elif pd.api.types.is_datetime64_any_dtype(b) or pd.api.types.is_datetime64_any_dtype(a) or c in date_cols:
            a = pd.to_datetime(a).to_numpy()
            b = pd.to_datetime(b).to_numpy()
            bad = ~((a == b) | (pd.isna(a) & pd.isna(b)))
            assert not bad.any(), (c, a[bad][:5], b[bad][:5])
        else:
            a = a.astype(str).to_numpy()
            b = b.astype(str).to_numpy()
            bad = a != b
            assert not bad.any(), (c, a[bad][:5], b[bad][:5])
