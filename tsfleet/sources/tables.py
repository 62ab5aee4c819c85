"""Readers: Parquet tables with declared schemas, and delimited text files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tsfleet.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, with the declared schema when one exists.

    A declared schema keeps the plan stable across files and lets Catalyst
    prune columns and push filters to the Parquet scan.
    """
    path = os.path.join(root, f"{name}.parquet")
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | None = None,
    header: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited text with a header row, ``,`` or ``;`` separated, quoted fields allowed.

    Pass a schema in production; without one the types are inferred, which
    costs an extra pass over the data. ``multiline`` allows line breaks inside
    quotes; each file is then read by one task. An empty field is NULL, a pair
    of quotes is empty text.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("quote", '"').option("escape", '"')
    # The parser returns this for empty fields; the default, empty text, would also match a pair of quotes.
    reader = reader.option("nullValue", "\0")
    if multiline:
        reader = reader.option("multiLine", True).option("lineSep", "\n")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
