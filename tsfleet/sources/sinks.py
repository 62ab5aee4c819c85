"""Sinks: write a table and hand back a DataFrame that reads it.

Reading the written files back cuts the lineage, so later stages start
from storage instead of recomputing the plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and return the written table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text with a header row.

    Padding spaces, quotes and line breaks are kept. NULL is an empty field and
    empty text a pair of quotes.
    """
    writer = df.write.mode(mode).option("header", True).option("sep", sep).option("quote", '"').option("escape", '"').option("lineSep", "\n")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_report(df: DataFrame, path: str, by: Sequence[str]) -> DataFrame:
    """Write a report table with one folder per value of ``by`` (for example measure and series)."""
    return write_parquet(df, path, partition_by=by)
