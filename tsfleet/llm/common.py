"""Helpers that the corpus operators share."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tsfleet.session import run_folder


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and return the written table.

    Later steps start from these files, so a lost executor costs no more than
    its own tasks, and a loop's plan doesn't grow from round to round.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with the columns that a step would replace under names of their own; see ``own_columns``."""
    return docs.withColumnsRenamed({n: f"_own_{n}" for n in names if n in docs.columns})


def own_columns(docs: DataFrame, *names: str) -> dict[str, Column]:
    """The columns of ``docs`` after ``set_aside(docs, *names)``, under their first names."""
    return {c: F.col(f"`_own_{c}`" if c in names else f"`{c}`").alias(c) for c in docs.columns}


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the repeated rows of an id; of differing rows with one id, the first text stays."""
    from pyspark.sql.window import Window

    w = Window.partitionBy("doc_id").orderBy("text")
    return docs.withColumn("_copy", F.row_number().over(w)).where("_copy = 1 or doc_id is null").drop("_copy")


def task_count(spark: SparkSession) -> int:
    """The number of partitions that a shuffle of this session makes."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
