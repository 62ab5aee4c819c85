"""Exact histogram of document lengths in tokens, and what every context limit would keep."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tsfleet.llm.common import read_documents
from tsfleet.llm.encoding import KEPT_WORDS, encoder, tokenizer_path
from tsfleet.llm.workers import lean_encoding
from tsfleet.session import ship_package


def with_token_count(docs: DataFrame, tokenizer: str, text: str = "text", to: str = "n_tokens", kept_words: int = KEPT_WORDS) -> DataFrame:
    """``docs`` with the number of tokens of ``text`` as long; a null or empty text has none."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    @lean_encoding
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(tokenizer, kept_words).encode
        for texts in batches:
            yield pd.Series([len(encode(t)) // 4 for t in texts], dtype="int64")

    return docs.withColumn(to, count(F.col(text)))


def length_histogram(docs: DataFrame, tokenizer: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per group of ``by`` and length, with running sums over the lengths.

    Columns after ``by``: ``n_tokens``; ``n_docs`` of that length; ``docs_up_to``,
    documents no longer; ``tokens_up_to``, their tokens; ``docs_longer``;
    ``tokens_longer``; ``tokens_truncated``, what is left of the group's tokens
    when each document is cut at this length; ``quantile``, the share of
    documents no longer. Documents are summed up to lengths inside each task,
    so a group of any size moves one row per length. Repeated rows count each
    time, null groups form a group, and an empty table gives no rows.
    """
    keys = list(by)
    counted = with_token_count(docs.select(*keys, F.col("text").alias("_text")), tokenizer, "_text")
    hist = counted.groupBy(*keys, "n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    up = Window.partitionBy(*keys).orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    longer = Window.partitionBy(*keys).orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    return hist.select(
        *keys,
        "n_tokens",
        "n_docs",
        F.sum("n_docs").over(up).alias("docs_up_to"),
        F.sum(tokens).over(up).alias("tokens_up_to"),
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("docs_longer"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("tokens_longer"),
    ).select(
        "*",
        (F.col("tokens_up_to") + F.col("n_tokens") * F.col("docs_longer")).alias("tokens_truncated"),
        (F.col("docs_up_to") / (F.col("docs_up_to") + F.col("docs_longer"))).alias("quantile"),
    )


def at_limits(histogram: DataFrame, limits: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """What each context limit keeps, for any limits, from the histogram alone.

    One row per group and limit: ``n_docs``, ``docs_cut`` (longer than the
    limit), ``tokens`` and ``tokens_truncated``.
    """
    every = histogram.withColumn("context_limit", F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])))
    return every.groupBy(*by, "context_limit").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum(F.when(F.col("n_tokens") > F.col("context_limit"), F.col("n_docs")).otherwise(0)).alias("docs_cut"),
        F.sum(F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
        F.sum(F.least("n_tokens", "context_limit") * F.col("n_docs")).alias("tokens_truncated"),
    )


def document_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """The length histogram of every source and language of the corpus."""
    return length_histogram(read_documents(spark, root), tokenizer_path(), ["source", "lang"])
