"""Samples documents so that sources, languages and topics take their target shares of the tokens."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tsfleet.llm.common import own_columns, read_documents, set_aside, written
from tsfleet.llm.encoding import KEPT_WORDS, tokenizer_path
from tsfleet.llm.token_counts import with_token_count

#: Combinations of labels that the driver fits itself, which is faster; Spark fits larger tables.
DRIVER_CELLS = 200_000
#: Columns that sampling adds.
ADDED = ("probability", "missed_share", "sampled")


def text_form(text: Column) -> Column:
    """A topic for corpora without topic labels: how the text is laid out."""
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return F.when(F.coalesce(F.length(text), F.lit(0)) < 1000, "note").when(F.length(text) / lines < 200, "list").otherwise("prose")


def smoothed_shares(cells: pd.DataFrame, column: str, exponent: float) -> dict[str, float]:
    """Target shares of a column's values: their token shares to the power ``exponent``, scaled to 1."""
    tokens = cells.groupby(column)["tokens"].sum()
    raised = tokens[tokens > 0] ** exponent
    return (raised / raised.sum()).to_dict()


def rake(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float]], rounds: int = 200, tolerance: float = 1e-9) -> np.ndarray:
    """Weights for the cells' tokens whose sums match every target share, by iterative proportional fitting.

    Values without a target get weight 0. Targets of values that no cell has
    are left out and the others scaled up.
    """
    weight = np.ones(len(cells))
    tokens = cells["tokens"].to_numpy(float)
    codes = {}
    for column, shares in targets.items():
        values, names = pd.factorize(cells[column])
        goal = np.array([float(shares.get(v, 0.0)) for v in names])
        codes[column] = values, goal / goal.sum() if goal.sum() else goal
    for _ in range(rounds):
        moved = 0.0
        for values, goal in codes.values():
            now = np.bincount(values, weight * tokens, minlength=len(goal))
            factor = np.divide(goal * now.sum(), now, out=np.zeros_like(goal), where=now > 0)
            moved = max(moved, float(np.abs(factor[now > 0] - 1).max(initial=0.0)))
            weight = weight * factor[values]
        if moved < tolerance:
            break
    return weight


def rake_by_spark(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | None], exponent: float, rounds: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """``cells`` with the ``weight`` that ``rake`` gives them, for tables of any size.

    A weight is the product of one factor for each label, and only the factors
    are written anew. Columns without targets get their smoothed shares.
    """
    spark = cells.sparkSession
    filled = cells.where("tokens > 0")
    goals, factors = {}, {}
    for k, shares in targets.items():
        goal = filled.groupBy(k).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("_goal"))
        if shares:
            wanted = spark.createDataFrame([(v, float(s)) for v, s in shares.items() if s > 0], f"`{k}` string, _goal double")
            goal = wanted.join(goal.select(k), k)
        goal = written(goal, "goals")
        total = goal.agg(F.sum("_goal")).first()[0]
        goals[k] = goal.withColumn("_goal", F.col("_goal") / F.lit(total))
        factors[k] = goal.select(k, F.lit(1.0).alias(f"_factor{k}"))

    def weighted(table: DataFrame, names: Sequence[str], how: str) -> tuple[DataFrame, Column]:
        product = F.lit(1.0)
        for k in names:
            table, product = table.join(factors[k], k, how), product * F.col(f"`_factor{k}`")
        return table, product

    for _ in range(rounds):
        moved = 0.0
        for k in targets:
            table, others = weighted(filled, [o for o in targets if o != k], "inner")
            now = table.groupBy(k).agg(F.sum(F.col("tokens") * others).alias("_now"))
            factor = F.col("_goal") / F.col("_now")
            step = goals[k].join(now, k).join(factors[k], k).select(k, factor.alias(f"_factor{k}"), F.abs(factor / F.col(f"`_factor{k}`") - 1).alias("_moved"))
            step = written(step, "factors")
            moved = max(moved, step.agg(F.max("_moved")).first()[0] or 0.0)
            factors[k] = step.drop("_moved")
        if moved < tolerance:
            break
    table, product = weighted(cells, list(targets), "left")
    return table.select(*cells.columns, F.coalesce(product, F.lit(0.0)).alias("weight"))


def scarce_level(above: Callable[[float], tuple[float, float]], missed: float) -> float:
    """The weight from which combinations count as scarce and are kept whole.

    It is the smallest one at which the tokens that scarce combinations lack
    make up at most the share ``missed`` of the wanted sample. ``above`` gives
    the weighted and the plain sum of the tokens whose weight is over a level.
    """
    level, (total, _) = 0.0, above(0.0)
    while True:
        # The lack falls as a convex line of straight pieces, so Newton's steps end on the level itself.
        wanted, tokens = above(level)
        higher = (wanted - missed * total) / tokens if tokens else level
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def labelled(docs: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """``docs`` with the values of ``columns`` as strings, named ``_mix_<name>``.

    Nulls become ``(null)``.
    """
    return docs.withColumns({f"_mix_{name}": F.coalesce(value.cast("string"), F.lit("(null)")) for name, value in columns.items()})


def calibrated(
    counted: DataFrame, names: Sequence[str], targets: Mapping[str, Mapping[str, float]] | None = None, exponent: float = 0.9, missed: float = 0.01
) -> DataFrame:
    """One row per combination of labels: its tokens, documents, ``probability`` and ``missed_share``.

    ``counted`` has the labels of ``labelled`` and ``n_tokens``. ``targets`` maps
    a name to the wanted share of each of its values; names without a target
    keep their present shares raised to ``exponent``, which lifts rare values.
    Combinations too scarce for their share are kept whole, and ``missed_share``
    is what each lacks, as a share of the wanted sample. The sample is the
    largest one in which that sums to at most ``missed``, so its size follows
    from the bulk of the tokens and not from the rarest label. The driver fits the bounded table of combinations, never documents.
    """
    keys = [f"_mix_{n}" for n in names]
    cells = written(counted.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("n_docs")), "combinations")
    shares = {k: (targets or {}).get(n) for k, n in zip(keys, names, strict=True)}
    if cells.count() <= DRIVER_CELLS:
        few = cells.toPandas()
        tokens = few["tokens"].to_numpy(float)
        few["weight"] = weight = rake(few, {k: s or smoothed_shares(few, k, exponent) for k, s in shares.items()})
        cells = cells.sparkSession.createDataFrame(few, StructType([*cells.schema.fields, StructField("weight", DoubleType())]))

        def above(level: float) -> tuple[float, float]:
            over = weight > level
            return float(tokens[over] @ weight[over]), float(tokens[over].sum())

    else:
        cells = written(rake_by_spark(cells, shares, exponent), "weights")

        def above(level: float) -> tuple[float, float]:
            sums = cells.where(F.col("weight") > level).agg(F.sum(F.col("tokens") * F.col("weight")), F.sum("tokens")).first()
            return sums[0] or 0.0, float(sums[1] or 0)

    level, total = scarce_level(above, missed), above(0.0)[0]
    # Documents without tokens change no share, so they are kept.
    probability = F.when(F.col("tokens") == 0, 1.0).otherwise(F.least(F.col("weight") / level, F.lit(1.0)) if level else F.lit(0.0))
    lack = F.col("tokens") * F.greatest(F.col("weight") - level, F.lit(0.0)) / total if total else F.lit(0.0)
    # Read from files, the table has a known size, by which Spark chooses how to join it.
    return written(cells.select(*keys, "tokens", "n_docs", probability.alias("probability"), lack.alias("missed_share")), "probabilities")


def sampled(docs: DataFrame, cells: DataFrame, names: Sequence[str], seed: int = 0) -> DataFrame:
    """``docs`` with ``probability``, ``missed_share`` and ``sampled``, drawn from the id, so a rerun draws the same documents.

    Rows that repeat an id are kept or dropped together, and null ids count as one id.
    """
    keys = [f"_mix_{n}" for n in names]
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    chosen = docs.drop(*ADDED).join(cells.select(*keys, "probability", "missed_share"), keys, "left")
    return chosen.withColumn("sampled", draw < F.col("probability"))


def corpus_columns() -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": text_form(F.col("text"))}


def mixed_documents(docs: DataFrame, tokenizer: str, seed: int = 0, kept_words: int = KEPT_WORDS) -> DataFrame:
    """The documents that the sample keeps, with their own columns.

    The text is read twice, to count tokens and to choose. It is shuffled only
    if the table of label combinations is too large to broadcast.
    """
    columns = corpus_columns()
    marked = labelled(set_aside(docs, *ADDED), columns)
    counted = with_token_count(marked.select(*[f"_mix_{n}" for n in columns], F.col("text").alias("_text")), tokenizer, "_text", kept_words=kept_words)
    chosen = sampled(marked, calibrated(counted, list(columns)), list(columns), seed)
    return chosen.where("sampled").select(*own_columns(docs, *ADDED).values())


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Each document's labels, tokens, sampling probability, what its labels lack of their share, and whether the sample keeps it."""
    columns = corpus_columns()
    marked = labelled(read_documents(spark, root), columns)
    labels = [F.col(f"_mix_{n}") for n in columns]
    counted = written(with_token_count(marked.select("doc_id", *labels, F.col("text").alias("_text")), tokenizer_path(), "_text").drop("_text"), "mixture")
    chosen = sampled(counted, calibrated(counted, list(columns)), list(columns))
    return chosen.select("doc_id", *[F.col(f"_mix_{n}").alias(n) for n in columns], "n_tokens", *ADDED)
