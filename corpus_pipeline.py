"""Turns a table of raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and is written to
the shared folder, so a run that loses executors repeats tasks and not stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tsfleet.llm.common import read_documents, written
from tsfleet.llm.encoding import tokenizer_path
from tsfleet.llm.mixing import mixed_documents
from tsfleet.llm.packing import cut_pieces, pack_pieces
from tsfleet.llm.quality import good_documents
from tsfleet.llm.repeats import without_repeats
from tsfleet.llm.simhash import without_near_copies

#: Tokens of one training sequence.
CAPACITY = 2048
#: Words whose token ids a Python worker keeps: few, as workers also hold what earlier stages left.
KEPT_WORDS = 100_000


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most 3 bits."""
    return without_near_copies(docs, shingle_words=3, max_distance=3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 bytes or more that an earlier document has."""
    return without_repeats(docs, length=50)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The largest sample in which rare sources, languages and topics weigh more than in the corpus."""
    return mixed_documents(docs, tokenizer_path(), kept_words=KEPT_WORDS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the documents in the training sequences."""
    return pack_pieces(cut_pieces(docs, tokenizer_path(), CAPACITY, end_id=0, kept_words=KEPT_WORDS), CAPACITY)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
