"""Bottom-k fingerprints of documents: small sets of shingle hashes that estimate how alike texts are."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tsfleet.session import ship_package

#: Hashes kept of each document; an estimate's standard error is at most 0.5 / sqrt(SIZE).
SIZE = 128
SHINGLE_WORDS = 5
_DIGITS = 8
_RANGE = float(1 << 32)


def sketch_hashes(text: str | None, words: int = SHINGLE_WORDS, size: int = SIZE) -> np.ndarray:
    """The ``size`` smallest distinct 32-bit hashes of the text's word shingles, ascending.

    Words are separated by white space and compared in lower case. A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    found = (text or "").lower().split()
    if not found:
        return np.zeros(0, np.uint32)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = max(1, len(each) - words + 1)
    mixed = np.zeros(n, np.uint64)
    for k in range(min(words, len(each))):
        mixed = (mixed ^ each[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    hashes = (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)
    if len(hashes) > 4 * size:
        # Repeats could crowd distinct hashes out of a plain selection of the smallest.
        smallest = np.unique(np.partition(hashes, 4 * size - 1)[: 4 * size])
        if len(smallest) >= size:
            return smallest[:size]
    return np.unique(hashes)[:size]


def to_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The fingerprint of both parts together."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """The estimated share of both texts' distinct shingles that they have in common; 1 for two texts without words."""
    both = merge(a, b, size)
    if not len(both):
        return 1.0
    common = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(both, common, assume_unique=True).mean())


def distinct_shingles(hashes: np.ndarray, size: int = SIZE) -> float:
    """The estimated number of distinct shingles; exact below ``size``."""
    if len(hashes) < size:
        return float(len(hashes))
    return (size - 1) * _RANGE / (float(hashes[size - 1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """The estimated share of the first text's distinct shingles that the second has too; 1 for a text without words."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return min(1.0, common / distinct_shingles(a, size))


@F.pandas_udf(StringType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([to_text(sketch_hashes(t)) for t in texts], dtype="object")


def _compared(estimate):
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else estimate(from_text(x), from_text(y)) for x, y in zip(a, b, strict=True)], dtype="float64")

    return compare


@F.pandas_udf(StringType())
def merged_fingerprint(fingerprints: pd.Series) -> str:
    """Aggregate: the fingerprint of all parts of a group together."""
    out = np.zeros(0, np.uint32)
    for f in fingerprints.dropna():
        out = merge(out, from_text(f))
    return to_text(out)


def with_fingerprint(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text``, as hexadecimal text.

    Equal texts have equal fingerprints. Null, empty and blank texts have the empty fingerprint.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(to, _fingerprint(F.col(text)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated resemblance of two fingerprints, 0 to 1; null if either is null."""
    return _compared(resemblance)(a, b)


def contained(a: Column, b: Column) -> Column:
    """Estimated share of the first fingerprint's document that the second's contains; null if either is null."""
    return _compared(containment)(a, b)
