"""Ranked search, compared with scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tsfleet.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def ranked(docs, queries, k):
    """The same ranking from the exact score of every document."""
    counts = [(i, Counter(TERM.findall((t or "").translate(SMALL)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    holds = Counter(t for _, c in counts for t in c)
    rows = []
    for query, text in queries:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holds[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in TERM.findall((text or "").translate(SMALL)) if c[t])
            if score and doc is not None:
                scores.append((-score, doc))
        rows += [(query, r, doc, -score) for r, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("batch_terms", [3, 200_000])
def test_ranking_equals_that_of_all_scores(spark, monkeypatch, batch_terms):
    monkeypatch.setattr(search, "BATCH_TERMS", batch_terms)
    rng = np.random.default_rng(5)
    words = [f"w{k}" for k in range(60)] + ["Été", "ÉTÉ", "x1"]
    docs = [(int(i), " ".join(rng.choice(words, rng.integers(1, 40)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "--- !"), (203, docs[0][1]), (None, docs[0][1]), (204, "W1,w1;" * 400), ((1 << 60) + 1, docs[0][1])]
    queries = [(1, docs[0][1]), (2, "w1 W1 été"), (3, None), (4, "nowhere"), (5, "w2"), (6, " ".join(words))]
    index = search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    out = search.top_documents(index, spark.createDataFrame([*queries, queries[0]], "item_id long, text string"), 7)
    assert sorted(map(tuple, out.collect())) == ranked(docs, queries, 7)


def test_bounds_are_never_below_scores():
    texts = [" ".join(f"t{k * j % 97}" for k in range(j)) for j in range(1, 60)]
    counts = [Counter(search.terms(t)) for t in texts]
    queries = search.Queries(counts, Counter(t for c in counts for t in c), len(texts), sum(c.total() for c in counts))
    for text, c in zip(texts, counts, strict=True):
        assert (queries.bounds(search.sketch(c), c.total()) >= queries.scores(text, c.total())).all()


def test_empty_tables_give_no_rows(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.top_documents(search.build_index(docs.limit(0)), queries).count() == 0
    assert search.top_documents(search.build_index(docs), queries.limit(0)).count() == 0
