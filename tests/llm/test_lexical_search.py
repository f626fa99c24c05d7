"""Word search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from mateflow.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(items, docs, k):
    terms = [(i, Counter(words(t)), len(words(t))) for i, t in docs]
    n_docs, n_words = sum(n > 0 for *_, n in terms), sum(n for *_, n in terms)
    df = Counter(w for _, counts, _ in terms for w in counts)
    found = []
    for item, text in items:
        scores = []
        for doc, counts, n in terms:
            length = 25 + 75 * n * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10 ** 9 * counts[w] // (1000 * counts[w] + 8 * length)) for w in words(text) if w in counts)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        found += [(item, rank, doc, -s) for rank, (s, _, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize(("step", "block_bytes", "entries"), [(32, 1 << 24, 4_000_000), (1, 300, 500)])
def test_equals_plain_scoring(spark, monkeypatch, step, block_bytes, entries):
    """Also with queries in several blocks and documents in several parts."""
    monkeypatch.setattr(lexical_search, "STEP", step)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "ENTRIES_AT_ONCE", entries)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(200)] + ["Ñandú", "İ", "x\x85y", "A7", "文字"]
    prose = lambda n: rng.choice([" ", "-", ". "]).join(vocabulary[min(int(rng.expovariate(0.03)), len(vocabulary) - 1)] for _ in range(n))
    texts = [prose(rng.choice([1, 5, 40, 200])) for _ in range(300)]
    docs = [*enumerate(texts), (300, texts[0]), (301, texts[0]), (302, None), (303, ""), (304, "?!"), (305, prose(20_000)), (None, texts[1])]
    items = [(i, prose(rng.choice([1, 10, 40]))) for i in range(20)] + [(20, texts[0]), (21, None), (22, "unheard-of"), (None, texts[1])]
    frame = spark.createDataFrame([(i, t, "x", 5) for i, t in docs], "doc_id long, text string, item string, score int").repartition(3)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items + items[:2]], "item_id long, text string, size int")
    got = lexical_search.search_documents(queries, frame, 10).collect()
    assert sorted(map(tuple, got), key=str) == plain_search(items, docs, 10)


def test_stops_before_the_end_of_long_lists():
    """Most documents needn't be looked up once ten of them hold the rare term."""
    import numpy as np
    n = 20_000
    doc = np.concatenate([np.arange(n), np.arange(20)])
    term = np.repeat([0, 1], [n, 20])
    gain = np.concatenate([np.linspace(900, 100, n).astype(np.int64), np.full(20, 800)])
    lists = lexical_search.ImpactLists(doc, term, gain, n)
    looked_up, find = [], lists.find
    lists.find = lambda terms, docs: (looked_up.extend(docs), find(terms, docs))[1]
    best, scores = lexical_search.best_documents(lists, np.arange(n), np.array([0, 1]), np.array([1, 50]), 10)
    assert list(best) == list(range(10)) and scores[0] == 900 + 40_000
    assert len(looked_up) < 500


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a word")], "item_id string, text string")
    assert lexical_search.search_documents(items.limit(0), docs).collect() == []
    assert lexical_search.search_documents(items, docs.limit(0)).collect() == []
    assert lexical_search.search_documents(items, docs).count() == 1
