"""SimHash fingerprints and their links, against plain comparisons of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from mateflow.llm import fingerprints


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else " " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, radius):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_near_pairs_equal_all_pairs_within_buckets(radius):
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(5)]
    values = [rng.choice(centers) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (2 ** 64 - 1) for _ in range(300)]
    ends = np.repeat([1, 3, 130, 131, 300], [1, 2, 127, 1, 169])
    found = set(zip(*map(np.ndarray.tolist, fingerprints.near_pairs(np.array(values, np.uint64), ends, radius)), strict=True))
    assert found == {(i, j) for i in range(300) for j in range(i + 1, ends[i]) if (values[i] ^ values[j]).bit_count() <= radius}


@pytest.mark.parametrize("bucket", [4096, 8])
def test_components_equal_plain_comparison(spark, monkeypatch, bucket):
    """Also with buckets so small that most are divided several times."""
    monkeypatch.setattr(fingerprints, "BUCKET", bucket)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["Ñandú", "\x85x", "a b", "İ."]
    texts = [None, "", " \t\n", "One", "ONE", "one two", "one\x0btwo", "one two three"]
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([5, 60, 900]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            edited = base.copy()
            edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(rng.choice(["  ", "\n"]).join(edited).upper() if rng.random() < 0.1 else " ".join(edited))
    rows = [(1000 - i, t, "en", 1) for i, t in enumerate(texts)] + [(1000, None, "en", 1), (None, "no id here", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, n int")
    got = fingerprints.fingerprint_components(docs).collect()

    prints = [plain_fingerprint(r[1]) for r in rows]
    label = plain_components(prints, 2)
    first = {x: min((r[0] for r, y in zip(rows, label, strict=True) if x == y and r[0] is not None), default=None) for x in label}
    expected = [(r[0], f"{p:016x}", first[x]) for r, p, x in zip(rows, prints, label, strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert len({x for x in label}) < len(rows) - 10


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.fingerprint_components(docs).collect() == []
