"""Groups of similar documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from footfall.llm import minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(rows, percent=85):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [[rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None] for g in group]
    names = [rows[i][0] if not sets[i] else min(x, default=None) for i, x in enumerate(ids)]
    return sorted(((i, len(s), n, i == n) for (i, _), s, n in zip(rows, sets, names, strict=True)), key=str)


def near_copies(draw, groups, most):
    """Made-up texts: chains of copies, each with a few words changed, in which the ends may differ much."""
    for _ in range(groups):
        words = [f"w{draw.randrange(900)}" for _ in range(draw.choice([3, 9, 12, 40, 150, 400]))]
        for _ in range(draw.randint(1, most)):
            yield " ".join(words)
            for _ in range(draw.randint(0, max(1, len(words) // 50))):
                words[draw.randrange(len(words))] = f"n{draw.randrange(10**6)}"


@pytest.mark.parametrize("block", [3000, minhash.BLOCK])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    texts = list(near_copies(random.Random(11), 40, 12))
    random.Random(2).shuffle(texts)
    rows = list(enumerate(texts))
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_odd_documents(docs, empty):
    found = minhash.near_duplicates(docs)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=str) == expected([(r.doc_id, r.text) for r in docs.collect()])
    assert minhash.near_duplicates(empty).count() == 0


def test_bins_agree_as_often_as_the_sets(spark):
    draw = np.random.default_rng(4)
    for size in (10, 60, 3000):
        shares = []
        for _ in range(60):
            every = np.unique(draw.integers(0, 1 << 63, size, np.uint64))
            a, b = every[: len(every) * 9 // 10], every[len(every) // 10:]
            shares.append((minhash.sketch(a, 384) == minhash.sketch(b, 384)).mean())
        assert abs(np.mean(shares) - 0.8) < 0.05
