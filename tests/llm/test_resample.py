"""Weights and draws of documents by their likeness to a target, against a direct computation."""

import math
import random
import re
import zlib
from hashlib import sha256

import pytest

from footfall.llm import resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def buckets(text, longest, count):
    return [zlib.crc32(r.encode()) % count for r in runs(text, longest)[1]]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_features_of_any_text(longest):
    draw = random.Random(longest)
    texts = [None, "", "  \n", "One", "--a--", "Ünïcode ÇA va?! İ 12,5", "x" * 5000, "ab,  c" * 900]
    texts += ["".join(draw.choices("aB 9,é\n", k=draw.randint(0, 4000))) for _ in range(60)]
    for text in texts:
        words, found = resample.feature_buckets(text and text.encode(), longest, 997)
        assert words == runs(text, longest)[0]
        assert sorted(found.tolist()) == sorted(buckets(text, longest, 997))


def expected(rows, target, longest, count, percent, least):
    s, t = [0] * count, [0] * count
    for totals, texts in ((s, [x for _, x in rows]), (t, target)):
        for b in (b for x in texts for b in buckets(x, longest, count)):
            totals[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + count) / ((a + 1) * (sum(t) + count)))) for a, b in zip(s, t, strict=True)]
    scored = []
    for i, text in rows:
        own = [gain[b] for b in buckets(text, longest, count)]
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(own) // len(own) if own else 0
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        scored.append((runs(text, longest)[0] >= least, i, len(own), weight, weight + noise))
    able = sorted((x for x in scored if x[0]), key=lambda x: (-x[4], x[1] is not None, x[1] or 0))
    drawn = {id(x): k + 1 for k, x in enumerate(able[:percent * len(able) // 100])}
    return sorted(((*x[1:], drawn.get(id(x))) for x in scored), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_direct_computation(spark, docs, empty, longest):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").distinct().collect()]
    rows += [(100 + i, " ".join(draw.choices(words[i % 7 * 10:], k=draw.randint(0, 60)))) for i in range(200)]
    target = [" ".join(words[:40]), None, "", "The cat"]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, able int, before int")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample.resampled(table, aim, longest=longest, buckets=500, percent=30, least_words=15)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, target, longest, 500, 30, 15)
    assert resample.resampled(empty, aim).count() == 0
    assert resample.resampled(docs, aim.limit(0)).count() == docs.count()
