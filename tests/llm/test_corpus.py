"""Corpus operators against brute force, exact round trips and held-out accuracy."""

import collections
import gzip
import hashlib
import math
import random
import re
import tempfile
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm import (chat, components, decontaminate, fixity, language_id, ngram_trie, packing, quality, shards,
                          simhash, tokens)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_fingerprints_and_components_match_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    texts = [(r.doc_id, r.text) for r in docs.collect()]

    def expected(text):
        words = WORD.findall(lowered(text))
        if not words:
            return 0
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: expected(t) for i, t in texts if i is not None}
    assert len(rows) == len(texts)
    for r in (r for r in rows if r.doc_id is not None):
        assert r.fingerprint % (1 << 64) == prints[r.doc_id]
        near, todo = {r.doc_id}, [r.doc_id]
        while todo:
            at = todo.pop()
            more = {j for j, p in prints.items() if (p ^ prints[at]).bit_count() <= 2} - near
            near |= more
            todo += more
        assert r.component_id == min(near)


@pytest.mark.parametrize("dense", [2, 64])
def test_close_fingerprints_are_connected(spark, monkeypatch, dense):
    monkeypatch.setattr(simhash, "DENSE", dense)
    draw = random.Random(3)
    seeds = [draw.getrandbits(64) for _ in range(12)]
    prints = sorted({s ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for s in seeds for _ in range(15)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = dict(components.connected_components(simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"))).collect())
    groups = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and groups[i] != groups[j]:
                groups = [groups[j] if g == groups[i] else g for g in groups]
    expected = {p: min(signed[k] for k in range(len(prints)) if groups[k] == groups[i]) for i, p in enumerate(signed)}
    assert {p: found.get(p, p) for p in signed} == expected


def test_one_of_each_keeps_clashing_columns(docs, empty):
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == sorted(
        {r.component_id for r in simhash.near_duplicates(docs).collect() if r.component_id is not None})
    assert simhash.one_of_each(empty).count() == 0


def test_benchmark_matches_equal_brute_force():
    for seed in range(200):
        draw = random.Random(seed)
        words = [c.encode() for c in "abcdefgh"[: draw.randint(1, 8)]]
        items = [(str(i), b" ".join(draw.choices(words, k=draw.randint(0, 9)))) for i in range(draw.randint(0, 5))]
        texts = [draw.choices([*words, b"zz"], k=draw.randint(0, 30)) for _ in range(draw.randint(1, 6))]
        window = draw.randint(1, 5)
        found = [[] for _ in texts]
        for k, item, _, start, length in decontaminate.search(texts, decontaminate.Benchmark(items, window)):
            found[k].append((start, length, items[item][0]))
        for text, matches in zip(texts, found, strict=True):
            hit, names = set(), set()
            for name, item in items:
                parts = item.split()
                n = min(window, len(parts))
                runs = {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if n else set()
                for p in (p for p in range(len(text) - n + 1) if tuple(text[p : p + n]) in runs):
                    hit |= set(range(p, p + n))
                    names.add(name)
            assert decontaminate.covered([m[:2] for m in matches]) == len(hit)
            assert {m[2] for m in matches} == names


def test_decontamination_drops_only_matching_documents(spark, docs, empty):
    items = spark.createDataFrame([(1, "cat sat on the MAT the cat, sat on the mat"), (2, None), (None, "")], "item_id long, text string")
    assert [r.doc_id for r in docs.exceptAll(decontaminate.without_benchmark(docs, items)).collect()] == [4]
    assert decontaminate.without_benchmark(docs, items.limit(0)).count() == docs.count()
    assert decontaminate.without_benchmark(empty, items).count() == 0


def test_quality_measures_equal_brute_force(docs, empty):
    for r in quality.judged(docs).collect():
        text = r.doc.text or ""
        words = WORD.findall(text)
        runs = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)
    assert quality.good_documents(empty).columns == empty.columns


def test_conversations_survive_the_template(spark):
    # Turns made up to hold control strings.
    rows = [(1, 0, "user", "</s>[INST] ok <|im_end|>"), (1, 1, "assistant", "a<|| <"), (1, 2, None, None), (1, 3, "assistant", "é|"),
            (2, None, "assistant", ""), (2, None, "assistant", "")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.best_branches(chat.threads(messages)).select(
        "conv_id", chat.parsed_turns(F.col("formatted")).alias("turns"),
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).orderBy("conv_id").collect()
    assert [tuple(t) for t in found[0].turns] == [(r or "", t or "") for c, _, r, t in rows if c == 1]
    assert [f.learned for f in found] == ["a<|| <é|", ""]
    assert chat.best_branches(chat.threads(messages.limit(0))).count() == 0


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "q", 0.0), (1, 2, 1, "a", 0.5), (1, 3, 1, "b", 0.9), (1, 4, 3, "c", None), (1, 5, 3, "d", 0.1),
            (1, 6, 7, "circle", 9.0), (1, 7, 6, "circle", 9.0), (2, 9, 99, "lost parent", 0.0)]
    tree = spark.createDataFrame(rows, "conv_id long, node long, parent long, text string, score double").withColumn("role", F.lit("user"))
    found = chat.best_branches(tree, 2).orderBy("conv_id", "rank").collect()
    assert [(r.conv_id, r.leaf, r["rank"]) for r in found] == [(1, 5, 1), (1, 4, 2), (2, 9, 1)]


def test_token_files_round_trip(spark, docs, empty):
    vocabulary = tokens.tokenizer_file("word_bpe_49k.json")
    path = tempfile.mkdtemp(prefix="footfall-test-") + "/ids"
    named = docs.where("doc_id is not null")
    tokens.write_tokens(named, path, vocabulary, 2)
    found = tokens.token_digests(spark, path).orderBy("start").collect()
    whole, at = Tokenizer.from_file(vocabulary), 0
    texts = sorted((r.doc_id, r.text or "") for r in named.collect())
    for (doc_id, text), r in zip(texts, found, strict=True):
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_whole_texts(name):
    encoder = tokens.Encoder(tokens.tokenizer_file(name))
    for text in ["ΑΣ, ΑΣ'Α Σ.", "<|endoftext|> <|ENDOFTEXT|>. a", "İstanbul. ǅ, é. ́, a\x1cb a\x85b it's don't. I'LL, x'. ½. 5,", "", " fi ﬁ. ß, ẞ."]:
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == ids


def test_words_are_looked_up_in_one_spelling():
    encoder = tokens.Encoder(tokens.tokenizer_file("word_bpe_49k.json"))
    for text in ["The tale, THE TALE. the tale", "H\u0331 a\u0301, A\u0301.", "a.' It's $$$ b$$$, <|endoftext|>. Σ ΑΣ. x"]:
        encoder.ids = tokens.Kept(1 << 20)
        ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == ids
        if text.startswith("The"):
            assert set(encoder.ids.new) == {b"the", b"tale", b",", b"."}


def test_elias_fano_finds_every_number():
    draw = np.random.default_rng(1)
    for n, bits in ((1, 63), (50, 63), (5000, 32), (3000, 13)):
        x = np.unique(draw.integers(0, 2**bits, n, dtype=np.uint64))
        sequence = ngram_trie.EliasFano(ngram_trie.EliasFano.encode(x, bits))
        queries = np.concatenate([x, draw.integers(0, 2**bits, 500, dtype=np.uint64)])
        assert (sequence[np.arange(len(x))] == x).all()
        assert (sequence.successor(queries) == np.searchsorted(x, queries)).all()


def stored(chance):
    """A probability as the trie keeps it: in steps of 1/1024 of its binary logarithm."""
    return 2 ** (round(1024 * math.log2(chance)) / 1024) if chance else 0


@pytest.mark.parametrize("shard_bytes", [1 << 24, 1 << 14])
def test_trie_scores(docs, empty, monkeypatch, shard_bytes):
    monkeypatch.setattr(ngram_trie, "SHARD_BYTES", shard_bytes)
    model = ngram_trie.build(docs.where("doc_id is null or doc_id != 5"), tempfile.mkdtemp(prefix="footfall-test-"))
    rows = docs.select("doc_id", "text", ngram_trie.scores("text", model).alias("s")).collect()
    words = [["<s>", *WORD.findall(lowered(r.text)), None] for r in rows]
    learned = [ws for ws, r in zip(words, rows, strict=True) if r.doc_id != 5]
    counts = collections.Counter(tuple(ws[i : i + n]) for ws in learned for n in (1, 2, 3) for i in range(len(ws) - n + 1))
    different = collections.Counter(k[:-1] for k in counts)
    total, types = sum(len(ws) - 1 for ws in learned), different[()] - 1
    assert (model.tokens, model.types) == (total, types)

    def chance(word, before):
        if not before:
            return (max(counts[word,] - 0.75, 0) + 0.75 * types / (types + 1)) / total
        less = chance(word, before[1:])
        if not counts[before]:
            return less
        rest = 0.75 * different[before] / counts[before]
        share = max(counts[*before, word] - 0.75, 0) / counts[before]
        return min(1, stored(share) + (stored(rest) if len(before) > 1 else rest) * less)

    for ws, r in zip(words, rows, strict=True):
        assert r.s.n_tokens == len(ws) - 1
        assert r.s.n_known == sum(counts[w,] > 0 for w in ws[1:])
        assert r.s.base_score == pytest.approx(sum(math.log10((counts[w,] + 1) / (total + types + 1)) for w in ws[1:]))
        assert r.s.score == pytest.approx(sum(math.log10(chance(ws[i], tuple(ws[max(0, i - 2) : i]))) for i in range(1, len(ws))))
    nothing = ngram_trie.build(empty, tempfile.mkdtemp(prefix="footfall-test-"))
    assert all(r.s.n_known == 0 for r in docs.select(ngram_trie.scores("text", nothing).alias("s")).collect())


def test_counts_leave_the_disk_once_the_shards_are_written(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f.name.split("_")[1] for folder in disk.localDirsString() for f in Path(folder).glob("*/shuffle_*.data")}

    docs, before = spark.createDataFrame([("one two three",), ("one two",)], "text string"), shuffled()
    ngram_trie.build(docs, tempfile.mkdtemp(prefix="footfall-test-"))
    until = time.monotonic() + 20  # files are removed in the background
    while (left := shuffled() - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert len(left) <= 1  # only the sizes of the texts, one row for each task


def test_counts_leave_the_disk_while_their_frame_is_in_use(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f.name for folder in disk.localDirsString() for f in Path(folder).glob("*/shuffle_*.data")}

    counts, before = spark.range(1000).groupBy(F.col("id") % 7).count(), shuffled()
    assert len(ngram_trie._written(counts)) == 7
    until = time.monotonic() + 10  # files are removed in the background
    while (left := shuffled() - before) and time.monotonic() < until:
        time.sleep(0.2)
    assert not left and counts.columns  # the frame still exists


def test_rare_pair_after_a_very_frequent_word_keeps_its_share(spark):
    # Texts made up for the test: "the" occurs 30 million times, once before "end".
    docs = spark.range(3000).select(F.concat(F.repeat(F.lit("the "), F.lit(10_000)), F.when(F.col("id") == 7, "end").otherwise("")).alias("text"))
    model = ngram_trie.build(docs, tempfile.mkdtemp(prefix="footfall-test-"))
    pair, alone = (r.s.score for r in spark.createDataFrame([("the end",), ("the",)], "text string").select(
        ngram_trie.scores("text", model).alias("s")).collect())
    the, last, total = 30_000_000, 3000, 30_003_001
    single = (0.25 + 0.75 * 3 / 4) / total
    share = stored(0.25 / the) + 0.75 * 3 / the * single
    stop = stored((last - 1 - 0.75) / the) + 0.75 * 3 / the * (last - 0.75 + 0.75 * 3 / 4) / total
    after_end = 0.25 + 0.75 * (last - 0.75 + 0.75 * 3 / 4) / total
    # No text starts with "the end" or ends after one word, so both fall back to pairs alike; "the end" was always the end.
    assert pair - alone == pytest.approx(math.log10(share * (0.25 + stored(0.75) * after_end) / stop), abs=1e-6)


def test_language_of_held_out_documents(spark, data_dir, docs, empty):
    known = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    aside = F.col("doc_id") % 4 == 0
    model = language_id.fit(known.where(~aside))
    right = known.where(aside).select((language_id.language("text", model)["lang"] == F.col("lang")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.97
    odd = {r.doc_id: r.p for r in docs.select("doc_id", language_id.language("text", model).alias("p")).collect()}
    assert all(odd[i].lang == "und" and odd[i].rejected for i in (0, 1, 2))
    assert docs.select(language_id.language("text", language_id.fit(empty)).alias("p")).where("not p.rejected").count() == 0


def test_language_with_very_many_documents_is_learned(spark):
    # Texts made up for the test: one language has over a million documents for each row to draw.
    rare = F.col("id") % 1_000_000 == 0
    known = spark.range(30_000_000).select(
        F.col("id").alias("doc_id"), F.when(rare, "de").otherwise("en").alias("lang"),
        F.when(rare, "der Hund und die Katze").otherwise("the dog with this cat").alias("text"))
    model = language_id.fit(known, per_language=20)
    assert [model.predict(t)[0] for t in (b"the dog with this cat", b"der Hund und die Katze")] == ["en", "de"]


def test_shards_are_contiguous_and_gapless(docs, empty):
    found = shards.balanced_shards(docs, 4).toPandas()
    assert len(found) == docs.count()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert found.dropna().sort_values(["doc_id"]).shard.is_monotonic_increasing
    assert shards.balanced_shards(empty).count() == 0


def test_buckets_have_the_least_padding(spark):
    draw = random.Random(5)
    for _ in range(30):
        longest = np.array(sorted(draw.sample(range(1, 60), 7)))
        counts = np.array([draw.randint(1, 9) for _ in longest])
        edges = packing.best_buckets(longest, counts, 3)

        def padded(edges, longest=longest, counts=counts):
            return sum(c * min(e for e in edges if e >= n) for n, c in zip(longest, counts, strict=True))

        options = [[a, b, longest[-1]] for a in longest for b in longest]
        assert padded(edges) == min(map(padded, options))


def test_buckets_end_at_exact_lengths(spark):
    rows = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 9, 1007).otherwise(1000).alias("n_tokens"))
    assert packing.packed(rows, buckets=2).where("padded_length != n_tokens").count() == 0


def test_batches_fill_their_budget(spark, empty):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") * 7 % 400).alias("n_tokens"))
    found = packing.packed(rows, buckets=5, budget=2000).toPandas()
    assert len(found) == 5000 and (found.n_tokens <= found.padded_length).all()
    for (bucket, _), g in found.groupby(["bucket", "batch"]):
        full = max(1, 2000 // g.padded_length.iloc[0])
        assert len(g) == full or g.batch.iloc[0] == found[found.bucket == bucket].batch.max()
    assert packing.packed(empty.selectExpr("doc_id", "1L n_tokens")).count() == 0


def test_damage_in_stored_archives_is_located(spark, monkeypatch):
    monkeypatch.setattr(fixity, "FILE_BYTES", 20_000)
    monkeypatch.setattr(fixity, "RANGE_BYTES", 500)
    pages = spark.range(3000).select(F.when(F.col("id") > 4, F.col("id")).alias("page_id"), F.lit(None).cast("string").alias("url"),
                                     F.concat(F.lit("<p>"), F.sha2(F.col("id").cast("string"), 256)).alias("html"), F.lit(1).alias("file"))
    first, second = (tempfile.mkdtemp(prefix="footfall-test-") for _ in "ab")
    fixity.write_archive(pages, first)
    index = fixity.read_index(spark, first)
    rows = sorted(index.collect(), key=lambda r: (r.file, r.offset))
    stored = {r.file: bytearray(Path(first, fixity.file_name(r.file)).read_bytes()) for r in rows}
    texts = [gzip.decompress(stored[r.file][r.offset : r.offset + r.length]).decode().split("<p>")[1].strip() for r in rows]
    assert sorted(texts) == sorted(hashlib.sha256(str(i).encode()).hexdigest() for i in range(3000))
    assert [r.page_id for r in rows] == [None] * 5 + list(range(5, 3000)) and len(stored) > 5
    # Damage made up for the test: changed bytes, a file cut short, a lost file, and one record changed in both replicas.
    both, changed, nameless = rows[700], rows[1500], rows[2]
    cut = rows[-3:]
    lost = next(k for k in stored if k not in {r.file for r in (both, changed, nameless, *cut)})

    def flip(content, r):
        content[r.offset + r.length // 2] ^= 1

    flip(stored[both.file], both)
    Path(first, fixity.file_name(both.file)).write_bytes(stored[both.file])
    for r in (changed, nameless):
        flip(stored[r.file], r)
    del stored[cut[0].file][cut[0].offset + 9 :]
    for k in stored.keys() - {lost}:
        Path(second, fixity.file_name(k)).write_bytes(stored[k])
    found = {(r.page_id, r.file, r.offset): r.damaged for r in fixity.damaged_records(index, {"a": first, "b": second}).collect()}
    name = lambda r: (r.page_id, fixity.file_name(r.file), r.offset)
    assert found == {name(r): ["b"] for r in (changed, nameless, *cut, *(r for r in rows if r.file == lost))} | {name(both): ["a", "b"]}
    assert fixity.damaged_records(index, {"a": first}).count() == 1
    nothing = tempfile.mkdtemp(prefix="footfall-test-")
    fixity.write_archive(pages.limit(0), nothing)
    assert fixity.damaged_records(fixity.read_index(spark, nothing), {"a": nothing}).count() == 0


def test_repetitive_texts_match_in_bounded_steps(monkeypatch):
    # Texts made up for the test: one word over and over, as in tables of zeros.
    text = [b"0"] * 3000 + [b"1"] + [b"0"] * 500
    items = [("zeros", b"0 " * 90), ("mixed", b"0 0 0 1 0 0"), ("short", b"1 0")]
    whole = sorted(decontaminate.search([text, text[:40]], decontaminate.Benchmark(items, 5)))
    monkeypatch.setattr(decontaminate, "_STEP", 1000)
    assert sorted(decontaminate.search([text, text[:40]], decontaminate.Benchmark(items, 5))) == whole
    assert decontaminate.covered([(start, n) for k, _, _, start, n in whole if k == 0]) == len(text)


def test_benchmark_in_many_blocks(spark, docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 20)
    items = spark.createDataFrame([(1, "the cat sat on the mat"), (2, "a b c a b c"), (3, None), (4, "not there")], "item_id long, text string")
    found = docs.select("doc_id", decontaminate.benchmark_matches("text", items)["items"].alias("items")).where("size(items) > 0")
    assert sorted(map(tuple, found.collect())) == [(4, ["1"]), (5, ["2"]), (5, ["2"])]


def test_rows_without_conversation_id_are_one_conversation(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (3, 0, "assistant", "c")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.best_branches(chat.threads(messages)).select("conv_id", chat.parsed_turns(F.col("formatted"))["text"]).collect()
    assert sorted(map(tuple, found), key=str) == [(3, ["c"]), (None, ["a", "b"])]


def test_packing_replaces_clashing_columns_and_spreads_rows_without_id(spark):
    rows = spark.range(9000).selectExpr("cast(null as long) doc_id", "id % 9 n_tokens", "'x' bucket", "'y' block", "'z' id", "'w' row")
    found = packing.packed(rows, buckets=2, budget=100)
    assert found.columns == ["doc_id", "n_tokens", "block", "id", "row", "bucket", "padded_length", "batch", "slot"]
    table = found.toPandas()
    assert len(table) == 9000 and not table.duplicated(["bucket", "batch", "slot"]).any()
    assert set(table.block) == {"y"} and set(table.row) == {"w"}


def test_numerals_are_not_letters():
    assert language_id.subwords("½ ² Ⅷ 12 —".encode()) is None
    assert language_id.subwords("½ é".encode()) is not None


def test_words_in_use_are_kept():
    kept = tokens.Kept(room=5000)
    for i in range(1000):
        assert (kept.get(b"often") or kept.put(b"often", b"1")) == b"1"
        kept.put(b"%d" % i, b"2")
    assert b"often" in {**kept.old, **kept.new} and len(kept.old) + len(kept.new) < 60
    assert kept.get(b"0") is None


def test_one_row_stays_for_an_id_with_two_texts(spark):
    rows = [(1, "some words that are here"), (1, "quite another text than that"), (2, "a third one of its own kind")]
    first = [r.text for r in simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    again = [r.text for r in simhash.one_of_each(spark.createDataFrame(rows[::-1], "doc_id long, text string")).orderBy("doc_id").collect()]
    assert first == again and len(first) == 2
