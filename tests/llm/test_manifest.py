"""Hash trees against a direct computation, and what changed rows do to the root."""

from hashlib import sha256

from pyspark.sql import functions as F

from footfall.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def root_and_siblings(nodes):
    """Top node, and for each node the digests beside it on its way up, as (left, right) lists."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(at):
            first = p - p % 3
            beside[k].append((nodes[first:p], nodes[p + 1:first + 3]))
            at[k] = p // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    """(id, leaf, subroot, root, proof, folded root) of rows (id, group, leaf, candidate)."""
    groups = {}
    for i, group, leaf, candidate in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])):
        groups.setdefault(group, []).append((i, leaf, candidate))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [root_and_siblings([leaf for _, leaf, _ in groups[g]]) for g in names]
    root, above = root_and_siblings([subroot for subroot, _ in trees])
    for name, (subroot, beside), rest in zip(names, trees, above, strict=True):
        for (i, leaf, folded), own in zip(groups[name], beside, strict=True):
            for left, right in own + rest:
                folded = digest(*left, folded, *right)
            yield i, leaf, subroot, root, digest(*(d for a, b in own + rest for d in a + b)), folded


def found(rows):
    table = manifest.manifest(rows, F.col("source"), F.col("doc_id"), F.col("leaf"), F.col("candidate"), "doc_id")
    return table, sorted((tuple(r)[:6] for r in table.collect()), key=str)


def test_trees_of_every_small_size(spark):
    rows = [(i, f"s{n}", digest(f"{n}/{i}"), digest(f"{n}/{i}" + "!" * (i % 2))) for n in range(1, 12) for i in range(n)]
    rows += [(i, "many", digest(f"m{i}"), digest(f"m{i}")) for i in range(5000)]
    table, got = found(spark.createDataFrame(rows, "doc_id long, source string, leaf string, candidate string"))
    assert got == sorted(expected(rows), key=str)
    changed = sum(leaf != candidate for _, _, leaf, candidate in rows)
    assert table.where("not verified").count() == changed > 0


def test_odd_rows_and_clashing_columns(spark, docs, empty):
    leaf = manifest.row_digest("doc_id", "source", "text")
    rows = docs.withColumns({"leaf": leaf, "candidate": leaf, "grp": F.lit("clash"), "at": F.lit(1)})
    table, got = found(rows)
    assert table.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert got == sorted(expected([(r.doc_id, r.source, r.leaf, r.candidate) for r in rows.collect()]), key=str)
    assert table.where("not verified").count() == 0
    nothing = empty.withColumns({"leaf": leaf, "candidate": leaf})
    assert found(nothing)[1] == []


def test_fields_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("a", None), ("a", ""), (None, "a"), ("é", "-"), ("", "a")], "a string, b string")
    digests = [r[0] for r in rows.select(manifest.row_digest("a", "b")).collect()]
    assert digests == [digest(x) for x in ("1:a-", "1:a0:", "-1:a", "2:é1:-", "0:1:a")]
