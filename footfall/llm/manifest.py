"""A manifest of a dataset: hash trees over each group's rows, and one tree over the groups.

Every parent hashes up to three children one after the other.  While a tree is
in memory, each parent keeps copies of its unfinished hash from before each
child.  To learn the root that a changed row would give, a copy takes the
replacement and the siblings right of it; nothing left of it is hashed again.

A task holds a block of the tree of 3**7 nodes.  Blocks of one layer are the
nodes of the next, so no task or driver sees a whole group.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.llm.prefix import in_blocks, running_sums

CHILDREN, LEVELS = 3, 7
BLOCK = CHILDREN**LEVELS
#: A node's siblings to the left and right, then its parent's, and so on up to the root.
_PATH = "array<struct<left:string,right:string>>"
_FOLDED = ["id", "digest", "subroot", "root", "proof_sha256", "folded_root"]


class Tree:
    """The lowest levels of a hash tree, up to a single node or for ``LEVELS`` levels."""

    def __init__(self, digests: list[str], alone: bool):
        """``alone``: no other nodes exist on the level of ``digests``, so a single one is the root."""
        self.levels, self.states = [digests], []
        while len(self.states) < LEVELS and not (alone and len(self.levels[-1]) == 1):
            nodes, kept, parents = self.levels[-1], [], []
            for at in range(0, len(nodes), CHILDREN):
                state = sha256()
                for digest in nodes[at : at + CHILDREN]:
                    kept.append(state.copy())
                    state.update(digest.encode())
                parents.append(state.hexdigest())
            self.states.append(kept)
            self.levels.append(parents)

    def top(self) -> str:
        return self.levels[-1][0]

    def fold(self, at: int, digest: str) -> str:
        """The top node if node ``at`` had this digest."""
        for nodes, states in zip(self.levels, self.states, strict=False):
            state = states[at].copy()
            state.update("".join([digest, *nodes[at + 1 : at - at % CHILDREN + CHILDREN]]).encode())
            digest, at = state.hexdigest(), at // CHILDREN
        return digest

    def siblings(self, at: int) -> list[tuple[str, str]]:
        """Digests left and right of node ``at`` under its parent, then of the parent, and so on."""
        found = []
        for nodes in self.levels[: len(self.states)]:
            first = at - at % CHILDREN
            found.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + CHILDREN])))
            at //= CHILDREN
        return found


def field(value: Column | str) -> Column:
    """A value as its number of UTF-8 bytes, a colon and its text; null as a dash."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's fields, as lower-case hexadecimal digits."""
    return F.sha2(F.concat(*map(field, values)), 256)


def manifest(rows: DataFrame, group: Column, order: Column, leaf: Column, candidate: Column, id_col: str) -> DataFrame:
    """Hashes that identify all rows, and what the root would be with each row's candidate in place of its leaf.

    ``leaf`` and ``candidate`` are digests.  Columns: ``id_col``, leaf, subroot
    (of the row's group), root, proof_sha256 (over all siblings from the leaf
    to the root), folded_root and verified (folded_root equals root).

    Leaves of a group lie in ``order``, null first; rows that tie come in the
    order of their digests.  Groups lie in the order of their UTF-8 bytes, null
    first.  Repeated rows are leaves of their own.  No rows give no result.
    """
    named = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    given = rows.select(F.col(f"`{id_col}`").alias("id"), named.alias("grp"), order.alias("ord"), leaf.alias("digest"),
                        candidate.alias("candidate")).checkpoint()
    layers = _layers(_placed(given, ["grp"], "grp", "ord", "digest", "candidate"))
    groups = _layers(_placed(layers[-1].select(F.lit("").alias("grp"), F.col("grp").alias("name"), "digest"), ["grp"], "name"))
    paths = groups[-1].select("grp", "at", F.array().cast(_PATH).alias("path"), F.lit("").alias("subroot"),
                              F.col("digest").alias("root"))
    for layer in reversed(groups[:-1]):
        paths = _paths(layer, paths)
    paths = groups[0].select("at", "name", "digest").join(paths.select("at", "path", "root"), "at").select(
        F.col("name").alias("grp"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"), "root")
    for layer in reversed(layers[1:-1]):
        paths = _paths(layer, paths)
    return _folded(layers[0], paths).select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def _placed(rows: DataFrame, group: list[str], *order: str) -> DataFrame:
    """Number the rows of each group from 0 (at) and count them (n)."""
    by = [F.col(c) for c in order]
    return running_sums(in_blocks(rows, *by), group, by, {"at": F.lit(1).cast("long")}).withColumnRenamed(
        "at_all", "n").drop("block").checkpoint()


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then those that stand for blocks of them, and so on until each group has one."""
    layers, most = [nodes], None
    while most is None or most > 1:
        layers.append(_in_blocks(layers[-1].select("grp", "at", "n", "digest")).applyInArrow(
            _top, "grp string, at long, n long, digest string").checkpoint())
        most = layers[-1].agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    return layers


def _in_blocks(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("grp", F.floor(F.col("at") / BLOCK).alias("of"))


def _tree(block: pa.Table) -> Tree:
    return Tree(block.column("digest").to_pylist(), block.column("n")[0].as_py() <= BLOCK)


def _top(key: tuple, block: pa.Table) -> pa.Table:
    grp, at = (k.as_py() for k in key)
    nodes = -(-block.column("n")[0].as_py() // BLOCK)
    return pa.table([[grp], [at], [nodes], [_tree(block.sort_by("at")).top()]], ["grp", "at", "n", "digest"])


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The way from each node to the root, given the way from its block."""

    def extend(block: pa.Table, above: pa.Table) -> pa.Table:
        block, up = block.sort_by("at"), above.to_pylist()[0]
        tree = _tree(block)
        paths = [[*({"left": a, "right": b} for a, b in tree.siblings(i)), *up["path"]] for i in range(len(block))]
        return pa.table([block.column("grp"), block.column("at"), pa.array(paths, above.schema.field("path").type),
                         [up["subroot"]] * len(block), [up["root"]] * len(block)], ["grp", "at", "path", "subroot", "root"])

    return _in_blocks(nodes.select("grp", "at", "n", "digest")).cogroup(above.groupBy("grp", "at")).applyInArrow(
        extend, f"grp string, at long, path {_PATH}, subroot string, root string")


def _folded(leaves: DataFrame, above: DataFrame) -> DataFrame:
    """Each leaf with its proof and the root that its candidate gives."""

    def fold(block: pa.Table, above: pa.Table) -> pa.Table:
        block, up = block.sort_by("at"), above.to_pylist()[0]
        tree = _tree(block)
        # Ancestors outside the block keep their state from before the block's own slot, too.
        ancestors = [(sha256(x["left"].encode()), x["right"].encode()) for x in up["path"]]
        rest = "".join(x["left"] + x["right"] for x in up["path"]).encode()
        roots, proofs = [], []
        for at, digest in enumerate(block.column("candidate").to_pylist()):
            digest = tree.fold(at, digest)
            for before, right in ancestors:
                state = before.copy()
                state.update(digest.encode() + right)
                digest = state.hexdigest()
            roots.append(digest)
            proofs.append(sha256("".join(a + b for a, b in tree.siblings(at)).encode() + rest).hexdigest())
        return pa.table([block.column("id"), block.column("digest"), [up["subroot"]] * len(block),
                         [up["root"]] * len(block), proofs, roots], _FOLDED)

    kind = leaves.schema["id"].dataType.simpleString()
    return _in_blocks(leaves.select("grp", "at", "n", "digest", "candidate", "id")).cogroup(
        above.groupBy("grp", "at")).applyInArrow(fold, f"id {kind}, " + ", ".join(f"{c} string" for c in _FOLDED[1:]))
