"""A Merkle manifest of a dataset: proves which rows a stored copy holds.

Every row has a digest, its leaf.  The leaves of a group, in the order of their ids,
are hashed in runs until one subroot is left, and the subroots likewise give the root.
One task builds a subtree of ``LEVELS`` levels at most, and subtrees are the leaves of
the next tier, so trees of any size are built in parallel.

A parent keeps a copy of its hash state from before each of its children.  To see what
root another leaf would give, folding resumes that state with the new child and the
siblings to its right; those to its left are never hashed again.

NULL fields and ids have a digest like any other value, a NULL group comes first, equal
rows have neighbouring leaves, and an empty table has no root and gives no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import number_rows
from strata.session import materialize

FANOUT = 2
LEVELS = 12

_NODE = "key string, at long, digest string"
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes, so that no two rows read the same."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Subtree:
    """The tree over ``leaves``: ``tiers`` has every level's nodes and, for each, the state of
    its parent's hash just before it."""

    def __init__(self, leaves: list[bytes], levels: int, fanout: int):
        self.fanout, self.tiers = fanout, []
        for _ in range(levels):
            states, parents = [], []
            for i in range(0, len(leaves), fanout):
                parent = hashlib.sha256()
                for child in leaves[i:i + fanout]:
                    states.append(parent.copy())
                    parent.update(child)
                parents.append(parent.hexdigest().encode())
            self.tiers.append((leaves, states))
            leaves = parents
        self.root = leaves[0]

    def path(self, i: int) -> list[tuple]:
        """From leaf ``i`` up: the state before its slot, and the siblings to the left and right."""
        steps = []
        for nodes, states in self.tiers:
            first = i - i % self.fanout
            steps.append((states[i], b"".join(nodes[first:i]), b"".join(nodes[i + 1:first + self.fanout])))
            i //= self.fanout
        return steps


def fold(leaf: bytes, path: list[tuple]) -> bytes:
    """The root that ``leaf`` gives at the lower end of ``path``."""
    for state, _, right in path:
        parent = state.copy()
        parent.update(leaf + right)
        leaf = parent.hexdigest().encode()
    return leaf


def _subtree(nodes: pa.Table, fanout: int, levels: int) -> Subtree:
    """Only a group's first subtree can be its only one; it then ends at its root.  All others
    reach the full height, so that their roots are on one level."""
    leaves = [d.encode() for d in nodes["digest"].to_pylist()]
    if nodes["block"][0].as_py() == 0:
        levels = next(n for n in range(levels + 1) if fanout ** n >= len(leaves))
    return Subtree(leaves, levels, fanout)


def _root(nodes: pa.Table, *shape: int) -> pa.Table:
    nodes = nodes.sort_by("at")
    root = _subtree(nodes, *shape).root.decode()
    return pa.table({"key": nodes["key"][:1], "at": nodes["block"][:1], "digest": [root]})


def _resumable(path: list[dict]) -> list[tuple]:
    return [(hashlib.sha256(s["left"].encode()), s["left"].encode(), s["right"].encode()) for s in path]


def _descend(nodes: pa.Table, above: pa.Table, *shape: int) -> pa.Table:
    """The way from every node up to the root, given that of the subtree's root."""
    nodes = nodes.sort_by("at")
    tree, rest = _subtree(nodes, *shape), above["path"][0].as_py()
    paths = [[{"left": left.decode(), "right": right.decode()} for _, left, right in tree.path(i)] + rest
             for i in range(len(nodes))]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({"key": nodes["key"], "at": nodes["at"], "digest": nodes["digest"],
                     "path": pa.array(paths, kind)})


def _prove(leaves: pa.Table, above: pa.Table, *shape: int) -> pa.Table:
    leaves = leaves.sort_by("at")
    tree, rest = _subtree(leaves, *shape), _resumable(above["path"][0].as_py())
    proofs, roots = [], []
    for i, claimed in enumerate(leaves["claimed"].to_pylist()):
        path = tree.path(i) + rest
        proofs.append(hashlib.sha256(b"".join(left + right for _, left, right in path)).hexdigest())
        roots.append(fold(claimed.encode(), path).decode())
    return pa.table({"id": leaves["id"], "leaf": leaves["digest"], "key": leaves["key"],
                     "proof_sha256": proofs, "folded_root": roots})


def _blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / fanout ** levels))


def _grow(nodes: DataFrame, *shape: int) -> list[DataFrame]:
    """``nodes`` and the tiers of subtree roots above them; the last has one for each key."""
    tiers = [nodes]
    while len(tiers) == 1 or not tiers[-1].filter("at > 0").isEmpty():
        grouped = _blocks(tiers[-1].select("key", "at", "digest"), *shape).groupBy("key", "block")
        tiers.append(materialize(grouped.applyInArrow(lambda nodes: _root(nodes, *shape), _NODE)))
    return tiers


def _under(nodes: DataFrame, above: DataFrame, step, schema: str, *shape: int) -> DataFrame:
    """Applies ``step`` to each subtree of ``nodes`` and its root's row in ``above``."""
    roots = above.select("key", F.col("at").alias("block"), "path").groupBy("key", "block")
    grouped = _blocks(nodes, *shape).groupBy("key", "block").cogroup(roots)
    return grouped.applyInArrow(lambda nodes, root: step(nodes, root, *shape), schema)


def prove_rows(rows: DataFrame, fanout: int = FANOUT, levels: int = LEVELS) -> DataFrame:
    """Builds the manifest of ``rows`` and checks every row against it.

    ``rows`` has ``id``, ``group``, ``digest`` (its leaf) and ``claimed``, the digest found in the
    copy to be checked.  Returns for each row ``id``, ``leaf``, the ``subroot`` of its group, the
    ``root``, ``proof_sha256`` (of all siblings up to the root), ``folded_root`` (what the claimed
    digest gives) and ``verified``."""
    key = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))  # NULL before all others
    leaves = number_rows(rows.select("id", key.alias("key"), "digest", "claimed"),
                         [F.col("id").asc_nulls_first(), F.col("digest")], "at", group=["key"])
    leaves = leaves.withColumn("at", F.col("at") - 1)
    groups = _grow(leaves, fanout, levels)
    subroots = number_rows(groups[-1].select("key", "digest"), [F.col("key")], "at")
    subroots = subroots.select(F.lit("").alias("key"), (F.col("at") - 1).alias("at"), "digest", F.col("key").alias("group"))
    top = _grow(subroots, fanout, levels)
    root = top[-1].first()

    paths = top[-1].withColumn("path", F.array().cast(_PATH))
    for tier in reversed(top[:-1]):
        paths = _under(tier.select("key", "at", "digest"), paths, _descend, f"{_NODE}, path {_PATH}", fanout, levels)
    found = paths.select("at", "path").join(subroots, "at").select(F.col("group").alias("key"), F.lit(0).cast("long").alias("at"), "path")
    paths = materialize(found)
    for tier in reversed(groups[1:-1]):
        paths = _under(tier, paths, _descend, f"{_NODE}, path {_PATH}", fanout, levels)
    proved = _under(leaves, paths, _prove, f"id {rows.schema['id'].dataType.simpleString()}, leaf string, key string, "
                    "proof_sha256 string, folded_root string", fanout, levels)
    root = F.lit(root.digest if root else None)
    return (proved.join(groups[-1].select("key", F.col("digest").alias("subroot")), "key")
            .select("id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == root).alias("verified")))
