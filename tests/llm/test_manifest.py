from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm import manifest
from strata.llm.manifest import prove_rows, row_digest

ROWS = "id long, `group` string, digest string, claimed string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """The root, and every leaf's siblings on the way to it."""
    proofs, where = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            first = at - at % fanout
            proofs[leaf] += "".join(n for i, n in enumerate(nodes[first:first + fanout], first) if i != at)
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        where = [at // fanout for at in where]
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    trees = {g: tree([r[2] for r in members], fanout) for g, members in groups.items()}
    root, above = tree([t[0] for t in trees.values()], fanout)
    return sorted((r[0] or -1, r[2], trees[g][0], root, sha(trees[g][1][i], above[j]), r[2] == r[3])
                  for j, (g, members) in enumerate(groups.items()) for i, r in enumerate(members))


@pytest.mark.parametrize("fanout, levels", [(2, 12), (2, 2), (3, 2)])
def test_roots_and_proofs_match_a_plain_tree(spark, fanout, levels):
    rows = [(i * 7 % 53, "abcéz"[i % 5] if i % 11 else None, sha(str(i)), sha(str(i + (i % 4 == 0)))) for i in range(53)]
    rows += [(None, "a", sha("x"), sha("x")), (None, "only", sha("y"), sha("z")), (1 << 60, "a", sha("w"), sha("w"))]
    rows += [rows[3]] * 2
    got = prove_rows(spark.createDataFrame(rows, ROWS).repartition(3), fanout, levels).collect()
    assert sorted((r.id or -1, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == expected(rows, fanout)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_subtrees_resume_the_state_before_a_slot():
    leaves = [sha(str(i)).encode() for i in range(7)]
    built = manifest.Subtree(leaves, 3, 2)
    changed = manifest.Subtree(leaves[:4] + [b"new"] + leaves[5:], 3, 2)
    assert manifest.fold(b"new", built.path(4)) == changed.root != built.root


def test_one_row_and_none(spark):
    one = prove_rows(spark.createDataFrame([(5, None, "d", "d")], ROWS)).first()
    assert (one.leaf, one.subroot, one.root, one.verified, one.proof_sha256) == ("d", "d", "d", True, sha(""))
    assert prove_rows(spark.createDataFrame([], ROWS)).count() == 0


def test_row_digest_tells_fields_apart(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("é", "x" * 100_000)], "a string, b string")
    got = [r[0] for r in df.select(row_digest(F.col("a"), F.col("b"))).collect()]
    assert got[0] == sha("2:ab1:c") and got[2] == sha("-1:-") and got[4] == sha("2:é100000:" + "x" * 100_000)
    assert len(set(got)) == 5
