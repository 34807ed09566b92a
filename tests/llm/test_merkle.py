"""Merkle proofs against a tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from folio.llm.merkle import append_log, folded, leaf_digest, log_place, merkle_proofs


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def path(tree, at):
    return [level[(at >> h) ^ 1] for h, level in enumerate(tree[:-1]) if (at >> h) ^ 1 < len(level)]


@pytest.mark.parametrize("n", [*range(1, 20), 31, 32, 33])
def test_log_holds_every_node_where_the_formula_says(n):
    tree = levels([digest(str(i)) for i in range(n)])
    log = append_log(tree[0], len(tree) - 1)
    assert len(log) == sum(map(len, tree))
    for height, level in enumerate(tree):
        for j, node in enumerate(level):
            assert log[log_place(min((j + 1) << height, n) - 1, height)] == node


def test_proofs_equal_a_tree_built_by_levels(spark):
    # More leaves than a segment holds, a null tree, a lone leaf, and a repeated row with a null beside it.
    keys = [("b", i) for i in range(9000)] + [(None, i) for i in range(5)] + [("a", 7), ("ü", 1), ("ü", 1), ("ü", None)]
    docs = spark.createDataFrame([(i, t, "x", -1) for t, i in keys], "doc_id long, lang string, root string, part int").repartition(3)
    rows = docs.withColumn("own leaf", leaf_digest(F.col("doc_id"), F.col("lang")))
    proofs = merkle_proofs(rows, "lang", "doc_id", "own leaf")
    got = proofs.withColumn("tried", folded(F.col("leaf"), F.col("steps"), F.col("siblings"))).withColumn(
        "forged", folded(F.sha2("leaf", 256), F.col("steps"), F.col("siblings"))).collect()

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for tree, key in sorted(keys, key=lambda k: (k[0] is not None, (k[0] or "").encode(), k[1] is not None, k[1] or 0)):
        trees.setdefault(tree, []).append(digest(field(key), field(tree)))
    trees = {tree: levels(leaves) for tree, leaves in trees.items()}
    top = levels([tree[-1][0] for tree in trees.values()])
    want = sorted(
        (leaf, "".join(path(tree, at) + path(top, n)), tree[-1][0], top[-1][0])
        for n, tree in enumerate(trees.values()) for at, leaf in enumerate(tree[0])
    )
    assert sorted((r.leaf, r.siblings, r.subroot, r.root) for r in got) == want
    assert all(r.tried == r.root != r.forged and r.row.root == "x" for r in got)


def test_one_row_and_none(spark):
    rows = spark.createDataFrame([("a", 1, digest("x"))], "tree string, at long, leaf string")
    one = merkle_proofs(rows, "tree", "at", "leaf").first()
    assert (one.steps, one.siblings, one.subroot, one.root) == ("", "", digest("x"), digest("x"))
    assert merkle_proofs(rows.where("false"), "tree", "at", "leaf").collect() == []
