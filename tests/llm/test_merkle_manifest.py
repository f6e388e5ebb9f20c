"""The manifest against a plain tree over small made-up rows."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from moodstream.llm.merkle_manifest import check_against_manifest, row_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root of a list of digests, and each one's siblings on the way up."""
    at, proofs = list(range(len(nodes))), ["" for _ in nodes]
    while len(nodes) > 1:
        for i, a in enumerate(at):
            first = a - a % 3
            proofs[i] += "".join(n for k, n in enumerate(nodes[first : first + 3], first) if k != a)
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [a // 3 for a in at]
    return nodes[0], proofs


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


SCHEMA = "doc_id long, source string, text string, root string, position string"


@pytest.mark.parametrize("span", [9, 3**6])
def test_manifest_equals_a_plain_tree(spark, span):
    rows = [(i, s, t, "x", "y") for i, s, t in [(1, None, "é"), (2, "a", None), (3, "a", ""), (3, "a", "again"), (3, "a", "again"), (None, "a", "no id")]]
    rows += [(i, "hot", f"text\n{i}" * (i % 5), "x", "y") for i in range(300, 100, -1)]
    rows += [(i, f"source {i}", "one", "x", "y") for i in range(1000, 1030)]
    changed = {150, 1003}

    sources = defaultdict(list)
    for i, s, t, *_ in rows:
        sources[s].append((i is not None, i or 0, digest(field(i), field(s), field(t))))
    names = sorted(sources, key=lambda s: (s is not None, s or ""))
    trees = {s: tree([leaf for *_, leaf in sorted(sources[s])]) for s in names}
    root, upper = tree([trees[s][0] for s in names])
    expected = sorted(
        (i if known else -1, leaf, trees[s][0], root, digest(proof + up), i not in changed)
        for s, up in zip(names, upper)
        for (known, i, leaf), proof in zip(sorted(sources[s]), trees[s][1])
    )

    df = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest(F.col("doc_id"), F.col("source"), F.col("text")))
    df = df.withColumn("received", F.when(F.col("doc_id").isin(*changed), F.sha2(F.lit("changed").cast("binary"), 256)).otherwise(F.col("leaf")))
    found = check_against_manifest(df, span=span).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == expected
    assert all((r.folded_root == root) == r.verified for r in found)


def test_folding_a_changed_row_gives_the_root_of_the_changed_table(spark):
    rows = spark.range(50).selectExpr("id doc_id", "if(id < 40, 'a', 'b') source", "string(id) text")
    changed = F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))
    before, after = row_digest(F.col("text")), row_digest(changed)
    folded = check_against_manifest(rows.withColumn("leaf", before).withColumn("received", after)).where("doc_id = 7").first().folded_root
    assert folded == check_against_manifest(rows.withColumn("leaf", after).withColumn("received", after)).first().root


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, leaf string, received string")
    assert check_against_manifest(empty).count() == 0
