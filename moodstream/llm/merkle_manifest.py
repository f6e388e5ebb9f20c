"""A Merkle manifest of a dataset, against which single rows of a copy can be checked.

Every row is a leaf.  The leaves of a source, ordered by key, form a tree in which three nodes share a
parent; the roots of the sources form one more such tree.  A parent hashes its children's digests one
after another and retains a copy of the hash state before each child.  To check a row, folding resumes
from the state before it: only the row's own digest and the siblings to its right are hashed, up to the root.

Spark builds the trees in blocks of SPAN nodes, so a source of any size spreads over many tasks.  Every
layer of blocks has one row for SPAN rows of the layer below.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from moodstream.llm.rows import stored
from moodstream.operators.sequence import ordered_index

FANOUT = 3
#: Nodes of a block, a power of FANOUT.
SPAN = FANOUT**6

Children = list[bytes]


class Parent:
    """A node's digest, and for each child the hash state before it and the digests after it."""

    def __init__(self, children: Children):
        state = sha256()
        self.before, self.after, self.siblings = [], [], []
        for i, child in enumerate(children):
            self.before.append(state.copy())
            self.after.append(b"".join(children[i + 1 :]))
            self.siblings.append(b"".join(children[:i] + children[i + 1 :]))
            state.update(child)
        self.digest = state.hexdigest().encode()

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """The node's digest if another child stood in the slot."""
        state = self.before[slot].copy()
        state.update(replacement + self.after[slot])
        return state.hexdigest().encode()


def block_levels(nodes: Children, span: int, whole_tree: bool) -> list[list[Parent]]:
    """The levels of parents over a block's nodes.

    A block that is a whole tree ends with its root; other blocks have as many levels as a full one, though
    their last nodes may be alone below a parent.
    """
    levels, width = [], 1
    while len(nodes) > 1 or (not whole_tree and width < span):
        levels.append([Parent(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [p.digest for p in levels[-1]]
        width *= FANOUT
    return levels


def _block(table: pa.Table, span: int) -> tuple[pa.Table, Children, list[list[Parent]]]:
    """A block's rows in order, their digests and the levels above them."""
    table = table.sort_by("position")
    nodes = [d.encode() for d in table.column("digest").to_pylist()]
    # The first block of a tree is all of it unless it is full, and then it has all levels anyway.
    return table, nodes, block_levels(nodes, span, table.column("position")[0].as_py() < span)


def _block_root(span: int, table: pa.Table) -> pa.Table:
    table, nodes, levels = _block(table, span)
    root = levels[-1][0].digest if levels else nodes[0]
    return pa.table({"tree": table.column("tree")[:1], "position": [table.column("position")[0].as_py() // span], "digest": [root.decode()]})


def _upper(above: pa.Table) -> tuple[list[str], list[str], str | None]:
    """What a block is told of the tree above it: digests left and right of its way, and the source's root."""
    return tuple(above.column(name)[0].as_py() for name in ("left", "right", "subroot"))


def _block_paths(span: int, blocks: pa.Table, above: pa.Table) -> pa.Table:
    """The way from each node of a block to the root: the digests left and right of it on each level."""
    blocks, nodes, levels = _block(blocks, span)
    upper_left, upper_right, subroot = _upper(above)
    left, right = [], []
    for slot in range(len(nodes)):
        before, after = [], []
        for parents in levels:
            parent, at = parents[slot // FANOUT], slot % FANOUT
            siblings, last = parent.siblings[at].decode(), parent.after[at].decode()
            before.append(siblings[: len(siblings) - len(last)])
            after.append(last)
            slot //= FANOUT
        left.append(before + upper_left)
        right.append(after + upper_right)
    digests, text = pa.list_(pa.string()), pa.string()
    return pa.table({"tree": blocks.column("tree"), "position": blocks.column("position"), "left": pa.array(left, digests), "right": pa.array(right, digests), "subroot": pa.array([subroot] * len(nodes), text)})


def _checked_leaves(span: int, names: list[str], leaves: pa.Table, above: pa.Table) -> pa.Table:
    """A block's leaves with the digests of their proofs and the roots to which the received leaves fold."""
    leaves, nodes, levels = _block(leaves, span)
    left, right, subroot = _upper(above)
    upper = [(sha256(a.encode()), b.encode()) for a, b in zip(left, right, strict=True)]
    shared = "".join(a + b for a, b in zip(left, right, strict=True)).encode()
    proofs, roots = [], []
    for slot, received in enumerate(leaves.column("received").to_pylist()):
        digest, proof = received.encode(), sha256()
        for parents in levels:
            parent, at = parents[slot // FANOUT], slot % FANOUT
            proof.update(parent.siblings[at])
            digest = parent.fold(at, digest)
            slot //= FANOUT
        for before, after in upper:
            state = before.copy()
            state.update(digest + after)
            digest = state.hexdigest().encode()
        proof.update(shared)
        proofs.append(proof.hexdigest())
        roots.append(digest.decode())
    found = [pa.array(c, pa.string()) for c in ([subroot] * len(nodes), proofs, roots)]
    return pa.table([*(leaves.column(n) for n in names), leaves.column("digest"), *found], [*names, "leaf", "subroot", "proof_sha256", "folded_root"])


NODE = "tree string, position long, digest string"
PATH = "tree string, position long, left array<string>, right array<string>, subroot string"


def _by_block(nodes: DataFrame, span: int) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("position") / span).cast("long")).groupBy("tree", "block")


def _blocks_above(paths: DataFrame) -> GroupedData:
    return paths.withColumn("block", F.col("position")).groupBy("tree", "block")


def _layers(nodes: DataFrame, span: int) -> list[DataFrame]:
    """The nodes, then the roots of their blocks, and so on until every tree has one node; always two layers at least."""
    layers = [nodes]
    while len(layers) < 2 or (layers[-1].agg(F.max("position")).first()[0] or 0) > 0:
        blocks = _by_block(layers[-1].select("tree", "position", "digest"), span)
        layers.append(stored(blocks.applyInArrow(lambda block: _block_root(span, block), NODE), "manifest-layer"))
    return layers


def _paths(layers: list[DataFrame], paths: DataFrame, span: int) -> DataFrame:
    """The ways of all nodes of the lowest layer, given those of the highest."""
    for nodes in reversed(layers[:-1]):
        blocks = _by_block(nodes.select("tree", "position", "digest"), span).cogroup(_blocks_above(paths))
        paths = blocks.applyInArrow(lambda block, above: _block_paths(span, block, above), PATH)
    return paths


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: for each field its length in bytes, a colon and its text, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def check_against_manifest(rows: DataFrame, source: str = "source", key: str = "doc_id", span: int = SPAN) -> DataFrame:
    """Build the manifest of rows and check what was received for each of them.

    rows holds source, key, ``leaf`` (the digest of the row as it was) and ``received`` (of the row as it arrived); see
    row_digest.  The result has the key, leaf, the roots ``subroot`` (of the source) and ``root`` (of everything),
    ``proof_sha256`` (the digest of all siblings on the way up), ``folded_root`` (the root that follows from
    what was received) and ``verified``.

    Rows with a null source form the first source; null keys come first.  Repeated keys and repeated rows are leaves of
    their own, ordered by digest.  span is the number of nodes that one task folds at once, a power of three.  An empty table gives no rows.  Other columns are left out.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))  # keeps the order, null first
    digests = stored(rows.select(tree.alias("tree"), F.col(key), F.col("leaf").alias("digest"), "received"), "manifest-leaves")
    leaves = ordered_index(digests, [key, "digest", "received"], ["tree"], name="position")
    layers = _layers(leaves, span)
    sources = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    sources = ordered_index(sources, ["of"], ["tree"], name="position")
    top = _layers(sources, span)
    nothing = F.array().cast("array<string>")
    ways = _paths(top, top[-1].select("tree", "position", nothing.alias("left"), nothing.alias("right"), F.lit(None).cast("string").alias("subroot")), span)
    roots = sources.select("position", F.col("of").alias("tree"), F.col("digest").alias("subroot"))
    ways = ways.drop("tree", "subroot").join(roots, "position").withColumn("position", F.lit(0).cast("long"))
    above = _blocks_above(stored(_paths(layers[1:], ways.select("tree", "position", "left", "right", "subroot"), span), "manifest-ways"))

    names = [key]
    fields = [digests.schema[key], *(StructField(n, StringType()) for n in ("leaf", "subroot", "proof_sha256", "folded_root"))]
    checked = _by_block(leaves, span).cogroup(above).applyInArrow(lambda block, way: _checked_leaves(span, names, block, way), StructType(fields))
    root = top[-1].first()
    root = F.lit(root["digest"] if root else None)
    return checked.select(key, "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
