"""Chat conversations as token trees, in which shared beginnings appear once.

A turn is written as ``<s>role``, a line feed, the text and ``</s>``.  Conversations that begin with
the same turns share those turns' nodes.  Nodes are laid out depth-first; each has its tokens, the
position id of its first token (as if its conversation stood alone) and the intervals of its
ancestors' tokens, which are all that it may attend to besides itself.  Assistant texts carry the
loss.

Control strings inside texts get a backslash after their first character, and those that already
have some get one more, so reading back is exact.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from moodstream.llm.rows import append_columns, stored
from moodstream.llm.token_counts import byte_encoder

#: Strings that mark turns here or in common chat templates.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_INSIDE = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS))
_OPEN, _CLOSE = "<s>", "</s>"


def escape(text: str) -> str:
    """The text without control strings; unescape gives it back."""
    return _INSIDE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _INSIDE.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def turn_paths(turns: DataFrame) -> DataFrame:
    """Every turn with its number n in its conversation and the path of node keys down to it.

    Turns are ordered by turn, then role and text, so repeated rows stay in a fixed order.  Null roles
    and texts are empty; turns with a null conversation id are one conversation.
    """
    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.sha2(F.concat(F.sha2("role", 256), F.sha2("text", 256)), 256)
    keyed = plain.withColumn("n", F.row_number().over(order)).withColumn("key", F.sha2(F.array_join(F.collect_list(own).over(so_far), ""), 256))
    return keyed.withColumn("path", F.collect_list("key").over(so_far))


def token_tree(paths: DataFrame, ranks: str) -> DataFrame:
    """One row for each distinct node of turn_paths' result.

    key, tree (key of the root), parent, depth; ids: its tokens; loss_start, loss_end: which of them
    carry the loss; start: place of its first token in the tree's depth-first order; position: position
    id of that token; ancestors: intervals [start, end) of the tokens before it in its conversations.
    ranks is the path of a byte-level rank file.
    """
    fields = [StructField("ids", ArrayType(IntegerType())), StructField("loss_start", LongType()), StructField("loss_end", LongType())]

    def tokens(batch: pa.RecordBatch) -> list[pa.Array]:
        encode, ids, begin, end = byte_encoder(ranks).encoding.encode_ordinary, [], [], []
        for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
            head, body = encode(f"{_OPEN}{_escape_role(role)}\n"), encode(escape(text))
            ids.append(head + body + encode(_CLOSE))
            begin.append(len(head))
            end.append(len(head) + (len(body) if role == "assistant" else 0))
        return [pa.array(ids, pa.list_(pa.int32())), pa.array(begin, pa.int64()), pa.array(end, pa.int64())]

    distinct = paths.groupBy("key").agg(F.first("role").alias("role"), F.first("text").alias("text"), F.first("path").alias("path"))
    nodes = stored(append_columns(distinct, fields, tokens, keep=["key", "path"]).withColumn("size", F.size("ids").cast("long")), "chat-nodes")
    above = nodes.select("key", F.explode("path").alias("above"), "size")
    whole = above.groupBy("above").agg(F.sum("size").alias("whole")).withColumnRenamed("above", "key")
    parent = F.try_element_at("path", F.lit(-2))
    earlier = Window.partitionBy("parent").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    children = nodes.select("key", "size", parent.alias("parent")).join(whole, "key")
    shifts = children.where("parent is not null").withColumn("shift", F.coalesce(F.sum("whole").over(earlier), F.lit(0)))
    shifts = shifts.select(F.col("key").alias("above"), F.col("size").alias("above_size"), "shift").union(children.where("parent is null").select("key", "size", F.lit(0).cast("long")))
    placed = above.join(shifts, "above").groupBy("key").agg(
        (F.sum("shift") + F.sum("above_size") - F.first("size")).alias("start"), (F.sum("above_size") - F.first("size")).alias("position"), F.first("size").alias("size")
    )
    placed = stored(placed, "chat-places")
    spans = placed.select(F.col("key").alias("above"), F.struct("start", (F.col("start") + F.col("size")).alias("end")).alias("span"))
    ancestors = above.where("key <> above").join(spans, "above").groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("ancestors"))
    found = nodes.join(placed.drop("size"), "key").join(ancestors, "key", "left")
    return found.select(
        "key", F.col("path")[0].alias("tree"), parent.alias("parent"), F.size("path").alias("depth"), "ids", "loss_start", "loss_end", "start", "position",
        F.coalesce("ancestors", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("ancestors"),
    )


def read_nodes(tree: DataFrame, ranks: str) -> DataFrame:
    """(key, role, text, loss_text, chars) read back from the tokens of each node."""
    fields = [*(StructField(n, StringType()) for n in ("role", "text", "loss_text")), StructField("chars", LongType())]

    def read(batch: pa.RecordBatch) -> list[pa.Array]:
        decode, rows = byte_encoder(ranks).encoding.decode_bytes, []
        for ids, begin, end in zip(*(batch.column(n).to_pylist() for n in ("ids", "loss_start", "loss_end")), strict=True):
            written = decode(ids).decode()
            role, _, text = written[len(_OPEN) : -len(_CLOSE)].partition("\n")
            rows.append((_unescape_role(role), unescape(text), unescape(decode(ids[begin:end]).decode()), len(written)))
        columns = list(zip(*rows, strict=True))
        return [pa.array(c, pa.int64() if f.name == "chars" else pa.string()) for c, f in zip(columns, fields, strict=True)]

    return append_columns(tree, fields, read, keep=["key"])


def conversation_digests(turns: DataFrame, ranks: str) -> DataFrame:
    """Size and digests of every conversation (conv_id, turn, role, text), read back from its token tree."""
    paths = turn_paths(turns)
    nodes = read_nodes(token_tree(paths, ranks), ranks)
    turn = F.struct("n", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turn"), "loss_text")
    whole = paths.select("conv_id", "n", "key").join(nodes, "key").groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.sort_array(F.collect_list(turn)).alias("turns"), F.sum("chars").alias("formatted_chars")
    )
    loss = F.array_join("turns.loss_text", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("turns.turn", ""), 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars"
    )
