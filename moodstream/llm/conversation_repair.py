"""Faults in the structure of conversations, and the cheapest edits that mend them.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's turn.  Each
conversation becomes a signature with one letter for the role and fault of each turn.  What the rest of a
conversation costs depends only on the rest of its signature and on the state of the grammar, so signatures are
read from the end: those with the same ending share its nodes in a word graph, and every node gets its cost and best
edits once for each state.  Sorted by their reversed text, signatures that share endings lie side by side, so a task
keeps only the nodes of one signature at a time.

Edits, and what they cost: K keep a turn (0), R give it the role user or assistant (1), D delete it (2), I insert an
empty turn (5).  Blank and repeated turns have to be deleted; a truncated turn that stays costs 5 more.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.rows import stored
from moodstream.operators.sequence import ordered_index

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What each state of the grammar expects next, besides a system turn at the start.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
EXPECTED = ("u", "u", "a", "u")
AFTER = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}
#: Signature letter of a turn that has to go.
SPOILT = "d"
WHITE = r"\x20\x09-\x0D"


class Step(NamedTuple):
    """The first edit of the cheapest way to the end, and the step that follows it."""

    cost: float
    edit: str = ""
    role: str | None = None
    then: Step | None = None


Node = tuple[Step, Step, Step, Step]


def _with_insertions(steps: list[Step]) -> Node:
    """Allow empty turns to be inserted first.  No two edits begin alike, so the smaller letter decides a tie."""

    def best(state: int, then: Step) -> Step:
        return min(steps[state], Step(then.cost + INSERT, "I", EXPECTED[state], then), key=lambda s: s[:2])

    user, assistant = best(AFTER_USER, steps[AFTER_ASSISTANT]), best(AFTER_ASSISTANT, steps[AFTER_USER])
    return best(START, user), best(AFTER_SYSTEM, user), user, assistant


END = _with_insertions([Step(0), Step(inf), Step(inf), Step(0)])


def node_before(letter: str, rest: Node) -> Node:
    """The node of a signature's ending that begins with letter and goes on with rest."""
    steps = []
    for state in range(4):
        options = [Step(rest[state].cost + DELETE, "D", None, rest[state])]
        if letter != SPOILT:
            role, extra = letter.lower(), TRUNCATED if letter.isupper() else 0
            if role == EXPECTED[state] or (role == "s" and state == START):
                options.append(Step(rest[AFTER[role]].cost + extra, "K", None, rest[AFTER[role]]))
            given = EXPECTED[state]
            options.append(Step(rest[AFTER[given]].cost + RELABEL + extra, "R", given, rest[AFTER[given]]))
        steps.append(min(options, key=lambda s: s[:2]))
    return _with_insertions(steps)


def cheapest_edits(endings: Iterator[str]) -> Iterator[tuple[str, int, list[dict]]]:
    """(reversed signature, cost, edits) for reversed signatures in sorted order."""
    before, nodes = "", [END]
    for ending in endings:
        shared = next((i for i, (a, b) in enumerate(zip(before, ending)) if a != b), min(len(before), len(ending)))
        del nodes[shared + 1 :]
        for letter in ending[shared:]:
            nodes.append(node_before(letter, nodes[-1]))
        before, step, edits, turn = ending, nodes[-1][START], [], 0
        cost = int(step.cost)
        while step and step.edit:
            edits.append({"edit": step.edit, "row": None if step.edit == "I" else turn, "role": step.role})
            turn += step.edit != "I"
            step = step.then
        yield ending, cost, edits


PLAN = "ending string, cost long, edits array<struct<edit: string, row: long, role: string>>"
_EDITS = pa.list_(pa.struct([("edit", pa.string()), ("row", pa.int64()), ("role", pa.string())]))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, size = [], 0

    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), _EDITS))], ["ending", "cost", "edits"])

    for plan in cheapest_edits(e for b in batches for e in b.column("ending").to_pylist()):
        found.append(plan)
        size += len(plan[2])
        if size > 100_000:
            yield flushed()
            found, size = [], 0
    if found:
        yield flushed()


def marked_turns(turns: DataFrame) -> DataFrame:
    """(conversation, conv_id, turn, role, text, row, fault) of all turns; row counts from 0 within a conversation.

    fault is the first that applies: ``blank`` (only white space), ``duplicate`` (an earlier turn has the same role and text)
    or ``truncated`` (does not end with a full stop, an exclamation mark or a question mark).
    """
    texts = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    named = turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"), "conv_id", "turn", *texts)
    rows = ordered_index(named, ["turn", "role", "text"], ["conversation"], name="row")
    rows = rows.withColumn("same", F.sha2(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"), 256))
    repeated = rows.groupBy("conversation", "same").agg(F.min("row").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    rows = rows.join(repeated.drop("copies"), ["conversation", "same"], "left")
    fault = (
        F.when(~F.col("text").rlike(f"[^{WHITE}]"), "blank")
        .when(F.col("row") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{WHITE}]*\z"), "truncated")
    )
    return rows.select("conversation", "conv_id", "turn", "role", "text", "row", fault.alias("fault"))


def conversation_faults(marked: DataFrame) -> DataFrame:
    """One row for each conversation: gaps in its turn numbers, numbers of faults, and its signature from the end."""
    first = F.substring("role", 1, 1)
    initial = F.when(first.isin("s", "u", "a"), first).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), SPOILT).otherwise(initial)
    lettered = marked.select("conversation", "conv_id", "turn", "row", "fault", initial.alias("initial"), letter.alias("letter"))
    # By turn number first, which also counts the distinct ones.
    kinds = ["blank", "duplicate", "truncated"]
    joined = "listagg({0}, '') within group (order by row desc) {0}"
    turns = lettered.groupBy("conversation", "turn").agg(
        F.first("conv_id").alias("conv_id"), F.max("row").alias("row"), F.expr(joined.format("initial")), F.expr(joined.format("letter")),
        *(F.count_if(F.col("fault") == k).alias(k) for k in kinds),
    )
    gaps = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    found = turns.groupBy("conversation").agg(
        F.first("conv_id").alias("conv_id"), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *(F.sum(k).alias(k) for k in kinds),
        F.expr(joined.format("initial")), F.expr(joined.format("letter")),
    )
    # Read from the end, the lawful neighbours su, ua and au are us, au and ua.
    illegal = F.length("initial") - 1 - F.regexp_count("initial", F.lit("(?=us|au|ua)"))
    return found.select("conversation", "conv_id", "gaps", *kinds, illegal.cast("long").alias("illegal"), F.col("letter").alias("ending"))


def plan_repairs(faults: DataFrame) -> DataFrame:
    """faults with the cost and the edits of each conversation, found once for each distinct signature."""
    endings = faults.select("ending").distinct().repartitionByRange("ending").sortWithinPartitions("ending")
    return faults.join(endings.mapInArrow(_plans, PLAN), "ending").drop("ending")


def repaired_turns(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """(conversation, conv_id, step, role, text) of the mended conversations, in the order of step."""
    steps = plans.select("conversation", "conv_id", F.posexplode("edits").alias("step", "made")).select("conversation", "conv_id", "step", "made.*")
    steps = steps.where("edit <> 'D'").withColumnRenamed("role", "given")
    role = F.when(F.col("given") == "u", "user").when(F.col("given") == "a", "assistant").otherwise(F.col("role"))
    mended = steps.join(marked.select("conversation", "row", "role", "text"), ["conversation", "row"], "left")
    return mended.select("conversation", "conv_id", "step", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of lines that follow each other by conversation; only the open digest is kept."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch.column("conversation").to_pylist(), batch.column("line").to_pylist()):
            if conversation != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conversation, sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conversation", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["conversation", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit and repaired_sha256.

    turns has conv_id, turn, role and text; other columns are left out.  gaps is how many numbers are missing between
    the first and the last turn, illegal how many neighbouring turns have roles that may not follow each other, audit the
    first letters of the edits (the smallest text of equally cheap ones) and repaired_sha256 the digest of the
    mended turns, one ``role:text`` a line.

    Turns are taken by number, null first, then by role and text.  Null roles and texts are one space, so such a
    turn is blank.  Turns without a conversation id are one conversation.  An empty table gives no rows.
    """
    marked = stored(marked_turns(turns), "marked-turns")
    plans = stored(plan_repairs(conversation_faults(marked)), "repair-plans")
    lines = repaired_turns(marked, plans).select("conversation", "step", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conversation").sortWithinPartitions("conversation", "step")
    digests = lines.mapInArrow(_digests, "conversation string, repaired_sha256 string")
    audit = F.array_join("edits.edit", "").alias("audit")
    digest = F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256")
    return plans.join(digests, "conversation", "left").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", audit, digest)
