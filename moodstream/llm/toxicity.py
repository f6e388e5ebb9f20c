"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are tagged as insult, threat, target, negation or reported speech.  Small
transducers, composed into one machine, then rewrite each clause's tags: an insult aimed at a
target, one that is denied ("not an idiot") and one that is only quoted come out as different
symbols.  A text's score is a logistic function of the weights of its rewritten symbols, so
whole clauses are judged, not isolated words.

Insults are learned from labelled texts as whole words and word beginnings (for languages that
add endings); the short lists below hold the grammar's function words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from moodstream.llm.rows import append_columns, fold_of, read_table

#: Function words of English, German, French and Spanish for each role in the grammar.
THREATS = "kill hurt destroy beat töte schlage tuerai frapperai mataré golpearé".split()
TARGETS = "you your yours u du dich dir ihr euch tu toi vous te ti usted ustedes".split()
NEGATIONS = "not no never isn't aren't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says wrote called claims sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

#: Labelled texts used for learning, at most.
LEARNING_TEXTS = 20_000
#: How unlikely by chance (as -log) a word's toxic texts must be before it counts as an insult.
LEAST_SURPRISE = 8.0
#: Lengths in characters of the word beginnings that can become insults.
STEM_LENGTHS = (4, 5, 6)

WORD, INSULT, THREAT, TARGET, NEGATION, REPORT, AIMED, DENIED, QUOTED, MENACE = range(10)
#: Symbols that count towards the score, with the weights learning starts from.
SCORED = {INSULT: 2.0, AIMED: 2.5, DENIED: 0.5, QUOTED: 1.0, MENACE: 2.0}

_CLAUSE = re.compile(r"[.!?;:\n]+")
_TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?")


@dataclass(frozen=True)
class Transducer:
    """arcs[state][symbol] = (next state, symbol written); state 0 is the start."""

    arcs: tuple[tuple[tuple[int, int], ...], ...]

    def then(self, other: Transducer) -> Transducer:
        """The composition: what this machine writes is read by the other one."""
        states, arcs = {(0, 0): 0}, []
        for a, b in (queue := [(0, 0)]):
            row = []
            for symbol in range(len(self.arcs[a])):
                next_a, middle = self.arcs[a][symbol]
                next_b, out = other.arcs[b][middle]
                if (next_a, next_b) not in states:
                    states[next_a, next_b] = len(states)
                    queue.append((next_a, next_b))
                row.append((states[next_a, next_b], out))
            arcs.append(tuple(row))
        return Transducer(tuple(arcs))

    def run(self, symbols: list[int]) -> list[int]:
        state, out = 0, []
        for symbol in symbols:
            state, written = self.arcs[state][symbol]
            out.append(written)
        return out


def _machine(states: int, changes: dict[tuple[int, int], tuple[int, int]], decay: bool = False) -> Transducer:
    """A machine that copies its input but for the given (state, symbol) arcs; with decay, the state counts down."""
    return Transducer(
        tuple(tuple(changes.get((s, x), (max(0, s - 1) if decay else s, x)) for x in range(10)) for s in range(states))
    )


def clause_grammar() -> Transducer:
    """The composed grammar: negation over four words, reports and targets to the clause's end."""
    negation = _machine(5, {(s, x): y for s in range(5) for x, y in {NEGATION: (4, NEGATION), INSULT: (0, DENIED if s else INSULT), THREAT: (0, WORD if s else THREAT)}.items()}, decay=True)
    report = _machine(2, {(0, REPORT): (1, REPORT), (1, INSULT): (1, QUOTED), (1, THREAT): (1, QUOTED)})
    insult = _machine(2, {(0, TARGET): (1, TARGET), (1, INSULT): (1, AIMED)})
    threat = _machine(2, {(0, THREAT): (1, WORD), (1, THREAT): (1, WORD), (1, TARGET): (0, MENACE)})
    return negation.then(report).then(insult).then(threat)


class ClauseScorer:
    """Sums the weights of each scored symbol over the clauses of a text."""

    def __init__(self, insults: dict[str, float]):
        """insults: learned weight by whole word, or by word beginning with a final '*'."""
        self.insults = insults
        self.roles = {w: role for role, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words}
        self.grammar = clause_grammar()
        self.triggers = ahocorasick.Automaton()
        for w in {*THREATS, *(w.rstrip("*") for w in insults)}:
            self.triggers.add_word(w, w)
        self.triggers.make_automaton()

    def tag(self, word: str) -> tuple[int, float]:
        weight = max([self.insults.get(word, 0.0), *(self.insults.get(word[:n] + "*", 0.0) for n in STEM_LENGTHS if len(word) >= n)])
        return (INSULT, weight) if weight else (self.roles.get(word, WORD), 1.0)

    def features(self, text: str | None) -> list[float]:
        """The sum of each scored symbol over the whole text."""
        text = (text or "").lower()
        sums = dict.fromkeys(SCORED, 0.0)
        if next(self.triggers.iter(text), None) is not None:
            for clause in _CLAUSE.split(text):
                if next(self.triggers.iter(clause), None) is None:
                    continue
                tags = [self.tag(w) for w in _TOKEN.findall(clause)]
                for (_, weight), symbol in zip(tags, self.grammar.run([t for t, _ in tags]), strict=True):
                    if symbol in sums:
                        sums[symbol] += weight
        return list(sums.values())


@dataclass(frozen=True)
class ToxicityModel:
    insults: dict[str, float]
    weights: tuple[float, ...]
    bias: float

    def score_column(self, texts: pa.Array, scorer: ClauseScorer) -> np.ndarray:
        rows = np.array([scorer.features(t) for t in texts.to_pylist()], float).reshape(-1, len(SCORED))
        return 1 / (1 + np.exp(-np.clip(np.log1p(rows) @ np.array(self.weights) + self.bias, -30, 30)))


def _fit_logistic(rows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Newton steps for a logistic model whose weights are pulled towards the grammar's own."""
    prior = np.array([*SCORED.values(), -3.0])
    x, w = np.column_stack([np.log1p(rows), np.ones(len(rows))]), prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (labels - p) - (w - prior))
        w += np.clip(step, -2, 2)
    return np.maximum(w[:-1], 0.0), float(w[-1])


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn insults and weights from labelled texts (doc_id, text; doc_id, toxic).

    At most LEARNING_TEXTS rows are used, chosen by a hash of their id.  Repeated labels of one
    id count as toxic if any is; null labels, ids and texts are left out.  Without any labelled
    toxic text only the grammar's threats score.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNING_TEXTS)
    )
    sample = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").persist()
    try:
        totals = dict(sample.groupBy("toxic").count().collect())
        toxic, clean = totals.get(1.0, 0), totals.get(0.0, 0)
        words = (
            sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}']+"))).alias("word"))
            .where("length(word) >= 3").groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        )
        forms = F.array(F.col("word"), *(F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEM_LENGTHS))
        odds = F.log((F.col("bad") + 0.1) / (toxic + 1.0)) - F.log((F.col("good") + 0.1) / (clean + 1.0))
        surprise = F.col("bad") * F.log(F.col("bad") / (F.col("bad") + F.col("good")) * ((toxic + clean) / max(toxic, 1)))
        found = (
            words.select(F.explode(forms).alias("form"), "bad", "good").where("form is not null")
            .groupBy("form").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
            .where((F.col("bad") > 0) & (odds >= 4) & (surprise >= LEAST_SURPRISE)).select("form", odds.alias("weight")).collect()
        )
        insults = {r.form: r.weight for r in found}
        fields = [StructField(f"f{i}", DoubleType()) for i in range(len(SCORED))]

        def features(batch: pa.RecordBatch) -> list[pa.Array]:
            rows = np.array([scorer_of(insults).features(t) for t in batch.column("text").to_pylist()], float)
            return [pa.array(rows[:, i]) for i in range(len(SCORED))]

        seen = np.array([tuple(r) for r in append_columns(sample, fields, features, keep=["toxic"]).collect()], float).reshape(-1, len(SCORED) + 1)
    finally:
        sample.unpersist()
    weights, bias = _fit_logistic(seen[:, 1:], seen[:, 0]) if toxic and clean else (np.array([*SCORED.values()]), -3.0)
    return ToxicityModel(insults, tuple(weights.tolist()), bias)


_scorers: dict[int, ClauseScorer] = {}


def scorer_of(insults: dict[str, float]) -> ClauseScorer:
    """The scorer for these insults, built once in each Python worker."""
    key = hash(frozenset(insults.items()))
    if key not in _scorers:
        _scorers.clear()
        _scorers[key] = ClauseScorer(insults)
    return _scorers[key]


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5) to every row; null and empty texts score lowest.

    Only the text is read.  Columns named score or predicted in the input are replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        score = model.score_column(batch.column("text"), scorer_of(model.insults))
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    return append_columns(documents, [StructField("score", DoubleType()), StructField("predicted", IntegerType())], compute, keep)


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that learning may use: four of five folds by id."""
    return labels.where(fold_of(F.col("doc_id"), 5) != 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_toxicity(documents, training_labels(read_table(spark, folder, "labels")))
    scored = score_toxicity(documents, model, keep=["doc_id"])
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 5) == 0).alias("held_out"), "score", "predicted")
