"""Themes of short texts: groups of words that tend to occur together, learned with latent Dirichlet allocation.

The driver holds one weight for each theme and word of the vocabulary, whose size is bounded; texts stay in Spark.  Tasks
work out the themes of many texts at once, which takes a small part of the time that one text after another would.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml.clustering import LDAModel, LocalLDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Learning takes a fifth of the texts at each step, another one each time.
PARTS = 5
#: How fast later steps weigh less: (OFFSET + step) ** -DECAY.
OFFSET, DECAY = 1024, 0.51
#: The themes of a text are settled when its words move by less than this for each theme.
SETTLED = 1e-3
#: Texts whose themes are worked out together.
TOGETHER = 1024


@dataclass
class Themes:
    """A vocabulary and the themes over it."""

    words: CountVectorizerModel
    model: LDAModel

    def save(self, folder: str) -> None:
        self.words.write().overwrite().save(f"{folder}/words")
        self.model.write().overwrite().save(f"{folder}/model")


def digamma(x: np.ndarray) -> np.ndarray:
    y, u = x + 4, x * (x + 3)
    z = 1 / (y * y)
    return np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - (2 * x + 3) * (2 * u + 2) / (u * (u + 2))


def trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / y + 0.5 / y**2 + 1 / (6 * y**3) - 1 / (30 * y**5)


def word_weights(topics: np.ndarray) -> np.ndarray:
    """How strongly each theme (row) calls for each word, from the words counted for it."""
    return np.exp(digamma(topics) - digamma(topics.sum(1, keepdims=True))).astype(np.float32)


def _mixed_again(mixed: np.ndarray, own: np.ndarray, pull: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Words of each theme, if each word goes to the themes by their pull on it and their share of the text so far."""
    share = np.exp(digamma(mixed))
    fit = own / (np.einsum("kwt,kt->wt", pull, share) + np.float32(1e-30))
    return prior + share * np.einsum("kwt,wt->kt", pull, fit)


def mix_themes(words: np.ndarray, uses: np.ndarray, sizes: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Words of each text (column) that belong to each theme (row), on top of the prior.

    words and uses hold the distinct words of all texts end to end, and sizes how many each text has.
    """
    prior = prior.astype(np.float32)[:, None]
    found = np.repeat(prior, len(sizes), 1)
    starts, order = np.cumsum(sizes) - sizes, np.argsort(sizes, kind="stable")
    order = order[sizes[order] > 0]
    low, ordered = 0, sizes[order]
    while low < len(order):
        # Texts of about the same size, one in each column; places beyond a text's end have no uses.
        high = min(low + TOGETHER, int(np.searchsorted(ordered, 1.5 * ordered[low], "right")))
        texts, low = order[low:high], high
        row = np.arange(sizes[texts[-1]])[:, None]
        places = np.minimum(starts[texts] + row, len(words) - 1)
        own = np.where(row < sizes[texts], uses[places], 0).astype(np.float32)
        pull = weights[:, words[places]]
        mixed = prior + own.sum(0) / np.float32(len(prior))
        while len(texts):
            once = _mixed_again(mixed, own, pull, prior)
            twice = _mixed_again(once, own, pull, prior)
            moved = once - mixed
            moving = np.abs(moved).mean(0) > SETTLED
            # Steps shrink evenly, so two of them tell about where they lead.
            bend = twice - once - moved
            leap = np.maximum(1, np.sqrt((moved * moved).sum(0) / ((bend * bend).sum(0) + np.float32(1e-30))))
            mixed = np.where(moving, np.maximum(mixed + leap * (2 * moved + leap * bend), prior), twice)
            if 4 * np.count_nonzero(moving) <= 3 * len(texts):
                found[:, texts] = mixed
                texts, own, pull, mixed = texts[moving], own[:, moving], pull[:, :, moving], mixed[:, moving]
    return found


def _blocks(counted: DataFrame) -> DataFrame:
    """The words, uses and sizes that mix_themes takes, for some thousand texts in a row."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
            words, uses, sizes = _word_lists(batch)
            yield pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([x.tobytes()]) for x in (words, uses, sizes))], ["number", "words", "uses", "sizes"])

    return counted.select(*_word_columns()).mapInArrow(pack, "number long, words binary, uses binary, sizes binary")


def _word_columns() -> list[Column]:
    counts = F.unwrap_udt("counts")
    return [counts["indices"].alias("word_ids"), counts["values"].cast("array<float>").alias("word_uses")]


def _word_lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, uses = batch.column("word_ids"), batch.column("word_uses")
    return ids.flatten().to_numpy(), uses.flatten().to_numpy(), np.diff(ids.offsets.to_numpy())


def learn_themes(texts: DataFrame, k: int, words: str = "words", vocabulary: int = 20_000, min_texts: int = 5, passes: int = 40, seed: int = 7) -> Themes:
    """Learn ``k`` themes from arrays of words, by online variational Bayes in ``passes`` steps.

    Words in fewer than ``min_texts`` texts, or in more than half of them, say little about a theme and are left out.
    The order of rows matters to the learning, so sort or store the texts first for results that can be repeated.
    """
    # Words in a fixed order, which the learning starts from.
    found = texts.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    found = found.where(F.col("texts").between(min_texts, texts.count() / 2)).orderBy(F.desc("texts"), "word").limit(vocabulary)
    counter = CountVectorizerModel.from_vocabulary([r.word for r in found.collect()], inputCol=words, outputCol="counts")
    # Every step reads the counts again, so they are made once and kept; that takes a few bytes for each different word of a text.
    blocks = _blocks(counter.transform(texts).where(F.size(words) > 0)).persist(StorageLevel.MEMORY_AND_DISK)
    size = len(counter.vocabulary)
    topics = np.random.default_rng(seed).gamma(100, 0.01, (k, size))
    prior = np.full(k, 1 / k)
    try:
        for step in range(passes):
            counts, logs, used, known = _count_themes(blocks, word_weights(topics), prior, step)
            if not used:
                continue
            rate = (OFFSET + step + 1) ** -DECAY
            topics = (1 - rate) * topics + rate * (counts * known / used + 1 / k)
            prior = _better_prior(prior, logs / used, rate)
    finally:
        blocks.unpersist()
    return Themes(counter, _as_model(texts, topics, prior))


def _count_themes(blocks: DataFrame, weights: np.ndarray, prior: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Words of each theme in this step's texts, the sum of the texts' expected log shares, and how many texts were used and are there."""
    k, size = weights.shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, others = np.zeros((k, size)), np.zeros(k + 2)
        for batch in batches:
            if not batch.num_rows:
                continue
            chosen, full = [], 0
            for number, *lists in zip(*(batch.column(n).to_pylist() for n in ("number", "words", "uses", "sizes")), strict=True):
                words, uses, sizes = (np.frombuffer(x, t) for x, t in zip(lists, (np.int32, np.float32, np.int32), strict=True))
                part = (np.random.default_rng(number).permutation(len(sizes)) % PARTS == step % PARTS) & (sizes > 0)
                inside = np.repeat(part, sizes)
                chosen.append((words[inside], uses[inside], sizes[part]))
                full += np.count_nonzero(sizes)
            words, uses, sizes = (np.concatenate(x) for x in zip(*chosen, strict=True))
            mixed = mix_themes(words, uses, sizes, weights, prior)
            logs = digamma(mixed)
            pull = weights[:, words] * np.repeat(np.exp(logs), sizes, 1)
            pull *= uses / (pull.sum(0) + np.float32(1e-30))
            for theme in range(k):
                counts[theme] += np.bincount(words, pull[theme], size)
            others[:k] += (logs - digamma(mixed.sum(0))).sum(1, dtype=float)
            others[k:] += len(sizes), full
        rows = [*counts, others]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k + 1)), pa.array([r.tobytes() for r in rows])], ["theme", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(r, float) for r in rows.column("sums").to_pylist())
        return pa.table({"theme": rows.column("theme")[:1], "sums": [total.tobytes()]})

    schema = "theme long, sums binary"
    sums = {r.theme: np.frombuffer(r.sums, float) for r in blocks.mapInArrow(count, schema).groupBy("theme").applyInArrow(add, schema).collect()}
    if not sums:
        return np.zeros((k, size)), np.zeros(k), 0, 0
    return np.stack([sums[i] for i in range(k)]), sums[k][:k], int(sums[k][k]), int(sums[k][k + 1])


def _better_prior(prior: np.ndarray, logs: np.ndarray, rate: float) -> np.ndarray:
    """One Newton step towards the prior under which the texts' mean log shares are likeliest."""
    slope = digamma(prior.sum()) - digamma(prior) + logs
    curve = -trigamma(prior)
    shared = (slope / curve).sum() / (1 / trigamma(prior.sum()) + (1 / curve).sum())
    moved = prior - rate * (slope - shared) / curve
    return moved if (moved > 0).all() else prior


def _as_model(texts: DataFrame, topics: np.ndarray, prior: np.ndarray) -> LDAModel:
    """The themes as a model of Spark's machine learning library."""
    spark = texts.sparkSession
    context, jvm, (k, size) = spark.sparkContext, spark._jvm, topics.shape
    matrix, vector = (_py2java(context, x) for x in (DenseMatrix(size, k, topics.ravel()), DenseVector(prior)))
    local = jvm.org.apache.spark.mllib.clustering.LocalLDAModel(matrix, vector, 1 / k, 100.0)
    model = LocalLDAModel(jvm.org.apache.spark.ml.clustering.LocalLDAModel("themes", size, local, spark._jsparkSession))
    return model.setFeaturesCol("counts").setTopicDistributionCol("themes")


def known_words() -> Column:
    """``word, uses`` of the words of the vocabulary that a text has, from its counts.

    The counts are sparse; written out for the whole vocabulary they would take thousands of times the space.
    """
    counts = F.unwrap_udt("counts")
    return F.arrays_zip(counts["indices"].alias("word"), counts["values"].alias("uses"))


def describe_themes(themes: Themes, n: int = 8) -> list[list[str]]:
    """The ``n`` telling words of each theme: frequent in it, and more so than in the others."""
    weights = themes.model.topicsMatrix().toArray()
    shares = weights / weights.sum(0)
    telling = shares * np.log(shares / shares.mean(1, keepdims=True))
    return [[themes.words.vocabulary[i] for i in np.argsort(-column, kind="stable")[:n]] for column in telling.T]


def theme_shares(themes: Themes, texts: DataFrame, keys: Sequence[str], words: str = "words") -> DataFrame:
    """``keys..., theme, words, share``: how the known words of the texts of each group divide over the themes."""
    counted = themes.words.transform(texts)
    size = F.aggregate(known_words(), F.lit(0.0), lambda a, x: a + x["uses"])
    rows = counted.select(*keys, size.alias("known"), *_word_columns()).where("known > 0")
    weights = word_weights(themes.model.topicsMatrix().toArray().T)
    prior = themes.model.estimatedDocConcentration().toArray()
    kept = [f for f in rows.schema.fields if not f.name.startswith("word_")]

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mixed = mix_themes(*_word_lists(batch), weights, prior).astype(float)
            shares = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * len(prior), (mixed / mixed.sum(0)).T.ravel())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), shares], [*(f.name for f in kept), "themes"])

    mixed = rows.mapInArrow(mix, StructType([*kept, StructField("themes", ArrayType(DoubleType()))]))
    parts = mixed.select(*keys, "known", F.posexplode("themes").alias("theme", "part"))
    sums = parts.groupBy(*keys, "theme").agg(F.sum(F.col("known") * F.col("part")).alias("words"))
    totals = sums.groupBy(*keys).agg(F.sum("words").alias("all_words"))
    return sums.join(totals, list(keys)).select(*keys, "theme", "words", (F.col("words") / F.col("all_words")).alias("share"))


def held_out_quality(themes: Themes, texts: DataFrame, words: str = "words") -> tuple[float, float]:
    """Natural log-probability per word of unseen texts, by the themes and by the overall frequency of each word.

    The first is a lower bound.  Themes are worth having if it is the higher one.
    """
    counted = themes.words.transform(texts).where(F.size(words) > 0)
    topics, prior = themes.model.topicsMatrix().toArray().T, themes.model.estimatedDocConcentration().toArray()
    weights, frequency = word_weights(topics), np.log(topics.sum(0) / topics.sum())

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, uses, sizes = _word_lists(batch)
            mixed = mix_themes(ids, uses, sizes, weights, prior).astype(float)
            logs = digamma(mixed) - digamma(mixed.sum(0))
            fit = uses @ np.log((weights[:, ids] * np.repeat(np.exp(logs), sizes, 1)).sum(0) + 1e-100)
            yield pa.RecordBatch.from_arrays([pa.array([float(x)]) for x in (fit + _distance(prior[:, None], mixed, logs), uses @ frequency[ids], uses.sum(dtype=float))], ["by_themes", "by_frequency", "uses"])

    found = counted.select(*_word_columns()).mapInArrow(rate, "by_themes double, by_frequency double, uses double")
    by_themes, by_frequency, uses = found.agg(*(F.sum(c) for c in found.columns)).first()
    by_themes += _distance(np.full((topics.shape[1], 1), 1 / len(topics)), topics.T, np.log(weights.T.astype(float) + 1e-100))
    return by_themes / uses, by_frequency / uses


def _distance(prior: np.ndarray, found: np.ndarray, logs: np.ndarray) -> float:
    """What the bound on the log-probability loses as the columns of found differ from the prior."""
    log_gamma = np.vectorize(lgamma, otypes=[float])
    shapes = (log_gamma(found) - log_gamma(prior)).sum() + found.shape[1] * lgamma(prior.sum()) - log_gamma(found.sum(0)).sum()
    return float(((prior - found) * logs).sum() + shapes)
