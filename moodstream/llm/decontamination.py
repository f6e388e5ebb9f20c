"""Find benchmark passages in documents with an FM-index over each shard of documents.

Every shard (a run of documents in a task) is turned into word numbers of the benchmark's
vocabulary and indexed: suffix array, Burrows-Wheeler transform in a wavelet tree, sampled
positions.  All benchmark phrases are searched backwards at once, located by walking to the
next sampled position, and the spans they cover are merged.  Words that no benchmark item
holds cannot be part of a match, so runs between them are indexed and the rest is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from moodstream.llm.bytespans import ALPHANUMERIC, prefix_sums, span_hash, text_blocks, word_spans
from moodstream.llm.rows import append_columns, read_table

#: Words in a phrase; an item of fewer words is one phrase.
PHRASE_WORDS = 13
#: Bytes of benchmark text whose phrases are sent to the tasks at once.
PHRASE_BYTES = 8 << 20
SHARD_BYTES = 1 << 20
#: Occurrences that are located at once.
LOCATED = 1 << 16
_SAMPLE = 8


class WaveletTree:
    """Rank of any symbol in any prefix of a sequence, for whole arrays of questions."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels = []
        for bit in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            ones = (sequence >> bit) & 1
            zeros = np.append(0, np.cumsum(1 - ones))
            self.levels.append((bit, zeros, int(zeros[-1])))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        start = np.zeros_like(end)
        for bit, zeros, total in self.levels:
            one = ((symbol >> bit) & 1).astype(bool)
            start = np.where(one, total + start - zeros[start], zeros[start])
            end = np.where(one, total + end - zeros[end], zeros[end])
        return end - start


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """The suffix array, by prefix doubling."""
    n = len(sequence)
    rank = np.unique(sequence, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        key = rank * (n + 1)
        key[: n - step] += rank[step:] + 1 if step < n else 0
        order = np.argsort(key, kind="stable")
        changed = np.append(0, np.cumsum(key[order[1:]] != key[order[:-1]]))
        rank = np.empty(n, np.int64)
        rank[order] = changed
        if changed[-1] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Count and locate phrases in a sequence of symbols from 1; 0 ends the sequence."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        sequence = np.append(sequence, 0)
        order = suffix_order(sequence)
        self.last = sequence[order - 1]
        self.tree = WaveletTree(self.last, symbols)
        self.first = np.append(0, np.cumsum(np.bincount(sequence, minlength=symbols)))
        self.sampled = order % _SAMPLE == 0
        self.position = np.where(self.sampled, order, 0)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each phrase; phrases is padded at the end."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for back in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((back < lengths) & (low < high))
            symbol = phrases[live, lengths[live] - 1 - back]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by steps to the left until a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(todo := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[todo]]
            rows[todo] = self.first[symbol] + self.tree.rank(symbol, rows[todo])
            steps[todo] += 1
        return self.position[rows] + steps


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as rows of word numbers from 2, and the items that hold each."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def make_phrases(ids: list[str | None], texts: pa.Array) -> Phrases:
    """The phrases of benchmark items; null texts and texts without words have none."""
    grams: dict[bytes, set[str | None]] = {}
    for low, _, data, offsets in text_blocks(texts):
        begin, end, owner = word_spans(data, offsets, ALPHANUMERIC)
        words = span_hash(prefix_sums(data), begin, end)
        for i in np.unique(owner):
            own = words[owner == i]
            for at in range(max(1, len(own) - PHRASE_WORDS + 1)):
                grams.setdefault(own[at : at + PHRASE_WORDS].tobytes(), set()).add(ids[low + i])
    hashes = [np.frombuffer(g, np.uint64) for g in grams]
    vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    table = np.zeros((len(hashes), PHRASE_WORDS), np.int64)
    for row, h in zip(table, hashes, strict=True):
        row[: len(h)] = np.searchsorted(vocabulary, h) + 2
    return Phrases(vocabulary, table, np.array([len(h) for h in hashes], np.int64), [sorted(v - {None}) for v in grams.values()])


def find_phrases(words: np.ndarray, owner: np.ndarray, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first words, phrase numbers) of the occurrences of all phrases within single texts, up to LOCATED at once."""
    if not len(words) or not len(phrases.items):
        return
    number = np.searchsorted(phrases.vocabulary, words)
    known = phrases.vocabulary[np.minimum(number, len(phrases.vocabulary) - 1)] == words
    starts = np.flatnonzero(known & np.append(True, ~known[:-1] | (owner[1:] != owner[:-1])))
    ends = np.flatnonzero(known & np.append(~known[1:] | (owner[1:] != owner[:-1]), True)) + 1
    wide = ends - starts >= phrases.lengths.min()
    starts, lengths = starts[wide], (ends - starts)[wide]
    if not len(starts):
        return
    place = np.cumsum(lengths + 1) - lengths - 1
    at = np.repeat(starts - place, lengths) + (np.arange(lengths.sum()) + np.repeat(np.arange(len(starts)), lengths))
    sequence, source = np.ones(int((lengths + 1).sum()), np.int64), np.zeros(int((lengths + 1).sum()), np.int64)
    here = np.arange(lengths.sum()) + np.repeat(np.arange(len(starts)), lengths)
    sequence[here], source[here] = number[at] + 2, at
    index = FMIndex(sequence, len(phrases.vocabulary) + 2)
    low, high = index.search(phrases.words, phrases.lengths)
    found = np.flatnonzero(low < high)
    last = np.cumsum(high[found] - low[found])
    for part in range(0, int(last[-1]) if len(found) else 0, LOCATED):
        nth = np.arange(part, min(part + LOCATED, last[-1]))
        of = np.searchsorted(last, nth, "right")
        yield source[index.locate(high[found][of] - last[of] + nth)], found[of]


def mark_contamination(documents: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add n_words, n_hit, items, spans and contaminated to every document row.

    items: ids of the benchmark items with a phrase in the text, sorted as strings.  spans: the
    merged runs of hit words as byte offsets of the UTF-8 text, end excluded.  contaminated:
    some word is hit, and at least one in twenty is.  A null or empty text, and any text when the
    benchmark is empty, has no hits.  Items without an id hit words, but are not listed.
    Columns of the same names are replaced.  The benchmark passes through the driver in parts of
    bounded size, one after another; each is a step of the same scan of the documents.
    """
    spark = documents.sparkSession
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    fields = [StructField("n_words", LongType()), StructField("n_hit", LongType()), StructField("items", ArrayType(StringType())), StructField("spans", ArrayType(span)), StructField("contaminated", BooleanType())]
    found = documents.withColumns({"n_words": F.lit(0).cast("long"), "items": F.array().cast("array<string>"), "spans": F.array().cast(ArrayType(span))})
    kept = None if keep is None else [*keep, "text"]
    for ids, texts, last in _benchmark_parts(benchmark):
        sent = spark.sparkContext.broadcast(make_phrases(ids, texts))
        found = append_columns(found, fields, lambda batch, sent=sent: _mark(batch, sent.value), keep if last else kept)
    return found


def _benchmark_parts(benchmark: DataFrame) -> Iterator[tuple[list[str | None], pa.Array, bool]]:
    """(ids, texts, whether this is the last part); one empty part if there are no texts."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
        if size >= PHRASE_BYTES:
            yield ids, pa.array(texts, pa.string()), False
            ids, texts, size = [], [], 0
    yield ids, pa.array(texts, pa.string()), True


def _mark(batch: pa.RecordBatch, phrases: Phrases) -> list[pa.Array]:
    earlier_items, earlier_spans = batch.column("items").to_pylist(), batch.column("spans").to_pylist()
    n_words, n_hit, items, spans = [], [], [], []
    for low, high, data, offsets in text_blocks(batch.column("text"), SHARD_BYTES):
        begin, end, owner = word_spans(data, offsets, ALPHANUMERIC)
        count = np.bincount(owner, minlength=high - low)
        change = np.zeros(len(begin) + 1, np.int64)
        named: dict[int, set[str]] = {}
        for at, phrase in find_phrases(span_hash(prefix_sums(data), begin, end), owner, phrases):
            np.add.at(change, at, 1)
            np.add.at(change, at + phrases.lengths[phrase], -1)
            for pair in np.unique(owner[at] * len(phrases.items) + phrase).tolist():
                i, number = divmod(pair, len(phrases.items))
                named.setdefault(i, set()).update(phrases.items[number])
        hit = np.cumsum(change[:-1]) > 0
        first = np.append(0, np.cumsum(count))
        for i in range(high - low):
            before = earlier_spans[low + i]
            if i in named or before:
                own = slice(first[i], first[i + 1])
                starts, ends, covered = begin[own] - offsets[i], end[own] - offsets[i], hit[own].copy()
                for s in before:
                    covered[np.searchsorted(starts, s["start"]) : np.searchsorted(ends, s["end"], "right")] = True
                edge = np.flatnonzero(np.diff(np.concatenate([[0], covered.view(np.int8), [0]])))
                spans.append([{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in edge.reshape(-1, 2)])
                n_hit.append(int(covered.sum()))
                items.append(sorted({*earlier_items[low + i], *named.get(i, ())}))
            else:
                spans.append([])
                n_hit.append(0)
                items.append([])
        n_words += count.tolist()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    bad = [h > 0 and 20 * h >= n for h, n in zip(n_hit, n_words, strict=True)]
    return [pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(span)), pa.array(bad, pa.bool_())]


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document repeats, and how much of it they make up."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = mark_contamination(documents, read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
