"""Pack documents into training sequences so that related texts share a window.

Documents are first sorted over all tasks by the rarest subwords they share with others, so related
ones lie together wherever they came from.  Each task indexes its documents in shards: an inverted
index from subword to documents, with BM25 weights from counts over all documents.  A seed document asks the index for its nearest unused neighbours, which fill the rest of
its window.  The neighbour that crosses the end is cut there and seeds the next window, so only the
end of a task's stream is short; that rest goes into sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from moodstream.llm.bytespans import text_blocks
from moodstream.llm.rows import append_columns, bounded_batches, read_table, stored
from moodstream.llm.subwords import encoder, tokenizer_file

WINDOW = 2048
#: Id that ends every document.
END = 1
#: Documents are indexed together up to about this many ids.
SHARD_IDS = 2_000_000
#: A seed is looked up by its heaviest subwords.
QUERY_TERMS = 16
_K1, _B = 1.2, 0.75


class TermCounts(NamedTuple):
    """How many documents hold each subword, how many there are, and their mean length."""

    spread: np.ndarray
    documents: int
    length: float


def document_terms(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, subword, uses) of all subwords of each document but the end."""
    keys = np.sort(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    uses, keys = np.diff(np.append(first, len(keys))), keys[first]
    text = keys & 0xFFFFFFFF != END
    return keys[text] >> 32, keys[text] & 0xFFFFFFFF, uses[text]


class LexicalIndex:
    """BM25 over the documents of one shard, with the counts of all documents."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, counts: TermCounts):
        count = len(sizes)
        document, term, uses = document_terms(ids, sizes)
        spread = counts.spread[term]
        rarity = np.log1p((counts.documents - spread + 0.5) / (spread + 0.5))
        length = 1 - _B + _B * sizes / counts.length
        weight = rarity * uses * (_K1 + 1) / (uses + _K1 * length[document])
        here = np.bincount(term, minlength=1)
        useful = here[term] > 1  # the others lead to no neighbour
        document, term, weight = document[useful], term[useful], weight[useful]
        self.count = count
        self.terms, self.weights = term, weight
        self.starts = np.searchsorted(document, np.arange(count + 1))
        order = np.argsort(term, kind="stable")
        self.posted, self.posted_weight = document[order], weight[order].astype(np.float32)
        self.lists = np.append(0, np.cumsum(np.bincount(term, minlength=len(here))))

    def neighbours(self, document: int, unused: np.ndarray, wanted: int) -> np.ndarray:
        """Unused documents that share subwords with this one, best first, ties by number."""
        own = slice(self.starts[document], self.starts[document + 1])
        terms = self.terms[own]
        if len(terms) > QUERY_TERMS:
            terms = terms[np.argpartition(-self.weights[own], QUERY_TERMS)[:QUERY_TERMS]]
        spans = [slice(self.lists[t], self.lists[t + 1]) for t in terms]
        if not spans:
            return np.zeros(0, np.int64)
        score = np.bincount(np.concatenate([self.posted[s] for s in spans]), np.concatenate([self.posted_weight[s] for s in spans]), self.count)
        score *= unused
        found = np.flatnonzero(score)
        if len(found) > wanted:
            found = found[np.argpartition(-score[found], wanted)[:wanted]]
        return found[np.argsort(-score[found], kind="stable")]


def retrieval_order(ids: np.ndarray, sizes: np.ndarray, room: int, counts: TermCounts) -> Iterator[int]:
    """All documents of a shard; after each seed come its neighbours until a window is full."""
    index = LexicalIndex(ids, sizes, counts)
    unused = np.ones(len(sizes), bool)
    seed, following = 0, 0
    while True:
        while following < len(sizes) and not unused[following]:
            following += 1
        if following == len(sizes) and not unused[seed]:
            return
        seed = seed if unused[seed] else following
        unused[seed] = False
        yield seed
        room -= int(sizes[seed])
        while room > 0:
            near = index.neighbours(seed, unused, 8)
            if not len(near):
                break
            for n in near.tolist():
                unused[n] = False
                yield n
                room -= int(sizes[n])
                seed = n
                if room <= 0:
                    break
        room = WINDOW - (-room) % WINDOW
        if room < WINDOW:  # the cut document's rest opens the next window and looks for neighbours itself
            for n in index.neighbours(seed, unused, 1).tolist():
                seed = n


class _Stream:
    """Cuts documents into full windows and collects the pieces."""

    def __init__(self, first_sequence: int):
        self.sequence, self.filled, self.pieces = first_sequence, 0, []

    def add(self, document: tuple, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            size = min(WINDOW - self.filled, len(ids) - start)
            self.pieces.append((document, start, size, ids[start : start + size], len(ids), self.sequence, self.filled))
            start, self.filled = start + size, self.filled + size
            if self.filled == WINDOW:
                self.sequence, self.filled = self.sequence + 1, 0

    def take(self, last: bool) -> list[tuple]:
        """Pieces of finished windows; at the end also the rest, in windows of powers of two."""
        cut = len(self.pieces)
        while cut and self.filled and self.pieces[cut - 1][5] == self.sequence:
            cut -= 1
        done, rest = self.pieces[:cut], self.pieces[cut:]
        self.pieces = rest
        if last and rest:
            left, room, at, self.pieces = self.filled, 0, 0, []
            for document, start, size, ids, total, _, _ in rest:
                used = 0
                while used < size:
                    if not room:
                        room, at = 1 << (left.bit_length() - 1), 0
                        left -= room
                    part = min(room, size - used)
                    done.append((document, start + used, part, ids[used : used + part], total, self.sequence, at))
                    used, room, at = used + part, room - part, at + part
                    if not room:
                        self.sequence += 1
        return done


PIECES = StructType([StructField("doc_id", LongType()), *(StructField(n, LongType()) for n in ("start", "length")), StructField("ids", BinaryType()), *(StructField(n, LongType()) for n in ("doc_tokens", "sequence_id", "offset"))])


def _lines(batch: pa.RecordBatch, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all documents of a batch end to end, and how many each has."""
    lines = batch.column("ids").to_pylist()
    return np.frombuffer(b"".join(lines), kind).astype(np.int64), np.array([len(line) for line in lines], np.int64) // np.dtype(kind).itemsize


def count_terms(encoded: DataFrame, kind: type, vocabulary: int) -> TermCounts:
    """Counts over all documents; encoded has their ids as numbers of that kind."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary + 2, np.int64)
        for batch in batches:
            ids, sizes = _lines(batch, kind)
            total[:vocabulary] += np.bincount(document_terms(ids, sizes)[1], minlength=vocabulary)
            total[vocabulary:] += len(sizes), len(ids)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "uses"])

    found = encoded.select("ids").mapInArrow(count, "term long, uses long").groupBy("term").agg(F.sum("uses").alias("uses")).toPandas()
    total = np.zeros(vocabulary + 2, np.int64)
    total[found["term"].to_numpy(np.int64)] = found["uses"].to_numpy(np.int64)
    return TermCounts(total[:vocabulary], int(total[-2]), total[-1] / max(1, total[-2]))


def rarest_terms(ids: np.ndarray, sizes: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The three rarest subwords that each document shares with others, in one number; related ones are near.

    Every document has its end at least.
    """
    order = np.argsort(spread, kind="stable")
    shared = order[spread[order] > 1]
    place = np.full(len(spread), len(shared), np.int32)
    place[shared] = np.arange(len(shared))
    terms = np.append(shared, (1 << 21) - 1)
    left, starts, related = place[ids], np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.int64)
    for _ in range(3):
        rarest = np.minimum.reduceat(left, starts)
        related = related << 21 | terms[rarest]
        left[left == np.repeat(rarest, sizes)] = len(shared)
    return related


def _order_keys(related: np.ndarray, row: np.ndarray) -> np.ndarray:
    """related and row as bytes that sort like the pairs of both."""
    return np.column_stack([related, row]).astype(">u8").view("S16")[:, 0]


def range_bounds(encoded: DataFrame, kind: type, counts: TermCounts, tasks: int) -> np.ndarray:
    """Keys that divide all documents into about equal ranges, one for each task.

    They are read off some hundred documents for each task; every document then goes to the range of its own key.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(rarest_terms(*_lines(batch, kind), counts.spread)), batch.column("row")], ["related", "row"])

    if tasks == 1:
        return np.zeros(0, "S16")
    some = encoded.select("row", "ids").sample(min(1.0, 200 * tasks / counts.documents), seed=5)
    found = some.mapInArrow(keys, "related long, row long").toPandas()
    ordered = np.sort(_order_keys(found["related"].to_numpy(np.int64), found["row"].to_numpy(np.int64)))
    return ordered[np.arange(1, tasks) * len(ordered) // tasks] if len(ordered) else ordered


def pack_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of all documents (doc_id, text), placed in sequences of at most 2048 ids.

    tokenizer is the path of a tokenizers file that drops white space.  Every document's ids end in
    id 1; null and empty texts are that id alone.  A piece has its document, its start there, its
    ids (little-endian 32-bit), the document's length, and its sequence and offset.  Repeated rows
    are packed each.  Other columns are left out.
    """
    vocabulary = max(END + 1, encoder(tokenizer).tokenizer.get_vocab_size())
    kind = np.uint16 if vocabulary <= 1 << 16 else np.uint32

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column("text")):
                ids, starts = encoder(tokenizer).encode(data, offsets)
                ends = ((starts + np.arange(len(starts))) * np.dtype(kind).itemsize).astype(np.int32)
                line = np.insert(ids, starts[1:], END).astype(kind)
                lines = pa.Array.from_buffers(pa.binary(), high - low, [None, pa.py_buffer(ends), pa.py_buffer(line)])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + high - low)), batch.column("doc_id")[low:high], lines], ["row", "doc_id", "ids"])
                row += high - low

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = _Stream(TaskContext.get().partitionId() << 36)
        waiting, size = [], 0
        for batch in batches:
            for name, line in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                waiting.append((name, np.frombuffer(line, kind).astype(np.int32)))
                size += len(waiting[-1][1])
                if size >= SHARD_IDS:
                    yield from _packed_shard(stream, waiting, counts, last=False)
                    waiting, size = [], 0
        yield from _packed_shard(stream, waiting, counts, last=True)

    bounded_batches(documents.sparkSession)
    encoded = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "row long, doc_id long, ids binary"), "document-ids")
    counts = count_terms(encoded, kind, vocabulary)
    tasks = max(1, round(counts.documents * counts.length / SHARD_IDS))
    bounds = range_bounds(encoded, kind, counts, tasks)

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        related = rarest_terms(*_lines(batch, kind), counts.spread)
        return [pa.array(related), pa.array(np.searchsorted(bounds, _order_keys(related, batch.column("row").to_numpy()), "right").astype(np.int32))]

    placed = append_columns(encoded, [StructField("related", LongType()), StructField("range", IntegerType())], place)
    # The row number splits groups of any size, such as many copies of one text.
    near = placed.repartitionById(tasks, "range").sortWithinPartitions("related", "row")
    return near.select("doc_id", "ids").mapInArrow(run, PIECES)


def _packed_shard(stream: _Stream, documents: list[tuple], counts: TermCounts, last: bool) -> Iterator[pa.RecordBatch]:
    if documents:
        sizes = np.array([len(d[1]) for d in documents])
        for n in retrieval_order(np.concatenate([d[1] for d in documents]), sizes, WINDOW - stream.filled, counts):
            stream.add(*documents[n])
    done = stream.take(last)
    for at in range(0, len(done), 4096):
        name, start, length, ids, total, sequence, offset = zip(*done[at : at + 4096], strict=True)
        values = [name, start, length, [i.astype("<u4").tobytes() for i in ids], total, sequence, offset]
        yield pa.RecordBatch.from_arrays([pa.array(v, pa.binary() if f.name == "ids" else pa.int64()) for v, f in zip(values, PIECES, strict=True)], PIECES.names)


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of every document lies in the packed sequences."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
