"""Remove passages that an earlier document already holds, with suffixes sorted deep-shallow.

A document keeps a byte unless some 50-byte string over it also starts in a document with a smaller
id.  Sorting every suffix of a corpus would move fifty times its size, so only suffixes at anchors
are sorted: positions whose 24-byte hash is the least in some 50-byte window.  Equal windows have
equal anchors, so every repeated string is met at one.

1. Anchor hashes of all texts are counted; those in one document only are done.
2. The bytes around each remaining anchor go to the bucket of its hash.  There suffixes are sorted:
   multikey quicksort over the first words, then blind tries for groups that still agree.  Suffixes
   with 50 equal bytes become neighbours, and all but those of the smallest id are covered.
3. The covered spans go back to their texts and are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from moodstream.llm.bytespans import BYTE_VALUES, joined, mix, packed, prefix_sums, span_hash, text_blocks
from moodstream.llm.rows import bounded_batches, bucket_count, read_table

#: Length in bytes of a repeated string, and of the anchor inside it.
PASSAGE_BYTES, ANCHOR_BYTES = 50, 24
#: Bytes before an anchor that a string over it can start with.
_LEAD = PASSAGE_BYTES - ANCHOR_BYTES
_AROUND = _LEAD + PASSAGE_BYTES
#: Bytes that the quicksort compares before the tries take over.
_SHALLOW = 16
_BUCKET_BYTES = 4 << 20
#: Anchors compared, and packed values read, at once; larger arrays would leave workers with memory they don't give back.
_AT_ONCE, _VALUES = 1 << 14, 64


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The least or greatest of each run of width values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: -(width - size)], values[width - size :]) if width > size else values


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash and text number of the anchors of a block of texts."""
    count = len(data) - ANCHOR_BYTES + 1
    if len(data) < PASSAGE_BYTES:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.arange(count)
    hashes = span_hash(prefix_sums(data, BYTE_VALUES), at, at + ANCHOR_BYTES)
    least = _slide(hashes, _LEAD + 1, np.minimum)
    around = np.concatenate([np.zeros(_LEAD, np.uint64), least, np.zeros(_LEAD, np.uint64)])
    at = np.flatnonzero(_slide(around, _LEAD + 1, np.maximum) == hashes)
    owner = np.searchsorted(offsets, at, "right") - 1
    whole = (at + ANCHOR_BYTES <= offsets[owner + 1]) & (offsets[owner + 1] - offsets[owner] >= PASSAGE_BYTES)
    return at[whole], hashes[at[whole]], owner[whole]


def _quicksort(order: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of each group by one more key, and split the groups where it differs."""
    new = np.append(True, group[1:] != group[:-1])
    tied = ~(new & np.append(new[1:], True))
    part = order[tied]
    moved = np.lexsort((key[part], group[tied]))
    order = order.copy()
    order[tied] = part[moved]
    values = key[order]
    return order, np.cumsum(new | np.append(True, values[1:] != values[:-1]))


def deep_shallow_sort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and for each place in it the number of its distinct string.

    Shallow: three-way partitions by eight bytes at a time.  Deep: a blind trie over each group that
    still agrees.  Its nodes are made level by level; each finds the first byte where its strings
    part and branches on that byte alone, without looking at those before it again.
    """
    n, width = strings.shape
    order, group = np.arange(n), np.zeros(n, np.int64)
    if not n:
        return order, group
    for at in range(0, min(_SHALLOW, width - 7), 8):
        order, group = _quicksort(order, group, np.ascontiguousarray(strings[:, at : at + 8]).view(">u8").ravel().astype(np.uint64))
    split = np.append(True, group[1:] != group[:-1])
    places = np.flatnonzero(~(split & np.append(split[1:], True)))
    while len(places):
        first = np.flatnonzero(split[places])
        size = np.diff(np.append(first, len(places)))
        rows = order[places]
        node = np.repeat(np.arange(len(first)), size)
        differs = strings[rows] != strings[rows[first]][node]
        branch = np.where(differs.any(1), differs.argmax(1), width)
        branch = np.minimum.reduceat(branch, first)
        open_node = (branch < width)[node]
        places, rows, node = places[open_node], rows[open_node], node[open_node]
        if not len(places):
            break
        letter = strings[rows, branch[node]]
        moved = np.lexsort((letter, node))
        order[places], letter = rows[moved], letter[moved]
        new = np.append(True, (node[1:] != node[:-1]) | (letter[1:] != letter[:-1]))
        split[places] = new
        places = places[~(new & np.append(new[1:], True))]
    return order, np.cumsum(split) - 1


def covered_windows(around: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start (relative, -1: none) of the strings over each anchor that a smaller id has too.

    around: for each anchor the bytes before and after it, then how many of each are real.
    """
    lead, rest = around[:, _AROUND].astype(np.int64), around[:, _AROUND + 1].astype(np.int64)
    order, kind = deep_shallow_sort(np.concatenate([around[:, _LEAD:_AROUND], around[:, :_LEAD], around[:, _AROUND:]], 1))
    starts = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    least = np.minimum.reduceat(ids[order], starts)
    sample = order[starts]
    anchor = around[sample, _LEAD : _LEAD + ANCHOR_BYTES]
    same = (anchor[1:] == anchor[:-1]).all(1)
    mixed = np.flatnonzero(np.append(same, False) | np.append(False, same))
    first, last = np.full(len(starts), -1), np.full(len(starts), -1)
    for start in range(_LEAD + 1):
        real = mixed[(start >= _LEAD - lead[sample[mixed]]) & (start + PASSAGE_BYTES <= _LEAD + rest[sample[mixed]])]
        if len(real) < 2:
            continue
        place, string = deep_shallow_sort(around[sample[real], start : start + PASSAGE_BYTES])
        begin = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
        known = least[real[place]]
        hit = real[place[known > np.minimum.reduceat(known, begin)[string]]]
        first[hit] = np.where(first[hit] < 0, start, first[hit])
        last[hit] = start
    class_of = np.empty(len(ids), np.int64)
    class_of[order] = kind
    later = (ids > least[class_of]) & (lead + rest >= PASSAGE_BYTES)
    return np.where(later, _LEAD - lead, first[class_of]), np.where(later, _LEAD + rest - PASSAGE_BYTES, last[class_of])


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of a byte matrix stands first, and for every row the number of its distinct one."""
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64)
    hashes = np.zeros(len(rows), np.uint64)
    for i in range(words.shape[1]):
        hashes = mix(hashes + words[:, i])
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    parts = (slice(a, a + _AT_ONCE) for a in range(0, len(rows), _AT_ONCE))
    if any((words[p] != words[first[number[p]]]).any() for p in parts):  # different rows with one hash
        _, first, number = np.unique(rows, axis=0, return_index=True, return_inverse=True)
    return first, number.ravel()


def _row_keys(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each row, equal only for rows with the same id and text."""
    return mix(span_hash(prefix_sums(data, BYTE_VALUES), offsets[:-1], offsets[1:]) + mix(ids.view(np.uint64)))


def _id_array(column: pa.Array) -> np.ndarray:
    """Ids as numbers; null counts as the largest."""
    return column.cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)


def _by_bucket(bucket: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple[int, bytes]]:
    order = np.argsort(bucket, kind="stable")
    bucket, arrays = bucket[order], [a[order] for a in arrays]
    cut = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket)) if len(bucket) else np.zeros(1, int)
    for a, b in zip(cut[:-1], cut[1:], strict=True):
        yield int(bucket[a]), packed(*(x[a:b] for x in arrays))


def _squeezed(value: bytes) -> bytes:
    """The value's length and its compressed bytes; texts take about half the room that Spark's own compression leaves."""
    return np.int64(len(value)).tobytes() + pa.compress(value, "zstd", asbytes=True)


def _restored(value: bytes) -> bytes:
    return pa.decompress(value[8:], int(np.frombuffer(value, np.int64, 1)[0]), "zstd", asbytes=True)


def _rows(pairs: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.binary())], ["bucket", "value"])


def _anchor_numbers(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of an anchor hash and its number there."""
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64), hashes.astype(np.uint32)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every row of documents with kept (the remaining bytes), n_bytes, n_removed and n_spans.

    Strings are judged on the texts as given, so overlapping repeats are removed whole, and a text
    is never compared with itself or with rows of the same id.  Null texts are empty; a null id
    counts as the largest.  Texts under 50 bytes stay whole.  Input columns with the names of the
    new ones are replaced.
    """
    bounded_batches(documents.sparkSession)
    buckets = bucket_count(documents, "text", _BUCKET_BYTES)
    names = ("kept", "n_bytes", "n_removed", "n_spans")
    documents = documents.select([c for c in documents.columns if c not in names])
    columns = documents.columns
    bucket = "bucket"
    while bucket in columns:
        bucket += "_"
    homed = documents.withColumn(bucket, F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    texts = homed.select("doc_id", "text", F.col(bucket).alias("bucket"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, homes = _id_array(batch.column("doc_id")), batch.column("bucket").to_numpy()
            for low, high, data, offsets in text_blocks(batch.column("text")):
                _, hashes, owner = find_anchors(data, offsets)
                keys = _row_keys(ids[low:high], data, offsets)
                bucket, number = _anchor_numbers(hashes, buckets)
                order = np.argsort(bucket, kind="stable")
                cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
                pairs = []
                for b in np.flatnonzero(np.diff(cut)):
                    rows = order[cut[b] : cut[b + 1]]
                    own, at = np.unique(owner[rows], return_inverse=True)
                    table = packed(ids[low:high][own], keys[own], homes[low:high][own])
                    pairs.append((int(b), np.int64(len(own)).tobytes() + table + packed(number[rows], at.astype(np.uint16))))
                if pairs:
                    yield _rows(pairs)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, of, tables, seen, bucket = [], [], [], 0, 0
        for batch in batches:
            bucket = batch.column("bucket")[0].as_py()
            for value in batch.column("value").to_pylist():
                n = int(np.frombuffer(value, np.int64, 1)[0])
                tables.append(value[8 : 8 + 24 * n])
                number, at = joined([value[8 + 24 * n :]], np.uint32, np.uint16)
                numbers.append(number)
                of.append(at.astype(np.int64) + seen)
                seen += n
        ids, keys, homes = joined(tables, np.int64, np.uint64, np.int64)
        number, of = np.concatenate(numbers), np.concatenate(of)
        order = np.argsort(number, kind="stable")
        number, of = number[order], of[order]
        first = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
        several = np.minimum.reduceat(ids[of], first) < np.maximum.reduceat(ids[of], first)
        chosen = np.repeat(several, np.diff(np.append(first, len(number))))
        number, of = number[chosen], of[chosen]
        yield _rows(list(_by_bucket(homes[of], mix(keys[of] + (np.uint64(bucket) << np.uint64(32)) + number))))

    def surround(left: pa.Table, right: pa.Table) -> pa.Table:
        wanted = np.unique(joined(right.column("value").to_pylist(), np.uint64)[0])
        ids, pairs = _id_array(left.column("doc_id").combine_chunks()), []
        home = left.column(bucket)[0].as_py() if left.num_rows and len(wanted) else 0
        for low, high, data, offsets in text_blocks(left.column("text")) if len(wanted) else ():
            at, hashes, owner = find_anchors(data, offsets)
            keys = _row_keys(ids[low:high], data, offsets)
            away, number = _anchor_numbers(hashes, buckets)
            asked = mix(keys[owner] + (away.astype(np.uint64) << np.uint64(32)) + number)
            found = wanted[np.minimum(np.searchsorted(wanted, asked), len(wanted) - 1)] == asked
            at, owner, away = at[found], owner[found], away[found]
            lead, rest = np.minimum(_LEAD, at - offsets[owner]), np.minimum(PASSAGE_BYTES, offsets[owner + 1] - at)
            padded = np.concatenate([np.zeros(_LEAD, np.uint8), data, np.zeros(PASSAGE_BYTES, np.uint8)])
            around = np.empty((len(at), _AROUND + 2), np.uint8)
            around[:, :_AROUND] = np.lib.stride_tricks.sliding_window_view(padded, _AROUND)[at]
            reach = np.arange(_AROUND)
            around[:, :_AROUND][(reach < (_LEAD - lead)[:, None]) | (reach >= (_LEAD + rest)[:, None])] = 0
            around[:, _AROUND], around[:, _AROUND + 1] = lead, rest
            place = (at - offsets[owner]).astype(np.uint32)
            pairs += _by_bucket(away, around.view(f"V{_AROUND + 2}").ravel(), ids[low:high][owner], keys[owner], place, np.full(len(at), home, np.int32))
        return pa.Table.from_batches([_rows([(b, _squeezed(value)) for b, value in pairs])])

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copies share the bytes around an anchor, so these are kept once however many texts hold them.
        surroundings, parts, seen = [], [], 0
        for values in (batch.column("value").slice(a, _VALUES) for batch in batches for a in range(0, batch.num_rows, _VALUES)):
            around, *rest = joined([_restored(v) for v in values.to_pylist()], f"V{_AROUND + 2}", np.int64, np.uint64, np.uint32, np.int32)
            around = around.view(np.uint8).reshape(-1, _AROUND + 2)
            first, number = distinct_rows(around)
            surroundings.append(around[first])
            parts.append((number + seen, *rest))
            seen += len(first)
        around = np.concatenate(surroundings)
        one, again = distinct_rows(around)
        around = around[one]
        number, ids, keys, place, homes = (np.concatenate(p) for p in zip(*parts, strict=True))
        number = again[number]
        least = np.full(len(around), np.iinfo(np.int64).max)
        np.minimum.at(least, number, ids)
        first, last = covered_windows(around, least)
        # A text that is not the earliest to hold all these bytes loses every string among them.
        low, high = _LEAD - around[:, _AROUND].astype(np.int64), _LEAD + around[:, _AROUND + 1].astype(np.int64) - PASSAGE_BYTES
        later = (ids > least[number]) & (high >= low)[number]
        first, last = np.where(later, low[number], first[number]), np.where(later, high[number], last[number])
        hit = first >= 0
        start = place[hit].astype(np.int64) - _LEAD + first[hit]
        length = last[hit] - first[hit] + PASSAGE_BYTES
        yield _rows(list(_by_bucket(homes[hit], keys[hit], start.astype(np.uint32), length.astype(np.uint8))))

    fields = [StructField("kept", BinaryType()), *(StructField(n, LongType()) for n in names[1:])]

    def cut_out(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, start, length = joined(right.column("value").to_pylist(), np.uint64, np.uint32, np.uint8)
        order = np.argsort(keys, kind="stable")
        keys, start, length = keys[order], start[order].astype(np.int64), length[order].astype(np.int64)
        ids, kept, counts = _id_array(left.column("doc_id").combine_chunks()), [], []
        for low, high, data, offsets in text_blocks(left.column("text")) if left.num_rows else ():
            own = _row_keys(ids[low:high], data, offsets)
            begin, end = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            spans = np.repeat(begin - np.cumsum(end - begin) + (end - begin), end - begin) + np.arange((end - begin).sum())
            base = np.repeat(offsets[:-1], end - begin) + start[spans]
            change = np.bincount(base, minlength=len(data) + 1) - np.bincount(base + length[spans], minlength=len(data) + 1)
            gone = np.cumsum(change[:-1]) > 0
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                out = gone[a:b]
                runs = int(np.count_nonzero(out[1:] & ~out[:-1])) + int(out[:1].sum())
                kept.append(data[a:b][~out].tobytes() if runs else data[a:b].tobytes())
                counts.append((int(b - a), int(out.sum()), runs))
        table = left.select(columns)
        table = table.append_column("kept", pa.array(kept, pa.binary()))
        for i, name in enumerate(names[1:]):
            table = table.append_column(name, pa.array([c[i] for c in counts], pa.int64()))
        return table

    shape = "bucket long, value binary"
    asked = texts.mapInArrow(count, shape).groupBy("bucket").applyInArrow(repeated, shape)
    around = homed.groupBy(bucket).cogroup(asked.groupBy("bucket")).applyInArrow(surround, shape)
    spans = around.groupBy("bucket").applyInArrow(cover, shape)
    return homed.groupBy(bucket).cogroup(spans.groupBy("bucket")).applyInArrow(cut_out, StructType(documents.schema.fields + fields))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once passages of earlier documents are removed."""
    found = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
