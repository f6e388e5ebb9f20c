"""Near-duplicate texts by an exact Jaccard join of their sets of five-word shingles.

Two sets of similarity 0.8 differ in few shingles.  So the universe of shingles is split by hash
into more segments than they can differ in, as many as their size band needs, and by the
pigeonhole principle two similar sets agree in some segment (or differ by one shingle in a
segment for which all one-deletion variants are indexed too).  Which segments get variants is
chosen for each band by cost.  Sets that meet in a segment are compared exactly.

Texts with equal sets form one class before that, so copies cost nothing, and groups that meet in
a segment are compared with one member first; only members that this leaves in different
components are compared with each other, after a sketch has ruled out most.  The result is the same
as that of comparing all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField

from moodstream.llm.bytespans import SPACED, mix, prefix_sums, span_hash, text_blocks, word_ngrams, word_spans
from moodstream.llm.components import connected_components
from moodstream.llm.rows import append_columns, read_table, stored

SHINGLE_WORDS = 5
#: Similarity as a fraction: intersection / union >= 4 / 5.
SIMILAR, OUT_OF = 4, 5
#: Bits of a shingle's hash; the rest of 64 bits numbers the texts of a block.
_BITS = 52
#: Texts to each index bucket, on average.
_BUCKET_TEXTS = 1500


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, sorted distinct shingle hashes, their text numbers) for blocks of rows."""
    for low, high, data, offsets in text_blocks(texts):
        begin, end, owner = word_spans(data, offsets, SPACED)
        grams, of = word_ngrams(span_hash(prefix_sums(data), begin, end), owner, SHINGLE_WORDS, short=True)
        keys = np.sort((of.astype(np.uint64) << np.uint64(_BITS)) | (grams >> np.uint64(64 - _BITS)))
        keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
        yield low, high, keys & np.uint64((1 << _BITS) - 1), (keys >> np.uint64(_BITS)).astype(np.int64)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Wrapping sums of consecutive groups, of which some may be empty."""
    total = np.append(np.uint64(0), np.cumsum(values))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def describe(batch: pa.RecordBatch) -> list[pa.Array]:
    """Set size and class of each text; the class is a hash of its whole set."""
    sizes, classes = [], []
    for low, high, grams, owner in shingle_sets(batch.column("text")):
        count = np.bincount(owner, minlength=high - low)
        sizes.append(count)
        classes.append(mix(_sums(mix(grams), count)).view(np.int64))
    return [pa.array(np.concatenate(sizes).astype(np.int64)), pa.array(np.concatenate(classes))]


def band_limits(top: int) -> np.ndarray:
    """Smallest set size of each band; similar sets lie in the same or in neighbouring bands."""
    limits = [1]
    while limits[-1] <= top:
        limits.append(max(limits[-1] + 1, -(-limits[-1] * OUT_OF // SIMILAR)))
    return np.array(limits, np.int64)


@dataclass(frozen=True)
class Segments:
    """How a band is split: plain segments, segments with one-deletion variants, and its largest set."""

    plain: int
    variants: int
    largest: int


def most_different(size: np.ndarray, largest: np.ndarray | int) -> np.ndarray:
    """In how many shingles a set can differ from a similar one of at most largest shingles."""
    return (size + np.minimum(size * OUT_OF // SIMILAR, largest)) * (OUT_OF - SIMILAR) // (OUT_OF + SIMILAR)


def allocate_segments(smallest: int, largest: int, texts: float) -> Segments:
    """The cheapest split for sets of these sizes, by expected signatures and chance meetings.

    Segments with hardly any shingle say little.  With more segments than two sets can differ in,
    the sets agree in a better one too, unless both have very many poor ones: those few texts are
    found by their poor segments, which the last term of the cost keeps rare.
    """
    need = int(most_different(np.int64(largest), largest)) + 1
    sizes = np.unique([smallest, (smallest + largest) // 2, largest])
    best, least = Segments(need, 0, largest), math.inf
    for variants in range(min(-(-need // 2) + 1, 12) + 1):
        for more in sorted({*range(min(need // 2, 12) + 1), *(need * k // 40 for k in range(21))}):
            plain = max(0, need + more - 2 * variants)
            mean = sizes / (plain + variants)
            weights = np.exp(-mean) * np.array([plain * (1 + mean), 2 * variants * (1 + mean + mean * mean / 2)])
            room = plain + 2 * variants - most_different(sizes, largest) - 0.5 - weights.sum(0)
            tail = max(math.erfc(z) / 2 for z in room / np.sqrt(2 * (weights[0] + 2 * weights[1]) + 1e-9))
            middle = float(mean.mean())
            cost = (plain + variants * (1 + middle)) * (1 + texts * 1e-4 * 0.1**middle) + texts * tail * (plain + variants)
            if cost < least:
                best, least = Segments(plain, variants, largest), cost
    return best


def signatures(grams: np.ndarray, count: np.ndarray, band: np.ndarray, plan: list[Segments]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets (sorted shingles, set sizes) split as their bands say, and the set of each."""
    plain, variants, largest = (np.array([getattr(plan[b], k) for b in band], np.int64) for k in ("plain", "variants", "largest"))
    parts = np.where(count > 0, plain + variants, 0)
    base = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(count)), count)
    part = (((grams >> np.uint64(_BITS - 32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    size = np.bincount(base[owner] + part, minlength=int(parts.sum()))
    values = mix(grams)
    total = _sums(values, size)
    of = np.repeat(np.arange(len(count)), parts)
    number = np.arange(len(of)) - base[of]
    seed = mix((band[of].astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64) + np.uint64(1))
    rich = number < variants[of]
    weight = np.bincount(of, np.where(rich, 2 * (size <= 2), size <= 1), minlength=len(count))
    every = weight >= plain + 2 * variants - most_different(count, largest)
    take = every[of] | (size >= 2)
    found, owners = [mix(total[take] ^ seed[take])], [of[take]]
    at = np.repeat(np.arange(len(of)), size)
    at_rich = np.flatnonzero(rich[at])
    where = at[at_rich]
    use = every[of[where]] | (size[where] >= 3)
    found.append(mix((total[where] - values[at_rich])[use] ^ seed[where][use]))
    owners.append(of[where][use])
    return np.concatenate(found), np.concatenate(owners)


def _index_rows(limits: np.ndarray, plan: list[Segments], buckets: int):
    """Signatures of each text in its own band and the next, packed by index bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, grams, owner in shingle_sets(batch.column("text")):
                count = np.bincount(owner, minlength=high - low)
                classes = mix(_sums(mix(grams), count))
                _, first = np.unique(classes, return_index=True)
                chosen = np.zeros(high - low, bool)
                chosen[first] = count[first] > 0
                grams, sizes, classes = grams[chosen[owner]], count[chosen], classes[chosen]
                if not len(sizes):
                    continue
                band = np.searchsorted(limits, sizes, "right") - 1
                made = [signatures(grams, sizes, band + up, plan) for up in (0, 1)]
                signs, of = (np.concatenate(x) for x in zip(*made, strict=True))
                order = np.argsort(signs)
                signs, of = signs[order], classes[of[order]]
                bucket = ((signs >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                cut = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(signs))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket[cut[:-1]].astype(np.int64)),
                        pa.array([signs[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()),
                        pa.array([_packed_classes(of[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()),
                    ],
                    ["bucket", "signs", "classes"],
                )

    return run


def _packed_classes(classes: np.ndarray) -> bytes:
    """Distinct classes, then a 16-bit number among them for each signature."""
    distinct, number = np.unique(classes, return_inverse=True)
    return np.int64(len(distinct)).tobytes() + distinct.tobytes() + number.astype(np.uint16).tobytes()


def _unpacked_classes(packed: bytes) -> np.ndarray:
    n = int(np.frombuffer(packed, np.int64, 1)[0])
    return np.frombuffer(packed, np.uint64, n, 8)[np.frombuffer(packed, np.uint16, -1, 8 + 8 * n)]


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct groups of classes that share a signature of one bucket."""
    signs, classes = [], []
    for batch in batches:
        signs += [np.frombuffer(x, np.uint64) for x in batch.column("signs").to_pylist()]
        classes += [_unpacked_classes(x) for x in batch.column("classes").to_pylist()]
    signs, classes = np.concatenate(signs), np.concatenate(classes)
    order = np.argsort(signs)
    signs, classes = signs[order], classes[order]
    same = signs[1:] == signs[:-1]
    shared = np.append(same, False) | np.append(False, same)
    signs, classes = signs[shared], classes[shared]
    order = np.lexsort((classes, signs))
    signs, classes = signs[order], classes[order]
    if len(signs):
        new = np.append(True, (signs[1:] != signs[:-1]) | (classes[1:] != classes[:-1]))
        signs, classes = signs[new], classes[new]
        first = np.flatnonzero(np.append(True, signs[1:] != signs[:-1]))
        size = np.diff(np.append(first, len(signs)))
        kind = np.unique(_sums(mix(classes), size), return_index=True)[1]
        kind = kind[size[kind] > 1]
        groups = [classes[first[k] : first[k] + size[k]].view(np.int64) for k in kind]
        if groups:
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.list_(pa.int64()))], ["members"])


def _similar(batch: pa.RecordBatch) -> list[pa.Array]:
    """Exact comparison of the two sorted sets of each row."""
    out = []
    for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
        a, b = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        both = np.sort(np.concatenate([a, b]))
        common = int((both[1:] == both[:-1]).sum())
        out.append(OUT_OF * common >= SIMILAR * (len(both) - common))
    return [pa.array(out, pa.bool_())]


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose sets are similar."""
    near = f"{OUT_OF} * least(n_a, n_b) >= {SIMILAR} * greatest(n_a, n_b)"
    sized = pairs.join(sets.select(F.col("class").alias("a"), F.col("n").alias("n_a")), "a").join(
        sets.select(F.col("class").alias("b"), F.col("n").alias("n_b")), "b"
    ).where(near)
    both = sized.select("a", "b").join(sets.select(F.col("class").alias("b"), F.col("grams").alias("set_b")), "b").join(
        sets.select(F.col("class").alias("a"), F.col("grams").alias("set_a")), "a"
    )
    return append_columns(both, [StructField("similar", BooleanType())], _similar, keep=["a", "b"]).where("similar").select("a", "b")


def row_key() -> Column:
    """A number for a row of documents, the same only where id and text are the same."""
    return F.xxhash64("doc_id", "text")


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, row) for every row of documents (doc_id, text).

    n_shingles counts the distinct five-word shingles of the text with A-Z in lower case; a text of
    fewer words has its whole word sequence as one.  component_id is the smallest doc_id reachable
    over pairs of similarity 0.8 or more.  Null and empty texts have no shingles and are alone.
    Repeated rows stay and share a component.  A row without an id takes part; its component_id is
    null only if no row that it reaches has an id.  row is row_key's result.  Other columns are left out.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", row_key().alias("row"))
    fields = [StructField("n_shingles", LongType()), StructField("class", LongType())]
    described = stored(append_columns(texts, fields, describe, keep=["doc_id", "row"]), "shingle-classes")
    classes = described.where("n_shingles > 0").groupBy("class").agg(F.min("row").alias("row"), F.first("n_shingles").alias("n"))
    largest, total = described.agg(F.max("n_shingles"), F.count("*")).first()
    limits = band_limits((largest or 1) + 1)
    of_size = F.lit(0) + sum((F.col("n") >= int(x)).cast("int") for x in limits[1:])
    filled = {r.band: r["count"] for r in classes.groupBy(of_size.alias("band")).count().collect()}
    limits = np.append(limits, band_limits(4 * int(limits[-1]))[len(limits) : len(limits) + 1])
    plan = [
        allocate_segments(int(limits[max(i - 1, 0)]), int(limits[i + 1]) - 1, filled.get(i, 0) + filled.get(i - 1, 0))
        for i in range(len(limits) - 1)
    ]
    buckets = max(1, (total or 0) // _BUCKET_TEXTS)
    packed = texts.select("text").mapInArrow(_index_rows(limits, plan, buckets), "bucket long, signs binary, classes binary")
    meetings = stored(packed.groupBy("bucket").applyInArrow(_meetings, "members array<long>"), "shingle-meetings").distinct()

    groups = meetings.select(F.xxhash64("members").alias("group"), F.size("members").alias("size"), F.explode("members").alias("class"))
    weights = groups.groupBy("class").agg(F.sum("size").alias("weight"))
    members = stored(groups.join(weights, "class").select("group", "class", "weight"), "shingle-members")
    chosen = classes.join(weights, "class").select("row", "class")
    sets = texts.join(chosen, "row").groupBy("class").agg(F.first("text").alias("text"))
    fields = [StructField("n", LongType()), StructField("grams", BinaryType()), StructField("sketch", BinaryType())]
    sets = stored(append_columns(sets, fields, _packed_sets, keep=["class"]), "shingle-sets")

    links = stored(_verified(_stars(members), sets), "shingle-links")
    roots = stored(connected_components(links), "shingle-roots")
    links = links.union(stored(_verified(_unsettled(members, roots, sets), sets), "shingle-links"))
    roots = stored(connected_components(links), "shingle-roots")

    joined = described.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "class")))
    least = joined.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return joined.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row")


def _packed_sets(batch: pa.RecordBatch) -> list[pa.Array]:
    """Set size, sorted shingles and sketch of each text."""
    sizes, packs, sketches = [], [], []
    for low, high, grams, owner in shingle_sets(batch.column("text")):
        cut = np.searchsorted(owner, np.arange(high - low + 1))
        for a, b in zip(cut[:-1], cut[1:], strict=True):
            sizes.append(int(b - a))
            packs.append(grams[a:b].tobytes())
            sketches.append(parity_sketch(grams[a:b]).tobytes())
    return [pa.array(sizes, pa.int64()), pa.array(packs, pa.binary()), pa.array(sketches, pa.binary())]


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """Bits that each shingle flips: two sets differ in at least as many shingles as their sketches in bits."""
    bits = max(512, 1 << int(2 * len(grams)).bit_length())
    odd = np.bincount((mix(grams) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _stars(members: DataFrame) -> DataFrame:
    """Pairs of each member of a group with the one that meets most others, likely the group's original."""
    centre = members.groupBy("group").agg(F.max(F.struct("weight", "class")).getField("class").alias("a"))
    pairs = members.join(centre, "group").where("a <> class")
    return pairs.select(F.least("a", "class").alias("a"), F.greatest("a", "class").alias("b")).distinct()


def _unsettled(members: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that met but lie in different components, and that sizes and sketches do not rule out."""
    placed = members.join(roots.withColumnRenamed("node", "class"), "class", "left").select("group", "class", F.coalesce("root", "class").alias("root"))
    mixed = placed.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("group")
    member = F.struct("class", "root", "n", "sketch")
    whole = placed.join(mixed, "group").join(sets.select("class", "n", "sketch"), "class").groupBy("group").agg(F.collect_list(member).alias("members"))
    return whole.select("members").mapInArrow(_possible_pairs, "a long, b long").distinct()


def _possible_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in batch.column("members"):
            rows = group.values
            classes, root, n = (rows.field(k).to_numpy(zero_copy_only=False) for k in ("class", "root", "n"))
            sketches = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.field("sketch")]
            width = min(map(len, sketches))
            table = np.stack([np.bitwise_xor.reduce(x.reshape(-1, width), 0) for x in sketches])
            for i in range(len(classes) - 1):
                rest = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
                rest = rest[OUT_OF * np.minimum(n[rest], n[i]) >= SIMILAR * np.maximum(n[rest], n[i])]
                apart = np.bitwise_count(table[rest] ^ table[i]).sum(1, dtype=np.int64)
                near = classes[rest[apart * (OUT_OF + SIMILAR) <= (n[rest] + n[i]) * (OUT_OF - SIMILAR)]]
                if len(near):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(near, classes[i])), pa.array(np.maximum(near, classes[i]))], ["a", "b"])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
