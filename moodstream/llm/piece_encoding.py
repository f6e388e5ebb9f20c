"""Exact encoding and decoding of texts with a sentencepiece model of the merge (BPE) type.

Merging pairs step by step gives one encoding of a text.  It is also the only one in which every two
neighbouring pieces would stay apart if just the two were merged anew.  So pieces are found from left
to right instead: at each place the longest piece is tried first (all pieces are found at once with an
Aho-Corasick automaton), then its shorter beginnings; a piece is taken if re-merging it with the one before
leaves both as they are.  Where none fits, the last piece is taken back and the place is marked in a
bitfield, so that no place fails twice.

Texts are cut first between bytes that follow each other in no piece.  No merge crosses such a cut,
so every distinct part is encoded once per worker.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from moodstream.llm.rows import append_columns, read_table
from moodstream.llm.subwords import tokenizer_file

#: What the model writes for a space.
SPACE = "▁"
#: What decoding gives for the id of unknown characters.
UNKNOWN = " ⁇ "
#: Parts and pairs of pieces kept at most; beyond that a worker starts anew, which changes speed only.
CACHED = 500_000
#: Longer parts are encoded each time they occur.
CACHED_LENGTH = 100
#: Bytes or ids that are worked on at once, unless a single text has more.
BLOCK = 1 << 20


class PieceModel:
    """The pieces of a model with the tables that encoding and decoding need."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = [model.is_unknown(i) or model.is_control(i) or model.is_byte(i) for i in ids]
        self.text = [model.id_to_piece(i) for i in ids]
        self.rank = {self.text[i]: (-model.get_score(i), i) for i in ids if not special[i]}
        if any(len(c) == 1 and c not in self.rank for c in set("".join(self.rank))):
            raise ValueError(f"{path} has pieces with characters that are no pieces themselves")
        self.byte_ids = {int(self.text[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        self.pieces = ahocorasick.Automaton()
        for piece, (_, i) in self.rank.items():
            self.pieces.add_word(piece, (len(piece), i))
        self.pieces.make_automaton()
        #: The longest shorter piece with which a piece begins, or -1.
        self.shorter = [-1] * len(self.text)
        for piece, (_, i) in self.rank.items():
            self.shorter[i] = next((self.rank[piece[:n]][1] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.rank), -1)
        self.fitting: dict[tuple[int, int], bool] = {}
        self.parts: dict[str, bytes] = {}

        written = [
            bytes([int(self.text[i][1:-1], 16)]) if model.is_byte(i)
            else UNKNOWN.encode() if model.is_unknown(i)
            else b"" if special[i]
            else self.text[i].replace(SPACE, " ").encode()
            for i in ids
        ]
        self.sizes = np.array([len(w) for w in written])
        self.bytes = np.frombuffer(b"".join(written), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.opens = np.array([t.startswith(SPACE) for t in self.text])
        #: Whether a piece holds the second byte right after the first; bytes within a character always count.
        self.together = np.zeros(1 << 16, bool)
        self.together.reshape(256, 256)[:, 0x80:0xC0] = True
        for i in ids:
            if not special[i]:
                one = np.frombuffer(written[i], np.uint8).astype(np.int64)
                self.together[one[:-1] * 256 + one[1:]] = True

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging: the best pair first, the left one of equals."""
        parts = list(text)
        while len(parts) > 1:
            best = min((self.rank[a + b][0], k) if a + b in self.rank else (np.inf, k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if best[0] == np.inf:
                break
            parts[best[1] : best[1] + 2] = ["".join(parts[best[1] : best[1] + 2])]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring pieces as they are; left may be -1 for none."""
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) >= CACHED:
                self.fitting.clear()
            pair = [self.text[i] for i in (left, right) if i >= 0]
            known = self.fitting[left, right] = self.merge("".join(pair)) == pair
        return known

    def _backtrack(self, longest: list[int]) -> list[int]:
        """Ids of a text, given the longest piece that starts at each of its characters."""
        found, at, failed = [], 0, bytearray(len(longest) // 8 + 1)
        piece = longest[0]
        while True:
            end = at + len(self.text[piece]) if piece >= 0 else at
            if piece < 0:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(self.text[piece])
                piece = self.shorter[piece]
            elif not failed[end >> 3] >> (end & 7) & 1 and self.fits(found[-1] if found else -1, piece):
                found.append(piece)
                at = end
                if at == len(longest):
                    return found
                piece = longest[at]
            else:
                piece = self.shorter[piece]

    def encode_part(self, text: str) -> list[int]:
        """Ids of a text whose spaces are written as in the model; characters beyond the model become bytes."""
        longest = [-1] * len(text)
        for end, (size, piece) in self.pieces.iter(text):
            longest[end - size + 1] = piece
        if -1 not in longest:
            return self._backtrack(longest)
        ids, at = [], 0
        while at < len(text):
            end = at
            while end < len(text) and longest[end] >= 0:
                end += 1
            if end > at:
                ids += self._backtrack(longest[at:end])
            else:
                end = at + 1
                ids += [self.byte_ids.get(b, self.unknown) for b in text[at].encode()] if self.byte_ids else [self.unknown]
            at = end
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids, one for each text; null is empty."""
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
        empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(empty, texts, space))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        cut = np.ones(len(data) + 1, bool)
        if len(data):
            np.logical_not(self.together[data[:-1].astype(np.uint16) << 8 | data[1:]], out=cut[1:-1])
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        units = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        encoded = []
        for part in units.dictionary.to_pylist():
            ids = self.parts.get(part)
            if ids is None:
                ids = np.array(self.encode_part(part.replace(" ", SPACE)), np.int32).tobytes()
                if len(part) <= CACHED_LENGTH:
                    if len(self.parts) >= CACHED:
                        self.parts.clear()
                    self.parts[part] = ids
            encoded.append(ids)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        flat = np.frombuffer(b"".join(encoded), np.int32)
        unit = units.indices.to_numpy()
        ids, ends = gather(flat, np.cumsum(sizes) - sizes, sizes, unit)
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(bounds, offsets)], pa.int32()), pa.array(ids))

    def decode(self, lists: pa.Array) -> pa.Array:
        """The texts of lists of ids; bytes that are no UTF-8 become replacement characters."""
        lists = pc.if_else(pc.is_valid(lists), lists, pa.scalar([], lists.type))
        ids, offsets = pc.list_flatten(lists).to_numpy(), np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy()))
        data, ends = gather(self.bytes, self.starts, self.sizes, ids)
        first = np.searchsorted(ends, ends[offsets[:-1]], "right") - 1  # of each list, that writes anything
        ends = ends[offsets]
        filled = np.flatnonzero(np.diff(ends))
        spaced = filled[self.opens[ids[first[filled]]]]  # the space that encoding puts before a text
        keep = np.ones(len(data), bool)
        keep[ends[spaced]] = False
        dropped = np.zeros(len(lists), np.int64)
        dropped[spaced] = 1
        ends[1:] -= np.cumsum(dropped)
        plain = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data[keep])])
        try:
            return plain.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([_readable(v) for v in plain.to_pylist()], pa.string())


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen slices of flat end to end, and the places where they begin and end."""
    size = sizes[chosen]
    ends = np.append(0, np.cumsum(size))
    return flat[np.repeat(starts[chosen] - ends[:-1], size) + np.arange(ends[-1])], ends


def in_blocks(values: pa.Array, sizes: pa.Array, work: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """work on slices of values that hold about BLOCK each, so that memory does not follow the batch."""
    block = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(values)]
    return pa.concat_arrays([work(values.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])


def _readable(data: bytes) -> str:
    """UTF-8 bytes as text, with one replacement character for each byte that belongs to no character."""
    out = []
    while data:
        try:
            return "".join([*out, data.decode()])
        except UnicodeDecodeError as bad:
            out += [data[: bad.start].decode(), "�"]
            data = data[bad.start + 1 :]
    return "".join(out)


_models: dict[str, PieceModel] = {}


def piece_model(path: str) -> PieceModel:
    """The worker's copy of a model."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_texts(df: DataFrame, model: str, column: str = "text", ids: str = "ids") -> DataFrame:
    """df with the ids of each whole text, without begin and end marks; no shuffle.

    model is the path of a sentencepiece model of the merge type that leaves texts as they are
    (identity normalisation).  Null and empty texts have no ids.  Every row is encoded, repeated ones too.  A
    column that has the name of the new one is replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(column)
        return [in_blocks(texts, pc.binary_length(texts), piece_model(model).encode)]

    return append_columns(df, [StructField(ids, ArrayType(IntegerType()))], compute)


def decode_ids(df: DataFrame, model: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """df with the text of each list of ids; null and empty lists give an empty text."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        lists = batch.column(ids)
        return [in_blocks(lists, pc.list_value_length(lists), piece_model(model).decode)]

    return append_columns(df, [StructField(decoded, StringType())], compute)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the ids of every document, and the digest of the text that they give back."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")
    return decode_ids(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
