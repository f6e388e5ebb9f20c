"""Token counts of the parts of a document, from one encoding of the whole text.

Encoding parts on their own gives other tokens than the text that a model sees.  So the whole text
is encoded once, tokens are mapped to their byte spans, and the spans are joined with those of the
parts.  A token over a border counts for the part that holds most of its bytes, the earlier one on
a tie, so the counts of the parts add up to the text's.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from moodstream.llm.rows import append_columns, read_table
from moodstream.llm.subwords import tokenizer_file

#: How the byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """A byte-level tokenizer from a rank file, with the byte length of every token."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(k) for k in ranks]

    def token_ends(self, text: str) -> np.ndarray:
        """Where each token of the text ends, in UTF-8 bytes."""
        return np.cumsum(self.sizes[np.array(self.encoding.encode_ordinary(text), np.int64)])


_encoders: dict[str, ByteEncoder] = {}


def byte_encoder(path: str) -> ByteEncoder:
    """The worker's encoder for a rank file."""
    if path not in _encoders:
        _encoders[path] = ByteEncoder(path)
    return _encoders[path]


def line_ends(text: bytes) -> np.ndarray:
    """Ends of the lines of a text, each with its line feed; one empty line if there is no text."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def attribute_tokens(token_ends: np.ndarray, part_ends: np.ndarray) -> np.ndarray:
    """Tokens for each part; both arrays hold ends of spans that follow each other from 0."""
    starts = np.append(0, token_ends[:-1])
    first, last = np.searchsorted(part_ends, starts, "right"), np.searchsorted(part_ends, token_ends, "left")
    part_starts = np.append(0, part_ends[:-1])
    for i in np.flatnonzero(first < last):
        parts = np.arange(first[i], last[i] + 1)
        held = np.minimum(part_ends[parts], token_ends[i]) - np.maximum(part_starts[parts], starts[i])
        first[i] = parts[held.argmax()]
    return np.bincount(first, minlength=len(part_ends))


def count_section_tokens(documents: DataFrame, ranks: str, split: Callable[[bytes], np.ndarray] = line_ends) -> DataFrame:
    """(doc_id, section, start, end, tokens) for every section of every document row.

    ranks is the path of a byte-level rank file; split gives the ends of a text's sections in bytes
    (default: its lines).  Null and empty texts have one empty section without tokens.  Repeated
    rows are counted each.  Other columns are left out.
    """
    section = StructType([StructField(n, LongType()) for n in ("section", "start", "end", "tokens")])
    arrow = pa.list_(pa.struct([(n, pa.int64()) for n in section.names]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        offsets, columns = [0], ([], [], [], [])
        for text in batch.column("text").to_pylist():
            ends = split((text or "").encode())
            counts = attribute_tokens(byte_encoder(ranks).token_ends(text), ends) if text else np.zeros(len(ends), np.int64)
            for column, values in zip(columns, (np.arange(len(ends)), np.append(0, ends[:-1]), ends, counts), strict=True):
                column.append(values)
            offsets.append(offsets[-1] + len(ends))
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in columns], section.names)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows).cast(arrow)]

    counted = append_columns(documents.select("doc_id", "text"), [StructField("sections", ArrayType(section))], compute, keep=["doc_id"])
    return counted.select("doc_id", F.inline("sections"))


def document_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
