"""Subword ids of whole texts, with frequent words encoded once per worker.

White space always ends a subword, so the ids of a text are those of its words in order.  Words
are found and looked up for a block of texts at once; only new ones go to the tokenizer, many in
one string.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from moodstream.llm.bytespans import BYTE_VALUES, FOLDED_VALUES, SPACED, prefix_sums, span_hash, word_spans

#: Places for known words, a power of two.  A new word takes the place of the one there, which changes speed only.
PLACES = 1 << 19
#: Ids kept for known words at most; beyond that the cache starts anew.
KEPT_IDS = 1 << 21
#: Words that go to the tokenizer in one string.
TOGETHER = 128

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: ASCII marks next to which a letter always starts or ends a subword.
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"]] = True


def _word_units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, cut further between ASCII letters and marks, so that fewer distinct ones remain."""
    begin, end, owner = word_spans(data, offsets, SPACED)
    if len(data) < 2:
        return begin, end, owner
    letter, mark = _LETTER[data], _MARK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
    cut[begin] = True
    begin_all = np.flatnonzero(cut)
    word = np.searchsorted(begin, begin_all, "right") - 1
    return begin_all, np.minimum(np.append(begin_all[1:], len(data)), end[word]), owner[word]


class SubwordEncoder:
    """Encodes blocks of texts with a tokenizer that drops white space and case."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closing[[i for subword, i in vocabulary.items() if subword.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        self.known = np.zeros(PLACES, np.uint64)
        self.start, self.size = np.zeros(PLACES, np.int32), np.zeros(PLACES, np.int32)
        self.ids = np.zeros(0, np.int32)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words end to end, and how many each has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.array([len(ids) for ids in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.int32, int(size.sum())), size

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters alone, each of which the tokenizer closes once, at its end."""
        ids, _ = self._encode_each([" ".join(words[i : i + TOGETHER]) for i in range(0, len(words), TOGETHER)])
        last = np.flatnonzero(self.closing[ids])
        if len(last) != len(words):  # a letter that becomes several characters, or a tokenizer without closing subwords
            return self._encode_each(words)
        return ids, np.diff(last, prepend=-1)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words in any order, and where those of each word start and how many they are."""
        letters = np.array([w.isalpha() for w in words], bool)
        size, ids, order = np.zeros(len(words), np.int64), [], np.argsort(~letters, kind="stable")
        for own, encode in ((np.flatnonzero(letters), self._encode_letters), (np.flatnonzero(~letters), self._encode_each)):
            found, size[own] = encode([words[i] for i in own.tolist()])
            ids.append(found)
        start = np.empty_like(size)
        start[order] = np.cumsum(size[order]) - size[order]
        return np.concatenate(ids), start, size

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and the n + 1 places where texts begin."""
        begin, end, owner = _word_units(data, offsets)
        if not len(begin):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        text = data.tobytes()
        special = b"<|" in text  # written in capitals, the tokenizer's own strings are plain text
        hashes = span_hash(prefix_sums(data, BYTE_VALUES if special else FOLDED_VALUES), begin, end)
        if special:
            hashes ^= np.uint64(0x5555555555555555)
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        start, size = self.start[place].astype(np.int64), self.size[place].astype(np.int64)
        missing = np.flatnonzero((self.known[place] != hashes) | (size == 0))
        if len(missing):
            _, first, word = np.unique(hashes[missing], return_index=True, return_inverse=True)
            first = missing[first]
            ids, new_start, new_size = self._encode_words([text[a:b].decode() for a, b in zip(begin[first].tolist(), end[first].tolist(), strict=True)])
            new_start += len(self.ids)
            self.ids = np.concatenate([self.ids, ids])
            start[missing], size[missing] = new_start[word], new_size[word]
            # One word for each place, or its hash and ids could come from different ones.
            taken, chosen = np.unique(place[first], return_index=True)
            self.known[taken], self.start[taken], self.size[taken] = hashes[first[chosen]], new_start[chosen], new_size[chosen]
        total = np.append(0, np.cumsum(size))
        found = self.ids[np.repeat(start - total[:-1], size) + np.arange(total[-1])]
        if len(self.ids) > KEPT_IDS:
            self._clear()
        return found, total[np.searchsorted(owner, np.arange(len(offsets)))]


_encoders: dict[str, SubwordEncoder] = {}


def encoder(path: str) -> SubwordEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = SubwordEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
