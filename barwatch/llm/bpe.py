"""Byte-pair encoding and decoding with segment trees over adjacent pair ranks.

A word is a row of symbols. Its segment tree holds, in each leaf, the rank of the pair that starts
there, and in each inner node the smallest rank below, the leftmost one on ties. The root therefore
names the next merge. A merge changes three leaves, so it costs a logarithmic number of updates.
The trees of many words lie side by side in numpy arrays and advance together.

The vocabulary is a ``tokenizers`` JSON file of a word-end BPE: NFC, lower case, white space dropped.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count, islice, pairwise

import numpy as np
import regex

# The word pattern of this vocabulary family: contractions, letter runs, single numerals, other runs.
# A line break ends the text of one chunk.
PIECES = regex.compile(r"\n|\p{L}+|'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
# Characters that Python's split() takes for white space and the vocabulary's pattern does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
CACHE_CHUNKS = 300_000
BATCH_CHARS = 1_000_000
NO_PAIR = np.int64(2**62)


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class PairTable:
    """Ranks and merged ids of symbol pairs in an open-addressed hash table, looked up in bulk."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(left)).bit_length() + 3)
        self.mask = (1 << self.bits) - 1
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.rows = np.zeros(1 << self.bits, np.int64)
        self.merged = merged
        keys = left.astype(np.int64) << 32 | right
        slots, rows = self.slot(keys), np.arange(len(keys))
        while len(rows):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[rows[free]]
            won = self.keys[slots] == keys[rows]
            self.rows[slots[won]] = rows[won]
            rows, slots = rows[~won], (slots[~won] + 1) & self.mask

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; NO_PAIR where it has none or a side is missing (negative)."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.slot(keys)
        there = self.keys[slots]
        out = np.where(there == keys, self.rows[slots], NO_PAIR)
        open_ = np.flatnonzero((there != keys) & (there >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            out[open_[hit]] = self.rows[slots[open_[hit]]]
            open_ = open_[~hit & (there >= 0)]
        out[(left < 0) | (right < 0)] = NO_PAIR
        return out


class Encoder:
    """Encodes and decodes texts; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        vocab = dict(spec["model"]["vocab"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab |= self.special
        self.tokens = [""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.tokens[i] = token
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + WORD_END] for c in letters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = PairTable(*(np.array([vocab[f(m)] for m in merges], np.int64) for f in (lambda m: m[0], lambda m: m[1], "".join)))
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else None
        self.forget()

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word (not empty), by rows of equal padded length."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        widths = np.left_shift(1, np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64))
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            step = max(1, 1_000_000 // int(width))
            for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                ids, counts = self.merge_rows([words[i] for i in part], sizes[part], int(width))
                flat, ends = ids.astype("<u4").tobytes(), np.cumsum(counts) * 4
                for i, a, b in zip(part.tolist(), (ends - counts * 4).tolist(), ends.tolist(), strict=True):
                    out[i] = flat[a:b]
        return out

    def merge_rows(self, words: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(words)
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((n, width), -1, np.int64)
        ids[inside] = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.fromiter((w[-1] for w in words), np.int64, n)
        ids[np.arange(n), sizes - 1] = self.last[ends]
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = after - 2
        right = np.full((n, width), -1, np.int64)
        right[:, :-1] = ids[:, 1:]
        # Leaf keys are rank * width + position, so the smallest is the leftmost of the lowest rank.
        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        ranks = self.pairs.ranks(ids.ravel(), right.ravel()).reshape(n, width)
        tree[:, width:] = np.where(ranks < NO_PAIR, ranks * width + np.arange(width), NO_PAIR)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = after[live, at]
            ids[live, at], ids[live, gone] = self.pairs.merged[rank], -1
            follow = after[live, gone]
            after[live, at] = follow
            linked = follow < width
            before[live[linked], follow[linked]] = at[linked]
            self.update(tree, live, gone, np.full(len(live), NO_PAIR), width)
            beyond = np.where(linked, ids[live, np.minimum(follow, width - 1)], -1)
            self.update(tree, live, at, self.leaf(ids[live, at], beyond, at, width), width)
            ahead = before[live, at]
            some = np.flatnonzero(ahead >= 0)
            rows, ahead = live[some], ahead[some]
            self.update(tree, rows, ahead, self.leaf(ids[rows, ahead], ids[rows, at[some]], ahead, width), width)
            live = live[tree[live, 1] < NO_PAIR]
        return ids[ids >= 0], (ids >= 0).sum(1)

    def leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        ranks = self.pairs.ranks(left, right)
        return np.where(ranks < NO_PAIR, ranks * width + at, NO_PAIR)

    @staticmethod
    def update(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray, width: int) -> None:
        node = at + width
        tree[rows, node] = value
        while width > 1:
            value = np.minimum(value, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = value
            width >>= 1

    def learn(self, chunks: list[str]) -> None:
        """Encode new texts between white space and append their ids to the pool."""
        joined = unicodedata.normalize("NFC", "\n".join(chunks))
        lower = joined.lower() if "Σ" not in joined else "".join(map(str.lower, joined))
        pieces = PIECES.findall(lower + "\n")
        words = dict.fromkeys(pieces)
        words.pop("\n", None)
        encoded = self.merge_words([w.encode("utf-8", "replace") for w in words])
        ids = dict(zip(words, encoded, strict=True)) | {"\n": b""}
        found = list(map(ids.__getitem__, pieces))
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) // 4
        ends = ends[np.fromiter(map("\n".__eq__, pieces), bool, len(pieces))]
        self.store(np.frombuffer(b"".join(found), "<u4"), ends)

    def store(self, ids: np.ndarray, ends: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.pool) + np.concatenate([[0], ends[:-1]])])
        self.sizes = np.concatenate([self.sizes, np.diff(ends, prepend=0)])
        self.pool = np.concatenate([self.pool, ids])

    def forget(self) -> None:
        """Start an empty memory of chunks; the special tokens come first."""
        self.known: defaultdict[str, int] = defaultdict(count().__next__)
        self.starts, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")
        for token in self.special:
            self.known[token]
        self.store(np.array([*self.special.values()], "<u4"), np.arange(1, len(self.special) + 1))

    def chunks(self, text: str) -> list[str]:
        """Texts between white space; the encoding never joins symbols across it."""
        return re.split(r"[^\S\x1c-\x1f]+", text) if any(c in text for c in SEPARATORS) else text.split()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; a missing text counts as empty."""
        batch: list[list[str]] = []
        size = 0
        for text in texts:
            text = text or ""
            batch.append(self.split(text))
            size += len(text)
            if size >= BATCH_CHARS:
                yield from self.encode_batch(batch)
                batch, size = [], 0
        yield from self.encode_batch(batch)

    def split(self, text: str) -> list[str]:
        if "<" not in text or not self.split_special or not any(s in text for s in self.special):
            return self.chunks(text)
        pieces = self.split_special(text)
        return list(chain.from_iterable([p] if i % 2 else self.chunks(p) for i, p in enumerate(pieces)))

    def encode_batch(self, batch: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > CACHE_CHUNKS:
            self.forget()
        before = len(self.known)
        total = sum(map(len, batch))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(batch)), np.int64, total)
        if len(self.known) > before:
            self.learn(list(islice(self.known, before, None)))
        sizes = self.sizes[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        bounds = (4 * ends[np.cumsum([0, *map(len, batch)])]).tolist()
        for a, b in pairwise(bounds):
            yield ids[a:b]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids joined by spaces, as a vocabulary without a decoder is read back."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
