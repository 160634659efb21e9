"""Byte-level byte-pair encoding of texts by a rank file, and decoding, in padded numpy matrices.

A text is split by a pattern, and each part is encoded by itself. New parts of a batch are dealt to matrices by
length, one part a row. In each round every row merges its leftmost pair of lowest rank, ranks are looked up in a
hash table of pairs, and the rows are compacted, until no row has a pair left that merges.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

RANKS = "byte_bpe_50k.tiktoken"
# The split pattern that the public rank files are made for.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = np.iinfo(np.int32).max
MATRIX_CELLS = 1 << 19
KNOWN_PARTS = 500_000
BATCH_ROWS = 500
LONG_TEXT = 200_000
LONG_PART = 256


def rank_text(path: str | None = None) -> bytes:
    """The content of a rank file (under 1 MB), read once on the driver and sent with the tasks.

    ``path`` names the file; by default it is ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


class PairTable:
    """Ranks of token pairs, found by open addressing: all pairs asked for take their next probe together."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        self.bits = int(len(rank) * 3).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_MERGE, np.int32)
        key = left.astype(np.int64) << 32 | right
        slot = self.slots(key)
        while len(key):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = key[free]  # of pairs that want one slot the last stays
            placed = self.keys[slot] == key
            self.ranks[slot[placed]] = rank[placed]
            key, rank, slot = key[~placed], rank[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    def slots(self, key: np.ndarray) -> np.ndarray:
        return (key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NO_MERGE for pairs that don't merge or hold a -1."""
        found = np.full(left.shape, NO_MERGE, np.int32)
        where = np.nonzero(right >= 0)
        key = left[where].astype(np.int64) << 32 | right[where]
        out, at, slot = np.full(len(key), NO_MERGE, np.int32), np.arange(len(key)), self.slots(key)
        while len(at):
            seen = self.keys[slot]
            hit = seen == key
            out[at[hit]] = self.ranks[slot[hit]]
            on = ~hit & (seen >= 0)
            at, key, slot = at[on], key[on], (slot[on] + 1) & (len(self.keys) - 1)
        found[where] = out
        return found


def _by_length(parts: list, length: Callable) -> Iterator[list]:
    """Parts, sorted by length, in buckets: within each none is twice as long as another, and the matrix is bounded."""
    start = 0
    while start < len(parts):
        longest = 1 << length(parts[start]).bit_length()
        end = start + 1
        while end < len(parts) and length(parts[end]) < longest and (end - start) * longest < MATRIX_CELLS:
            end += 1
        yield parts[start:end]
        start = end


class ByteEncoder:
    """Encodes texts to ids and decodes ids by the lines of a rank file: a token in base64 and its rank."""

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (left, right, rank)
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if (left := self.ranks.get(token[:i])) is not None and (right := self.ranks.get(token[i:])) is not None
        ]
        left, right, rank = np.array(pairs or np.empty((0, 3)), np.int64).T
        self.pairs = PairTable(left, right, rank.astype(np.int32))
        self.adjacent = np.zeros((256, 256), bool)  # bytes that follow each other in some token
        for token in self.ranks:
            self.adjacent[list(token[:-1]), list(token[1:])] = True
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        waiting: list[list[str]] = []
        for text in texts:
            if len(text or "") > LONG_TEXT:
                yield from self._encoded(waiting)
                waiting = []
                yield b"".join(ids for parts in self._sections(text) for ids in self._encoded([parts]))
            else:
                waiting.append(self.pattern.findall(text or ""))
        yield from self._encoded(waiting)

    def decode(self, ids: bytes) -> bytes:
        """The bytes of the text that was encoded to ``ids``."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _sections(self, text: str) -> Iterator[list[str]]:
        found = (m.group() for m in self.pattern.finditer(text))
        while parts := list(islice(found, LONG_TEXT)):
            yield parts

    def _encoded(self, texts: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > KNOWN_PARTS:
            self.known = {}
        self._learn([part for part in set().union(*texts) if part not in self.known])
        for parts in texts:
            yield b"".join(map(self.known.__getitem__, parts))

    def _learn(self, parts: list[str]) -> None:
        """Add parts to the known ones: whole tokens at once, the others through matrices of about one length."""
        open_parts = []
        for part in parts:
            raw = part.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.known[part] = rank.to_bytes(4, "little")
            elif len(raw) > LONG_PART:
                self.known[part] = self._merge_long(raw)
            else:
                open_parts.append((part, raw))
        open_parts.sort(key=lambda x: len(x[1]))
        for bucket in _by_length(open_parts, lambda x: len(x[1])):
            self.known.update(zip((part for part, _ in bucket), self.merge([raw for _, raw in bucket]), strict=True))

    def _merge_long(self, raw: bytes) -> bytes:
        """The ids of one long part, cut where no token holds both neighbours, so that no merge crosses a cut."""
        codes = np.frombuffer(raw, np.uint8)
        cuts = [0, *(np.nonzero(~self.adjacent[codes[:-1], codes[1:]])[0] + 1).tolist(), len(raw)]
        pieces = [raw[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
        merged: dict[bytes, bytes] = {}
        for bucket in _by_length(sorted(set(pieces), key=len), len):
            merged.update(zip(bucket, self.merge(bucket), strict=True))
        return b"".join(map(merged.__getitem__, pieces))

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each part, by merging one pair a row and round.

        Further pairs of the same rank in a row merge in the same round, up to the first whose new token would go
        on to merge at a lower rank: that merge comes before the rest.
        """
        lengths = np.array([len(p) for p in parts])
        inside = np.arange(lengths.max()) < lengths[:, None]
        ids = np.full(inside.shape, -1, np.int32)
        ids[inside] = self.of_byte[np.frombuffer(b"".join(parts), np.uint8)]
        rows, out = np.arange(len(parts)), [b""] * len(parts)
        while len(rows):
            ranks = self.pairs.find(ids[:, :-1], ids[:, 1:]) if ids.shape[1] > 1 else np.full((len(rows), 1), NO_MERGE, np.int32)
            lowest = ranks.min(1)
            done = lowest == NO_MERGE
            for row, left in zip(rows[done].tolist(), ids[done], strict=True):
                out[row] = left[left >= 0].astype("<u4").tobytes()
            rows, ids, ranks, lowest = rows[~done], ids[~done], ranks[~done], lowest[~done]
            if not len(rows):
                break
            place = np.arange(ranks.shape[1])
            same = ranks == lowest[:, None]
            run_start = np.maximum.accumulate(np.where(same, 0, place + 1), axis=1)
            merged = same & ((place - run_start) % 2 == 0)  # overlapping pairs: every other one, from the left
            merged &= ~self._overtaken(ids, merged, lowest)
            ids[:, :-1] = np.where(merged, lowest[:, None], ids[:, :-1])
            stays = ids >= 0
            stays[:, 1:] &= ~merged
            column = stays.cumsum(1) - 1
            packed = np.full((len(rows), int(column[:, -1].max()) + 1), -1, np.int32)
            packed[np.nonzero(stays)[0], column[stays]] = ids[stays]
            ids = packed
        return out

    def _overtaken(self, ids: np.ndarray, merged: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Pairs that have to wait, as a new token to their left would merge again at a lower rank first."""
        row, at = np.nonzero(merged)
        late = np.zeros(merged.shape, bool)
        if len(row) == len(ids):  # one pair a row
            return late
        new = lowest[row]
        padded = np.pad(ids, ((0, 0), (1, 1)), constant_values=-1)
        after_new = (at >= 2) & merged[row, at - 2]
        before = np.where(after_new, new, padded[row, at])
        lower = (self.pairs.find(np.where(before < 0, 0, before), np.where(before < 0, -1, new)) < new) | (self.pairs.find(new, padded[row, at + 3]) < new)
        late[row, at] = lower
        late = np.logical_or.accumulate(late, axis=1)
        late[:, 1:] = late[:, :-1].copy()
        late[:, 0] = False
        return late


def round_trip(texts: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``ids`` and ``decoded``, the bytes they are read back as, to a table with ``text``.

    Texts are encoded whole, in small batches. Columns of the input that have these names are replaced.
    """
    texts = texts.drop("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(ranks)
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                ids = list(encoder.encode(part["text"].to_pylist()))
                added = [pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "ids", "decoded"])

    return texts.mapInArrow(run, StructType([*texts.schema, StructField("ids", BinaryType()), StructField("decoded", BinaryType())]))


def encoded_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Digests of every document's ids and of the bytes that they decode to.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256. Other columns are left out, repeated rows stay, and a
    null text counts as empty.
    """
    return round_trip(documents.select("doc_id", "text"), ranks).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
