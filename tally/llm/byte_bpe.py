"""Byte-level BPE encoding and decoding with the merge ranks of a public tokenizer.

A text is cut into pieces by the tokenizer's split pattern. Within a piece, a segment tree over the
byte positions keeps the lowest (rank, position) of all neighbouring pairs at its root: each merge
reads the root and updates at most three leaves, so a piece of n bytes costs O(n log n) however long
it is. Pieces repeat a lot, so every Python worker remembers the ids of the pieces it has met, in a
table of bounded size.

The work is row-wise: no shuffle, no state between tasks, and only the rank file (under 1 MB) is
broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Split pattern of the GPT-2 family of byte-level tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces remembered per Python worker, about 50 MB when full.
REMEMBERED_PIECES = 250_000

# Above every rank: the pair is not in the vocabulary.
_NO_RANK = 1 << 40


class ByteBpe(dict):
    """Token ids of pieces under one set of merge ranks, as little-endian int32 bytes.

    Looking up a piece computes its ids on first use; the table empties itself when it is full.
    """

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED_PIECES):
        super().__init__()
        self.ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())
        }
        self.tokens = np.full(max(self.ranks.values()) + 1, None, dtype=object)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.pieces = regex.compile(pattern).findall
        self.remembered = remembered

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge(piece.encode()), dtype="<i4").tobytes()
        if len(self) >= self.remembered:
            self.clear()
        self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the lowest-ranked pair merges first, the leftmost among equals."""
        ranks, rank = self.ranks, self.ranks.get
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        no_pair = _NO_RANK * n
        # A part starts at i and ends at after[i]; leaf n + i holds rank * n + i of it and the next part.
        after, before = list(range(1, n + 1)), list(range(-1, n))
        tree = [no_pair] * n + [rank(piece[i : i + 2], _NO_RANK) * n + i for i in range(n - 1)] + [no_pair]
        for node in range(n - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < no_pair:
            i = tree[1] % n
            j = after[i]
            k = after[i] = after[j]
            before[k] = i
            changed = [(j, no_pair), (i, rank(piece[i : after[k]], _NO_RANK) * n + i if k < n else no_pair)]
            if i:
                h = before[i]
                changed.append((h, rank(piece[h:k], _NO_RANK) * n + h))
            for leaf, value in changed:
                node = leaf + n
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    if other < value:
                        value = other
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_lines, pattern)


def read_ranks(path: str) -> bytes:
    """The lines ``base64(token) rank`` of a rank file, read where the job is started."""
    with open(path, "rb") as file:
        return file.read()


class BpeColumns:
    """Column functions ``encode`` (text to ``array<int>``) and ``decode`` (ids to ``binary``).

    The ids equal those the tiktoken library gives without special tokens. A null text encodes like
    the empty text, to no ids; null ids decode to null, and an id outside the vocabulary fails.
    """

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        ranks = spark.sparkContext.broadcast(read_ranks(rank_file))

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value, pattern)
            for texts in batches:
                rows = [codec.encode(text.as_py() or "") for text in texts]
                ends = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype(np.int32)
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
                yield pa.ListArray.from_arrays(pa.array(ends), values)

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value, pattern)
            for rows in batches:
                yield pa.array(
                    (codec.decode(ids.values.to_numpy(zero_copy_only=False)) if ids.is_valid else None for ids in rows),
                    type=pa.binary(),
                )

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        return self._decode(ids)
