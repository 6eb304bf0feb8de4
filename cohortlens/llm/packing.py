"""Pack token ids of many documents into sequences of one length for training.

Documents longer than a sequence are split, without losing a token. The pieces are packed by
best-fit decreasing: the longest first, each into the fullest sequence that still has room
for it. A segment tree over the free capacities finds that sequence in logarithmic time.

Each task packs the documents it has read, in blocks of bounded size, so nothing is
shuffled. A block leaves at most a few sequences partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tokens that are packed together.
BLOCK_TOKENS = 8_000_000
SCHEMA = ("n_tokens int, token_ids binary, position_ids binary, cumulative_lengths array<int>, "
          "doc_ids array<long>, doc_offsets array<long>")


class CapacityTree:
    """Open sequences by free capacity, in a segment tree of how many there are."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        self._change(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the least capacity that fits ``size``."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:  # a right child: what lies further right hangs off a higher node
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return capacity, self.open[capacity].pop()


def best_fit_decreasing(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Which pieces, by position in ``sizes``, go into each sequence; none exceeds ``length``."""
    sequences: list[list[int]] = []
    tree = CapacityTree(length)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = tree.take(size)
        if found is None:
            found = length, len(sequences)
            sequences.append([])
        capacity, sequence = found
        sequences[sequence].append(i)
        if capacity > size:
            tree.add(capacity - size, sequence)
    return sequences


def _packed(docs: list[int | None], ids: list[np.ndarray], length: int, pad: int,
            dtype: str) -> Iterator[dict]:
    pieces = [(doc, at, row[at:at + length]) for doc, row in zip(docs, ids)
              for at in range(0, len(row), length)]
    for members in best_fit_decreasing(np.array([len(p[2]) for p in pieces], np.int64), length):
        own = [pieces[i] for i in members]
        ends = np.cumsum([0, *(len(p[2]) for p in own)])
        tokens, positions = np.full(length, pad, dtype), np.zeros(length, dtype)
        for (_, _, row), lo, hi in zip(own, ends, ends[1:]):
            tokens[lo:hi], positions[lo:hi] = row, np.arange(hi - lo)
        yield {"n_tokens": int(ends[-1]), "token_ids": tokens.tobytes(),
               "position_ids": positions.tobytes(), "cumulative_lengths": ends.tolist(),
               "doc_ids": [p[0] for p in own], "doc_offsets": [p[1] for p in own]}


def id_type(n_ids: int) -> str:
    """Little-endian integers that hold ids below ``n_ids``."""
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def pack_sequences(docs: DataFrame, n_ids: int, length: int = 2048, pad: int = 0,
                   doc_id: str = "doc_id", token_ids: str = "token_ids") -> DataFrame:
    """Pack documents, given as arrays of token ids below ``n_ids``, into rows of ``length`` ids.

    Each returned row is one training sequence:

    * ``token_ids``: ``length`` little-endian integers of 2 bytes, or of 4 if ``n_ids`` or
      ``length`` needs them, filled up with ``pad``; the rows make up an id matrix;
    * ``position_ids``: the same form; positions restart from 0 with each segment;
    * ``n_tokens`` and ``cumulative_lengths``: 0 and the end of each segment;
    * ``doc_ids, doc_offsets``: where each segment comes from, which restores every document;
    * ``sequence_id``: a number of its own.

    Null and empty documents fill no segment; an id of ``n_ids`` or more fails the run. Rows that share an id, or have none, are packed
    like any other. Other columns are ignored.
    """
    dtype = id_type(max(n_ids, length))
    schema = pa.schema([
        ("n_tokens", pa.int32()), ("token_ids", pa.binary()), ("position_ids", pa.binary()),
        ("cumulative_lengths", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())),
        ("doc_offsets", pa.list_(pa.int64()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            ids, found, held = [], [], 0
            for batch in batches:
                for doc, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                    if row.values is None:
                        continue
                    ids.append(doc)
                    tokens = row.values.to_numpy(zero_copy_only=False)
                    if len(tokens) and not 0 <= tokens.min() <= tokens.max() < n_ids:
                        raise ValueError(f"document {doc} has token ids outside 0 to {n_ids - 1}")
                    found.append(tokens.astype(dtype))
                    held += len(found[-1])
                    if held >= BLOCK_TOKENS:
                        yield from _packed(ids, found, length, pad, dtype)
                        ids, found, held = [], [], 0
            yield from _packed(ids, found, length, pad, dtype)

        held = []
        for row in rows():
            held.append(row)
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    return docs.select(F.col(doc_id).cast("long"), F.col(token_ids)).mapInArrow(
        pack, SCHEMA).select(F.monotonically_increasing_id().alias("sequence_id"), "*")
