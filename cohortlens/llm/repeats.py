"""Remove passages that an earlier document already holds.

A window is a fixed number of consecutive words. Rabin-Karp hashes of every window
are compared over the whole corpus; the windows of a document that also start in a
document with a smaller id are repeats, and overlapping repeats merge into maximal
removal intervals.

Windows are far more numerous than documents, so they travel packed: each task
sorts its hashes, keeps one entry per distinct window (that of its smallest
document) and sends, for each slice of the hash range, one row with the hash
differences in as few bytes as they need. A passage that every document shares thus
arrives once per block of text, not once per document. The slices hold like amounts
at any corpus size, because their number follows the amount of text. What comes back
are the hashes of repeated windows by document, which meet the texts by document id.

Windows count as equal when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import hash_words, mix, split_words

#: Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Windows, and documents, that a task sorts at once.
BLOCK_WINDOWS, BLOCK_DOCUMENTS = 2_500_000, 4096
#: Bytes of text whose windows share one slice of the hash range.
SLICE_BYTES = 12_000_000
MIN_SLICES = 64

SLICE_SCHEMA = "slice int, width int, hashes binary, owners binary, documents binary"
REPEAT_SCHEMA = "doc_id long, repeated binary"
RESULT_SCHEMA = ("doc_id long, n_words long, n_removed long, kept_text string, "
                 "removed array<struct<start: int, end: int>>")


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Rolling hash of each run of ``length`` words, from the hashes of the words.

    With prefix sums S of word[i] * B**i, the window at i is (S[i + length] - S[i]) / B**i,
    all modulo 2**64.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(BASE, len(words)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * _powers(INVERSE, n))


def _pack(values: np.ndarray) -> tuple[int, bytes]:
    """Differences of sorted integers in as few bytes each as the largest needs."""
    steps = np.diff(values, prepend=np.uint64(0))
    width = max(1, (int(steps.max()).bit_length() + 7) // 8)
    return width, steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(width: int, packed: bytes) -> np.ndarray:
    steps = np.zeros((len(packed) // width, 8), np.uint8)
    steps[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _pack_owners(values: np.ndarray) -> bytes:
    """Integers below 4096, two in three bytes."""
    a, b = np.append(values, np.zeros(len(values) % 2, values.dtype)).reshape(-1, 2).T
    return np.stack([a & 255, (a >> 8) | (b & 15) << 4, b >> 4], axis=1).astype(np.uint8).tobytes()


def _unpack_owners(packed: bytes, n: int) -> np.ndarray:
    x, y, z = np.frombuffer(packed, np.uint8).reshape(-1, 3).T.astype(np.uint16)
    return np.stack([x | (y & 15) << 8, y >> 4 | z << 4], axis=1).ravel()[:n]


def _per_document(documents: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each document with its hashes."""
    order = np.argsort(documents, kind="stable")
    documents, hashes = documents[order], hashes[order]
    starts = np.flatnonzero(documents[1:] != documents[:-1]) + 1
    for lo, hi in zip([0, *starts], [*starts, len(documents)]):
        if lo < hi:
            yield int(documents[lo]), hashes[lo:hi].tobytes()


def _first_owners(hashes: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort windows by hash and document; tell which are the first of their hash, and
    which stand in a later document than the first."""
    if np.all(documents[1:] >= documents[:-1]):
        order = np.argsort(hashes, kind="stable")
    else:
        order = np.lexsort((documents, hashes))
    first = np.ones(len(order), bool)
    first[1:] = hashes[order[1:]] != hashes[order[:-1]]
    earliest = documents[order[first]][np.cumsum(first) - 1]
    return order, np.stack([first, documents[order] > earliest])


def _send(ids: list[int], rows: list[np.ndarray], slices: int) -> list[dict]:
    """Packed rows of one block of documents, each hash once and for its smallest document.

    Later documents of the block that hold the same window are known repeats already;
    these go along in rows of width 0, dealt out by document.
    """
    known, which = np.unique(np.array(ids, np.int64), return_inverse=True)
    hashes = np.concatenate(rows)
    owners = np.repeat(which.astype(np.uint16), [len(r) for r in rows])
    order, (first, later) = _first_owners(hashes, owners)
    hashes, owners = hashes[order], owners[order]
    out = [{"slice": doc % slices, "width": 0, "hashes": found, "owners": None,
            "documents": np.int64(doc).tobytes()}
           for doc, found in _per_document(known[owners[later]], hashes[later])]
    hashes, owners = hashes[first], owners[first]
    step = np.uint64(((1 << 64) - 1) // slices + 1)
    bounds = np.searchsorted(hashes // step, np.arange(slices + 1, dtype=np.uint64))
    for at, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        if lo < hi:
            held, part = np.unique(owners[lo:hi], return_inverse=True)
            width, packed = _pack(hashes[lo:hi])
            out.append({"slice": at, "width": width, "hashes": packed,
                        "owners": _pack_owners(part),
                        "documents": known[held].tobytes()})
    return out


def find_repeats(docs: DataFrame, length: int, slices: int) -> DataFrame:
    """Hashes of the windows of each document that also start in a smaller document.

    ``docs`` has ``doc_id, text``. Returns ``doc_id, repeated`` (64-bit hashes), with
    several rows for a document and none for one without repeats.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("slice", pa.int32()), ("width", pa.int32()), ("hashes", pa.binary()),
                            ("owners", pa.binary()), ("documents", pa.binary())])
        ids, rows, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                hashes = window_hashes(hash_words(split_words(text.as_py())), length)
                if doc is None or not len(hashes):
                    continue
                ids.append(doc)
                rows.append(hashes)
                held += len(hashes)
                if held >= BLOCK_WINDOWS or len(ids) == BLOCK_DOCUMENTS:
                    yield pa.RecordBatch.from_pylist(_send(ids, rows, slices), schema)
                    ids, rows, held = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist(_send(ids, rows, slices), schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, documents, found = [], [], []
        for batch in batches:
            for row in batch.to_pylist():
                known = np.frombuffer(row["documents"], np.int64)
                if row["width"]:
                    hashes.append(_unpack(row["width"], row["hashes"]))
                    documents.append(known[_unpack_owners(row["owners"], len(hashes[-1]))])
                else:
                    found.append((int(known[0]), row["hashes"]))
        if hashes:
            hashes, documents = np.concatenate(hashes), np.concatenate(documents)
            order, (_, later) = _first_owners(hashes, documents)
            order = order[later]
            found += _per_document(documents[order], hashes[order])
        ids, blobs = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(blobs, pa.binary())], ["doc_id", "repeated"])

    return docs.mapInArrow(send, SLICE_SCHEMA).groupBy("slice").applyInArrow(
        compare, REPEAT_SCHEMA)


def _covered(repeated: np.ndarray, length: int) -> np.ndarray:
    """Which words a repeated window covers, from the windows that are repeated."""
    edges = np.zeros(len(repeated) + length, np.int32)
    starts = np.flatnonzero(repeated)
    edges[starts] += 1
    edges[starts + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, blobs in zip(*(batch.column(i) for i in range(3))):
            words, blobs = split_words(text.as_py()), blobs.as_py()
            removed, kept = [], words
            if blobs:
                hashes = window_hashes(hash_words(words), length)
                repeated = np.isin(hashes, np.frombuffer(b"".join(blobs), np.uint64))
                gone = _covered(repeated, length)
                kept = [w for w, g in zip(words, gone.tolist()) if not g]
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                removed = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
            rows.append({"doc_id": doc.as_py(), "n_words": len(words),
                         "n_removed": len(words) - len(kept),
                         "kept_text": b" ".join(kept).decode("utf-8", "surrogatepass"),
                         "removed": removed})
            if len(rows) >= 500:
                yield pa.RecordBatch.from_pylist(rows, _RESULT)
                rows = []
        yield pa.RecordBatch.from_pylist(rows, _RESULT)


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
    ("kept_text", pa.string()),
    ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def remove_repeated_passages(docs: DataFrame, length: int = 13, doc_id: str = "doc_id",
                             text: str = "text") -> DataFrame:
    """Cut every passage of ``length`` or more words that a smaller document id also holds.

    Whether a window is a repeat is judged on the texts as given, not on what earlier
    cuts left. Returns one row per document: ``doc_id, n_words, n_removed, kept_text``
    (the kept words joined by one space) and ``removed`` (maximal intervals of word
    positions, end exclusive).

    Null, empty and short texts lose nothing. Rows that share an id count as one
    document, so they never make each other a repeat; rows without an id are returned
    uncut. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    repeats = find_repeats(docs, length, max(MIN_SLICES, -(-size // SLICE_BYTES)))
    repeats = repeats.groupBy("doc_id").agg(F.collect_list("repeated").alias("repeated"))
    return docs.join(repeats, "doc_id", "left").mapInArrow(
        lambda batches: _cut(batches, length), RESULT_SCHEMA)
