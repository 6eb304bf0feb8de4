"""Byte-pair encoding of whole texts and its inverse.

A text is cut by the tokenizer's own split pattern. Each piece becomes a doubly linked list of symbols; a priority queue holds every
adjacent pair that has a merge, best rank first and leftmost first among equals.
Merging a pair leaves outdated entries of its neighbours in the queue, which are
recognised by their symbols and skipped. A piece of n bytes costs O(n log n), so
even a very long unbroken text is encoded whole. Decoding looks every id up in
the vocabulary and joins the strings.

The work is a map over rows without any shuffle. Workers remember the ids of
frequent pieces, in tables of bounded size.
"""

from __future__ import annotations

import base64
import heapq
import json
import unicodedata
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.words import Remembered

#: Pieces of text whose ids a worker remembers.
REMEMBERED_PIECES = 1_100_000
#: How byte-level vocabularies given as ranks split a text.
RANKS_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Marks a symbol that was merged into its left neighbour.
GONE = (1 << 31) - 1


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordBpe:
    """A byte-level BPE vocabulary with word ends, read from a ``tokenizer.json`` text."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = [vocab[letters[b]] for b in range(256)]
        self.last = [vocab[letters[b] + end] for b in range(256)]
        self.merges = {}
        for rank, (left, right) in enumerate(model["merges"]):
            self.merges[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: s for s, i in chain(vocab.items(), self.special.items())}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self.pattern = regex.compile(split)
        self.specials = (
            regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
            if self.special else None)
        self.pieces = Remembered(self.encode_piece, REMEMBERED_PIECES)

    def __reduce__(self):
        return WordBpe, (self.definition,)

    def encode_piece(self, piece: str) -> bytes:
        """Ids, as 32-bit integers, of one piece of text, which no merge may leave."""
        raw = piece.encode("utf-8", "surrogatepass")
        symbols = [self.inner[b] for b in raw]
        symbols[-1] = self.last[raw[-1]]
        n, merges = len(symbols), self.merges
        queue = []
        for i in range(n - 1):
            found = merges.get(symbols[i] << 32 | symbols[i + 1])
            if found:
                queue.append((found[0], i, found[1]))
        if not queue:
            return array("i", symbols).tobytes()
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        heapq.heapify(queue)
        while queue:
            rank, i, merged = heapq.heappop(queue)
            j = after[i]
            if j >= n:
                continue
            found = merges.get(symbols[i] << 32 | symbols[j])
            if not found or found[0] != rank:
                continue  # a neighbour was merged since this entry was made
            symbols[i], symbols[j] = merged, GONE
            k = after[i] = after[j]
            after[j] = n
            if k < n:
                before[k] = i
                found = merges.get(merged << 32 | symbols[k])
                if found:
                    heapq.heappush(queue, (found[0], i, found[1]))
            h = before[i]
            if h >= 0:
                found = merges.get(symbols[h] << 32 | merged)
                if found:
                    heapq.heappush(queue, (found[0], h, found[1]))
        return array("i", [s for s in symbols if s != GONE]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; a null text counts as empty."""
        if not text:
            return np.empty(0, np.int32)
        ids = []
        for part in self.specials.split(text) if any(map(text.__contains__, self.special)) else [text]:
            if part in self.special:
                ids.append(array("i", [self.special[part]]).tobytes())
                continue
            if not part.isascii():
                # A capital sigma is lower-cased the same way wherever it stands in a word.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            ids += map(self.pieces.__getitem__, self.pattern.findall(part.lower()))
        return np.frombuffer(b"".join(ids), np.int32)


def load_bpe(path: str) -> WordBpe:
    """Read a ``tokenizer.json`` of a lower-casing byte-level BPE with word ends."""
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read())


def encode_texts(docs: DataFrame, bpe: WordBpe, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """Add column ``ids`` (array of int): the token ids of each whole text.

    Null and empty texts give an empty array. All other columns stay; one that is
    already called like ``ids`` is replaced. The vocabulary (a few MB) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode(texts: pa.Array) -> pa.Array:
        rows = [shared.value.encode(value.as_py()) for value in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        flat = np.concatenate(rows) if rows else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return docs.withColumn(ids, F.arrow_udf(encode, "array<int>")(F.col(text)))


def decode_ids(docs: DataFrame, bpe: WordBpe, ids: str = "token_ids", text: str = "decoded",
               separator: str = " ") -> DataFrame:
    """Add column ``text``: the vocabulary strings of the ids, joined by ``separator``.

    A null or empty array gives an empty text; an id outside the vocabulary is left out.
    """
    names = [None] * (max(bpe.names, default=-1) + 1)
    for i, name in bpe.names.items():
        names[i] = name
    shared = docs.sparkSession.sparkContext.broadcast(names)

    def decode(rows: pa.Array) -> pa.Array:
        names = shared.value
        flat = rows.flatten().to_numpy(zero_copy_only=False)
        known = len(flat) == 0 or (flat.min() >= 0 and flat.max() < len(names))
        ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        texts = []
        for lo, hi in zip([0, *ends[:-1]], ends):
            ids = flat[lo:hi].tolist() if known else [i for i in flat[lo:hi] if 0 <= i < len(names)]
            texts.append(separator.join(filter(None, map(names.__getitem__, ids))))
        return pa.array(texts, pa.string())

    return docs.withColumn(text, F.arrow_udf(decode, "string")(F.col(ids)))


def encode_by_ranks(docs: DataFrame, path: str, text: str = "text",
                    ids: str = "token_ids") -> DataFrame:
    """Like ``encode_texts``, with a byte-level vocabulary from a file of ranks.

    Upper case and white space are kept. The text is encoded by the compiled tokenizer library,
    where the cost of encoding would otherwise outweigh what follows.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    made: list[tiktoken.Encoding] = []

    def encode(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(tiktoken.Encoding(
                "ranks", pat_str=RANKS_PATTERN, mergeable_ranks=shared.value, special_tokens={}))
        rows = [made[0].encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in texts]
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        flat = np.concatenate(rows).astype(np.int32) if rows else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return docs.withColumn(ids, F.arrow_udf(encode, "array<int>")(F.col(text)))
