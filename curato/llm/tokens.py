"""Tokens of whole texts: counts, and packing into sequences without padding.

A tokenizer never joins what stands before white space with what follows it, so texts are split there. Each
worker process encodes a piece once, together with other new pieces in batches of bounded size, and looks it up
afterwards. The result is the same as for the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm import text_arrays
from curato.llm.work import ship_package

# Bytes of pieces encoded at once, and pieces remembered by a worker process.
ENCODE_BYTES, KEPT_PIECES = 1 << 18, 1 << 20

_encoders: dict[int, PieceEncoder] = {}


class PieceEncoder:
    """Ids of pieces of text, remembered by the pieces' hashes up to a bounded number."""

    def __init__(self, vocabulary: bytes) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        self.tokenizer = Tokenizer.from_buffer(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        # Hashes of all remembered pieces in order, and each one's number, by which ``edges`` tells where its ids lie.
        self.known, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.edges, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The remembered piece for each piece of the texts, and the first piece of each text."""
        hashes, edges, first, data = text_arrays.pieces(texts)
        if len(self.known) > KEPT_PIECES:
            self._forget()
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        found = np.full(len(distinct), -1)
        seen = np.flatnonzero(place < len(self.known))
        seen = seen[self.known[place[seen]] == distinct[seen]]
        found[seen] = self.numbers[place[seen]]
        new = np.flatnonzero(found < 0)
        if len(new):
            lengths, ids = [], []
            starts, stops = edges[at[new]], edges[at[new] + 1]
            total = np.cumsum(stops - starts)
            for part in np.split(np.arange(len(new)), np.searchsorted(total, np.arange(ENCODE_BYTES, total[-1], ENCODE_BYTES))):
                batch = [data[i:j].tobytes().decode() for i, j in zip(starts[part].tolist(), stops[part].tolist())]
                for encoded in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False):
                    own = encoded.ids
                    ids += own
                    lengths.append(len(own))
            found[new] = np.arange(len(new)) + len(self.known)
            self.numbers = np.insert(self.numbers, place[new], found[new])
            self.known = np.insert(self.known, place[new], distinct[new])
            self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        return found[which], first

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        piece, first = self._find(texts)
        total = np.concatenate([[0], np.cumsum(np.diff(self.edges)[piece])]).astype(np.int64)
        return np.diff(total[first])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's begin."""
        piece, first = self._find(texts)
        lengths = np.diff(self.edges)[piece]
        total = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        return self.ids[np.repeat(self.edges[piece] - total[:-1], lengths) + np.arange(total[-1])], total[first]


def encoder(vocabulary: bytes) -> PieceEncoder:
    """This process's encoder for a vocabulary."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(vocabulary)
    return _encoders[key]


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether these exceed ``limit``.

    ``vocabulary`` is a tokenizer file that the driver can read; executors get its content. No special tokens are
    added, nothing is truncated or padded. A NULL text counts as empty: no bytes, no tokens. NULL ids and repeated rows
    are counted like all others; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = encoder(content.value).count
        for batch in batches:
            ids, sizes, texts = batch.columns
            for start, stop in text_arrays.groups(texts):
                yield pa.RecordBatch.from_arrays(
                    [ids[start:stop], sizes[start:stop], pa.array(count_tokens(texts[start:stop]), pa.int64())],
                    names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def binary_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Owners and sizes of the pieces of every length: whole ones of ``longest``, then the powers of two of the rest."""
    powers = longest >> np.arange(longest.bit_length())
    rest = lengths[:, None] % longest
    times = np.where(powers == longest, lengths[:, None] // longest, (rest & powers) > 0)
    return np.repeat(np.arange(len(lengths)), times.sum(axis=1)), np.repeat(np.tile(powers, len(lengths)), times.ravel())


def pack(docs: DataFrame, vocabulary: str, end_id: int, longest: int = 4096, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Cut each document's tokens into sequences whose lengths are powers of two, up to ``longest``.

    No sequence crosses documents or needs padding. One row per sequence: ``doc_id``, ``start`` (tokens before it in its
    document), ``length``, ``bucket`` (the length's power of two), ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` and ``sequence_id``. Sequences of equal length have neighbouring ids, so that batches of one
    length are ranges of ids. ``end_id`` closes every document; a NULL text is an empty one and has only that. NULL ids
    and repeated rows are packed like all others; an empty table gives an empty result.
    """
    if longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    ship_package(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_bytes())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content.value).encode
        for batch in batches:
            ids, texts = batch.columns
            for first, stop in text_arrays.groups(texts):
                encoded, edges = encode(texts[first:stop])
                counts = np.diff(edges)
                tokens = np.full(len(encoded) + len(counts), end_id, "<u4")
                tokens[np.arange(len(encoded)) + np.repeat(np.arange(len(counts)), counts)] = encoded
                owner, length = binary_pieces(counts + 1, longest)
                # Pieces follow each other without gaps, as the documents do.
                start = np.cumsum(length) - length
                data = pa.Array.from_buffers(pa.binary(), len(length), [
                    None, pa.py_buffer(np.append(4 * start, tokens.nbytes).astype(np.int32)), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays(
                    [ids[first:stop].take(pa.array(owner)), pa.array(start - (edges[:-1] + np.arange(len(counts)))[owner]),
                     pa.array(length), data, pa.array((counts + 1)[owner])],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = rows.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    bucket = F.log2("length").cast("int")
    # Spark's row ids stay below 2**58 with up to 33 million partitions.
    return pieces.withColumn("bucket", bucket).withColumn(
        "sequence_id", F.shiftleft(F.col("bucket").cast("long"), 58) + F.monotonically_increasing_id())
