"""Packing documents into training sequences along a space-filling curve.

Similar documents get close positions on a Hilbert curve, so that a sequence
holds neighbours instead of unrelated texts. Documents are sorted along the
curve by range and cut wherever a sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.byte_level import load_ranks
from growthlens.llm.storage import saved

FEATURES, DIMENSIONS, BITS = 1024, 4, 15
#: Projected unit vectors stay within this distance of the origin in practice.
REACH = 4.0

PIECES = ("sequence_id long, offset long, doc_id long, start long, length long, "
          "doc_tokens long, ids binary")


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates.

    Works on all rows at once: from the highest bit down, coordinates are
    reflected and swapped into the curve's orientation, and the Gray code of
    the result, read across dimensions, is the position.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> level) & 1
    return key


@lru_cache(1)
def _projection() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS))


def pair_counts(text: str) -> np.ndarray:
    """Hashed counts of all pairs of neighbouring bytes, at odd places too, so
    that a byte more in front leaves them nearly the same."""
    raw = text.encode() + b" "
    pairs = np.concatenate([np.frombuffer(raw, "<u2", (len(raw) - at) // 2, at) for at in (0, 1)])
    return np.bincount(pairs * np.uint16(40503) >> 6, minlength=FEATURES).astype(float)


def curve_positions(texts: list[str]) -> np.ndarray:
    """Hilbert keys of texts: hashed byte-pair counts, scaled to unit length,
    projected to a few dimensions and laid on a grid."""
    flat = np.zeros((len(texts), DIMENSIONS))
    for row, text in enumerate(texts):
        counts = pair_counts(text)
        flat[row] = counts @ _projection() / (np.sqrt(counts @ counts) or 1)
    grid = (flat / REACH + 1) / 2 * (1 << BITS)
    return hilbert_keys(np.clip(grid, 0, (1 << BITS) - 1))


#: Follows the merged tokens of the vocabulary; a text may hold it literally.
ADDED_TOKEN = "<|endoftext|>"

#: Tokens of a document that are dealt out together. Long documents are parted,
#: so that ranges of equally many parts hold about equally many tokens.
PART_TOKENS = 2_048


class _SequenceFiller:
    """Cuts a stream of documents into sequences of one partition.

    Every sequence is full but those that take the last tokens: their lengths
    are powers of two, largest first, which need no padding.
    """

    def __init__(self, capacity: int, first_id: int) -> None:
        self._capacity, self._sequence, self._used = capacity, first_id, 0
        self._open: list[tuple[int, int, int, int, bytes]] = []

    def add(self, doc_id: int, first: int, total: int, ids: bytes) -> Iterator[tuple]:
        """Append tokens of a document of ``total``, from its ``first`` on."""
        start, size = 0, len(ids) // 4
        while start < size:
            length = min(size - start, self._capacity - self._used)
            self._open.append((doc_id, first + start, length, total, ids[4 * start:4 * (start + length)]))
            self._used, start = self._used + length, start + length
            if self._used == self._capacity:
                yield from self._close(self._capacity)

    def finish(self) -> Iterator[tuple]:
        while self._used:
            yield from self._close(1 << self._used.bit_length() - 1)

    def _close(self, length: int) -> Iterator[tuple]:
        offset, rest = 0, []
        for doc_id, start, size, total, ids in self._open:
            taken = min(size, length - offset)
            if taken:
                yield self._sequence, offset, doc_id, start, taken, total, ids[:4 * taken]
            if taken < size:
                rest.append((doc_id, start + taken, size - taken, total, ids[4 * taken:]))
            offset += taken
        self._open, self._used, self._sequence = rest, self._used - length, self._sequence + 1


def pack_along_curve(docs: DataFrame, ranks_file: str, capacity: int = 1024,
                     end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` (unique) and ``text``; other columns are ignored.
    ``ranks_file`` holds a byte-level vocabulary, a token in base64 and its id
    per line. Each document is its token ids followed by ``end_id``; a null text counts as
    empty and so is that one id. Returns one row per piece: ``sequence_id``,
    ``offset`` in it, ``doc_id``, ``start`` in the document, ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit). Equal texts
    have equal curve keys and are spread by doc_id, so copies never crowd one
    task. An empty table gives no pieces.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_ranks(ranks_file, ADDED_TOKEN), np.array([end_id], "<u4")
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            texts = [t or "" for t in batch["text"].to_pylist()]
            rows = []
            for key, doc_id, text in zip(curve_positions(texts).tolist(), batch["doc_id"].to_pylist(), texts):
                ids = np.append(encoder.encode(text), end)
                rows += [(key, doc_id, at, len(ids), ids[at:at + PART_TOKENS].tobytes())
                         for at in range(0, len(ids), PART_TOKENS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*rows)], names=["position", "doc_id", "first", "total", "ids"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = _SequenceFiller(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            yield from _as_batch(piece for part in zip(*(column.to_pylist() for column in batch.columns))
                                 for piece in filler.add(*part))
        yield from _as_batch(filler.finish())

    order = ["position", "doc_id", "first"]
    # Stored, since dealing out by range reads its input twice.
    placed = saved(docs.select("doc_id", "text").mapInArrow(
        place, "position long, doc_id long, first long, total long, ids binary"), "placed-tokens", compression="zstd")
    along = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    return along.select("doc_id", "first", "total", "ids").mapInArrow(fill, PIECES)


def _as_batch(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    columns = list(zip(*pieces))
    if columns:
        names = [field.split()[0] for field in PIECES.split(", ")]
        arrays = [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """Each piece with the CRC-32 of its ids instead of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
