"""Removing passages that occur more than once in a corpus, byte by byte.

A passage is a string of ``PASSAGE`` bytes. Each of them is assigned to the
smallest-hashing gram within it, so equal passages share a gram wherever they
stand. Neighbouring passages of one gram form a segment of text; segments whose
gram occurs once are done. The others meet, group by group, in a run-compressed
Burrows-Wheeler index that tells how far the text at every byte also occurs
elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.storage import saved

PASSAGE = 200
#: Lengths of the grams that bring passages together. Groups with too many
#: different segments for one index are parted by the next length; at the last
#: one a segment is a single passage, of which a group has only one.
GRAMS = (48, 160, PASSAGE)
#: Segments of a group that one index takes, and bytes of an index.
CROWDED, INDEX_BYTES = 2_500, (1 << 20) - 2
#: Bytes that are hashed at once. Longer texts are cut, with an overlap.
SLICE = 1 << 17

SEPARATOR = b"\xff"  # no byte of UTF-8
SEGMENTS = "key long, content long, id long, start long, passages int"


# -- from texts to segments ----------------------------------------------------

@lru_cache(1)
def _hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers for bytes, powers of an odd base and their inverses."""
    base = 0x9E3779B97F4A7C15
    size = 2 * SLICE + PASSAGE
    powers = [np.cumprod(np.full(size, b, np.uint64)) for b in (base, pow(base, -1, 1 << 64))]
    return np.random.default_rng(5).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1), *powers


def cut_segments(raw: bytes, starts: np.ndarray, ends: np.ndarray, gram: int) -> tuple[np.ndarray, ...]:
    """Segments of several texts that lie in ``raw`` from ``starts`` to ``ends``.

    Returns for each segment the hash of its gram, the hash of its whole text,
    where it begins and how many passages begin in it.
    """
    numbers, powers, inverses = _hash_tables()
    data = np.frombuffer(raw, np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(numbers[data] * powers[:len(data)], out=sums[1:])
    grams = (sums[gram:] - sums[:-gram]) * inverses[:len(data) - gram + 1]
    grams ^= grams >> np.uint64(31)
    # Hash above and place below: the minimum is the leftmost smallest gram.
    place_bits = np.uint64((1 << 19) - 1)
    least = grams & ~place_bits | np.arange(len(grams), dtype=np.uint64)
    covered, within = 1, PASSAGE - gram + 1
    while covered < within:
        step = min(covered, within - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    place = (least & place_bits).astype(np.int64)
    # Passages that reach into the next text belong to none.
    inside = np.zeros(len(place) + 1, np.int8)
    whole = ends - starts >= PASSAGE
    inside[starts[whole]] += 1
    inside[ends[whole] - PASSAGE + 1] -= 1
    place[np.cumsum(inside[:-1]) == 0] = -1
    first = np.flatnonzero(np.diff(place, prepend=-2))
    count = np.diff(first, append=len(place))
    kept = place[first] >= 0
    first, count = first[kept], count[kept]
    content = (sums[first + count + PASSAGE - 1] - sums[first]) * inverses[first]
    return (grams[place[first]].view(np.int64),
            (content ^ content >> np.uint64(31)).view(np.int64) + count, first, count)


def _slices(ids: list[int], texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes, np.ndarray]]:
    """Texts joined up to about SLICE bytes: ids, places in them, bytes and lengths."""
    held, size = [], 0
    for i, text in zip(ids, texts):
        for at in range(0, max(1, len(text) - PASSAGE + 1), SLICE):
            part = text[at:at + SLICE + PASSAGE - 1]
            if len(part) >= PASSAGE:
                held.append((i, at, part))
                size += len(part)
            if size >= SLICE:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
    ids, places, parts = zip(*held)
    return np.array(ids), np.array(places), b"".join(parts), np.array([len(p) for p in parts])


def _segments(texts: DataFrame, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, places, raw, lengths in _slices(batch["id"].to_pylist(), batch["data"].to_pylist()):
                ends = np.cumsum(lengths)
                key, content, first, count = cut_segments(raw, ends - lengths, ends, gram)
                text = np.searchsorted(ends, first, side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(content), pa.array(ids[text]),
                     pa.array(places[text] + first - (ends - lengths)[text]), pa.array(count.astype(np.int32))],
                    names=["key", "content", "id", "start", "passages"])

    return texts.mapInArrow(run, SEGMENTS)


# -- the index -----------------------------------------------------------------

class RunLengthIndex:
    """Burrows-Wheeler transform of a short text, kept as its runs.

    In suffix order, neighbours that follow the same byte agree exactly one byte
    less than the suffixes before them. So it is enough to know, at the ends of
    each run of equal preceding bytes, how long neighbours agree.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._text = np.append(text, np.zeros(8, np.uint8))
        order = self._sort_suffixes(len(text), depth)
        before = text[order - 1]
        # Every separator counts as a byte of its own.
        heads = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == SEPARATOR[0])) + 1
        self.runs = len(heads) + 1
        self._upper, self._lower = order[heads - 1], order[heads]
        self._agree = self._common_length(self._upper, self._lower)

    def _sort_suffixes(self, n: int, depth: int) -> np.ndarray:
        """Suffix order up to at least ``depth`` bytes, by doubling."""
        place = np.arange(n, dtype=np.uint64)
        twenty, low = np.uint64(20), np.uint64((1 << 20) - 1)
        word = np.zeros(n, np.uint64)
        for i in range(5):
            word = word << np.uint64(8) | self._text[i:i + n]
        length, self._levels = 5, []
        while True:
            mixed = np.sort(word << twenty | place)
            order = (mixed & low).astype(np.int64)
            new = np.append(True, np.diff(mixed >> twenty) != 0)
            rank = np.empty(n + 1, np.uint64)
            rank[order], rank[n] = np.cumsum(new), 0
            self._levels.append((length, rank))
            if length >= depth:
                return order
            after = np.zeros(n, np.uint64)
            after[:max(0, n - length)] = rank[length:n]
            word, length = rank[:n] << twenty | after, 2 * length

    def _common_length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n, found = len(self._text) - 8, np.zeros(len(a), np.int64)
        for length, rank in reversed(self._levels):
            same = rank[np.minimum(a + found, n)] == rank[np.minimum(b + found, n)]
            found += np.where(same, length, 0)
        going = np.ones(len(a), bool)
        for _ in range(4):
            going &= self._text[np.minimum(a + found, n)] == self._text[np.minimum(b + found, n)]
            found += going
        return found

    def matching_statistics(self) -> np.ndarray:
        """For every byte, how long the text from there also occurs elsewhere."""
        n = len(self._text) - 8
        reach = np.zeros(n, np.int64)
        reach[self._upper] = self._agree + self._upper
        reach[self._lower] = np.maximum(reach[self._lower], self._agree + self._lower)
        return np.maximum(np.maximum.accumulate(reach) - np.arange(n), 0)


def repeated_in(segments: list[bytes], copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes covered by passages that occur twice within ``segments``,
    each of which stands for so many copies: segment, first byte, end."""
    text = np.frombuffer(SEPARATOR + SEPARATOR.join(segments) + SEPARATOR, np.uint8)
    lengths = np.array([len(s) for s in segments])
    starts = np.cumsum(lengths + 1) - lengths
    longest = RunLengthIndex(text, int(lengths.max())).matching_statistics()
    segment = np.repeat(np.arange(len(segments)), lengths + 1)
    room = np.append(0, starts[segment] + lengths[segment] - np.arange(1, len(segment) + 1))
    again = (room >= PASSAGE) & ((longest >= PASSAGE) | np.append(False, copies[segment] > 1))
    edges = np.flatnonzero(np.diff(again.astype(np.int8)))
    begin, last = edges[::2] + 1, edges[1::2]
    owner = segment[begin - 1]
    return owner, begin - starts[owner], last + PASSAGE - starts[owner]


def _index_groups(segments: DataFrame) -> DataFrame:
    """Repeated bytes of each segment. ``segments`` (key, content, copies, data)
    holds every group on its own or with others in one index."""
    full = INDEX_BYTES - CROWDED * (2 * PASSAGE - GRAMS[0] + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > full and row[0] != held[-1][0]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3]) + 1
        if held:
            yield found(held)

    def found(held: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        _, contents, copies, data = zip(*held)
        owner, begin, end = repeated_in(list(data), np.array(copies))
        return pa.RecordBatch.from_arrays([pa.array(np.array(contents)[owner]), pa.array(begin), pa.array(end)],
                                          names=["content", "begin", "end"])

    grouped = segments.select("key", "content", "copies", "data").repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(run, "content long, begin long, end long")


# -- the whole corpus ----------------------------------------------------------

def _with_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds the bytes of each segment, fetching every text once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, parts in zip(batch["data"], batch["parts"]):
                data, parts = data.as_py(), parts.values
                ends = zip(parts.field("start").to_pylist(), parts.field("passages").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(parts.field(name) for name in ("key", "content", "copies", "passages")),
                     pa.array([data[at:at + n + PASSAGE - 1] for at, n in ends], pa.binary())],
                    names=["key", "content", "copies", "passages", "data"])

    parts = segments.groupBy("id").agg(
        F.collect_list(F.struct("key", "content", "copies", "passages", "start")).alias("parts"))
    return texts.join(parts, "id").select("data", "parts").mapInArrow(
        run, "key long, content long, copies long, passages int, data binary")


def repeated_spans(texts: DataFrame, grams: tuple[int, ...] = GRAMS) -> DataFrame:
    """Bytes of passages that start at two or more places in ``texts``.

    ``texts`` has ``id`` (unique) and ``data`` (UTF-8). Returns ``id``, ``begin``
    and ``end``; spans of one text may overlap.
    """
    segments = _segments(texts, grams[0])
    # Stored, so that the join reads plain exchanges, which Spark can split at a hot key.
    shared = saved(segments.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-grams")
    placed = saved(segments.join(shared, "key"), "shared-segments")
    distinct = saved(placed.groupBy("content").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("key", "id", "start", "passages"))),
        "distinct-segments")
    crowded = saved(distinct.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > CROWDED).select("key"),
                    "crowded-groups")
    if len(grams) == 1 or crowded.isEmpty():
        found = _index_groups(_with_text(distinct, texts))
    else:
        found = _index_groups(_with_text(distinct.join(crowded, "key", "left_anti"), texts))
        parted = saved(_with_text(distinct.join(crowded, "key"), texts), "crowded-segments")
        copied = parted.where("copies > 1").select(
            "content", F.lit(0).cast("long").alias("begin"), (F.col("passages") + PASSAGE - 1).cast("long").alias("end"))
        deeper = repeated_spans(parted.select(F.col("content").alias("id"), "data"), grams[1:])
        found = found.unionByName(copied).unionByName(deeper.withColumnRenamed("id", "content"))
    found = saved(found, "repeated-bytes")
    return placed.join(found, "content").select(
        "id", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))


def without_spans(data: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[int, bytes]:
    """Number of maximal runs that the spans cover, and the bytes outside them."""
    order = np.argsort(begins)
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    opens = np.flatnonzero(np.append(True, begins[1:] > reach[:-1]))
    closes = np.append(opens[1:], len(begins)) - 1
    kept = zip([0, *reach[closes].tolist()], [*begins[opens].tolist(), len(data)])
    return len(opens), b"".join(data[a:b] for a, b in kept)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove all bytes of passages that occur more than once in the corpus.

    Reads ``doc_id`` (unique) and ``text``; other columns are ignored. A passage
    has PASSAGE bytes of UTF-8, lies within one text and counts as repeated if it
    starts anywhere else, in the same text too; all its occurrences go. Returns
    one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (runs removed) and ``kept``, the bytes left, which may begin or end within a
    character. A null text counts as empty. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    spans = repeated_spans(texts).groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for data, spans in zip(batch["data"], batch["spans"]):
                data, spans = data.as_py(), spans.values
                kept.append((len(data), 0, data) if spans is None else (len(data), *without_spans(
                    data, spans.field("begin").to_numpy(), spans.field("end").to_numpy())))
            size, runs, left = zip(*kept) if kept else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(size, pa.int64()), pa.array([n - len(k) for n, k in zip(size, left)], pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(left, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
