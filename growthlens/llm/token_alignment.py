"""Which tokens of two vocabularies stand for each other.

Both tokenizers cut every text; where two tokens end at the same byte they are
linked. How often each pair of ids is linked in the whole corpus is held in one
dense vector, whose places come from a minimal perfect hash of the pairs.

Two linked tokens end alike, so the shorter one is an ending of the longer:
there are at most as many different pairs as the tokens of both vocabularies
have bytes, however large the corpus. That bounds the vector, the hash and
what they need on any machine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growthlens.llm.byte_level import ByteLevelEncoder
from growthlens.llm.storage import saved

#: A word with the white space before it; neither tokenizer joins two of them.
UNIT = re.compile(r"[ \n]+[^ \n]*")
#: Other white space, which the first tokenizer cuts by what follows it.
OTHER_SPACE = re.compile(r"[^\S \n]")
#: The sign for a space in SentencePiece models. Texts that hold it, long units
#: and those without a word are cut one by one.
MARKER, LONG_UNIT = "▁", 1_000
#: Units that a task remembers before it starts anew, and their characters.
MOST_UNITS, MOST_CHARACTERS = 500_000, 1 << 24

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


# -- minimal perfect hash ------------------------------------------------------

def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Gives each of n distinct keys its own number from 0 to n - 1.

    Keys are hashed to a row of slots; those alone in their slot keep it, the
    rest go on to the next, shorter row. A key's number is that of its slot
    among all kept ones. The keys are stored by number, so that a lookup
    notices any other key.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._rows: list[np.ndarray] = []
        rest = keys = np.unique(keys)
        first = 0
        while len(rest):
            slots = (_mixed(rest, len(self._rows)) % np.uint64(2 * len(rest) + 1)).astype(np.int64)
            alone = np.bincount(slots, minlength=2 * len(rest) + 1) == 1
            self._rows.append(np.where(alone, first + np.cumsum(alone) - 1, -1))
            first, rest = first + int(alone.sum()), rest[~alone[slots]]
        self.keys = np.zeros(len(keys), np.int64)
        self.keys[self._find(keys)] = keys

    def __len__(self) -> int:
        return len(self.keys)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        for level, row in enumerate(self._rows):
            open_ = np.flatnonzero(found < 0)
            found[open_] = row[(_mixed(keys[open_], level) % np.uint64(len(row))).astype(np.int64)]
        return found

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found = self._find(keys)
        if len(keys) and (found.min() < 0 or (self.keys[found] != keys).any()):
            raise KeyError("a pair that was not counted")
        return found


# -- aligning texts ------------------------------------------------------------

def _byte_level() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class Aligned:
    """Linked tokens of several units: numbers of tokens, pairs and the unit of
    each pair, and, on request, the groups of each unit as text."""

    def __init__(self, n_a: np.ndarray, n_b: np.ndarray, pairs: np.ndarray, unit: np.ndarray, groups: list[str]) -> None:
        self.n_a, self.n_b, self.pairs, self.unit, self.groups = n_a, n_b, pairs, unit, groups


class Aligner:
    """Cuts texts with both tokenizers and links tokens that end together."""

    def __init__(self, byte_level_json: bytes, piece_model: bytes) -> None:
        vocabulary = Tokenizer.from_str(byte_level_json.decode())
        to_byte, added = _byte_level(), vocabulary.get_added_tokens_decoder()
        tokens_a = [bytes(to_byte[c] for c in vocabulary.id_to_token(i)) for i in range(vocabulary.get_vocab_size())]
        # Special tokens in a text are plain text, so they aren't given to the encoder.
        self._first = ByteLevelEncoder({t: i for i, t in enumerate(tokens_a) if i not in added}, {})
        # A second normaliser message overrides the first: no space is added.
        self._second = sentencepiece.SentencePieceProcessor(model_proto=piece_model + b"\x1a\x02\x18\x00")
        pieces = map(self._second.id_to_piece, range(self._second.get_piece_size()))
        tokens_b = [bytes([int(piece[3:5], 16)]) if self._second.is_byte(i) else piece.replace(MARKER, " ").encode()
                    for i, piece in enumerate(pieces)]
        self._tokens = tokens_a, tokens_b
        self._lengths = [np.array([len(t) for t in tokens]) for tokens in self._tokens]
        # How an id is written within a group and at the end of its side.
        self._written = [f"{i}{mark}" for tokens, ends in zip(self._tokens, "|;")
                         for i in range(len(tokens)) for mark in ("," + ends)]
        self._written_length = np.array([len(w) for w in self._written])

    def align(self, units: list[str], with_groups: bool) -> Aligned | None:
        """Align units that may stand one after the other without touching each
        other's tokens; None if a tokenizer does not keep their bytes."""
        text = "".join(units)
        raw, size = text.encode(), np.array([len(u.encode()) for u in units])
        ids = self._first.encode(text).astype(np.int64), np.array(self._second.encode(text), np.int64)
        if any(b"".join(map(tokens.__getitem__, side.tolist())) != raw for tokens, side in zip(self._tokens, ids)):
            return None
        ends = [np.cumsum(lengths[side]) for lengths, side in zip(self._lengths, ids)]
        shared = np.zeros((2, len(raw) + 1), bool)
        shared[0, ends[0]], shared[1, ends[1]] = True, True
        shared = shared[0] & shared[1]
        linked, unit_ends = [shared[e] for e in ends], np.cumsum(size)
        if not shared[unit_ends].all():
            return None
        n_a, n_b = (np.diff(np.searchsorted(e, unit_ends, side="right"), prepend=0) for e in ends)
        pairs = ids[0][linked[0]] << 32 | ids[1][linked[1]]
        unit = np.searchsorted(unit_ends, np.flatnonzero(shared))
        return Aligned(n_a, n_b, pairs, unit, self._groups(ids, linked, n_a + n_b) if with_groups else [""] * len(units))

    def _groups(self, ids: tuple, linked: list[np.ndarray], tokens: np.ndarray) -> list[str]:
        """Each unit's groups as ``a1,a2|b1;a3|b2,b3``."""
        group = np.concatenate([2 * (np.cumsum(last) - last) + side for side, last in enumerate(linked)])
        word = np.concatenate([2 * ids[0] + linked[0], 2 * (ids[1] + len(self._tokens[0])) + linked[1]])
        word = word[np.argsort(group, kind="stable")]
        text = "".join(map(self._written.__getitem__, word.tolist()))
        ends = np.cumsum(self._written_length[word])[np.cumsum(tokens) - 1].tolist()
        return [text[a:b - 1] for a, b in zip([0, *ends], ends)]


@lru_cache(1)
def _loaded(byte_level_json: bytes, piece_model: bytes) -> Aligner:
    return Aligner(byte_level_json, piece_model)


class _UnitTable:
    """Alignments of the units seen so far, by number."""

    def __init__(self, aligner: Aligner, weigh=None) -> None:
        self._aligner, self._weigh = aligner, weigh
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.characters = 0
        self.groups: list[str] = []
        self._sums: list[np.ndarray] = []
        self._pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def learn(self, units: set[str]) -> None:
        new = [u for u in units if u not in self.number]
        together = [u for u in new if len(u) < LONG_UNIT and u[-1] not in " \n" and MARKER not in u]
        found = self._aligner.align(together, bool(self._weigh)) if together else None
        if found:
            self._add(together, found)
            new = [u for u in new if u not in self.number]
        for unit in new:
            self._add([unit], self._aligner.align([unit], bool(self._weigh)))

    def _add(self, units: list[str], found: Aligned | None) -> None:
        first = len(self.groups)
        self.number.update(zip(units, range(first, first + len(units))))
        self.characters += sum(map(len, units))
        sums = np.zeros((len(units), 6), np.int64)
        if found:
            sums[:, 0], sums[:, 1], sums[:, 2] = 1, found.n_a, found.n_b
            sums[:, 3] = np.bincount(found.unit, minlength=len(units))
            if self._weigh:
                best, counts = self._weigh(found.pairs)
                np.add.at(sums[:, 4], found.unit, best)
                np.add.at(sums[:, 5], found.unit, counts)
            else:
                self._pairs.append((found.pairs, found.unit + first))
        self._sums.append(sums)
        self.groups += found.groups if found else [""] * len(units)

    @property
    def sums(self) -> np.ndarray:
        """Of each unit: whether it has tokens, tokens of each tokenizer, links,
        links of best pairs and their counts."""
        self._sums = [np.concatenate(self._sums)] if self._sums else [np.zeros((0, 6), np.int64)]
        return self._sums[0]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """All linked pairs and the unit of each."""
        if not self._pairs:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(parts) for parts in zip(*self._pairs))


def _units(text: str | None) -> list[str]:
    if not text:
        return []
    return [" " + text] if OTHER_SPACE.search(text) else UNIT.findall(" " + text)


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[str]]]]:
    """Ids and units of about a million characters of text at a time."""
    ids, held, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch[0], batch[1]):
            ids.append(doc_id.as_py())
            held.append(_units(text.as_py()))
            size += len(text.as_py() or "") + 1
            if size > 1_000_000:
                yield ids, held
                ids, held, size = [], [], 0
    if ids:
        yield ids, held


def _numbered(table: _UnitTable, texts: list[list[str]]) -> list[np.ndarray]:
    table.learn({u for units in texts for u in units})
    return [np.fromiter(map(table.number.__getitem__, units), np.int64, len(units)) for units in texts]


def _is_full(table: _UnitTable) -> bool:
    return len(table.number) > MOST_UNITS or table.characters > MOST_CHARACTERS


# -- the whole corpus ----------------------------------------------------------

def _count_pairs(docs: DataFrame, load) -> DataFrame:
    """How often each pair is linked, per task. Pairs that occur only in texts
    without tokens are listed too, with 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _UnitTable(load())
        used: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            uses = np.bincount(np.concatenate(used), minlength=len(table.groups)) if used else np.zeros(len(table.groups))
            pairs, unit = table.pairs()
            keys, at = np.unique(pairs, return_inverse=True)
            links = np.bincount(at, weights=uses[unit], minlength=len(keys)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(links)], names=["pair", "links"])

        for _, texts in _in_slices(batches):
            numbers, sums = _numbered(table, texts), table.sums
            used += [units.astype(np.int32) for units in numbers if sums[units, 0].all()]
            if _is_full(table) or sum(map(len, used)) > MOST_CHARACTERS:
                yield counted()
                table.clear()
                used.clear()
        if table.groups:
            yield counted()

    return docs.select("doc_id", "text").mapInArrow(run, "pair long, links long")


def _summed_vector(counts: DataFrame, places: PerfectHash) -> np.ndarray:
    """The tasks' counts as dense vectors, added up in a tree."""
    shared = counts.sparkSession.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            np.add.at(vector, shared.value(batch["pair"].to_numpy()), batch["links"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([vector.tobytes()])], names=["vector"])

    vectors = counts.mapInArrow(run, "vector binary").rdd.map(lambda row: np.frombuffer(row.vector, np.int64))
    return vectors.treeAggregate(np.zeros(len(places), np.int64), np.add, np.add, depth=3)


def align_vocabularies(docs: DataFrame, byte_level_json: str, piece_model: str) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (a) and a SentencePiece model (b).

    Reads ``doc_id`` (unique) and ``text``; other columns are ignored. Both cut
    a space followed by the text, special tokens counting as plain text. Where
    an a and a b token end at the same byte they are linked and a group ends.
    Returns for each document ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is linked at least as often in the corpus as any
    other pair of that b token), ``count_sum`` (the pairs' counts over all links)
    and ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``. A text that is null, empty or that a tokenizer does
    not give back byte by byte has no tokens: zeros and an empty string. An
    empty table gives an empty result.
    """
    raw = []
    for path in (byte_level_json, piece_model):
        with open(path, "rb") as file:
            raw.append(file.read())
    load = partial(_loaded, *raw)
    counts = saved(_count_pairs(docs, load), "pair-counts")
    places = PerfectHash(counts.select("pair").distinct().toPandas()["pair"].to_numpy(np.int64))
    vector = _summed_vector(counts, places)
    token = places.keys & 0xFFFFFFFF
    highest = np.zeros(token.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, token, vector)
    shared = docs.sparkSession.sparkContext.broadcast((places, vector, vector == highest[token]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, vector, is_best = shared.value

        def weigh(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = places(pairs)
            return is_best[at], vector[at]

        table = _UnitTable(load(), weigh)
        for ids, texts in _in_slices(batches):
            rows, numbers = [], _numbered(table, texts)
            sums = table.sums
            for doc_id, units in zip(ids, numbers):
                whole, a, b, links, best, count = sums[units].sum(axis=0).tolist()
                if whole < len(units) or not whole:
                    rows.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
                    continue
                groups = ";".join(map(table.groups.__getitem__, units.tolist()))
                rows.append((doc_id, a, b, links, links, best, count, sha256(groups.encode()).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*rows)], names=[c.split()[0] for c in ALIGNED.split(", ")])
            if _is_full(table):
                table.clear()

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)
