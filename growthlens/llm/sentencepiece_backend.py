"""SentencePiece models run by the tokenizers library.

A model file is read directly: its pieces and scores become a Unigram or BPE
model with byte fallback, its normaliser and white-space marker the steps
around it. Encoding agrees with the sentencepiece library, which
:func:`encode_texts` can verify text by text.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from operator import attrgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Regex, models, normalizers

from growthlens.llm.word_cache import WordCache

MARKER = "▁"
#: Words with all markers before them, markers that end a line, and line feeds.
WORDS = re.compile(f"{MARKER}*[^{MARKER}\n]+|{MARKER}+|\n")
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and raw value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            yield key >> 3, message[at:at + size]
            at += size


class PieceModel:
    """What a SentencePiece model file holds, as far as encoding needs it."""

    def __init__(self, raw: bytes) -> None:
        self.pieces: list[tuple[str, float, int]] = []
        self.model_type, self.byte_fallback = UNIGRAM, False
        self.charsmap, self.add_prefix, self.squeeze_spaces = b"", True, True
        for number, value in _fields(raw):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0" * 4))[0],
                                    piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                self.model_type, self.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                normaliser = dict(_fields(value))
                self.charsmap = normaliser.get(2, b"")
                self.add_prefix, self.squeeze_spaces = bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1))
        self.unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)

    def words_part(self) -> bool:
        """Whether no piece reaches over the start of a word or a line feed."""
        return not any(MARKER in p.lstrip(MARKER) or "\n" in p and p != "\n" for p, _, kind in self.pieces
                       if kind in (NORMAL, USER_DEFINED))

    def merges(self) -> list[tuple[str, str]]:
        """BPE merges by falling score of the merged piece."""
        ranks = {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind == NORMAL}
        by_score = sorted(ranks, key=lambda p: (-self.pieces[ranks[p]][1], ranks[p]))
        return [(p[:i], p[i:]) for p in by_score for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks]

    def normalizer(self) -> normalizers.Normalizer:
        steps: list[normalizers.Normalizer] = []
        if self.charsmap:
            steps.append(normalizers.Precompiled(self.charsmap))
        if self.squeeze_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.add_prefix:
            steps.append(normalizers.Prepend(MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])

    def segmenter(self) -> models.Model:
        """Cuts texts that are already normalised into pieces."""
        if self.model_type == UNIGRAM:
            return models.Unigram([(p, s) for p, s, _ in self.pieces], self.unknown, self.byte_fallback)
        if self.model_type == BPE:
            return models.BPE({p: i for i, (p, _, _) in enumerate(self.pieces)}, self.merges(), fuse_unk=True,
                              unk_token=self.pieces[self.unknown][0], byte_fallback=self.byte_fallback)
        raise ValueError("only Unigram and BPE models are supported")


class PieceEncoder:
    """Encodes and decodes texts; each distinct word is cut into pieces once."""

    def __init__(self, raw: bytes) -> None:
        model = PieceModel(raw)
        self._segmenter, self._normalizer = model.segmenter(), model.normalizer()
        self._plain = not model.charsmap and not model.squeeze_spaces
        self._prefix = MARKER if model.add_prefix else ""
        self._piece_bytes = np.array(
            [bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(MARKER, " ").encode()
             for piece, _, kind in model.pieces], dtype=object)
        self._words_part = model.words_part()
        self._word_ids = WordCache(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        return array("i", map(attrgetter("id"), self._segmenter.tokenize(word))).tobytes()

    def _normalise(self, text: str) -> str:
        if not text:
            return ""
        if self._plain:
            return self._prefix + text.replace(" ", MARKER)
        return self._normalizer.normalize_str(text)

    def encode_text(self, text: str) -> np.ndarray:
        """The ids of a text as 32-bit integers."""
        text = self._normalise(text)
        words = WORDS.findall(text) if self._words_part else [text]
        return np.frombuffer(b"".join(map(self._word_ids.__getitem__, words)), np.int32)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encode_text(t).tolist() for t in texts]

    def decode(self, texts: Sequence[Sequence[int] | np.ndarray]) -> list[str]:
        """Join the pieces' bytes; invalid UTF-8 becomes replacement characters."""
        joined = (b"".join(self._piece_bytes[np.asarray(ids, np.int32)].tolist()).decode(errors="replace")
                  for ids in texts)
        return [text.removeprefix(" ") if self._prefix else text for text in joined]


@lru_cache(1)
def _loaded(raw: bytes) -> tuple[PieceEncoder, sentencepiece.SentencePieceProcessor]:
    return PieceEncoder(raw), sentencepiece.SentencePieceProcessor(model_proto=raw)


def encode_texts(docs: DataFrame, model_file: str, verify: bool = True) -> DataFrame:
    """Encode every whole text with the SentencePiece model in ``model_file``.

    Reads ``doc_id`` and ``text``; a null text counts as empty and has no ids,
    other columns are ignored. Returns ``doc_id``, ``ids`` (array of int),
    ``restored`` (whether decoding gives the text back) and, with ``verify``,
    ``parity``: whether the sentencepiece library finds the same ids.
    """
    with open(model_file, "rb") as file:
        raw = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, library = _loaded(raw)
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            texts = [t or "" for t in batch["text"].to_pylist()]
            ids = [encoder.encode_text(t) for t in texts]
            restored = [a == b for a, b in zip(encoder.decode(ids), texts)]
            parity = [np.array_equal(a, array("i", library.encode(t))) for a, t in zip(ids, texts)
                      ] if verify else [None] * len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.list_(pa.int32())),
                 pa.array(restored, pa.bool_()), pa.array(parity, pa.bool_())],
                names=["doc_id", "ids", "restored", "parity"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, restored boolean, parity boolean")
