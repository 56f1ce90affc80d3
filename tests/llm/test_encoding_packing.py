"""SentencePiece parity and round trips of packed sequences."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from growthlens.llm import curve_packing, sentencepiece_backend
from growthlens.llm.byte_level import load_ranks
from growthlens.llm.jobs import tokenizer_path

TEXTS = ["Plain text, with words.", None, "", " ", "  two  spaces ", "tab\there\n\n\nlines \n end ", "ends with space ",
         "a\r\nb \t c", "日本語 🙂 naïve", "▁ marker▁ inside ▁▁", "<s> </s> <0x0A> <|endoftext|>", "\x00\x1c \x85  　x",
         "word " * 30_000, "don't  you'll\n'quoted'", "\n", " \n ", "a\n b\n  c\n   d"]


def test_sentencepiece_parity(spark, documents):
    encoded = sentencepiece_backend.encode_texts(documents(TEXTS), tokenizer_path("piece_bpe_32k.model"))
    rows = {r.doc_id: r for r in encoded.collect()}
    assert len(rows) == len(TEXTS)
    assert [i for i, r in rows.items() if not r.parity] == []
    assert [i for i, r in rows.items() if not r.restored and "▁" not in (TEXTS[i] or "")] == []
    assert rows[1].ids == []


def test_decoding_equals_the_library():
    """Also for ids in an order that no text gives."""
    import sentencepiece

    file = tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    with open(file, "rb") as opened:
        encoder = sentencepiece_backend.PieceEncoder(opened.read())
    draw = random.Random(6)
    ids = [[draw.randrange(300, 32_000) for _ in range(30)] for _ in range(50)]
    assert encoder.decode(ids) == library.decode(ids)


def test_words_are_cut_into_pieces_once():
    """Also after several spaces; only long words are cut anew each time."""
    cut = []

    class Recorder(sentencepiece_backend.PieceEncoder):
        def _encode_word(self, word):
            cut.append(word)
            return super()._encode_word(word)

    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as opened:
        encoder = Recorder(opened.read())
    long = "x" * 1000
    first = encoder.encode([f"two  words\ntwo {long}  \n"])
    assert cut == ["▁two", "▁▁words", "\n", "two", "▁" + long, "▁▁"]
    assert encoder.encode([f"two  words\ntwo {long}  \n"]) == first
    assert cut[6:] == ["▁" + long]


def unigram_model():
    """A small made-up Unigram model file, written field by field."""
    def field(number, kind, value):
        return bytes([number << 3 | kind]) + value

    def piece(text, score, kind):
        body = field(1, 2, bytes([len(text.encode())]) + text.encode()) + field(2, 5, np.float32(score).tobytes())
        return field(1, 2, bytes([len(body) + 2]) + body + field(3, 0, bytes([kind])))

    pieces = [("<unk>", 0, 2), ("▁", -2, 1), ("▁ab", -3, 1), ("a", -4, 1), ("b", -4.5, 1), ("abc", -5, 1), ("c", -6, 1)]
    trainer = field(3, 0, b"\x01")
    normaliser = field(3, 0, b"\x01") + field(4, 0, b"\x01") + field(5, 0, b"\x01")
    return (b"".join(piece(*p) for p in pieces) + field(2, 2, bytes([len(trainer)]) + trainer)
            + field(3, 2, bytes([len(normaliser)]) + normaliser))


def test_unigram_models_segment_by_score():
    import sentencepiece

    raw = unigram_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=raw)
    draw = random.Random(4)
    texts = ["".join(draw.choice("abc  ") for _ in range(draw.randrange(1, 25))) + "c" for _ in range(200)]
    found = sentencepiece_backend.PieceEncoder(raw).encode(texts)
    assert found == [library.encode(t) for t in texts]


def test_packed_ids_are_the_documents(spark, documents):
    marked = ["a<|endoftext|> b <|endoftext|><|endoftext|>\n", "  <|endoftext|>  c", "<|endoftext|"]
    docs = documents(TEXTS + marked + ["copy of a text"] * 500)
    file = tokenizer_path("byte_bpe_50k.tiktoken")
    pieces = curve_packing.pack_along_curve(docs, file, capacity=256).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    parts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0 and len(parts.setdefault(p.doc_id, [])) == p.start
        parts[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for row in docs.collect():
        assert parts[row.doc_id] == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) in {1, 2, 4, 8, 16, 32, 64, 128, 256}
    assert curve_packing.pack_along_curve(docs.limit(0), file).collect() == []


@pytest.mark.parametrize("text", [" " * 2_000_000, "a" + "\n" * 50_000 + "b", " \t" * 5_000 + " c  d", "e" + " " * 9_999,
                                  "x" * 100_000, ". " * 50_000, "\u3000" * 6_000 + "\x1c f"])
def test_long_runs_encode_like_the_tokenizers_library(text):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    encoder = load_ranks(tokenizer_path("byte_bpe_50k.tiktoken"), curve_packing.ADDED_TOKEN)
    assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_documents_are_spread_over_tasks(spark, documents):
    """Made-up texts, a tenth of them a hundred times as long as the others."""
    docs = documents([f"{i} " + "words of a text " * (5_000 if i % 10 == 0 else 50) for i in range(200)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as for large tables
    try:
        pieces = curve_packing.pack_along_curve(docs, tokenizer_path("byte_bpe_50k.tiktoken"))
        per_task = pieces.groupBy(F.shiftright("sequence_id", 40)).agg(F.sum("length").alias("tokens"))
        filled = [r.tokens for r in per_task.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(filled) > 4 and max(filled) < 3 * sum(filled) / len(filled)


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbouring_cells(dims, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
    keys = curve_packing.hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_a_byte_in_front_hardly_moves_a_text():
    text = "Near copies of a text belong close together, wherever the first of them begins."
    one, other = curve_packing.pair_counts(text), curve_packing.pair_counts("x" + text)
    assert one.sum() == len(text)
    assert one @ other / np.sqrt((one @ one) * (other @ other)) > 0.98


def test_tokenizer_folder_comes_from_the_environment():
    assert tokenizer_path("x") == os.path.join(os.environ["TOKENIZER_DIR"], "x")
    assert tokenizer_path("x", "/y") == "/y/x"
