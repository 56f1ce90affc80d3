"""Token alignment against one that looks at every pair of tokens."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from growthlens.llm import token_alignment
from growthlens.llm.jobs import tokenizer_path
from growthlens.llm.token_alignment import PerfectHash

TEXTS = ["Plain text, with words and words.", None, "", " ", "  two  spaces ", "tab\there\n\n\nlines \n end ", "\n\n",
         "a\r\nb \t c", "日本語 🙂 naïve", "▁ marker", "<s> </s> <0x0A> <|endoftext|>", "\x00\x1c \x85 　x", "}\r\n x",
         "word " * 3_000, "don't  you'll\n'quoted'", "a\n b\n  c\n   d", " " * 20_000, "internationalisation " * 50, "x" * 5_000]


def every_pair(texts):
    """Per text: tokens, groups and links, found by comparing all token ends."""
    a = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    to_byte = token_alignment._byte_level()
    found = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                   for i in ids_b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
            found.append(None)
            continue
        ends_a, ends_b = (np.cumsum([len(p) for p in parts]).tolist() for parts in (parts_a, parts_b))
        links = [(i, j) for i, x in zip(ids_a, ends_a) for j, y in zip(ids_b, ends_b) if x == y] if len(text) < 6_000 else [
            (ids_a[ends_a.index(x)], ids_b[ends_b.index(x)]) for x in sorted({*ends_a} & {*ends_b})]
        cuts, groups, low = sorted({*ends_a} & {*ends_b}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= cut)
                                   for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))))
            low = cut
        found.append((len(ids_a), len(ids_b), len(cuts), links, ";".join(groups)))
    return found


def test_alignment_equals_comparing_every_pair(spark, documents):
    draw = random.Random(8)
    words = ["the", "Straße", "cœur", "año", "of", "training", "data,", "(x)", "1234", "\n", "\n\n", "", "ab\tc"]
    texts = TEXTS + [" ".join(draw.choices(words, weights=[9] * 12 + [1], k=40)) for _ in range(60)]
    plain = every_pair(texts)
    counts = Counter(link for row in plain if row for link in row[3])
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    found = token_alignment.align_vocabularies(
        documents(texts), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for row in found:
        if not plain[row.doc_id]:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, n_groups, links, groups = plain[row.doc_id]
        assert tuple(row)[1:] == (
            n_a, n_b, n_groups, len(links), sum(counts[link] == highest[link[1]] for link in links),
            sum(counts[link] for link in links), sha256(groups.encode()).hexdigest()), texts[row.doc_id][:50]


def test_no_documents(spark, documents):
    assert token_alignment.align_vocabularies(
        documents(["x"]).limit(0), tokenizer_path("byte_bpe_50k.json"),
        tokenizer_path("piece_bpe_32k.model")).collect() == []


def test_hash_is_perfect_and_knows_its_keys():
    keys = np.random.default_rng(3).integers(0, 1 << 50, 20_000)
    places = PerfectHash(keys)
    assert sorted(places(np.unique(keys)).tolist()) == list(range(len(np.unique(keys))))
    with pytest.raises(KeyError):
        places(np.array([-1]))
    assert len(PerfectHash(np.array([], np.int64))) == 0
