"""Vector groups equal an exhaustive comparison; dialogues from every view."""

import numpy as np
import pytest

from growthlens.llm import vector_dedup
from growthlens.llm.dialogue_views import rotate_perspectives
from tests.llm.test_components_simhash import smallest_reachable


@pytest.mark.parametrize("cells, block", [(None, 2_048), (12, 16)])
def test_groups_equal_exhaustive_comparison(spark, monkeypatch, cells, block):
    if cells:
        monkeypatch.setattr(vector_dedup, "cell_count", lambda vectors: cells)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    base = rng.standard_normal((120, 6))
    near = base[rng.integers(0, 120, 150)] + rng.standard_normal((150, 6)) * 0.12
    vectors = np.concatenate([base, near, base[:20]]).astype("float32")
    odd = [None, [], [0.0] * 6, [None] * 6, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0, 2.0], [1.0, 2.0]]
    rows = [(i, v.tolist(), int(i % 3), i) for i, v in enumerate(vectors)]
    rows += [(1000 + i, v, 1, i) for i, v in enumerate(odd)] + [(2000 + i, [1.0] * 6, None, i) for i in range(2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, links int")
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(frame).collect()}

    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = [(i, j) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.98)) if i < j and i % 3 == j % 3]
    linked.append((1006, 1007))
    want = smallest_reachable([r[0] for r in rows], linked)
    assert len(linked) > 60
    assert {i: r.component_id for i, r in found.items()} == want
    assert {i: r.n_links for i, r in found.items()} == {i: sum(i in pair for pair in linked) for i in want}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_small_tables_have_cells_too():
    counts = [vector_dedup.cell_count(n) for n in (1, 500, 20_000, 1_000_000, 10**9, 10**12)]
    assert counts == sorted(set(counts)) and counts[0] >= 2


def test_no_vectors(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_dedup.near_duplicates(frame).collect() == []


#: Made-up dialogues: three speakers with a narrator, repeats, nulls, a narrator alone.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
         (1, 3, "ann", None), (1, None, None, "late"), (2, 0, "system", "alone"), (3, 5, "ann", "x")]


def test_every_speaker_is_the_assistant_once(spark):
    frame = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, part string")
    rows = {(r.conv_id, r.part, r.assistant): r for r in rotate_perspectives(frame).collect()}
    assert set(rows) == {(1, 0, "ann"), (1, 0, "bob"), (1, 0, "unknown"), (3, 0, "ann")}
    bob = rows[1, 0, "bob"]
    assert bob.rendered == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
                            "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n"
                            "<|im_start|>user name=unknown\nlate<|im_end|>\n")
    for (_, _, speaker), row in rows.items():
        at, trained = 0, []
        for size, train in zip(row.segment_chars, row.loss_mask):
            if train:
                trained.append(row.rendered[at:at + size].removesuffix("<|im_end|>"))
            at += size
        assert at == len(row.rendered)
        said = {(c, t, r, x or "") for c, t, r, x in TURNS if c == row.conv_id and (r or "unknown") == speaker}
        assert sorted(trained) == sorted(x for *_, x in said)


def test_long_dialogues_come_in_parts(spark):
    frame = spark.createDataFrame([(1, i, "ab"[i % 2], str(i)) for i in range(10)],
                                  "conv_id long, turn long, role string, text string")
    rows = rotate_perspectives(frame, turns_per_part=4).collect()
    assert sorted((r.part, r.assistant, r.turns) for r in rows) == [
        (p, s, n) for p, n in ((0, 4), (1, 4), (2, 2)) for s in "ab"]
    assert rotate_perspectives(frame.limit(0)).collect() == []


def test_parts_follow_the_length_and_have_every_speaker(spark):
    """Made-up dialogues: 1 starts at a high number, in 2 "eve" speaks only once, 3 has no id."""
    rows = [(1, 1020 + i, "ab"[i % 2], str(i)) for i in range(10)]
    rows += [(2, None if i > 2000 else i, "eve" if i == 5 else "ab"[i % 2], f"{i:04}") for i in range(2500)]
    rows += [(None, 1, "a", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = rotate_perspectives(frame).collect()
    assert sorted((r.conv_id or 0, r.part, r.assistant, r.turns) for r in found) == [
        (0, 0, "a", 1), (1, 0, "a", 10), (1, 0, "b", 10),
        *((2, p, s, n) for p, n in ((0, 1024), (1, 1024), (2, 452)) for s in ("a", "b", "eve"))]
    eve = {r.part: sum(r.loss_mask) for r in found if r.assistant == "eve"}
    assert eve == {0: 1, 1: 0, 2: 0}
