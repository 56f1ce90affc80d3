"""The Merkle tree and its proofs against a plain implementation."""

from hashlib import sha256
from zlib import crc32

import pytest

from growthlens.llm import jobs


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = ["-" if v is None else f"{len(str(v).encode())}:{v}"
              for v in (row.doc_id, row.source, row.lang, row.n_chars, text)]
    return digest(*fields)


def climb(digests):
    """Top of a tree and, for each leaf, its (left, right) siblings per level."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[i:i + 16] for i in range(0, len(digests), 16)]
        for leaf_no, place in enumerate(places):
            run, at = runs[place // 16], place % 16
            paths[leaf_no].append((run[:at], run[at + 1:]))
            places[leaf_no] = place // 16
        digests = [digest(*run) for run in runs]
    return digests[0] if digests else None, paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        groups.setdefault(row.source, []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: climb([leaf(r, r.text) for r in groups[name]]) for name in names}
    root, upper = climb([trees[name][0] for name in names])
    found = {}
    for name, above in zip(names, upper):
        subroot, paths = trees[name]
        for row, path in zip(groups[name], paths):
            tampered = row.text
            if tampered is not None and crc32(str(row.doc_id).encode()) % 5 == 0:
                tampered = "".join(c.lower() if "A" <= c <= "Z" else c for c in tampered)
            folded, siblings = leaf(row, tampered), []
            for left, right in path + above:
                siblings += left + right
                folded = digest(*left, folded, *right)
            found[row.doc_id] = (leaf(row, row.text), subroot, root, digest(*siblings), folded, folded == root)
    return found


def prove(spark, tmp_path, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, leaf string, parent int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.verify_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in result} == expected(spark.read.parquet(f"{tmp_path}/documents.parquet").collect())
    return result


def test_proofs_equal_a_plain_tree(spark, tmp_path):
    sources = ["web"] * 300 + [None] * 17 + ["böoks"] * 16 + ["alone"] + ["B"] * 2
    rows = [(7 * i - 50, None if i % 11 == 0 else f"Text {i} " + "É日" * (i % 3), "en" if i % 3 else None, source,
             None if i % 13 == 0 else i, "x", 1) for i, source in enumerate(sources)]
    found = prove(spark, tmp_path, rows)
    assert {r.verified for r in found} == {True, False}


@pytest.mark.parametrize("sources", [["one"], ["one"] * 40, [f"s{i}" for i in range(40)], [None], []])
def test_small_and_even_trees(spark, tmp_path, sources):
    prove(spark, tmp_path, [(i, "Same Text", "en", s, 9, None, None) for i, s in enumerate(sources)])
