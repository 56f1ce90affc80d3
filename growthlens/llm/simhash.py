"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles. Texts are linked when their fingerprints differ in
few bits; near duplicates are the connected groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.components import connected_components
from growthlens.llm.storage import saved

#: Blocks with more fingerprints than this are not compared pair by pair.
PAIRWISE_BLOCK = 64


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; without words it hashes to 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view("<i8")[0])


def fingerprint_texts(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [text_fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits, pa.int64())],
                                             names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that join every two fingerprints at most ``max_bits`` bits apart.

    ``prints`` has distinct ``bits`` and a ``doc_id`` for each. The 64 bits are
    cut into ``max_bits + 2`` blocks, of which two close fingerprints share at
    least two; fingerprints meet on each choice of two blocks and are then
    verified. In a crowded choice they are not paired: each is sent to all
    values within half the distance of it, and those that meet at a value are
    linked through one of them, which joins the same groups in linear time.
    """
    masks = _shared_masks(max_bits)
    keyed = saved(prints.select("doc_id", "bits", F.posexplode(F.array(
        *[F.col("bits").bitwiseAND(F.lit(m)) for m in masks])).alias("choice", "part")), "blocks")
    sizes = saved(keyed.groupBy("choice", "part").agg(F.count("*").alias("size")).where("size > 1"),
                  "block-sizes")
    met = saved(keyed.join(sizes, ["choice", "part"]), "shared-blocks")

    few = met.where(F.col("size") <= PAIRWISE_BLOCK)
    other = few.select("choice", "part", F.col("bits").alias("other_bits"), F.col("doc_id").alias("other"))
    pairs = (few.join(other, ["choice", "part"])
             .where((F.col("bits") < F.col("other_bits"))
                    & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits))
             .select("doc_id", "other"))
    return pairs.unionByName(_links_through_values(met.where(F.col("size") > PAIRWISE_BLOCK), max_bits))


def _shared_masks(max_bits: int) -> list[int]:
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _links_through_values(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints that have a value within half of ``max_bits`` of both.

    For an odd distance one side may be one bit further away than the other.
    At most one fingerprint exists for each bit pattern around a value, so the
    gathered list is bounded.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = [(n <= near, _signed(sum(1 << b for b in c)))
             for n in range(far + 1) for c in combinations(range(64), n)]
    steps = F.array(*[F.struct(F.lit(close).alias("close"), F.lit(mask).alias("mask"))
                      for close, mask in flips])
    around = (crowded.select("doc_id", "bits").distinct()
              .select("doc_id", "bits", F.explode(steps).alias("step"))
              .select("doc_id", "step.close", F.col("bits").bitwiseXOR(F.col("step.mask")).alias("value")))
    return (around.groupBy("value")
            .agg(F.min(F.when(F.col("close"), F.col("doc_id"))).alias("other"),
                 F.collect_list("doc_id").alias("around"))
            .where("other is not null and size(around) > 1")
            .select(F.explode("around").alias("doc_id"), "other")
            .where("doc_id != other"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are at most ``max_bits`` bits apart.

    Reads ``doc_id`` (unique) and ``text``; other columns are ignored. Returns
    one row per document: ``doc_id``, ``bits`` and ``component_id``, the
    smallest doc_id that links reach. Null texts and texts without words share
    fingerprint 0. Copies collapse to one fingerprint before any comparison.
    An empty table gives an empty result.
    """
    prints = saved(fingerprint_texts(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct, max_bits))
    placed = saved(distinct.join(groups, distinct.doc_id == groups.id, "left")
                   .select("bits", F.coalesce("component", "doc_id").alias("component_id")), "groups")
    return prints.join(placed, "bits").select("doc_id", "bits", "component_id")


def keep_representatives(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates of smaller doc_id; columns unchanged."""
    kept = (near_duplicates(docs, shingle_words, max_bits)
            .where("doc_id = component_id").select("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)
