"""Near-duplicate vectors by cosine, compared within spherical k-means cells.

Every vector belongs to the cell of its nearest centroid and also visits each
cell whose boundary is close enough for a linked vector to lie behind it, so
no link is lost. Cells are cut into blocks, and each task multiplies two
blocks. Exact copies are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.components import connected_components
from growthlens.llm.storage import saved

#: Centroids are fitted on about so many vectors, or on so many per cell if that is
#: more; the sample grows with the square root of the table.
FIT_SAMPLE, FIT_PER_CELL = 20_000, 20
#: Rows of a block, and of a product with all centroids.
BLOCK_ROWS, ASSIGN_ROWS = 2_048, 512


def cell_count(vectors: int) -> int:
    """Cells for so many vectors: more of them as cells get fuller."""
    return math.ceil(math.sqrt(vectors) / 8) + 1 if vectors else 0


def _nearest(unit: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    parts = [(unit[at:at + ASSIGN_ROWS] @ centroids.T).argmax(axis=1) for at in range(0, len(unit), ASSIGN_ROWS)]
    return np.concatenate(parts)


def fit_centroids(unit: np.ndarray, cells: int, passes: int = 10) -> np.ndarray:
    """Spherical k-means: unit centroids that maximise the cosine to members."""
    rng = np.random.default_rng(11)
    centroids = unit[rng.choice(len(unit), min(cells, len(unit)), replace=False)]
    for _ in range(passes):
        nearest = _nearest(unit, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, unit)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(sizes > 1e-12, sums / np.where(sizes > 1e-12, sizes, 1), centroids)
    return centroids


def cells_to_visit(unit: np.ndarray, centroids: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each row, and which other cells it must visit.

    A vector within distance ``reach`` of another lies at most that far beyond
    the plane between their cells.
    """
    cosines = unit @ centroids.T
    home = cosines.argmax(axis=1)
    # Of unit centroids; rounding can shorten a tiny distance by about 1e-8.
    apart = np.sqrt(np.maximum(2 - 2 * (centroids[home] @ centroids.T), 0))
    visits = cosines[np.arange(len(unit)), home][:, None] - cosines <= reach * apart + 1e-7
    visits[np.arange(len(unit)), home] = False
    return home, visits


def block_links(ids: np.ndarray, others: np.ndarray, linked: np.ndarray) -> dict[int, int]:
    """Smallest id that links reach within one pair of blocks, per linked id."""
    rows, columns = np.nonzero(linked)
    names, ends = np.unique(np.concatenate([ids[rows], others[columns]]), return_inverse=True)
    a, b = ends[:len(rows)], ends[len(rows):]
    lowest = np.arange(len(names))
    while True:
        least = np.minimum(lowest[a], lowest[b])
        after = lowest.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == lowest).all():
            return dict(zip(names.tolist(), names[lowest].tolist()))
        lowest = after


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Reads ``vec_id`` (unique), ``embedding`` and ``label``; other columns are
    ignored. Returns one row per vector: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest vec_id reachable) and
    ``kept`` (whether it is that one). Null labels and vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor
    do vectors of different length. An empty table gives an empty result.
    """
    usable = vectors.where("label is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding", "label")
    distinct = saved(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")), "distinct-vectors")
    shares = saved(_compare(distinct, least_cosine), "block-results")
    groups = saved(connected_components(shares.select("first", "root")), "vector-groups")
    links = shares.groupBy("first").agg((F.sum("links") - 1).alias("n_links"))
    placed = saved(distinct.join(links, "first").join(groups, F.col("first") == F.col("id"), "left")
                   .select("label", "embedding", "n_links", F.coalesce("component", "first").alias("component_id")),
                   "placed-vectors")
    found = usable.join(placed, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.join(usable.select("vec_id"), "vec_id", "left_anti").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _unit(embeddings: pd.Series) -> np.ndarray:
    stacked = np.stack(embeddings.to_numpy()).astype(np.float64)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _compare(distinct: DataFrame, least_cosine: float) -> DataFrame:
    """For each vector and block: ``links`` found there, copies counted, and
    ``root``, the smallest vector its links reach there."""
    lengths = distinct.groupBy(F.size("embedding").alias("dims")).agg(F.count("*").alias("n"))
    main = lengths.orderBy(F.desc("n"), "dims").first()
    dims, n = (main["dims"], main["n"]) if main else (0, 0)
    centroids, cells = None, cell_count(n)
    if n:
        share = max(FIT_SAMPLE, FIT_PER_CELL * cells) / n
        drawn = distinct.where((F.size("embedding") == dims)
                               & (F.pmod(F.xxhash64("first"), F.lit(1_000_000)) / 1_000_000 < share))
        centroids = fit_centroids(_unit(drawn.select("embedding").toPandas()["embedding"]), cells)
    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["dims"] = batch["embedding"].map(len)
            batch["cell"], batch["guest"] = 0, False
            if centroids is None:
                yield batch
                continue
            for length, rows in batch.groupby("dims"):
                if length != dims:
                    yield rows
                    continue
                for at in range(0, len(rows), ASSIGN_ROWS):
                    part = rows.iloc[at:at + ASSIGN_ROWS]
                    home, visits = cells_to_visit(_unit(part["embedding"]), centroids, reach)
                    row, cell = np.nonzero(visits)
                    yield part.assign(cell=home)
                    yield part.iloc[row].assign(cell=cell, guest=True)

    where = ["label", "dims", "cell"]
    members = saved(distinct.mapInPandas(
        assign, "label int, embedding array<float>, first long, copies long, dims int, cell int, guest boolean"),
        "cell-members")
    blocks = members.groupBy(where).agg(
        F.ceil(F.count_if(~F.col("guest")) / BLOCK_ROWS).alias("home_blocks"),
        F.ceil(F.count("*") / BLOCK_ROWS).alias("all_blocks"))
    sized = saved(members.join(blocks, where), "sized-members")
    inside = (sized.where("not guest").withColumn("asks", F.lit(True))
              .withColumn("a", F.expr("pmod(xxhash64(first), home_blocks)"))
              .withColumn("b", F.expr("explode(sequence(0L, all_blocks - 1))")))
    present = (sized.where("home_blocks > 0").withColumn("asks", F.lit(False))
               .withColumn("a", F.expr("explode(sequence(0L, home_blocks - 1))"))
               .withColumn("b", F.expr("pmod(xxhash64(first, 1), all_blocks)")))

    def multiply(rows: pd.DataFrame) -> pd.DataFrame:
        asks, answers = rows[rows["asks"]], rows[~rows["asks"]]
        if asks.empty or answers.empty:
            return pd.DataFrame({"first": [], "links": [], "root": []}, dtype="int64")
        linked = _unit(asks["embedding"]) @ _unit(answers["embedding"]).T >= least_cosine
        ids, others = asks["first"].to_numpy(), answers["first"].to_numpy()
        linked |= ids[:, None] == others[None]
        roots = block_links(ids, others, linked)
        counts = dict(zip(ids.tolist(), (linked @ answers["copies"].to_numpy()).tolist()))
        return pd.DataFrame([(i, counts.get(i, 0), root) for i, root in roots.items()],
                            columns=["first", "links", "root"], dtype="int64")

    return (inside.unionByName(present).select(*where, "a", "b", "asks", "first", "copies", "embedding")
            .groupBy(*where, "a", "b").applyInPandas(multiply, "first long, links long, root long"))
