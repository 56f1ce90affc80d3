"""A Merkle tree over a dataset's rows, and proofs that climb it.

Every row is a leaf. The leaves of a group, and then the groups, are hashed in
runs of ``FAN`` neighbours, level by level. Built levels are stored as node rows
that name their parent; a recursive query climbs from each leaf to the root,
collects the siblings on the way and folds the leaf's hash into them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from growthlens.llm.storage import saved

FAN = 16
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Digests are held as 32 bytes, so a node's place tells where its own lies among
#: its parent's children. Leaves of one run share all siblings but the first
#: ones, so these are appended once for the run, which climbs beside its leaves:
#: a leaf's row has no siblings, a run's row no digest to fold.
CLIMB = """
WITH RECURSIVE climb(leaf_id, run, parent, place, folded, siblings) AS (
  SELECT leaf_id, run, parent, place, folded, siblings FROM {starts}
  UNION ALL
  SELECT c.leaf_id, c.run, n.parent, n.place,
         unhex(sha2(lower(hex(concat(
           substring(n.children, 1, 32 * c.place), c.folded, substring(n.children, 32 * c.place + 33)))), 256)),
         concat(c.siblings, substring(n.children, 1, 32 * c.place), substring(n.children, 32 * c.place + 33))
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT leaf_id, run, folded, siblings FROM climb WHERE parent IS NULL
"""


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else bytes, a colon and the value."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def numbered(rows: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """``rows`` with ``index``, counting from 0 within ``group`` by ``order``.

    Rows are sorted by range; each range counts its own and adds what the
    group has in earlier ranges, so a large group is spread over many tasks.
    The result is a stored table.
    """
    ranged = (rows.repartitionByRange(F.col(group).asc_nulls_first(), order)
              .sortWithinPartitions(F.col(group).asc_nulls_first(), order))
    placed = saved(ranged.withColumn("_row", F.monotonically_increasing_id()), name)
    placed = placed.withColumn("_range", F.shiftright("_row", 33))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(F.col(group).alias("_group"), "_range")
              .agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
              .select("_group", F.col("_range").alias("_of"),
                      (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")))
    return (placed.join(starts, (F.col("_range") == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("index", F.col("_row") + F.col("_shift"))
            .drop("_row", "_range", "_group", "_of", "_shift"))


def _node(tree: str, level: int, index: Column | str) -> Column:
    return F.concat_ws("/", F.col(tree), F.lit(level), index)


def _build_levels(leaves: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Hash runs of neighbours until each tree has one node.

    ``leaves`` has ``tree``, ``index`` and ``digest``. Returns all nodes above
    the leaves, each with its children's digests, and the top node of each tree.
    """
    current, level = leaves.select("tree", "index", "digest"), 0
    nodes, tops = None, None
    while True:
        last = current.groupBy("tree").agg(F.max("index").alias("last"))
        done = current.join(last.where("last = 0").select("tree"), "tree", "left_semi").select(
            "tree", _node("tree", level, "index").alias("node"), "digest")
        tops = done if tops is None else tops.unionByName(done)
        open_trees = last.where("last > 0").select("tree")
        if nodes is not None and open_trees.isEmpty():
            return nodes, saved(tops, f"{name}-tops")
        level += 1
        runs = (current.join(open_trees, "tree", "left_semi")
                .groupBy("tree", F.expr(f"index div {FAN}").alias("index"))
                .agg(F.array_sort(F.collect_list(F.struct("index", "digest"))).alias("members")))
        built = saved(runs.withColumn("children", F.array_join("members.digest", "")).select(
            "tree", "index", F.unhex("children").alias("children"), F.sha2("children", 256).alias("digest"),
            _node("tree", level, "index").alias("node"),
            _node("tree", level + 1, F.expr(f"index div {FAN}")).alias("parent"),
            F.expr(f"int(index % {FAN})").alias("place")), f"{name}-level")
        nodes = built if nodes is None else nodes.unionByName(built)
        current = built.select("tree", "index", "digest")


def _link(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Point the top node of every tree at its parent in the tree of trees."""
    return nodes.join(links, "node", "left").withColumns({
        "parent": F.when(F.col("is_top"), F.col("above")).otherwise(F.col("parent")),
        "place": F.coalesce("place_above", "place")}).drop("is_top", "above", "place_above")


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the tree over ``rows`` and fold each presented digest into it.

    ``rows`` has ``leaf_id`` (unique), ``group`` (may be null), ``leaf``, the
    digest to build from, and ``presented``, the digest whose membership is to be
    proved. Within a group leaves ascend by ``leaf_id``; groups ascend by name,
    null first. Of a run of FAN nodes, or fewer at the end, the parent is the
    SHA-256 of their digests; a lone node is the top of its tree.

    Returns ``leaf_id``, ``leaf``, ``subroot`` (top of the group), ``root``,
    ``proof_sha256`` (digest of all siblings on the way up), ``folded_root`` and
    ``verified``, whether that is the root. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    groups = numbered(rows.select("group").distinct().withColumn("all", F.lit(0)), "all", "group", "manifest-groups")
    groups = groups.select(F.col("group").alias("name"), F.col("index").cast("string").alias("tree"))
    leaves = numbered(rows.select("leaf_id", "group", "leaf", "presented"), "group", "leaf_id", "manifest-leaves")
    leaves = saved(leaves.join(groups, F.col("group").eqNullSafe(F.col("name"))).select(
        "leaf_id", "tree", "index", "leaf", "presented"), "manifest-leaves")

    nodes, tops = _build_levels(leaves.withColumnRenamed("leaf", "digest"), "manifest")
    upper, root = _build_levels(tops.select(
        F.lit("all").alias("tree"), F.col("tree").cast("long").alias("index"), "digest"), "manifest-groups")
    top = root.first()
    parent = F.lit(None).cast("string") if top is None or top["node"] == "all/0/0" else _node_above("tree")
    links = saved(tops.select("node", F.lit(True).alias("is_top"), parent.alias("above"),
                              F.expr(f"int(bigint(tree) % {FAN})").alias("place_above")), "manifest-links")
    upper = upper.withColumn("parent", F.when(F.col("node") != (top["node"] if top else ""), F.col("parent")))
    nodes = saved(_link(nodes.select("node", "parent", "place", "children"), links)
                  .unionByName(upper.select("node", "parent", "place", "children")), "manifest-nodes")
    climbing = saved(_link(leaves.select(
        "leaf_id", F.unhex("presented").alias("folded"), _node("tree", 0, "index").alias("node"),
        _node("tree", 1, F.expr(f"index div {FAN}")).alias("parent"),
        F.expr(f"int(index % {FAN})").alias("place")), links).drop("node"), "manifest-starts")
    runs = nodes.join(climbing.select(F.col("parent").alias("node")).distinct(), "node", "left_semi")
    climbed = _climb(spark, climbing.withColumn("run", F.col("parent")).withColumn("siblings", F.lit(None).cast("binary"))
                     .unionByName(runs.select(
                         F.lit(None).cast("long").alias("leaf_id"), F.col("node").alias("run"), "parent", "place",
                         F.lit(None).cast("binary").alias("folded"), F.lit(b"").alias("siblings"))), nodes)
    above = (climbed.where("leaf_id is null").join(nodes.select(F.col("node").alias("run"), "children"), "run")
             .select("run", "children", "siblings"))
    proved = climbing.select("leaf_id", F.col("parent").alias("run"), "place").join(above, "run", "left").select(
        "leaf_id", F.sha2(F.lower(F.hex(F.coalesce(F.expr(
            "concat(substring(children, 1, 32 * place), substring(children, 32 * place + 33), siblings)"),
            F.lit(b"")))), 256).alias("proof_sha256"))
    folded = climbed.where("leaf_id is not null").select("leaf_id", F.lower(F.hex("folded")).alias("folded_root"))
    return (leaves.join(tops.select("tree", F.col("digest").alias("subroot")), "tree")
            .join(proved, "leaf_id").join(folded, "leaf_id")
            .select("leaf_id", "leaf", "subroot", F.lit(top and top["digest"]).cast("string").alias("root"),
                    "proof_sha256", "folded_root")
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def _node_above(tree: str) -> Column:
    return F.concat(F.lit("all/1/"), F.expr(f"bigint({tree}) div {FAN}"))


def _climb(spark: SparkSession, starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Run the recursive query. Spark stops such queries at a number of rows
    unless told otherwise, so the result is stored before that setting returns."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return saved(spark.sql(CLIMB, starts=starts, nodes=nodes), "manifest-proofs")
    finally:
        spark.conf.set(ROW_LIMIT, before)
