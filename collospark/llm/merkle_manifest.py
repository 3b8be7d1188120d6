"""A manifest that proves which documents a data set holds.

Every document is a leaf, the digest of its fields.  The leaves of a source,
in document order, are hashed together sixteen at a time until one digest is
left; the digests of all sources, in order, give the root in the same way.
A document belongs to a published root when its leaf, hashed again with the
siblings on its way up, comes out as that root.

The levels are built once and stored as rows that name their parent.  A
recursive query then climbs from every leaf to the root.  The leaves of one
run share all siblings above it, so they climb side by side in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collospark.operators.ranking import rank_within_groups
from collospark.operators.sizing import broadcast_if_small
from collospark.session import checkpoint_root, new_work_dir

FAN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = "top"  # the tree over all sources; a source's tree is named "" (null) or "=" and the source
MAX_SOURCES = 1_000_000

ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# From a run of leaves upwards.  Digests travel as 32 bytes and are hashed as hex text.
CLIMB = """
WITH RECURSIVE climb AS (
    SELECT tree AS home_tree, at AS home_at, up_tree, up_level, up_at, place,
           hash AS stored, IF(is_top, hash, NULL) AS subroot, folded, X'' AS siblings
    FROM {runs}
  UNION ALL
    SELECT home_tree, home_at, n.up_tree, n.up_level, n.up_at, n.place,
           n.hash, COALESCE(c.subroot, IF(n.is_top, n.hash, NULL)),
           TRANSFORM(c.folded, f -> UNHEX(SHA2(LOWER(HEX(CONCAT(
               SUBSTRING(n.children, 1, 32 * c.place), f, SUBSTRING(n.children, 32 * c.place + 33)))), 256))),
           CONCAT(c.siblings, SUBSTRING(n.children, 1, 32 * c.place), SUBSTRING(n.children, 32 * c.place + 33))
    FROM climb c JOIN {nodes} n ON c.up_tree = n.tree AND c.up_level = n.level AND c.up_at = n.at
)
SELECT home_tree AS tree, home_at AS at, stored AS root, subroot, folded, siblings FROM climb WHERE up_tree IS NULL
"""


def _digest(data: Column) -> Column:
    """SHA-256 as 32 bytes."""
    return F.unhex(F.sha2(data, 256))


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def leaf_digest(fields: dict[str, Column]) -> Column:
    """The digest of a document: each field as '-' if null, else its UTF-8 length, ':' and its value."""
    texts = [value.cast("string") for value in fields.values()]
    return _digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)))


def _joined(digests: Column) -> Column:
    """Digests of an array one after another."""
    return F.unhex(F.array_join(F.transform(digests, F.hex), ""))


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes above ``nodes`` (tree, at, size, hash); ``size`` is the number of nodes in the tree's level."""
    return (nodes.where(F.col("size") > 1)
            .groupBy("tree", F.floor(F.col("at") / FAN).alias("up"))
            .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("at", "hash"))).alias("below"))
            .select("tree", F.lit(level).alias("level"), F.col("up").alias("at"),
                    F.ceil(F.col("size") / FAN).alias("size"), _joined(F.col("below.hash")).alias("children"))
            .withColumn("hash", _digest(_hex(F.col("children")))))


def _build_levels(spark: SparkSession, nodes: DataFrame, level: int, path: str) -> list[str]:
    """Store every level above ``nodes`` under ``path``, each in its own folder."""
    written = []
    while (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        level += 1
        written.append(f"{path}/{level}")
        _parents(nodes, level).write.parquet(written[-1])
        nodes = spark.read.parquet(written[-1])
    return written


def _with_parent(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """Add the node above each node, and its place there; a source's last node hangs in the tree of all sources."""
    inside, above = F.col("size") > 1, F.col("sources") > 1
    at = F.when(inside, F.col("at")).when(above, F.col("number"))
    joined = nodes.join(broadcast_if_small(tops, MAX_SOURCES), "tree", "left")
    return joined.withColumns({
        "up_tree": F.when(inside, F.col("tree")).when(above, F.lit(TOP)),
        "up_level": F.when(inside, F.col("level") + 1).when(above, F.lit(1)),
        "up_at": F.floor(at / FAN), "place": (at % FAN).cast("int"),
        "is_top": ~inside & (F.col("tree") != TOP)}).drop("number", "sources", "size")


def prove_documents(docs: DataFrame, tampered: dict[str, Column]) -> DataFrame:
    """Every document with its proof, and whether its changed form still leads to the root.

    ``docs`` has ``FIELDS``, any of them null; other columns are ignored.
    ``tampered`` gives the fields of the form to verify.  One row per input row:
    doc_id, leaf, subroot and root of the stored documents, ``proof_sha256``,
    the digest of all siblings from the leaf to the root, ``folded_root``, which
    the changed leaf and those siblings give, and ``verified``.  Repeated ids
    stand in the order of their leaves, and a null id first.  All digests are
    lower-case hex.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = new_work_dir(spark, "manifest")
    stored = {name: F.col(name) for name in FIELDS}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id",
        leaf_digest(stored).alias("leaf"), leaf_digest(stored | tampered).alias("changed"))
    placed = rank_within_groups(leaves, "tree", [F.col("doc_id"), F.col("leaf"), F.col("changed")], "at",
                                rank_type="bigint").withColumn("at", F.col("at") - 1)
    sizes = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("leaves"))
    below = F.col("below")
    runs = (placed.groupBy("tree", F.floor(F.col("at") / FAN).alias("at"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "doc_id", "leaf", "changed"))).alias("below"))
            .join(broadcast_if_small(sizes, MAX_SOURCES), "tree")
            .withColumns({"size": F.ceil(F.col("leaves") / FAN), "level": F.lit(1), "children": _joined(below.leaf)})
            .withColumn("hash", F.when(F.col("leaves") == 1, F.get(below.leaf, F.lit(0)))
                        .otherwise(_digest(_hex(F.col("children"))))))
    runs.write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")

    slim = ["tree", "level", "at", "size", "hash"]
    levels = _build_levels(spark, runs, 1, f"{path}/sources")
    schema = spark.createDataFrame([], "tree string, level int, at bigint, size bigint, children binary, hash binary")
    nodes = spark.read.schema(schema.schema).parquet(*levels) if levels else schema
    tops = runs.select(*slim).unionByName(nodes.select(*slim)).where(F.col("size") == 1).withColumn("all", F.lit(TOP))
    tops = rank_within_groups(tops, "all", [F.col("tree")], "number", rank_type="bigint")
    tops = tops.select("tree", "hash", (F.col("number") - 1).alias("number")).checkpoint()
    n_sources = tops.count()
    over_all = tops.select(F.lit(TOP).alias("tree"), F.col("number").alias("at"),
                           F.lit(n_sources).cast("bigint").alias("size"), "hash")
    levels = _build_levels(spark, over_all, 0, f"{path}/all")
    if levels:
        nodes = nodes.unionByName(spark.read.schema(schema.schema).parquet(*levels))

    tops = tops.select("tree", "number", F.lit(n_sources).alias("sources"))
    # A changed leaf is hashed with its neighbours here; the climb goes on from the run.
    others = [F.substring("children", F.lit(1), (32 * F.col("i")).cast("int")),
              F.substring("children", (32 * F.col("i") + 33).cast("int"), F.lit(32 * FAN))]
    starts = _with_parent(runs.withColumn("folded", F.transform("below", lambda b, i: F.when(
        F.col("leaves") == 1, b.changed).otherwise(_digest(_hex(F.concat(
            F.substring("children", F.lit(1), 32 * i), b.changed,
            F.substring("children", 32 * i + 33, F.lit(32 * FAN)))))))), tops)
    starts.select("tree", "at", "up_tree", "up_level", "up_at", "place", "hash", "is_top", "folded").write.parquet(
        f"{path}/starts")
    _with_parent(nodes, tops).write.parquet(f"{path}/nodes")
    _climb(spark, path)

    proven = spark.read.parquet(f"{path}/climbed").join(runs.select("tree", "at", "below", "children"), ["tree", "at"])
    rows = proven.select("root", "subroot", "siblings", "children", F.posexplode(F.arrays_zip("below", "folded")))
    siblings = F.concat(*others, "siblings")
    rows = rows.withColumnRenamed("pos", "i")
    return rows.select(
        "col.below.doc_id", _hex(F.col("col.below.leaf")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"),
        _hex(F.col("root")).alias("root"), F.sha2(_hex(siblings), 256).alias("proof_sha256"),
        _hex(F.col("col.folded")).alias("folded_root"), (F.col("col.folded") == F.col("root")).alias("verified"))


def _climb(spark: SparkSession, path: str) -> None:
    """Run the recursive query over the stored levels and write where each run arrives."""
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        spark.sql(CLIMB, runs=spark.read.parquet(f"{path}/starts"), nodes=spark.read.parquet(f"{path}/nodes")
                  ).write.parquet(f"{path}/climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
