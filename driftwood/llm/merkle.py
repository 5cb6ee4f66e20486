"""A Merkle tree over a table's rows, with proofs that a row still is what it was.

Every row is a leaf: the SHA-256 of its columns. Leaves are ordered by key within their group,
and every `FAN_OUT` consecutive ones get a common parent, level by level, up to the group's own
root; the groups' roots, ordered by group, are joined in the same way. Digests enter their
parent's as lower-case hexadecimal text; tables keep them as 32 bytes.

The levels are stored as node rows that name their parent. A recursive query climbs from the
leaves to the root, appends the siblings met on the way and folds the leaf's present digest with
them. The 16 leaves of a run share their way up, so they climb as one row, which holds every
different digest among them once.

A null key or group sorts first, and null groups are one group. Rows that repeat a key are all
leaves, ordered by digest. A table without rows has no proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm.common import stored

FAN_OUT = 16
# The tree that joins the groups' roots; groups are numbered from 0.
TOP = -1

CLIMB = """
WITH RECURSIVE climb (tree, place, height, folded, siblings, up_tree, up_level, up_place, slot)
MAX RECURSION LEVEL 100 AS (
  SELECT tree, place, 0, folded, CAST('' AS BINARY), up_tree, up_level, up_place, slot FROM {runs}
  UNION ALL
  SELECT
    climb.tree, climb.place, height + 1,
    transform(folded, one -> unhex(sha2(lower(hex(concat(
      substring(digests, 1, 32 * climb.slot), one, substring(digests, 32 * climb.slot + 33)))), 256))),
    concat(substring(digests, 1, 32 * climb.slot), substring(digests, 32 * climb.slot + 33)),
    nodes.up_tree, nodes.up_level, nodes.up_place, nodes.slot
  FROM climb JOIN {nodes} AS nodes
  ON climb.up_tree = nodes.tree AND climb.up_level = nodes.level AND climb.up_place = nodes.place
)
SELECT tree, place, height, folded, siblings FROM climb LIMIT ALL
"""


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def row_digest(*columns: str | Column) -> Column:
    """The digest of a row: every column as its length in bytes, a colon and its text, or `-`."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Rows with `place`, their number from 0 within `group`, and `size` and `first` of the group.

    `first` rises with the group. No group is ever in one task: rows are sorted by range, and
    what each range holds of a group is added up.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
    in_order = stored(in_order.withColumn("_at", F.monotonically_increasing_id()), "in-order")
    in_order = in_order.withColumn("_range", F.shiftright("_at", 33))
    of_group = Window.partitionBy(group)
    before = of_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = in_order.groupBy(group, "_range").agg(F.min("_at").alias("_start"), F.count("*").alias("_n"))
    ranges = ranges.select(
        F.col(group).alias("_group"),
        F.col("_range").alias("_in"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_start")).alias("_shift"),
        F.sum("_n").over(of_group).alias("size"),
        F.min("_start").over(of_group).alias("first"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_in"))
    found = in_order.join(stored(ranges, "ranges"), same).withColumn("place", F.col("_at") + F.col("_shift"))
    return found.drop("_at", "_range", "_group", "_in", "_shift")


def levels(lowest: DataFrame, largest: int) -> list[DataFrame]:
    """All levels above `lowest`: `tree`, `size` (nodes of that tree's level), `place` and `digests` of the children."""
    found, digest = [], "digest"
    current = lowest
    while largest > 1:
        parent = [F.col("tree"), F.ceil(F.col("size") / FAN_OUT).alias("size"), F.floor(F.col("place") / FAN_OUT).alias("place")]
        child = F.struct((F.col("place") % FAN_OUT).alias("slot"), digest)
        runs = current.where("size > 1").groupBy(*parent).agg(F.sort_array(F.collect_list(child)).alias("children"))
        joined = F.aggregate("children", F.lit(b""), lambda joined, child: F.concat(joined, child.digest))
        found.append(stored(runs.select("tree", "size", "place", joined.alias("digests")), "level"))
        current = found[-1].withColumn("digest", sha256(F.lower(F.hex("digests"))))
        largest = -(-largest // FAN_OUT)
    return found


def linked(nodes: DataFrame, level: int, trees: int) -> DataFrame:
    """Nodes of a level with the parent they name: in their tree, or above it for a tree's own root."""
    inner = F.col("size") > 1
    above = (F.col("tree") != TOP) & F.lit(trees > 1)
    place = F.when(inner, F.col("place")).when(above, F.col("tree"))
    return nodes.withColumns(
        {
            "level": F.lit(level),
            "up_tree": F.when(inner, F.col("tree")).when(above, F.lit(TOP).cast("long")),
            "up_level": F.when(inner, F.lit(level + 1)).when(above, F.lit(1)),
            "up_place": F.floor(place / FAN_OUT),
            "slot": (place % FAN_OUT).cast("int"),
        }
    )


def proofs(rows: DataFrame) -> DataFrame:
    """Build the tree over `leaf` digests and climb it from every row.

    `rows` has `key`, `group`, `leaf` and `present`, the digest of the row as it is now. Returns
    `key`, `leaf`, `subroot` (of the group), `root`, `siblings` (all digests needed to get from
    leaf to root, in order) and `folded_root`, which equals `root` where the row is unchanged.
    """
    spark = rows.sparkSession
    leaves = placed(rows.select("key", "group", "leaf", "present"), "group", "key", "leaf")
    leaves = stored(leaves.select("key", "leaf", "present", "place", "size", "first"), "leaves")
    groups = leaves.where("place = 0").select("first", "size", F.lit(0).alias("all"))
    groups = stored(placed(groups.withColumnRenamed("size", "leaves").withColumnRenamed("first", "start"), "all", "start"), "groups")
    trees, largest = groups.agg(F.count("*"), F.coalesce(F.max("leaves"), F.lit(0))).first()
    numbered = groups.select(F.col("start").alias("first"), F.col("place").alias("tree"))
    leaves = leaves.join(numbered, "first").drop("first")

    # The lowest runs, each with its leaves' present digests already folded into it.
    run = F.floor(F.col("place") / FAN_OUT)
    row = F.struct((F.col("place") % FAN_OUT).cast("int").alias("slot"), "leaf", "key", "present")
    runs = leaves.groupBy("tree", F.ceil(F.col("size") / FAN_OUT).alias("size"), (F.col("size") == 1).alias("alone"), run.alias("place"))
    runs = runs.agg(F.sort_array(F.collect_list(row)).alias("rows")).withColumn(
        "digests", F.aggregate("rows", F.lit(b""), lambda joined, one: F.concat(joined, one.leaf))
    )

    def folded(one: Column) -> Column:
        text = F.concat(F.substring("digests", F.lit(1), one.slot * 32), one.present, F.substring("digests", one.slot * 32 + 33, F.lit(32 * FAN_OUT)))
        return F.when(F.col("alone"), one.present).otherwise(sha256(F.lower(F.hex(text))))

    runs = stored(
        runs.select(
            "tree", "size", "place", "digests",
            F.when(F.col("alone"), F.col("digests")).otherwise(sha256(F.lower(F.hex("digests")))).alias("digest"),
            F.col("rows.key").alias("keys"),
            F.transform("rows", folded).alias("all_folded"),
        ).withColumn("folded", F.array_distinct("all_folded")),
        "runs",
    )
    upper = levels(runs.select("tree", "size", "place", "digest"), -(-largest // FAN_OUT))
    roots = [level.where("size = 1").select("tree", sha256(F.lower(F.hex("digests"))).alias("subroot")) for level in upper]
    subroots = runs.where("size = 1").select("tree", F.col("digest").alias("subroot"))
    for more in roots:
        subroots = subroots.union(more)
    subroots = stored(subroots, "subroots")
    tops = levels(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees).alias("size"), F.col("tree").alias("place"), F.col("subroot").alias("digest")), trees)
    root = (tops[-1].select(sha256(F.lower(F.hex("digests")))) if tops else subroots.select("subroot")).first()

    names = ["tree", "level", "place", "digests", "up_tree", "up_level", "up_place", "slot"]
    nodes = spark.createDataFrame([], "tree long, level int, place long, digests binary, up_tree long, up_level int, up_place long, slot int")
    for first, of_level in ((2, upper), (1, tops)):
        for level, found in enumerate(of_level, first):
            nodes = nodes.union(linked(found, level, trees).select(names))
    climbed = spark.sql(CLIMB, runs=linked(runs, 1, trees), nodes=stored(nodes, "nodes"))
    step = F.struct("height", "siblings")
    climbed = climbed.groupBy("tree", "place").agg(
        F.max_by("folded", "height").alias("ends"), F.sort_array(F.collect_list(step)).alias("steps")
    )
    siblings = F.aggregate("steps", F.lit(b""), lambda joined, step: F.concat(joined, step.siblings))
    climbed = climbed.select("tree", "place", "ends", siblings.alias("siblings"))

    each = runs.join(climbed, ["tree", "place"]).join(subroots, "tree")
    each = each.withColumn("which", F.transform("all_folded", lambda one: F.array_position("folded", one)))
    each = each.select("subroot", "digests", "siblings", "ends", F.posexplode(F.arrays_zip("keys", "which")).alias("slot", "one"))
    before = F.substring("digests", F.lit(1), F.col("slot") * 32)
    after = F.substring("digests", F.col("slot") * 32 + 33, F.lit(32 * FAN_OUT))
    return each.select(
        F.col("one.keys").alias("key"),
        F.substring("digests", F.col("slot") * 32 + 1, F.lit(32)).alias("leaf"),
        "subroot",
        F.lit(bytes(root[0]) if root else None).cast("binary").alias("root"),
        F.concat(before, after, "siblings").alias("siblings"),
        F.element_at("ends", F.col("one.which").cast("int")).alias("folded_root"),
    )


def manifest(rows: DataFrame, key: str, group: str, columns: list[str], now: dict[str, str] | None = None) -> DataFrame:
    """Proofs of a table's rows by the listed columns, as hexadecimal text.

    `now` names, for columns that may have changed since, the one with the present value. Returns
    `key`, `leaf`, `subroot`, `root`, `proof_sha256` (of the siblings), `folded_root` and
    `verified`, which tells whether the present row still leads to the root.
    """
    present = row_digest(*[(now or {}).get(name, name) for name in columns])
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("group"), row_digest(*columns).alias("leaf"), present.alias("present"))
    found = proofs(leaves)
    texts = {name: F.lower(F.hex(name)) for name in ("leaf", "subroot", "root", "siblings", "folded_root")}
    return found.select(
        "key",
        *[texts[name].alias(name) for name in ("leaf", "subroot", "root")],
        F.sha2(texts["siblings"], 256).alias("proof_sha256"),
        texts["folded_root"].alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
