"""A Merkle manifest of a table: one root hash for all rows, and a proof for each.

Every row is a leaf, the hash of its fields.  Leaves of one language are put in
doc_id order and every ``FAN_OUT`` consecutive hashes are hashed into a parent, level
by level, until one is left; the languages' hashes give the root in the same way.
The levels are stored as node rows that name their parent.  A recursive query then
climbs from the leaves to the root: at each level it appends the siblings' hashes to
the proof and folds the hash of the row as it is now with the siblings as they were.
A row that was changed since, however little, ends in another root.

Leaves under one parent share all siblings from there on, so they climb together as
one row.  Places in the order come from range partitions and their sizes; no language is
ever gathered in one task.

Null fields count as ``-``, which no value looks like.  Null languages come first, as
do null doc_ids; rows that repeat a doc_id follow each other by hash, and rows repeated
in full are leaves of their own with equal hashes.  Texts may be empty or of any length.
An empty table has no root and gives an empty result.  Other columns are not covered.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import read_table, small_enough, stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
# The number of the tree above the languages' trees.
TOP = -1
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT run, parent, slot, siblings, folded FROM {starts}
  UNION ALL
  SELECT c.run, n.parent, n.slot,
         concat(c.siblings, array_join(slice(n.children, 1, c.slot), ''), array_join(slice(n.children, c.slot + 2, {fan_out}), '')),
         transform(c.folded, f -> sha2(concat(
           array_join(slice(n.children, 1, c.slot), ''), f, array_join(slice(n.children, c.slot + 2, {fan_out}), '')), 256))
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT run, siblings, folded FROM climb WHERE parent IS NULL
"""


def row_hash(*fields: Column) -> Column:
    """The hash of a row's fields, each with its length so that no two rows read alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` plus place, counted from 0 within each tree in the given order, and n, the tree's rows."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("_at", F.monotonically_increasing_id()), "manifest")
    part = F.shiftright("_at", 33)
    parts = ranged.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("n"))
    placed = ranged.withColumn("_part", part).join(small_enough(parts), ["tree", "_part"])
    return placed.select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("place"), "n")


def _parents(rows: DataFrame, level: int, *more: Column) -> DataFrame:
    """The nodes one level above ``rows`` (tree, place, n, hash); ``more`` are further aggregates."""
    run = F.floor(F.col("place") / FAN_OUT).alias("place")
    children = F.array_sort(F.collect_list(F.struct("place", "hash")))["hash"]
    above = rows.where("n > 1").groupBy("tree", run).agg(F.ceil(F.first("n") / FAN_OUT).alias("n"), children.alias("children"), *more)
    return above.withColumn("hash", F.sha2(F.array_join("children", ""), 256)).withColumn("level", F.lit(level))


def _levels(rows: DataFrame, level: int) -> list[DataFrame]:
    """All levels from ``level`` on above ``rows``, each with a smaller table than the one before."""
    found = []
    while rows.where("n > 1").limit(1).count():
        rows = stored(_parents(rows, level), "manifest")
        found.append(rows)
        level += 1
    return found


def _linked(rows: DataFrame, n_trees: int) -> DataFrame:
    """``rows`` with the node above (null at the root) and the slot in it; a tree's last node goes on in the top tree."""
    ends = F.col("n") == 1
    place = F.when(ends, F.col("tree")).otherwise(F.col("place"))
    parent = F.struct(F.when(ends, TOP).otherwise(F.col("tree")).cast("bigint").alias("tree"),
                      F.when(ends, 1).otherwise(F.col("level") + 1).alias("level"), F.floor(place / FAN_OUT).alias("place"))
    at_root = ends & ((F.col("tree") == TOP) | F.lit(n_trees == 1))
    return rows.withColumn("parent", F.when(~at_root, parent)).withColumn("slot", (place % FAN_OUT).cast("int"))


def _climb(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows (run, siblings, folded) of all ``starts`` once they have reached the root."""
    conf = starts.sparkSession.conf
    limit = conf.get(_ROW_LIMIT)
    conf.set(_ROW_LIMIT, "-1")  # a climb has as many rows as the table, which no fixed limit fits
    try:
        return stored(starts.sparkSession.sql(CLIMB_SQL, starts=starts, nodes=nodes, fan_out=FAN_OUT), "manifest")
    finally:
        conf.set(_ROW_LIMIT, limit)


def _others(hashes: str, slot: str) -> Column:
    """Joined hashes of an array but for the one at ``slot``."""
    return F.expr(f"concat(array_join(slice({hashes}, 1, {slot}), ''), array_join(slice({hashes}, {slot} + 2, {FAN_OUT}), ''))")


def manifest_proofs(leaves: DataFrame) -> DataFrame:
    """Proofs for ``leaves`` (doc_id, lang, leaf, now), ``now`` being the hash of the row as it is now.

    Returns doc_id, leaf, subroot (of the language), root, siblings (their hashes from
    the leaf up, joined) and folded_root, which equals root if the row is unchanged.
    """
    named = leaves.select("doc_id", "leaf", "now", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("name"), F.monotonically_increasing_id().alias("row"))
    named = stored(named, "manifest")
    trees = in_order(named.select("name").distinct().withColumn("tree", F.lit(0)), "name").select("name", F.col("place").alias("tree"))
    trees = stored(trees, "manifest")
    n_trees = trees.count()
    rows = in_order(named.join(small_enough(trees), "name").drop("name"), "doc_id", "leaf", "row").withColumn("hash", F.col("leaf"))

    member = F.struct("place", "doc_id", "leaf", "now")
    lone = rows.where("n = 1").select("tree", "place", "n", F.array("leaf").alias("children"), F.array(member).alias("members"), "hash", F.lit(0).alias("level"))
    runs = stored(_parents(rows, 1, F.array_sort(F.collect_list(member)).alias("members")).unionByName(lone), "manifest")
    levels = [runs.drop("members"), *_levels(runs.drop("members"), 2)]
    subroots = stored(reduce(DataFrame.unionByName, levels).where("n = 1").select("tree", "hash"), "manifest")
    top = subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(n_trees).cast("bigint").alias("n"), "hash")
    above = _levels(top, 1)
    root = (above[-1] if above else subroots).first()

    # Below the first parent every leaf has siblings of its own, above it shares them with the run.
    runs = _linked(runs, n_trees).withColumn("run", F.struct("tree", "place"))
    fold = F.expr(f"transform(members, (m, i) -> sha2(concat(array_join(slice(children, 1, i), ''), m.now, array_join(slice(children, i + 2, {FAN_OUT}), '')), 256))")
    starts = runs.select("run", "parent", "slot", F.lit("").alias("siblings"), F.when(F.col("level") == 0, F.col("members.now")).otherwise(fold).alias("folded"))
    nodes = reduce(DataFrame.unionByName, [*levels[1:], *above, runs.select(levels[0].columns).limit(0)])
    nodes = stored(_linked(nodes, n_trees).select(F.struct("tree", "level", "place").alias("node"), "parent", "slot", "children"), "manifest")
    climbed = _climb(starts, nodes)

    leaf = runs.join(climbed, "run").select("tree", "children", "siblings", "folded", F.posexplode("members").alias("i", "m"))
    return leaf.join(small_enough(subroots.withColumnRenamed("hash", "subroot")), "tree").select(
        "m.doc_id", "m.leaf", "subroot", F.lit(root and root["hash"]).alias("root"),
        F.concat(_others("children", "i"), "siblings").alias("siblings"), F.get("folded", F.col("i")).alias("folded_root"))


def tampered(text: Column) -> Column:
    """A change that is easy to overlook: the ASCII letters in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the manifest, and whether it still verifies after a third of the texts were tampered with."""
    docs = read_table(spark, tables_dir, "documents").select(*FIELDS)
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    changed = row_hash(*(tampered(F.col(c)) if c == "text" else F.col(c) for c in FIELDS))
    leaves = docs.select("doc_id", "lang", row_hash(*map(F.col, FIELDS)).alias("leaf"), F.when(hit, changed).alias("changed"))
    proofs = manifest_proofs(leaves.withColumn("now", F.coalesce("changed", "leaf")))
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
