"""Merkle manifest of a dataset, checked row by row with a recursive query.

Every row is a leaf: the hash of its values.  Two consecutive nodes of a
language's tree are hashed into one until a single one, the subroot, is left;
the subroots form a tree of their own, whose top is the root.  A stored node
knows the node above it and the siblings on the way there, up to STRIDE levels
at once.  A recursive query climbs from each leaf to the root, gathers these
siblings and folds them into the hash that the row has now: the result is the
root only if the row is unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm.shared import read, saved

# Levels between a stored node and the one above it; 2^STRIDE nodes are hashed together.
STRIDE = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ROOT = "root"

NODE = ("node string, parent string, position long, siblings array<binary>, tree string, levels int, top binary, "
        "subroot binary, doc_id long, leaf binary, present binary")

# Both need the columns siblings and position: the position's bits tell on which side a sibling stands.
_FOLD = """aggregate({siblings}, struct({start} as h, {position} as at), (a, s) -> struct(unhex(sha2(lower(
    case when s is null then hex(a.h) when a.at & 1 = 1 then concat(hex(s), hex(a.h)) else concat(hex(a.h), hex(s)) end
    ), 256)) as h, shiftright(a.at, 1) as at), a -> a.h)"""

CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT doc_id, leaf, parent, siblings, {_FOLD.format(siblings='siblings', start='present', position='position')} AS folded,
         subroot
  FROM {{leaves}}
  UNION ALL
  SELECT c.doc_id, c.leaf, n.parent, concat(c.siblings, n.siblings),
         {_FOLD.format(siblings='n.siblings', start='c.folded', position='n.position')}, coalesce(c.subroot, n.subroot)
  FROM climb c JOIN {{nodes}} n ON c.parent = n.node)
SELECT doc_id, leaf, subroot, siblings, folded FROM climb WHERE parent = '{ROOT}' LIMIT ALL
"""


def leaf_hash(**changed: Column) -> Column:
    """Hash of a row's FIELDS, each as its length and text, '-' for NULL; changed replaces fields."""
    parts = []
    for name in FIELDS:
        text = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _numbered(rows: DataFrame, tree: str, order: list[Column]) -> tuple[DataFrame, int]:
    """Add position (from 0 in each tree) and levels (from a leaf to the tree's top), without one task for all rows.

    Also returns the most levels that a tree has.

    The rows are sorted across tasks and stored with their number; each
    task's count per tree, one small table, gives what came before.
    """
    at = F.col("_at")
    stored = saved(rows.orderBy(F.col(tree), *order).withColumn("_at", F.monotonically_increasing_id()), "leaves")
    runs = stored.groupBy(F.col(tree).alias("_tree"), F.shiftright(at, 33).alias("_task")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(at).alias("_from"))
    whole = Window.partitionBy("_tree")
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_tree", "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_from")).alias("_shift"),
                       F.sum("_n").over(whole).alias("_size"))
    runs = saved(runs.withColumn("levels", F.when(F.col("_size") > 1, F.char_length(F.bin(F.col("_size") - 1))).otherwise(0)), "runs")
    numbered = (stored.join(runs, (F.col(tree) == F.col("_tree")) & (F.shiftright(at, 33) == F.col("_task")))
                .select(*rows.columns, (at + F.col("_shift")).alias("position"), "levels"))
    return numbered, runs.agg(F.max("levels")).first()[0] or 0


def _hashed(hashes: list[bytes], levels: int) -> tuple[list[list[bytes | None]], bytes]:
    """Every node's siblings on the way up, and the hash at the top."""
    found = [[] for _ in hashes]
    for level in range(levels):
        for i, siblings in enumerate(found):
            other = i >> level ^ 1
            siblings.append(hashes[other] if other < len(hashes) else None)
        texts = [h.hex() for h in hashes]
        hashes = [hashlib.sha256("".join(texts[i:i + 2]).encode()).digest() for i in range(0, len(texts), 2)]
    return found, hashes[0]


def _linked(batches: Iterator[pd.DataFrame], stride: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for tree, levels, members in zip(batch["tree"], batch["levels"], batch["members"]):
            rows = pd.DataFrame([m if isinstance(m, dict) else m.asDict() for m in members])
            siblings, top = _hashed(list(rows["hash"]), min(levels, stride))
            above = f"top {tree}" if levels <= stride else f"{levels - stride} {rows['position'][0] >> stride} {tree}"
            yield rows.drop(columns="hash").assign(
                parent=above if tree else ROOT if levels <= stride else above, siblings=siblings, tree=tree, levels=levels,
                top=[top] + [None] * (len(rows) - 1)).astype({"doc_id": "Int64"})


def _levels(leaves: DataFrame, most: int, stride: int) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Link leaves (node, tree, position, levels, hash and what NODE carries) upwards.

    Returns the linked leaves, the nodes above them and the top of every tree.
    """
    stored, upper, tops = None, None, None
    level = leaves
    for _ in range(max(1, -(-most // stride))):
        groups = level.groupBy("tree", "levels", F.shiftright("position", stride).alias("run")).agg(F.sort_array(F.collect_list(
            F.struct("position", "node", "hash", "subroot", "doc_id", "leaf", "present"))).alias("members"))
        linked = saved(groups.mapInPandas(lambda rows: _linked(rows, stride), NODE), "nodes")
        if stored is None:
            stored = linked
        else:
            upper = linked if upper is None else upper.union(linked)
        done = linked.where(f"top is not null and levels <= {stride}").select("tree", "top")
        tops = done if tops is None else tops.union(done)
        level = linked.where(f"top is not null and levels > {stride}").select(
            F.col("parent").alias("node"), "tree", F.shiftright("position", stride).alias("position"),
            (F.col("levels") - stride).alias("levels"), F.col("top").alias("hash"), F.lit(None).cast("binary").alias("subroot"),
            F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("leaf"), F.lit(None).cast("binary").alias("present"))
    return stored, upper, tops


def build_manifest(documents: DataFrame, present: Column | None = None, stride: int = STRIDE) -> tuple[DataFrame, DataFrame, bytes | None]:
    """The manifest of documents as (leaves, nodes above them, root).

    present is the hash that a row has now, by default the one it had when
    the manifest was made.  Rows of a language stand in order of doc_id, NULL
    first; rows with equal ids stand in order of their hashes.  An empty
    table has no leaves and no root.
    """
    rows = documents.select(F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("-")).alias("tree"),
                            F.col("doc_id").cast("long").alias("doc_id"), leaf_hash().alias("leaf"),
                            F.lit(None).cast("binary").alias("present") if present is None else present.alias("present"))
    empty = [F.lit(None).cast("binary").alias(c) for c in ("subroot", "leaf", "present")]
    numbered, most = _numbered(rows, "tree", [F.col("doc_id").asc_nulls_first(), F.col("leaf")])
    leaves, nodes, tops = _levels(numbered.select(
        "tree", "position", "levels", F.lit(None).cast("string").alias("node"), F.col("leaf").alias("hash"), empty[0],
        "doc_id", "leaf", F.coalesce("present", "leaf").alias("present")), most, stride)
    # '-' (no language) sorts before '=', so the subroots' order is that of the trees
    subroots, languages = _numbered(tops.select(F.lit("").alias("whole"), "tree", "top"), "whole", [F.col("tree")])
    crown, above, root = _levels(subroots.select(
        F.col("whole").alias("tree"), "position", "levels", F.concat(F.lit("top "), F.col("tree")).alias("node"),
        F.col("top").alias("hash"), F.col("top").alias("subroot"), F.lit(None).cast("long").alias("doc_id"), *empty[1:]), languages, stride)
    for part in (nodes, above):
        crown = crown if part is None else crown.union(part)
    found = root.first()
    return leaves, crown, found and bytes(found.top)


def verify(leaves: DataFrame, nodes: DataFrame, root: bytes | None) -> DataFrame:
    """Climb from every leaf to the root with its present hash.

    Returns doc_id, leaf, subroot, root, siblings (from leaf to root, NULL
    where a node has none), folded and verified, one row per leaf.  Hashes
    are binary.
    """
    climbed = leaves.sparkSession.sql(CLIMB, leaves=leaves, nodes=saved(nodes, "manifest"))
    return climbed.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "siblings", "folded",
                          (F.col("folded") == F.lit(root)).alias("verified"))


def verify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the documents table, checked after one more character was claimed for a seventh of its rows."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    changed = F.when(tampered, leaf_hash(n_chars=F.col("n_chars") + 1))
    checked = verify(*build_manifest(read(spark, tables_dir, "documents"), changed))

    def text(column: str) -> Column:
        return F.lower(F.hex(column)).alias(column)

    siblings = F.array_join(F.transform("siblings", lambda s: F.lower(F.hex(s))), "")
    return checked.select("doc_id", text("leaf"), text("subroot"), text("root"), F.sha2(siblings, 256).alias("proof_sha256"),
                          text("folded").alias("folded_root"), "verified")
