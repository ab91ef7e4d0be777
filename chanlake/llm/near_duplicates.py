"""Near-duplicate documents by MinHash bands, odd sketches and exact confirmation.

A document is its set of distinct two-word shingles.  Documents with equal
sets are one class.  Class representatives meet in bands of MinHash values;
an odd sketch (the parity bitmap of one MinHash sample per bin) tells from
the population count of two sketches' XOR whether a pair can be similar
enough; what passes is confirmed on the full sets.

Work stays near linear for groups that hang together: each member of a band's
bucket is first compared with the bucket's central member.  Members whose
components still differ are looked at further only if they share one of their
rarest shingles, so pages of one template aren't compared pair by pair.  Those
that do are described by their edits, the shingles in which they differ from
the bucket's centre: where one text isn't similar to the centre, a text similar
to it has most of its own edits in common with it.  So copies of one text, each
edited in its own way, aren't compared pair by pair either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from chanlake.llm.shared import WordHashes, among, connected_components, in_slices, read, saved, scrambled

# 28 bands of 5 values miss a pair of similarity 0.8 about once in 70,000.
BANDS, ROWS = 28, 5
# With more bins than most texts have shingles, a sketch is all but exact for them.
BINS, SKETCH_BITS = 4096, 2048
# Sketches may be this many standard deviations off before a pair is refused.
SLACK = 3.0

_SEEDS = np.random.default_rng(20240607)
_FACTORS = _SEEDS.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _SEEDS.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_MIXERS = _SEEDS.integers(0, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)

SIGNATURE = ("doc_id long, n_shingles long, set_id binary, bands array<long>, sketch struct<"
             + ",".join(f"s{i}:long" for i in range(SKETCH_BITS // 64)) + ">")


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct two-word shingles (one for a one-word text)."""
    words = hashes.of(text.encode("utf-8", "replace").lower().split()) if text else np.empty(0, np.uint64)
    if len(words) > 1:
        words = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    return np.unique(scrambled(words))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the set's MinHash values."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 2048):
        np.minimum(least, (low[start:start + 2048, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    folded = (least.reshape(BANDS, ROWS).astype(np.uint64) * _MIXERS).sum(axis=1, dtype=np.uint64)
    return scrambled(folded + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bitmap of the least shingle of every bin, as 64-bit integers."""
    by_bin = np.sort((shingles << np.uint64(52)) | (shingles >> np.uint64(12)))
    bins = by_bin >> np.uint64(52)
    samples = by_bin[np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))]
    spots = (scrambled(samples) >> np.uint64(53)).astype(np.int64)
    return np.packbits(np.bincount(spots, minlength=SKETCH_BITS) & 1).view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in in_slices(batches):
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_set(text, hashes)
            if len(shingles):
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(shingles),
                             {f"s{i}": v for i, v in enumerate(odd_sketch(shingles).tolist())}))
            else:
                rows.append((doc_id, 0, None, None, None))
        out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "bands", "sketch"])
        yield out.astype({"doc_id": "Int64", "n_shingles": "int64"})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in in_slices(batches):
        yield pd.DataFrame({"doc_id": batch["doc_id"],
                            "shingles": [shingle_set(t, hashes).tobytes() for t in batch["text"]]})


def _shingle_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in in_slices(batches):
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_set(t, hashes).view(np.int64) for t in batch["text"]]})


def _similar(threshold: int):
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            out.append(100 * shared >= threshold * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    return similar


def _can_be_similar(a: str, b: str, threshold: int) -> Column:
    """Whether two sketches differ in no more bits than similar sets' sketches do.

    A bin whose least shingle isn't shared flips one or two bits; the more
    shingles share a bin, the more the difference varies by chance.
    """
    j = threshold / 100
    flips = " + ".join(f"bit_count({a}.sketch.s{i} ^ {b}.sketch.s{i})" for i in range(SKETCH_BITS // 64))
    both = f"({a}.n_shingles + {b}.n_shingles)"
    used = f"({BINS} * (1 - exp(-{both} / {(1 + j) * BINS})))"
    second = f"(1 - exp(-{both} / {2.0 * BINS}))"
    apart = f"({used} * {1 - j} * (1 + {second}))"
    ones = f"({SKETCH_BITS / 2} * (1 - exp(-{apart} * {2 / SKETCH_BITS})))"
    spread = f"sqrt(pow(1 + {second}, 2) * {used} * {j * (1 - j)} * {second} + {2 / SKETCH_BITS} * {apart} * {apart})"
    return F.expr(f"({flips}) <= {ones} + 1.5 + {SLACK} * {spread}")


def _flips(a: str, b: str) -> Column:
    return F.expr(" + ".join(f"bit_count({a}.sketch.s{i} ^ {b}.sketch.s{i})" for i in range(SKETCH_BITS // 64)))


def _confirmed(docs: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = saved(among(docs, "doc_id", ids).mapInPandas(_sets, "doc_id long, shingles binary"), "sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_similar(threshold)("left", "right")).select("a", "b"))


def rare_shingles(docs: DataFrame, threshold: int) -> DataFrame:
    """(doc_id, shingle): those of a text's rarest shingles that other texts of docs hold too.

    Sets that overlap by threshold percent share one of so many of their
    rarest shingles, in one order for all: the share that may differ, and one
    more.  Pages that have only a template in common share none of them.
    """
    sets = docs.mapInPandas(_shingle_lists, "doc_id long, shingles array<long>")
    held = saved(sets.select("doc_id", F.size("shingles").alias("n"), F.xxhash64("shingles").alias("set"),
                             F.explode("shingles").alias("shingle")), "shingles")
    counts = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    common = (held.join(counts, "shingle").groupBy("doc_id", "set", "n")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common")))
    # Shingles of one text only come first in that order.
    left = F.expr(f"greatest(0, n * {100 - threshold} div 100 + 1 - (n - size(common)))").cast("int")
    return common.select("doc_id", F.explode(F.slice("common", F.lit(1), left)["shingle"]).alias("shingle")).distinct()


@F.pandas_udf(ArrayType(LongType()))
def _edits(left: pd.Series, right: pd.Series) -> pd.Series:
    """The shingles that only one of two sets holds."""
    return pd.Series([np.setxor1d(np.frombuffer(a, np.int64), np.frombuffer(b, np.int64), assume_unique=True)
                      for a, b in zip(left, right)], dtype=object)


def edited_texts(docs: DataFrame, near: DataFrame, threshold: int) -> DataFrame:
    """near (doc_id, root, centre) with each text's edits against its centre.

    apart and reach weigh them, so that a text is similar to its centre if
    apart <= reach, and two texts of one centre are similar if twice the
    edits they share, times 100 + threshold, are at least the sum of their aparts.
    """
    ids = near.select(F.explode(F.array("doc_id", "centre")).alias("id")).distinct()
    sets = saved(among(docs, "doc_id", ids).mapInPandas(_sets, "doc_id long, shingles binary"), "sets")
    centres = sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("base"))
    return near.join(sets, "doc_id").join(centres, "centre").select(
        "doc_id", "root", "centre", _edits("shingles", "base").alias("edits"),
        F.expr("length(shingles) div 8").alias("n"), F.expr(f"{100 - threshold} * (length(base) div 8)").alias("reach")
    ).withColumn("apart", F.expr(f"{100 + threshold} * size(edits) - {100 - threshold} * n"))


def alike_edited(edited: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) of one centre and different roots that can be similar, though not both are similar to the centre.

    Let a be the one that isn't.  Then b shares more than half of its edits
    with a, give or take what their lengths differ.  The first edit they
    share, in one order for all, has that many of either text's edits from
    there on.  Edits that no such pair shares come first in that order, then
    the rarest, so most texts have no edit left to be found by.
    """
    weight = 2 * (100 + threshold)
    held = edited.select("doc_id", "root", "centre", "apart", "reach", F.xxhash64("edits").alias("set"), F.explode("edits").alias("edit"))
    shared = (held.groupBy("centre", "edit")
              .agg(F.count(F.lit(1)).alias("texts"), F.min("root").alias("lo"), F.max("root").alias("hi"),
                   F.max(F.col("apart") - F.col("reach")).alias("farthest"))
              .where("lo != hi and farthest > 0").select("centre", "edit", "texts"))
    common = (held.join(shared, ["centre", "edit"]).groupBy("doc_id", "root", "centre", "apart", "reach", "set")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "edit"))).alias("common")))
    placed = (common.select("*", F.size("common").alias("n"), F.posexplode("common").alias("place", "at"))
              .select("doc_id", "root", "centre", "apart", "reach", F.col("at.edit").alias("edit"),
                      (F.lit(weight) * (F.col("n") - F.col("place"))).alias("left")))
    placed = saved(placed.where("left > apart + reach or (apart > reach and left >= apart - reach)"), "edits")
    a = placed.where("apart > reach").alias("a")
    b = placed.where("left > apart + reach").alias("b")
    return (a.join(b, (F.col("a.centre") == F.col("b.centre")) & (F.col("a.edit") == F.col("b.edit"))
                   & (F.col("a.root") != F.col("b.root"))
                   & (F.least("a.left", "b.left") >= F.col("a.apart") + F.col("b.apart"))
                   & ((F.col("b.apart") <= F.col("b.reach")) | (F.col("a.doc_id") < F.col("b.doc_id"))))
            .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())


def _of_several_roots(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose key is held by texts of more than one root."""
    mixed = rows.groupBy(key).agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo != hi").select(key)
    return rows.join(mixed, key)


def near_duplicate_groups(documents: DataFrame, threshold: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by threshold percent or more.

    Returns doc_id, n_shingles, component_id (the least doc_id that links
    lead to) and kept (this document is that least one).  A text that is
    NULL, empty or blank has no shingles and is linked with nothing.  A row
    without doc_id is linked with nothing and kept, its component_id NULL.
    Rows that repeat a doc_id are each judged by their own text.  Other
    columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = saved(docs.mapInPandas(_signatures, SIGNATURE), "signatures")
    classes = (signatures.where("doc_id is not null and n_shingles > 0").groupBy("set_id")
               .agg(F.min("doc_id").alias("first_id")))
    heads = saved(signatures.join(classes.select(F.col("set_id").alias("s"), "first_id"),
                                  (F.col("doc_id") == F.col("first_id")) & (F.col("set_id") == F.col("s")), "left_semi")
                  .dropDuplicates(["doc_id", "set_id"]).drop("set_id"), "heads")
    members = heads.select(F.explode("bands").alias("band"), "doc_id")
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(members.join(shared, "band"), "bands")

    # Each document against the centres of its buckets: the members that share
    # most buckets with others, as the text that copies were made from does.
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    centres = members.join(met, "doc_id").groupBy("band").agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("centre"))
    members = members.drop("n")
    traits = heads.select("doc_id", "n_shingles", "sketch")
    pairs = (members.join(centres, "band").where("doc_id != centre")
             .select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct())
    near = (pairs.join(traits.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(traits.alias("y"), F.col("b") == F.col("y.doc_id")).where(_can_be_similar("x", "y", threshold))
            .select("a", "b", _flips("x", "y").alias("flips")))
    best = saved(near.groupBy("a").agg(F.min_by("b", F.struct("flips", "b")).alias("b")), "pairs")
    links = saved(_confirmed(docs, best, threshold), "links")
    roots = connected_components(links)

    # Then what is still apart inside a bucket: texts that share a rare shingle
    # with another component, first against the bucket's centre, then by their edits.
    placed = members.join(roots, F.col("doc_id") == F.col("node"), "left").select("band", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    unsettled = saved(_of_several_roots(placed, "band").select("doc_id", "root").distinct(), "open")
    rare = rare_shingles(among(docs, "doc_id", unsettled.select("doc_id")), threshold).join(unsettled, "doc_id")
    met = saved(_of_several_roots(saved(rare, "rare"), "shingle").select("doc_id", "root").distinct(), "met")
    near = (_of_several_roots(members.join(met, "doc_id"), "band").join(centres, "band").where("doc_id != centre")
            .select("doc_id", "root", "centre").distinct())
    edited = saved(edited_texts(docs, saved(near, "near"), threshold), "edited")
    more = (edited.where("apart <= reach").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
            .union(_confirmed(docs, saved(alike_edited(edited, threshold), "pairs"), threshold)))
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    grouped = classes.join(roots, F.col("first_id") == F.col("node"), "left").select(
        F.col("set_id").alias("s"), F.coalesce("root", "first_id").alias("root"))
    return (signatures.select("doc_id", "n_shingles", "set_id").join(grouped, F.col("set_id") == F.col("s"), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table, one row per document."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"))
