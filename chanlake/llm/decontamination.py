"""Benchmark passages in training documents, found by spaced seeds.

A seed is a mask over neighbouring words: the marked words are hashed, the
others may differ.  Hashes of all benchmark items and of all documents are
joined; each hit gives an offset at which an item may lie in a document, and
there the two are compared word by word, so a passage with some words
replaced is still found.  Words added or left out shift the rest of a passage
to another offset, so the words found at neighbouring offsets are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.shared import among, read, saved

# All masks mark the first two words, the last and one more.  Few marks let
# them fit between replaced words, also when every fourth word is another.
MASKS = ["111000001", "110100001", "110010001", "110001001", "110000101", "110000011"]
# The pieces between added or left out words may be shorter than those masks.
PIECE = "1111"
# Items under this many words are found as exact sequences only.
SHORT = 9
LEAST_SHARE = 0.7
# So many words in a row are a leak, however long the item is.
LEAST_RUN = 13
# Pieces with so many words in a row are added up wherever they stand in a
# document, others only with pieces no further off than the item is long.
FAR_RUN = 6
BREAKS = r"""[\x20\x09-\x0D.,;:!?"'()]+"""
# The first marked words of a mask are looked up in a bitmap of the
# benchmark's, of fixed size, before a document's seeds are made.
BITMAP_BITS = 20
# Seeds of the benchmark are sent to every task up to this size; beyond it
# both sides are shuffled.  A seed takes about 50 bytes there.
BROADCAST_BYTES, SEED_BYTES = 64 << 20, 50


def words(text: Column) -> Column:
    """A text's words in lower case, without common punctuation."""
    return F.array_remove(F.split(F.lower(text), BREAKS), "")


def seeds(df: DataFrame, key: str, place: str, groups: list[list[str]], bitmap: Column | None = None) -> DataFrame:
    """One row per mask and place (those in the bitmap only, if given): key, place, seed and spot.

    The masks of a group have one length and all mark the first two words and
    the last; these words give the spot, their place in the bitmap.
    """
    hashes = df.select(key, F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    spans = [len(group[0]) for group in groups]
    found = hashes.select(key, "hashes", *[F.expr(f"""
        zip_with(zip_with(hashes, slice(hashes, {min(span, 2)}, size(hashes)), (a, b) -> a ^ shiftright(b, 7)),
                 slice(hashes, {span}, size(hashes)),
                 (a, b) -> cast((a ^ shiftright(b, 13)) & {(1 << BITMAP_BITS) - 1} as int))""").alias(f"spots{span}") for span in spans])
    made = []
    for span, group in zip(spans, groups):
        places = F.expr(f"if(size(hashes) >= {span}, sequence(0, size(hashes) - {span}), cast(array() as array<int>))")
        if bitmap is not None:
            spots = F.col(f"spots{span}")
            places = F.filter(places, lambda i: F.getbit(
                F.get(bitmap, F.shiftright(F.get(spots, i), 6)), F.get(spots, i).bitwiseAND(63)) == 1)
        found = found.withColumn(f"places{span}", places)
        for mask in group:
            marked = ", ".join(f"hashes[i + {k}]" for k, m in enumerate(mask) if m == "1")
            made.append(f"""transform(places{span}, i -> struct(
                i as place, spots{span}[i] as spot, xxhash64({int(mask, 2)}, {marked}) as seed))""")
    return (found.select(key, F.explode(F.expr(f"concat({', '.join(made)})")).alias("s"))
            .select(key, F.col("s.place").alias(place), "s.seed", "s.spot"))


def bitmap_of(tested: DataFrame) -> Column:
    """The spots of the benchmark's seeds as a constant array of 64-bit words, 128 kB at most."""
    rows = (tested.groupBy(F.shiftright("spot", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, spot & 63))").alias("bits")).collect())
    bits = [0] * (1 << BITMAP_BITS - 6)
    for row in rows:
        bits[row["word"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, bits))), ",").cast("array<bigint>")


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE,
               least_run: int = LEAST_RUN) -> DataFrame:
    """Documents that hold a benchmark item or a long part of it, with the items.

    Returns doc_id, item_id and share (of the item's words that were found),
    one row per document and item with at least least_share of the item's
    words, or least_run of them in a row.  Words may be replaced, added or
    left out, but an item under nine words must stand there word for word.
    NULL texts, items without words and rows without an id are never
    reported.  Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").alias("doc_id"), "text").where("doc_id is not null and text is not null")
    items = (benchmark.select("item_id", "text").where("item_id is not null and text is not null")
             .withColumn("n", F.size(words(F.col("text")))).where("n > 0"))
    groups = [MASKS, [PIECE]]
    tested = seeds(items, "item_id", "item_place", groups)
    # items too short for any mask take one of their own length
    for row in items.where(F.col("n") < len(PIECE)).select("n").distinct().collect():
        whole = ["1" * row.n]
        groups.append(whole)
        tested = tested.union(seeds(items.where(F.col("n") == row.n), "item_id", "item_place", [whole]))
    tested = saved(tested.distinct(), "seeds")
    bitmap = bitmap_of(tested)
    tested = tested.drop("spot")
    if tested.count() * SEED_BYTES <= BROADCAST_BYTES:
        tested = F.broadcast(tested)
    hits = (seeds(docs, "doc_id", "place", groups, bitmap).join(tested, "seed")
            .select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("start")).distinct())
    hits = saved(hits, "hits")
    hit_docs = (among(docs, "doc_id", hits.select("doc_id").distinct())
                .select(F.col("doc_id").alias("d"), words(F.col("text")).alias("doc_words")))
    hit_items = items.select(F.col("item_id").alias("b"), "n", words(F.col("text")).alias("item_words"))
    same = F.expr("transform(item_words, (w, k) -> if(get(doc_words, start + k) <=> w, '1', '0'))")
    compared = (hits.join(hit_items, F.col("item_id") == F.col("b")).join(hit_docs, F.col("doc_id") == F.col("d"))
                .select("doc_id", "item_id", "start", "n", F.array_join(same, "").alias("same"))
                .withColumn("run", F.array_max(F.transform(F.split("same", "0+"), F.char_length)))
                .where((F.col("n") >= SHORT) | (F.col("run") == F.col("n"))))
    # Any two offsets less than the item's length apart have one of these
    # stretches in common; NULL is the whole document.
    stretch = F.floor(F.col("start") / F.col("n"))
    stretches = F.concat(F.array(stretch, stretch + 1),
                         F.when(F.col("run") >= FAR_RUN, F.array(F.lit(None).cast("long"))).otherwise(F.array().cast("array<long>")))
    spots = F.expr("filter(sequence(1, n), k -> substr(same, k, 1) = '1')")
    return (compared.select("doc_id", "item_id", "n", "run", spots.alias("spots"), F.explode(stretches).alias("stretch"))
            .select("doc_id", "item_id", "n", "run", "stretch", F.explode("spots").alias("spot"))
            .groupBy("doc_id", "item_id", "n", "stretch").agg(F.count_distinct("spot").alias("found"), F.max("run").alias("run"))
            .groupBy("doc_id", "item_id").agg(F.max(F.col("found") / F.col("n")).alias("share"), F.max("run").alias("run"))
            .where((F.col("share") >= least_share) | (F.col("run") >= least_run)).drop("run"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in the documents table: doc_id, item_id, share."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
