"""Text quality by the perplexity of an n-gram model of trusted text.

The model is interpolated modified Kneser-Ney on two levels.  The upper one
counts every word of the trusted texts, a table that grows with them.  What it
takes off those counts goes to the lower one, which spells words by runs of
ORDER symbols and so knows unseen words too.  Symbols are folded characters
(letters, capitals, digits, kinds of punctuation, and one for a word that
repeats the word before it): the spelling table has 39^4 entries whatever the
corpus, and every task holds it.  Word counts meet the documents in a shuffled
join; only words frequent enough to crowd one task are sent to all tasks, and
there can't be many of those.

A document is rejected when its perplexity is above what all but a small share
of its language's trusted texts reach.  The model learns from three quarters
of the trusted texts, and the others, new to it, set these thresholds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.shared import among, in_slices, read, saved

ORDER, SYMBOLS = 4, 39
# The share of trusted texts that a language's threshold lets pass, and how
# far above it a text may still be.
QUANTILE, MARGIN = 0.99, 1.15
# A short text's perplexity is drawn towards the model's by this many symbols.
PRIOR_SYMBOLS = 80
# Words that make up at least this share of all trusted words, so at most
# 500,000 of them, are sent to every task.
COMMON_SHARE = 1 / 500_000
# Ids of trusted documents, 8 bytes each, go to every task up to this size;
# beyond it their texts are shuffled to meet them.
SENT_BYTES = 64 << 20

_LETTER, _OTHER_LETTER, _CAPITAL, _DIGIT, _SPACE, _AGAIN, _MARK, _OTHER = 0, 26, 29, 30, 31, 32, 33, 38


def _symbol_table() -> np.ndarray:
    table = np.full(0x3000, _OTHER, np.int64)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            table[code] = (_CAPITAL if char.isupper() else
                           code - 97 + _LETTER if code < 128 else _OTHER_LETTER + code % 3)
        elif char.isdigit():
            table[code] = _DIGIT
        elif char.isspace():
            table[code] = _SPACE
    for mark, symbol in zip(".,!-'", range(_MARK, _OTHER)):
        table[ord(mark)] = symbol
    table[1] = _AGAIN
    return table


_TABLE = _symbol_table()


def split_words(text: str) -> tuple[list[str], str]:
    """The words that don't repeat the word before them, and the text with one mark for each that does."""
    words = text.split()
    pairs = list(zip(["", *words], words))
    return [b for a, b in pairs if a != b], "".join(["\1" if a == b else f" {b}" for a, b in pairs]) + " "


def grams(marked: str) -> np.ndarray:
    """For every character but the first, the run of ORDER symbols that it ends, as one number."""
    codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.concatenate([np.full(ORDER - 2, _SPACE), _TABLE[np.where(codes < len(_TABLE), codes, 0x2E80)]])
    runs = found[:len(found) - ORDER + 1]
    for i in range(1, ORDER):
        runs = runs * SYMBOLS + found[i:len(found) - ORDER + 1 + i]
    return runs


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of words (gram NULL) by batch, then those of runs of symbols (word NULL)."""
    runs = np.zeros(SYMBOLS ** ORDER, np.int64)
    for batch in in_slices(batches):
        found = Counter()
        for text in batch["text"]:
            words, marked = split_words(text)
            found.update(words)
            np.add.at(runs, grams(marked), 1)
        yield pd.DataFrame({"word": list(found), "gram": None, "n": list(found.values())})
    seen = np.flatnonzero(runs)
    yield pd.DataFrame({"word": None, "gram": seen, "n": runs[seen]})


def word_keys(words: Iterable[str]) -> list[int]:
    """64-bit hashes of words, as Spark's xxhash64 gives them."""
    hashes = [xxhash.xxh64_intdigest(word.encode("utf-8", "replace"), 42) for word in words]
    return np.array(hashes, np.uint64).view(np.int64).tolist()


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and 3 or more, given how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, .1, .2, .3], [0, 1, 2, 3])


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of each run's last symbol after the others.

    counts holds how often every run of ORDER symbols occurs.  Lower orders
    count in how many contexts a shorter run occurs; each order takes a
    discount for runs seen once, twice and more often, and gives it to the
    order below.
    """
    levels = [counts.reshape([SYMBOLS] * ORDER).astype(np.float64)]
    while levels[-1].ndim > 1:
        levels.append((levels[-1] > 0).sum(axis=0).astype(np.float64))
    lower = np.full(SYMBOLS, 1 / SYMBOLS)
    for level in reversed(levels):
        steps = discounts(*(np.count_nonzero(level == k) for k in (1, 2, 3, 4)))
        taken = np.minimum(steps[np.minimum(level, 3).astype(np.int64)], level)
        total = level.sum(axis=-1, keepdims=True)
        share = np.where(total > 0, taken.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1)
        lower = (level - taken) / np.maximum(total, 1) + share * lower
    return -np.log(np.maximum(lower, 1e-12)).ravel().astype(np.float32)


def spelling_model(counted: DataFrame) -> np.ndarray | None:
    """Cost of every run of symbols, from their counts (gram, n); None without any."""
    rows = counted.select("gram", "n").toPandas()
    if rows.empty:
        return None
    counts = np.zeros(SYMBOLS ** ORDER, np.int64)
    counts[rows["gram"]] = rows["n"]
    return kneser_ney(counts)


def spelling_costs(words: list[str], costs: np.ndarray) -> np.ndarray:
    """What it costs to spell each word and the space after it, whatever stands before."""
    gap = " " * (ORDER - 1)
    ends = np.cumsum([len(gap) + len(word) for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    sums = np.concatenate([[0], np.cumsum(costs[grams("".join(f"{gap}{word}" for word in words) + gap)], dtype=np.float64)])
    return sums[ends] - sums[starts + len(gap) - 1]


def word_model(counted: DataFrame, spelling) -> tuple[DataFrame, dict[str, float], float]:
    """How much less each counted word (word, n) costs than its spelling.

    Returns the gains of the rarer words (word, a hash, and gain), those of the common
    words, and what every word costs besides its spelling.  spelling is the
    broadcast spelling model.
    """
    size = counted.agg(F.sum("n").alias("all"), F.count_if(F.col("n") >= 3).alias("more"),
                       *[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    taken = discounts(size.n1, size.n2, size.n3, size.n4)
    left = float(taken[1:] @ [size.n1, size.n2, size.more]) / size.all

    @F.pandas_udf("double")
    def gain(words: pd.Series, counts: pd.Series) -> pd.Series:
        share = (counts - taken[np.minimum(counts, 3)]) / size.all
        return pd.Series(np.log1p(share.to_numpy() / left * np.exp(spelling_costs(list(words), spelling.value))))

    gains = [F.col("word"), gain("word", "n").alias("gain")]
    common = F.col("n") >= size.all * COMMON_SHARE
    frequent = counted.where(common).select(*gains).toPandas()
    return counted.where(~common).select(F.xxhash64("word").alias("word"), gains[1]), dict(zip(frequent["word"], frequent["gain"])), -float(np.log(left))


def perplexities(documents: DataFrame, trusted_ids: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, lang, judge, perplexity) of every document, after its carried columns.

    judge marks the trusted documents that the model has not learned from.
    perplexity is per symbol, and NULL for a text without words.
    """
    docs = documents.select(*carried, "doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    ids = saved(trusted_ids.select(F.col("doc_id").alias("id")).where("id is not null").distinct(), "trusted")
    judge = F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 0
    teachers = ids.where(~judge)
    if 8 * ids.count() <= SENT_BYTES:
        learned = docs.join(F.broadcast(teachers), F.col("doc_id") == F.col("id"), "left_semi")
    else:
        learned = among(docs, "doc_id", teachers).join(teachers, F.col("doc_id") == F.col("id"), "left_semi")
    learned = learned.where(F.col("text").rlike(r"\S")).select("text")
    counted = saved(learned.mapInPandas(_count, "word string, gram long, n long")
                    .groupBy("word", "gram").agg(F.sum("n").alias("n")), "counts")
    costs = spelling_model(counted.where("gram is not null"))
    if costs is None:
        return docs.select(*carried, "doc_id", "lang", F.lit(False).alias("judge"), F.lit(None).cast("double").alias("perplexity"))
    context = documents.sparkSession.sparkContext
    spelling = context.broadcast(costs)
    gains, frequent, each = word_model(counted.where("word is not null"), spelling)
    common = context.broadcast(frequent)

    @F.pandas_udf("cost double, n long, rare array<long>, times array<int>")
    def cost(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table, known = spelling.value, common.value
        for texts in in_slices(batches):
            rows = []
            for text in texts:
                words, marked = split_words(text or "")
                if not words:
                    rows.append((None, 0, [], []))
                    continue
                runs, found = grams(marked), list(map(known.get, words))
                rare = Counter(word for word, saving in zip(words, found) if saving is None)
                rows.append((table[runs].sum(dtype=np.float64) + each * len(words) - sum(filter(None, found)), len(runs),
                             word_keys(rare), list(rare.values())))
            yield pd.DataFrame(rows, columns=["cost", "n", "rare", "times"]).astype({"cost": "float64", "n": "int64"})

    # The row numbers are written with the rows, so they stay the same from here on.
    scored = saved(docs.select(F.monotonically_increasing_id().alias("row"), *carried, "doc_id", "lang", cost("text").alias("c"))
                   .select("row", *carried, "doc_id", "lang", "c.*"), "costs")
    # Words that no trusted text has would find nothing; most of them are left out before the shuffle.
    rare = among(scored.select("row", F.explode(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))).alias("r"))
                 .select("row", "r.*"), "word", gains.select("word"))
    less = (rare.join(gains, "word")
            .groupBy("row").agg(F.sum(F.col("gain") * F.col("times")).alias("less")))
    scored = saved(scored.drop("rare", "times").join(less, "row", "left")
                   .join(ids.where(judge), F.col("doc_id") == F.col("id"), "left")
                   .select(*carried, "doc_id", "lang", F.col("id").isNotNull().alias("judge"), "n",
                           (F.col("cost") - F.coalesce("less", F.lit(0.0))).alias("cost")), "perplexities")
    usual = scored.where("judge").agg(F.coalesce(F.sum("cost") / F.sum("n"), F.lit(0.0)).alias("usual"))
    return scored.crossJoin(F.broadcast(usual)).select(
        *carried, "doc_id", "lang", "judge",
        F.exp((F.col("cost") + PRIOR_SYMBOLS * F.col("usual")) / (F.col("n") + PRIOR_SYMBOLS)).alias("perplexity"))


def classify_quality(documents: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE,
                     margin: float = MARGIN, carried: Sequence[str] = ()) -> DataFrame:
    """Judge every document by a model of the documents named in trusted_ids (column doc_id).

    Returns doc_id, lang, perplexity, threshold and accepted, one row per
    input row.  A language without trusted text takes the threshold of all
    trusted texts together.  A text without words has no perplexity and is
    accepted, as is everything when nothing is trusted.  The columns named in
    carried come first in the result; others are ignored.
    """
    scored = perplexities(documents, trusted_ids, carried)
    limit = F.percentile_approx("perplexity", quantile, 10_000) * margin
    judges = scored.where("judge")
    by_language = judges.groupBy(F.col("lang").alias("l")).agg(limit.alias("own"))
    return (scored.join(by_language, F.col("lang").eqNullSafe(F.col("l")), "left")
            .crossJoin(F.broadcast(judges.agg(limit.alias("overall"))))
            .select(*carried, "doc_id", "lang", "perplexity", F.coalesce("own", "overall").alias("threshold"))
            .withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents labelled as good text."""
    return read(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every row of the documents table."""
    return classify_quality(read(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))
