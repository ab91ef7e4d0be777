"""Quality rules combined by weak supervision.

No single rule decides.  Each looks at one trait of a text and votes good or
junk, or abstains.  Expectation-maximisation estimates from all documents how
often each rule votes how on good text and on junk; these accuracies turn a
document's votes into the probability that it is good.  The votes of all
documents are counted by pattern first, so a step of the estimation reads one
small table, however large the corpus is.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.shared import SPACE, WORD, read, saved

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
GOOD, JUNK = 1, -1

# Rules by name: a trait of the text, where it looks good and where it looks like junk.
RULES = {
    "length": ("n_words", "x >= 100", "x < 20"),
    "word_length": ("try_divide(word_chars, n_words)", "x between 4 and 7.5", "x < 3 or x > 10"),
    "symbols": ("try_divide(n_symbols, n_words)", "x < 0.002", "x > 0.1"),
    "repeated_lines": ("try_divide(n_dup_lines, greatest(n_lines, 5))", "x < 0.05", "x > 0.3"),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", "x < 0.1", "x > 0.3"),
    "capitals": ("try_divide(n_capitals, n_letters)", "x between 0.01 and 0.1", "x > 0.3"),
    "letters": ("try_divide(n_lettered, n_words)", "x > 0.9", "x < 0.8"),
    "sentences": ("try_divide(n_ends, n_words)", "x between 0.02 and 0.2", "x > 0.4"),
}
# Votes that every rule is taken to have cast before any is counted, right
# ones and wrong ones; they keep good and junk from changing places.
PRIOR_RIGHT, PRIOR_WRONG = 8.0, 2.0
TOLERANCE, MOST_STEPS = 0.01, 100


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that occurs more than once."""
    def covered(places: Column) -> Column:
        # every place covers three words, less what the place before it covers already
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])

    def neighbours(ordered: Column) -> Column:
        same = F.filter(ordered, lambda s, i: F.coalesce(F.get(ordered, i + 1)["w"] == s["w"], F.lit(False))
                        | F.when(i > 0, F.get(ordered, i - 1)["w"] == s["w"]).otherwise(False))
        return covered(F.array_sort(F.transform(same, lambda s: s["i"])))

    def repeats(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(ordered, neighbours))

    def windows(hashes: Column) -> Column:
        first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))
        return let(F.transform(first, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))), repeats)

    return let(F.transform(words, lambda w: F.xxhash64(w)), windows)


def measured(documents: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules need, from whole texts (NULL counts as empty)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split("text", SPACE), "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.char_length(F.translate(line, WHITE, "")) > 0)
    split = documents.select("doc_id", text.alias("text")).select("doc_id", "text", words.alias("words"), lines.alias("lines"))
    letters = F.regexp_replace("text", r"[^\p{L}\p{M}]+", "")
    return split.select(
        "doc_id", F.size("words").alias("n_words"),
        F.char_length(F.translate("text", WHITE, "")).alias("word_chars"),
        _count(F.col("text"), SYMBOLS).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), F.regexp_count("text", F.lit(r"\p{L}" + WORD[:-1] + "*")).alias("n_lettered"), _count(F.col("text"), ".!?").alias("n_ends"),
        letters.alias("letters")).select(
        "*", F.char_length("letters").alias("n_letters"),
        F.char_length(F.regexp_replace("letters", r"\P{Lu}+", "")).alias("n_capitals")).drop("letters")


def vote(trait: str, good: str, junk: str) -> Column:
    """1 for good, -1 for junk, 0 to abstain, as for a trait that can't be computed."""
    return F.expr(f"transform(array({trait}), x -> case when {junk} then {JUNK} when {good} then {GOOD} else 0 end)[0]")


def good_probability(odds: list[list[float]]) -> Column:
    """Probability that a text with these votes is good, from the log odds that each rule's votes carry."""
    table = F.array(*[F.array(*map(F.lit, rule)) for rule in odds])
    carried = F.transform("votes", lambda v, rule: F.get(F.get(table, rule), v + 1))
    return 1 / (1 + F.exp(-F.aggregate(carried, F.lit(0.0), lambda a, b: a + b)))


def estimate(patterns: DataFrame, rules: int) -> list[list[float]]:
    """Log odds (good to junk) of every rule's vote for junk, abstention and vote for good.

    patterns has votes, one for each rule, and n, the documents that voted so.
    The first guess takes a document for junk if any rule does.  Each step
    counts the votes of good and of junk documents by the last guess, and
    guesses again; it ends when no odds change by TOLERANCE.  The first rule's
    odds include those of good documents altogether.
    """
    kinds = (JUNK, 0, GOOD)
    chance = F.when(F.array_contains("votes", JUNK), 0.1).otherwise(0.9)
    odds = [[0.0] * 3] * rules
    patterns = patterns.coalesce(1)
    for _ in range(MOST_STEPS):
        good = F.col("n") * F.col("good")
        rows = (patterns.withColumn("good", chance).select("n", "good", F.posexplode("votes").alias("rule", "vote"))
                .groupBy("rule", "vote").agg(F.sum(good).alias("good"), F.sum(F.col("n") - good).alias("junk")).collect())
        found = {(r["rule"], r["vote"]): (r["good"], r["junk"]) for r in rows}
        sums = [sum(found.get((0, v), (0, 0))[k] for v in kinds) for k in (0, 1)]
        before, odds = odds, []
        for rule in range(rules):
            shares = [[(found.get((rule, v), (0, 0))[k] + (PRIOR_WRONG if v == wrong else PRIOR_RIGHT))
                       / (sums[k] + 2 * PRIOR_RIGHT + PRIOR_WRONG) for v in kinds] for k, wrong in enumerate((JUNK, GOOD))]
            odds.append([math.log(g / j) for g, j in zip(*shares)])
        odds[0] = [o + math.log((sums[0] + 1) / (sums[1] + 1)) for o in odds[0]]
        if all(abs(a - b) < TOLERANCE for old, new in zip(before, odds) for a, b in zip(old, new)):
            break
        chance = good_probability(odds)
    return odds


def judge_documents(documents: DataFrame, rules: dict[str, tuple[str, str, str]] | None = None) -> DataFrame:
    """Measure every document, let the rules vote and weigh their votes.

    Returns doc_id, the counts of measured(), votes (1 good, -1 junk, 0
    abstained, in the rules' order) and quality, the probability that the
    document is good; one row per input row.  A NULL, empty or blank text has
    no words, and only the length rule votes on it.  Repeated rows each count
    and get the same result.  Other columns are ignored.
    """
    rules = list((RULES if rules is None else rules).values())
    voted = saved(measured(documents).withColumn("votes", F.array(*[vote(*rule) for rule in rules])), "votes")
    patterns = saved(voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).coalesce(1), "patterns")
    return voted.withColumn("quality", good_probability(estimate(patterns, len(rules))))


def filter_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every row of the documents table: kept if it has enough fresh words and is more likely good than junk."""
    judged = judge_documents(read(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    longs = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *longs, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"),
                         "quality", "votes")
