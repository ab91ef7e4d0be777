"""Toxicity by a classifier chain of linear models over words and word stems.

The chain predicts one category after the other; each later model also sees
the probabilities of the earlier categories.  In training these come from
models that haven't seen the row (out-of-fold), as they will in use.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.shared import among, read

# The models are fitted on at most so many labelled texts.
TRAINING_ROWS = 6_000
FEATURES, LEAST_TEXTS = 3_000, 4
FOLDS, STEPS, PENALTY = 3, 150, 0.3


def word_features(word: str) -> list[str]:
    """What one word tells: itself, its beginnings, the symbols at its end, and capitals."""
    bare = word.strip(string.punctuation)
    lower = bare.lower()
    found = [lower, *[f"{lower[:n]}-" for n in (3, 4, 5, 6) if len(lower) > n]]
    if tail := word[len(word.rstrip(string.punctuation)):]:
        found.append(f"+{tail}")
    if len(bare) > 1 and bare.isupper():
        found.append("+caps")
    return found


class Features(dict):
    """Positions of a word's selected features, remembered up to a fixed number of words."""

    LIMIT = 500_000

    def __init__(self, selected: dict[str, int]):
        super().__init__()
        self.selected = selected

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.LIMIT:
            self.clear()
        found = self[word] = tuple(self.selected[f] for f in word_features(word) if f in self.selected)
        return found

    def of(self, text: str) -> list[int]:
        """Positions of all features that the whole text has."""
        return sorted(set().union(*map(self.__getitem__, set(text.split()))))


class Linear:
    """Logistic regression on sets of features and a few dense columns."""

    def __init__(self, rows: list[list[int]], dense: np.ndarray, target: np.ndarray, size: int):
        counts = np.array([len(r) for r in rows])
        spots = np.fromiter((i for r in rows for i in r), np.int64, counts.sum())
        owner = np.repeat(np.arange(len(rows)), counts)
        extra = np.column_stack([dense, np.ones(len(rows))])
        self.weights, self.extra = np.zeros(size), np.zeros(extra.shape[1])
        moves = [np.zeros(size), np.zeros(extra.shape[1])]
        for _ in range(STEPS):  # full gradients, each coordinate with its own step length
            score = np.bincount(owner, self.weights[spots], len(rows)) + extra @ self.extra
            error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
            slopes = [np.bincount(spots, error[owner], size) + PENALTY * self.weights, extra.T @ error]
            for weight, slope, move in zip((self.weights, self.extra), slopes, moves):
                move += slope * slope
                weight -= 0.5 * slope / np.sqrt(move + 1e-9)

    def probability(self, rows: list[list[int]], dense: np.ndarray) -> np.ndarray:
        score = np.array([self.weights[r].sum() if r else 0.0 for r in rows])
        score += np.column_stack([dense, np.ones(len(rows))]) @ self.extra
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


class Chain:
    """One linear model per category, in order."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        self.selected = select_features(texts, labels)
        features = Features(self.selected)
        rows = [features.of(t) for t in texts]
        size, fold = len(self.selected), np.arange(len(texts)) % FOLDS
        earlier, self.models = np.zeros((len(texts), 0)), []
        for target in labels.T:
            self.models.append(Linear(rows, earlier, target, size))
            if len(self.models) < labels.shape[1]:
                unseen = np.zeros(len(texts))
                for k in range(FOLDS):
                    learn, held = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                    model = Linear([rows[i] for i in learn], earlier[learn], target[learn], size)
                    unseen[held] = model.probability([rows[i] for i in held], earlier[held])
                earlier = np.column_stack([earlier, unseen])

    def probabilities(self, rows: list[list[int]]) -> np.ndarray:
        """Probability of every category, each from the text and the categories before it."""
        earlier = np.zeros((len(rows), 0))
        for model in self.models:
            earlier = np.column_stack([earlier, model.probability(rows, earlier)])
        return earlier


def select_features(texts: list[str], labels: np.ndarray) -> dict[str, int]:
    """The features whose presence tells most about any category, by chi-square."""
    kinds = labels @ (1 << np.arange(labels.shape[1]))
    counts: dict[int, Counter] = {int(k): Counter() for k in np.unique(kinds)}
    for text, kind in zip(texts, kinds):
        counts[int(kind)].update({f for w in set(text.split()) for f in word_features(w)})
    total = sum(counts.values(), Counter())
    names = sorted(f for f, n in total.items() if n >= LEAST_TEXTS)
    seen = np.array([total[f] for f in names], float)
    best: set[int] = set()
    for c in range(labels.shape[1]):
        rate = labels[:, c].mean()
        inside = np.array([sum(n[f] for k, n in counts.items() if k >> c & 1) for f in names], float)
        power = (inside - seen * rate) ** 2 / (seen * rate * (1 - rate) + 1e-9)
        best.update(np.argsort(-power, kind="stable")[:FEATURES // labels.shape[1]].tolist())
    return {names[i]: k for k, i in enumerate(sorted(best))}


def train(documents: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS) -> Chain | None:
    """Fit the chain on at most 'rows' labelled texts, those with the least hash of their id; None without any."""
    known = labels.where(" and ".join(f"{c} is not null" for c in ["doc_id", *categories])).select(
        F.col("doc_id").alias("id"), F.xxhash64(F.col("doc_id").cast("string")).alias("o"),
        *[F.col(c).cast("int").alias(f"_{c}") for c in categories])
    chosen = known.orderBy("o", "id").limit(rows)
    sample = (among(documents.where("text is not null"), "doc_id", chosen.select("id"))
              .join(chosen, F.col("doc_id") == F.col("id"))
              .select("o", "text", *[f"_{c}" for c in categories]).limit(2 * rows).toPandas().sort_values(["o", "text"]))
    if sample.empty:
        return None
    return Chain(sample["text"].tolist(), sample[[f"_{c}" for c in categories]].to_numpy(np.int64))


def score_toxicity(documents: DataFrame, labels: DataFrame, categories: list[str], threshold: float = 0.5) -> DataFrame:
    """Probability of every category for every document, and whether the last one applies.

    labels has doc_id and one 0/1 column per category; the chain follows
    their order.  Returns doc_id, a double per category and flagged (the last
    category's probability is at least threshold), one row per input row.  A
    text that is NULL or blank has probability 0 throughout, as has every
    text if nothing is labelled.  Other columns are ignored.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(train(docs, labels, categories))

    @F.pandas_udf(", ".join(f"`{c}` double" for c in categories))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        chain = shared.value
        features = Features(chain.selected if chain else {})
        for texts in batches:
            found = np.zeros((len(texts), len(categories)))
            known = [i for i, t in enumerate(texts) if chain and t and not t.isspace()]
            if known:
                found[known] = chain.probabilities([features.of(texts.iloc[i]) for i in known])
            yield pd.DataFrame(found, columns=categories)

    return (docs.select("doc_id", score("text").alias("p")).select("doc_id", "p.*")
            .withColumn("flagged", F.col(categories[-1]) >= threshold))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Junk and toxicity of every row of the documents table: doc_id, junk, toxic, flagged."""
    labels = read(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return score_toxicity(read(spark, tables_dir, "documents"), labels, ["junk", "toxic"])
