"""Quality classifier: a sparse ensemble of rules over text statistics.

Small decision trees are grown on labelled documents; every path from a root
gives a rule, a conjunction of bounds on a few statistics. Logistic regression
with a lasso penalty weighs the rules and drops most of them. The rest become
one Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlens.llm.samples import hashed_sample

# Labelled documents that training reads at most.
TRAINING_DOCUMENTS = 20_000
TREES = 24
# Labelled documents that each tree learns from, at most, drawn with replacement.
TREE_DOCUMENTS = 2000
DEPTH = 3
CUTS = 24  # thresholds tried for each statistic
PENALTY = 0.002
# A document is kept from this score on.
LEAST_SCORE = 0.3

STATISTICS = [
    "words", "word_length", "distinct_words", "repeated_words", "capital_words", "distinct_lines", "words_per_line",
    "lower", "upper", "digits", "spaces", "punctuation", "symbols",
]
_KINDS = 6  # of characters: the last six statistics


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    """Kind of each character of the first Unicode plane: its place among the last six statistics."""
    def kind(c: str) -> int:
        if c.isupper():
            return 1
        if c.isalpha():
            return 0
        if c.isdigit():
            return 2
        return 3 if c.isspace() else 4 if c in ".,;:'\"?()-¿¡’“”–" else 5

    return np.array([kind(chr(i)) for i in range(1 << 16)], np.uint8)


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The statistics of a whole text; null counts as empty, for which all are 0."""
    words = (text or "").split()
    if not words:
        return (0.0,) * len(STATISTICS)
    lines = text.split("\n")
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), (1 << 16) - 1)
    shares = np.bincount(_character_kinds()[codes], minlength=_KINDS) / len(codes)
    n = len(words)
    return (
        float(n), len(text) / n, len(set(words)) / n, sum(map(str.__eq__, words, words[1:])) / n, sum(map(str.isupper, words)) / n,
        len(set(lines)) / len(lines), n / len(lines), *shares.tolist(),
    )


def statistics_column(text: Column) -> Column:
    """A struct of a text column's statistics."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = np.array([text_statistics(value.as_py()) for value in texts], float).reshape(-1, len(STATISTICS))
            yield pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], STATISTICS)

    return F.arrow_udf(run, ", ".join(f"{name} double" for name in STATISTICS))(text)


class Bound(NamedTuple):
    """One side of a split: a statistic above a value, or at most that value."""

    statistic: int
    above: bool
    value: float


Rule = tuple[Bound, ...]


def grow_rules(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, path: Rule = ()) -> set[Rule]:
    """Rules of all nodes below a path of one tree; splits lower the Gini impurity most among half the statistics."""
    least = max(3, len(y) // 200) if not path else 3
    if len(path) == DEPTH or len(y) < 2 * least or y.min() == y.max():
        return set()
    best: tuple[float, Bound] | None = None
    for i in rng.permutation(x.shape[1])[: (x.shape[1] + 1) // 2].tolist():
        for value in np.unique(np.quantile(x[:, i], np.linspace(0.02, 0.98, CUTS))).tolist():
            above = x[:, i] > value
            n = int(above.sum())
            if least <= n <= len(y) - least:
                a, b = y[above].mean(), y[~above].mean()
                impurity = n * a * (1 - a) + (len(y) - n) * b * (1 - b)
                if best is None or impurity < best[0]:
                    best = (impurity, Bound(i, True, value))
    if best is None:
        return set()
    split, found = best[1], set()
    above = x[:, split.statistic] > split.value
    for bound, rows in ((split, above), (split._replace(above=False), ~above)):
        found |= {(*path, bound)} | grow_rules(x[rows], y[rows], rng, (*path, bound))
    return found


def applies(rule: Rule, x: np.ndarray) -> np.ndarray:
    """Rows of a statistics matrix that a rule holds for."""
    return np.all([(x[:, b.statistic] > b.value) == b.above for b in rule], axis=0)


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept of an L1-penalised logistic regression, by accelerated proximal gradient steps."""
    rate = 4 / (np.linalg.norm(np.c_[x, np.ones(len(x))], 2) ** 2 / len(x) + 1e-9)
    weights, ahead, momentum = np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1), 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead[:-1] + ahead[-1], -30, 30))) - y
        new = ahead - rate * np.append(x.T @ error, error.sum()) / len(y)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, weights, momentum = new + (momentum - 1) / following * (new - weights), new, following
    return weights[:-1], float(weights[-1])


class RuleEnsemble(NamedTuple):
    """Weighted rules and an intercept."""

    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Chance that a document is good, as an expression over a statistics struct."""

        def holds(rule: Rule) -> Column:
            sides = (statistics[STATISTICS[b.statistic]] > b.value if b.above else statistics[STATISTICS[b.statistic]] <= b.value for b in rule)
            return reduce(Column.__and__, sides)

        total = sum((F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_rules(x: np.ndarray, y: np.ndarray, seed: int = 5) -> RuleEnsemble:
    """Learn an ensemble from a statistics matrix and 0/1 labels; with one kind of label only it always gives that one."""
    if not len(y) or y.min() == y.max():
        return RuleEnsemble([], 3.0 if not len(y) or y[0] else -3.0)
    rng, found = np.random.default_rng(seed), set()
    for _ in range(TREES):
        rows = rng.choice(len(y), min(len(y), TREE_DOCUMENTS), replace=True)
        found |= grow_rules(x[rows], y[rows], rng)
    held = {applies(rule, x).tobytes(): rule for rule in sorted(found, key=lambda rule: (-len(rule), rule))}  # of rules that hold alike, the shortest
    rules = sorted(held.values())
    weights, intercept = lasso_logistic(np.stack([applies(rule, x) for rule in rules], axis=1).astype(float), y)
    return RuleEnsemble([(rule, float(weight)) for rule, weight in zip(rules, weights, strict=True) if weight], intercept)


def learn_quality(docs: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> RuleEnsemble:
    """Fit the ensemble to documents with a `quality` label, at most `size` of them in an order fixed by their ids."""
    marked = labels.select("doc_id", F.col("quality").cast("double").alias("quality")).where("doc_id is not null and quality in (0, 1)")
    chosen = hashed_sample(marked, size, marked.count(), "doc_id", "quality")
    # The sample's bound keeps this side under a megabyte.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = known.select("doc_id", "quality", statistics_column(F.col("text")).alias("s")).select("doc_id", "quality", "s.*").toPandas().sort_values(["doc_id", *STATISTICS])
    return fit_rules(rows[STATISTICS].to_numpy(float), rows["quality"].to_numpy(float))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score; four fifths of the labelled ones teach the rules."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    scored = docs.select("doc_id", statistics_column(F.col("text")).alias("s")).select("doc_id", held_out().alias("held_out"), rules.score(F.col("s")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
