"""Quality rules: text statistics and a decision list learned from labelled documents.

The statistics are Spark column expressions.  Sequential covering learns an
ordered list of threshold conjunctions from the statistics of a bounded sample
of labelled documents, and the list becomes one conditional column.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm.common import read_text_table

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Labelled documents the list is learned from, picked by a hash of their id.
SAMPLE_ROWS = 20_000
# A rule must reject this share of rightly rejected documents among all it rejects, on rows it was not grown on.
MIN_PRECISION = 0.97
MIN_COVERED = 8
MAX_CONDITIONS = 4

# Ratios the rules may test, from the statistics struct ``s``.
FEATURES: dict[str, Callable[[Column], Column]] = {
    "word_length": lambda s: s.word_chars / F.greatest(s.n_words, F.lit(1)),
    "symbols_per_word": lambda s: s.n_symbols / F.greatest(s.n_words, F.lit(1)),
    "capital_share": lambda s: s.n_capitals / F.greatest(s.word_chars, F.lit(1)),
    "repeat_share": lambda s: s.n_repeat_words / F.greatest(s.n_words, F.lit(1)),
    "dup_lines_per_word": lambda s: s.n_dup_lines / F.greatest(s.n_words, F.lit(1)),
}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more in ``words``."""
    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def starts(windows: Column) -> Column:
        same = lambda w, k: F.coalesce(F.get(windows, k)["hash"] == w["hash"], F.lit(False))
        repeated = F.filter(windows, lambda w, k: same(w, k - 1) | same(w, k + 1))
        return F.array_sort(F.transform(repeated, lambda w: w["at"]))

    heads = F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    windows = F.transform(heads, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    return bound(F.sort_array(windows), lambda sorted_windows: bound(starts(sorted_windows), covered))


def text_statistics(text: Column) -> Column:
    """Struct of word, symbol and repetition counts of a text; a null text has none of anything."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            without(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
            bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
            without(r"\p{Lu}+").cast("long").alias("n_capitals"))

    return bound(F.filter(F.split(text, SPACE), lambda w: w != ""), counts)


def base_failed(s: Column) -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEAT_PERCENT * s.n_words)


@dataclass(frozen=True)
class Rule:
    """Rejects a document when every (feature, above, threshold) condition holds."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self, s: Column) -> Column:
        tests = [FEATURES[name](s) > value if above else FEATURES[name](s) <= value
                 for name, above, value in self.conditions]
        holds = tests[0]
        for test in tests[1:]:
            holds = holds & test
        return holds

    def covers(self, rows: dict[str, np.ndarray], upto: int | None = None) -> np.ndarray:
        hit = np.ones(len(next(iter(rows.values()))), bool)
        for name, above, value in self.conditions[:upto]:
            hit &= rows[name] > value if above else rows[name] <= value
        return hit


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until no good row is covered."""
    conditions: list[tuple[str, bool, float]] = []
    hit = np.ones(len(bad), bool)
    while len(conditions) < MAX_CONDITIONS and (hit & ~bad).any():
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        best = (1e-9, None)
        for name, values in rows.items():
            for value in np.unique(np.quantile(values[hit & bad], np.linspace(0, 1, 33))).tolist():
                for above in (True, False):
                    more = hit & (values > value if above else values <= value)
                    q, m = (more & bad).sum(), (more & ~bad).sum()
                    gain = q * (np.log2(q / (q + m)) - np.log2(p / (p + n))) if q else 0
                    if gain > best[0]:
                        best = (gain, (name, above, float(value)))
        if best[1] is None:
            break
        conditions.append(best[1])
        hit = Rule(tuple(conditions)).covers(rows)
    return Rule(tuple(conditions))


def learn_decision_list(rows: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Ordered rules that reject ``bad`` rows, each grown on two thirds of the rows left and pruned on the rest."""
    rules: list[Rule] = []
    held = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while True:
        grow, prune = left & ~held, left & held
        if (grow & bad).sum() < MIN_COVERED:
            return rules
        take = lambda where: {k: v[where] for k, v in rows.items()}
        rule = _grow(take(grow), bad[grow])

        def worth(size: int) -> tuple[float, int]:
            hit = rule.covers(take(prune), size)
            p, n = (hit & bad[prune]).sum(), (hit & ~bad[prune]).sum()
            return (p - n) / max(1, p + n), -size

        if not rule.conditions:
            return rules
        rule = Rule(rule.conditions[:-max(worth(i) for i in range(1, len(rule.conditions) + 1))[1]])
        hit = rule.covers(rows) & left
        checked = hit & held
        if hit.sum() < MIN_COVERED or (checked & bad).sum() < MIN_PRECISION * max(1, checked.sum()):
            return rules
        rules.append(rule)
        left &= ~hit


def rejected(rules: list[Rule], s: Column) -> Column:
    """The list as one conditional column: the first rule that fits rejects, no rule keeps."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        verdict = F.when(rule.column(s), F.lit(True)).otherwise(verdict)
    return verdict


def fit_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The decision list learned from up to ``sample_rows`` labelled documents; empty without labels.

    Labels: 1 good, 0 bad, anything else ignored.
    """
    ids = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
           .select(F.col(id_col).alias("id"), (F.col(label_col) == 0).alias("bad"))
           .orderBy(F.xxhash64("id"), "bad").limit(sample_rows))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stats = texts.join(F.broadcast(ids), "id").select("id", "bad", text_statistics(F.col("text")).alias("s"))
    # The base checks are left to the driver: as a filter they would count the words of every document, not the sample's.
    found = stats.select("id", "bad", base_failed(F.col("s")).alias("failed"),
                         *[f(F.col("s")).alias(k) for k, f in FEATURES.items()]).collect()
    found = [r for r in found if not r["failed"]]
    found.sort(key=lambda r: (r["id"], r["bad"]))
    rows = {k: np.array([r[k] for r in found], float) for k in FEATURES}
    return learn_decision_list(rows, np.array([r["bad"] for r in found], bool))


def keep_good_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text", **columns: str) -> DataFrame:
    """The rows of ``docs`` that neither the base checks nor the learned list reject, columns unchanged."""
    rules = fit_quality_rules(docs, labels, text_col=text_col, **columns)
    return docs.where(bound(text_statistics(F.col(text_col)), lambda s: ~(base_failed(s) | rejected(rules, s))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics, base checks and the final verdict for every document."""
    docs = read_text_table(spark, root, "documents")
    rules = fit_quality_rules(docs, read_text_table(spark, root, "labels"))
    s = F.col("s")
    return docs.select("doc_id", text_statistics(F.col("text")).alias("s")).select(
        "doc_id", s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words,
        base_failed(s).alias("base_failed"), (~(base_failed(s) | rejected(rules, s))).alias("kept"))
