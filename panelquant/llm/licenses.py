"""License scans: documents streamed through one suffix automaton of all licence texts.

The automaton knows every run of words of every template.  Streaming a text
through it gives, at each word, the longest run ending there that some
template contains.  Runs that can't be made longer are chained per template,
in the template's order and with small gaps (a filled-in name, a changed
clause); a chain that covers enough of its template is a licence.  Words that
no template contains are skipped without touching the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm.common import in_arrow, read_text_table, text_batches, text_bytes
from panelquant.llm.decontaminate import LOWER_WORDS

# Short phrases that are reported wherever they stand, with their labels.
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]
# Licence texts and notices: sections headed "== label".
TEMPLATE_FILE = Path(__file__).with_name("license_templates.txt")
# Words a run must have to be chained; of a shorter template, all of its words.
LONG_RUN = 5
# Words of the document that may stand between two runs of a chain.
GAP = 12
# Share of a template's words that a chain must cover.
COVERED = 0.75
# Text handled at once; a longer document is handled alone.
SLICE_BYTES = 4 << 20

SPANS = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())]))
SCHEMA = ("doc_id long, n_words long, phrases array<struct<label:string,first_word:long,last_word:long,covered:double>>, "
          "licenses array<struct<label:string,first_word:long,last_word:long,covered:double>>")


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of any characters beyond ASCII."""
    return text.translate(LOWER_WORDS).split()


def read_templates(path: Path = TEMPLATE_FILE) -> list[tuple[str, str]]:
    """(label, text) of every section of a template file."""
    sections = [s.partition("\n") for s in ("\n" + path.read_text("utf-8")).split("\n== ")[1:]]
    return [(label.strip(), text) for label, _, text in sections]


class SuffixAutomaton:
    """States for all runs of words of the templates; ``ends`` holds where in the templates a state's runs end."""

    def __init__(self, templates: Sequence[Sequence[int]], shortest: int = 1):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [[]]
        for number, words in enumerate(templates):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extended(last, word)
                self.ends[last].append((number, end))
        # A run also ends wherever a longer run ends with it.  Runs too short to matter keep no places.
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= shortest:
                self.ends[self.link[state]] += self.ends[state]

    def _new(self, length: int, link: int, step: dict[int, int]) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        self.ends.append([])
        return len(self.step) - 1

    def _extended(self, last: int, word: int) -> int:
        """The state of the run of ``last`` with ``word`` behind it, added if it is new."""
        if word in self.step[last]:
            return self._of_length(last, word)
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._of_length(last, word)
        return state

    def _of_length(self, before: int, word: int) -> int:
        """The state after ``before`` and ``word`` whose longest run is one word longer, split off if need be."""
        after, length = self.step[before][word], self.length[before] + 1
        if self.length[after] == length:
            return after
        part = self._new(length, self.link[after], dict(self.step[after]))
        self.link[after] = part
        while before >= 0 and self.step[before].get(word) == after:
            self.step[before][word] = part
            before = self.link[before]
        return part

    def statistics(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Per word, (state, length) of the longest run ending there that a template contains."""
        state = length = 0
        for word in words:
            after = self.step[state].get(word)
            while after is None and state:
                state = self.link[state]
                length = self.length[state]
                after = self.step[state].get(word)
            state, length = (0, 0) if after is None else (after, length + 1)
            yield state, length


def chains(runs: list[tuple[int, int, int]], size: int) -> list[tuple[int, int, float]]:
    """(first word, last word, share covered) of the best chains, none overlapping another.

    ``runs`` holds (end in the document, end in the template, words), ends
    exclusive, by end in the document; ``size`` is the template's length.
    """
    best: list[tuple[int, int]] = []  # words covered, first word in the document
    for k, (end, at, length) in enumerate(runs):
        covered, first = length, end - length
        for j in range(k - 1, -1, -1):
            before, place, _ = runs[j]
            if before < end - length - GAP:
                break
            # Runs may share words, in the document or the template; these count once.
            gain = min(length, end - before, at - place)
            if gain > 0 and best[j][0] + gain > covered:
                covered, first = best[j][0] + gain, best[j][1]
        best.append((covered, first))
    found: list[tuple[int, int, float]] = []
    taken = np.zeros(runs[-1][0] - min(f for _, f in best), bool) if runs else None
    low = min((f for _, f in best), default=0)
    for (covered, first), (end, _, _) in sorted(zip(best, runs), key=lambda x: (-x[0][0], x[1][0])):
        if covered < COVERED * size:
            break
        if not taken[first - low:end - low].any():
            taken[first - low:end - low] = True
            found.append((first, end - 1, covered / size))
    return sorted(found)


class LicenseMatcher:
    """Finds phrases and licence texts in sequences of words."""

    def __init__(self, templates: Sequence[tuple[str, str]], phrases: Sequence[tuple[str, str]]):
        self.codes: dict[bytes, int] = {}
        texts = [[self.codes.setdefault(w, len(self.codes) + 1) for w in split_words(text.encode())]
                 for _, text in [*phrases, *templates]]
        self.labels = [label for label, _ in [*phrases, *templates]]
        self.sizes = list(map(len, texts))
        self.phrases = len(phrases)
        # What a run needs to count for each text.
        self.needed = [n if i < self.phrases else min(n, LONG_RUN) for i, n in enumerate(self.sizes)]
        self.shortest = min((n for n in self.needed if n), default=0)
        self.automaton = SuffixAutomaton(texts, self.shortest)
        # Phrases that end with a state's runs, also those that only a part of the run spells.
        self.whole: dict[int, list[int]] = {}
        for state in sorted(range(1, len(self.automaton.ends)), key=self.automaton.length.__getitem__):
            own = {t for t, end in self.automaton.ends[state]
                   if t < self.phrases and end == self.sizes[t] <= self.automaton.length[state]}
            if whole := sorted(own.union(self.whole.get(self.automaton.link[state], ()))):
                self.whole[state] = whole

    def find(self, codes: np.ndarray) -> tuple[list[tuple[str, int, int, float]], list[tuple[str, int, int, float]]]:
        """(label, first word, last word, share covered) of the phrases and of the licences in a document."""
        phrases: list[tuple[str, int, int, float]] = []
        runs: dict[int, list[tuple[int, int, int]]] = {}
        edges = np.flatnonzero(np.diff((codes > 0).astype(np.int8), prepend=0, append=0))
        for start, end in edges.reshape(-1, 2).tolist():
            if not self.shortest or end - start < self.shortest:
                continue
            before = (0, 0)
            for at, (state, length) in enumerate(self.automaton.statistics(codes[start:end].tolist()), start):
                if length <= before[1]:
                    self._add(runs, at, *before)
                for t in self.whole.get(state, ()):
                    if self.sizes[t] <= length:
                        phrases.append((self.labels[t], at + 1 - self.sizes[t], at, 1.0))
                before = state, length
            self._add(runs, end, *before)
        found = {(self.labels[t], *c) for t, own in runs.items() for c in chains(own, self.sizes[t])}
        return phrases, sorted(found, key=lambda x: x[1:])

    def _add(self, runs: dict[int, list[tuple[int, int, int]]], end: int, state: int, length: int) -> None:
        """Notes the run of ``length`` words ending before word ``end`` for each template with it."""
        if length >= self.shortest:
            for t, at in self.automaton.ends[state]:
                if t >= self.phrases and length >= self.needed[t]:
                    runs.setdefault(t, []).append((end, at, length))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Sequence[tuple[str, str]] | None = None,
                  phrases: Sequence[tuple[str, str]] = tuple(PHRASES)) -> DataFrame:
    """(doc_id, n_words, phrases, licenses) per row of ``docs``.

    ``phrases`` lists every place of a phrase, ``licenses`` the spans that
    cover at least COVERED of a template's words, each as (label, first_word,
    last_word, covered), words counted from 0.  Null and empty texts have no
    words and no spans; repeated rows each give their own row; a null id stays null.
    """
    matcher = LicenseMatcher(read_templates() if templates is None else templates, phrases)
    shared = docs.sparkSession.sparkContext.broadcast(matcher)
    names = ("label", "first_word", "last_word", "covered")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.codes.get
        for batch in text_batches(batches, limit=SLICE_BYTES):
            counts, found = [], []
            for text in text_bytes(batch):
                words = split_words(text)
                counts.append(len(words))
                found.append(shared.value.find(np.fromiter(map(known, words, repeat(0)), np.int32, len(words))))
            spans = [pa.array([[dict(zip(names, s)) for s in f[i]] for f in found], SPANS) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), *spans],
                                             ["doc_id", "n_words", "phrases", "licenses"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return in_arrow(rows, run, SCHEMA)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and texts in every document; the score is the largest share of a text that it repeats."""
    found = scan_licenses(read_text_table(spark, root, "documents"))
    labels = lambda *spans: F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.col(f"{s}.label") for s in spans]))), ",")
    every = F.concat("phrases", "licenses")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "licenses").alias("labels"),
        F.coalesce(F.least(F.array_max(F.transform(every, lambda s: s["covered"])), F.lit(1.0)), F.lit(0.0)).alias("score"), "licenses")
