"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Letters that look alike and digits used as letters are folded first, so disguised spellings
match. The lexicon is learned from labelled texts: beginnings of words that occur in many
different places of toxic texts and hardly in others. Phrases in which a term is harmless
are exceptions and take its weight back. The sum of weights, normalised by the length of
the text, becomes a score through a fitted curve.
"""

from __future__ import annotations

import functools
import math
from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.llm.language import held_out
from dbcourier.llm.staging import sample_by
from dbcourier.sources.tables import read_table

SAMPLE = 3000  # labelled texts of either class that the lexicon is learned from
PLACES = 5  # different preceding words that a term must follow in toxic texts
STEMS = range(4, 9)  # lengths of the word beginnings that can become terms
COUNTERS = 1 << 22
MIN_SHARE = 0.01  # share of the toxic texts that hold a term, at least
UNMATCHED = 0.25  # a text without any term scores no higher
MAX_CLEAN = 0.05  # clean texts with a term for each toxic text with it, at most

# Look-alike letters of other scripts, and digits and signs used as letters.
_LOOK_ALIKE = str.maketrans("аеорсхуіјѕкмтнвԁɡ" "αοερικντυ" "013457@$", "aeopcxyijskmthbdg" "aoepikvtu" "oieastas")
_LETTERS = {k: v for k, v in _LOOK_ALIKE.items() if k > 127}
_PLAIN = _LETTERS | str.maketrans({c: " " for c in map(chr, range(128)) if not c.isalnum() and c not in "@$"})


def fold(text: str | None) -> str:
    """The words of a text in folded spelling, one space before and after each."""
    text = (text or "").lower().translate(_PLAIN)
    words = text.split()
    # Digits and signs are disguised letters only in words that also hold letters.
    if not text.isascii() or any(c in text for c in "013457@$"):
        words = [w if w.isalpha() else _unmask(w) for w in words]
    return f" {' '.join(words)} "


@functools.lru_cache(100_000)
def _unmask(word: str) -> str:
    bare = word.strip("@$")  # signs around a word are marks, not letters
    return bare.translate(_LOOK_ALIKE) if any(map(str.isalpha, bare)) else bare


class Lexicon:
    """Weighted terms and exception phrases with the curve that turns a sum into a score."""

    def __init__(self, weights: dict[str, float], curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)):
        self.weights, self.curve = weights, curve

    def __reduce__(self):
        return Lexicon, (self.weights, self.curve)

    @functools.cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, weight)
        found.make_automaton()
        return found

    def measure(self, text: str | None) -> tuple[float, float]:
        """The sum of matched weights, and the same per hundred words, on a logarithmic scale."""
        folded = fold(text)
        total = sum(w for _, w in self.automaton.iter(folded)) if self.automaton else 0.0
        total = max(0.0, total)
        return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1))

    def score(self, text: str | None) -> float:
        x, y = self.measure(text)
        a, b, c = self.curve
        score = 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * x + c * y))))
        return score if x else min(score, UNMATCHED)


def _terms(words: list[str]):
    """(term, preceding word) for all word beginnings and whole words, as they are matched."""
    before = ""
    for word in words:
        for n in STEMS:
            if n <= len(word):
                yield f" {word[:n]}", before
        yield f" {word} ", before
        before = word


def build_lexicon(toxic: list[str], clean: list[str]) -> Lexicon:
    """Learn terms, exceptions and the score curve from texts of both classes.

    A term counts by the different words it follows, so copies of one text do not make its
    words toxic. Without texts of either class, or without a term that tells them apart, the
    lexicon is empty and every text gets the same low score.
    """
    toxic_folded, clean_folded = ([fold(t) for t in texts] for texts in (toxic, clean))
    # A table of counters by hash finds the few terms that are frequent enough to look at.
    often = max(PLACES, MIN_SHARE * len(toxic))
    counters = np.zeros(COUNTERS, np.uint32)
    for text in toxic_folded:
        counters[list({hash(term) % COUNTERS for term, _ in _terms(text.split())})] += 1
    places: dict[str, set[str]] = defaultdict(set)
    for text in toxic_folded:
        for term, before in _terms(text.split()):
            if counters[hash(term) % COUNTERS] >= often and len(places[term]) < PLACES:
                places[term].add(before)
    candidates = {t for t, p in places.items() if len(p) >= PLACES}

    def document_counts(texts: list[str]) -> dict[str, int]:
        counts: dict[str, int] = defaultdict(int)
        for text in texts:
            for term in {t for t, _ in _terms(text.split())} & candidates:
                counts[term] += 1
        return counts

    bad, good = document_counts(toxic_folded), document_counts(clean_folded)
    scale = max(1, len(toxic)) / max(1, len(clean))
    terms = {t for t in candidates if good[t] * scale <= MAX_CLEAN * bad[t] and bad[t] >= MIN_SHARE * len(toxic)} if clean else set()
    # Of a beginning and its continuations, the longest that covers nearly the same texts is kept.
    kept: set[str] = set()
    for term in sorted(terms, key=lambda t: (len(t), t)):
        short = next((term[:n] for n in range(len(term) - 1, 1, -1) if term[:n] in kept), None)
        if short is None:
            kept.add(term)
        elif bad[term] >= 0.9 * bad[short]:
            kept = kept - {short} | {term}
    weights = {t: math.log((bad[t] + 0.5) / (good[t] * scale + 0.5)) for t in kept}

    # A phrase that only clean texts use, and more than once, excuses the term in it.
    phrases: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for side, texts in enumerate((toxic_folded, clean_folded)):
        for words in map(str.split, texts):
            for i, word in enumerate(words):
                term = next((t for t in (f" {word} ", *(f" {word[:n]}" for n in STEMS)) if t in weights), None)
                if term and i + 1 < len(words):
                    phrases[f" {word} {words[i + 1]} "][side] += 1
    for phrase, (in_toxic, in_clean) in phrases.items():
        if in_clean >= 2 and not in_toxic:
            word = phrase.split()[0]
            weights[phrase] = -sum(weights.get(t, 0) for t in {f" {word} ", *(f" {word[:n]}" for n in STEMS if n <= len(word))})
    lexicon = Lexicon(weights)
    return lexicon if not weights else Lexicon(weights, _fit([lexicon.measure(t) for t in toxic], [lexicon.measure(t) for t in clean]))


def _fit(toxic: list[tuple[float, float]], clean: list[tuple[float, float]]) -> tuple[float, float, float]:
    """Logistic regression on the two measures, with both classes weighing the same."""
    if not toxic or not clean:
        return -3.0, 1.0, 1.0
    x = np.column_stack([np.ones(len(toxic) + len(clean)), np.array(toxic + clean)])
    y = np.array([1.0] * len(toxic) + [0.0] * len(clean))
    weight = np.where(y == 1, 0.5 / len(toxic), 0.5 / len(clean))
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 1e-3 * beta
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3)
        beta += np.linalg.solve(curve, slope)
    return tuple(float(b) for b in beta)


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Lexicon:
    """A lexicon from about ``sample`` labelled documents of either class.

    The sample is chosen by a hash of the id. Null labels, ids and texts teach nothing.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    chosen = sample_by(known, F.col("toxic"), F.col("doc_id"), sample)
    texts: dict[int, list[str]] = {0: [], 1: []}
    rows = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    for toxic, text in rows.select("toxic", "text").distinct().toLocalIterator():
        texts[toxic].append(text)
    return build_lexicon(sorted(texts[1]), sorted(texts[0]))


def toxicity_score(text: Column, lexicon) -> Column:
    """The score (0 to 1) of a text column; ``lexicon`` is a broadcast. Null counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([lexicon.value.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def train_lexicon(spark: SparkSession, tables_dir: str):
    """The broadcast lexicon learned from four fifths of the labels of a folder of tables."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0))
    return spark.sparkContext.broadcast(learn_toxicity(read_table(spark, tables_dir, "documents"), labels))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its toxicity score and verdict; one fifth is held out from learning."""
    documents = read_table(spark, tables_dir, "documents")
    out = documents.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                           toxicity_score(F.col("text"), train_lexicon(spark, tables_dir)).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
