"""Quality scores by co-training on two views of a document.

One classifier sees the text only, the other the metadata only. Both are tables of log-odds per
value of a feature, so they are learned from counts. In every round, Spark scores the whole
unlabelled corpus with both views; each view teaches the other the documents it is sure of, as
counts. How sure it must be comes from held-out labels, and a view that does no better than
the share of the classes teaches nothing. Held-out labels also calibrate both views and weigh
them against each other for the final score of every document.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.llm.staging import sample_by, stored
from dbcourier.sources.tables import read_table

SAMPLE = 10_000  # held-out labelled documents of either class that calibrate the views, at most
ROUNDS = 3
SURE = 0.98  # share of right labels that a view must reach on held-out documents to teach a class
MIN_TAUGHT = 20  # held-out documents that such a share must rest on
METADATA = ["lang", "source", "n_chars"]
BINS = 32  # values of one feature of a text
CATEGORIES = 1 << 16  # values of one feature of the metadata
SLACK = 0.0001  # held-out error, in nats a document, that a round may add: rare values show in few held-out documents
SHRINK = 4.0  # a value seen so many times counts half

_CLASSES = np.zeros(256, np.int64)  # 0: other bytes of letters outside ASCII
for _i, _members in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n",
                               b".,;:'\"()-?", b"!#$%&*+/<=>@[\\]^_`{|}~"], 1):
    _CLASSES[list(_members)] = _i


def text_cells(text: str | None) -> list[int]:
    """Shares of character classes, length and repetition of words and lines, one cell each."""
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    shares = np.bincount(_CLASSES[data], minlength=8) / max(1, len(data))
    words, lines = text.split(), text.split("\n")
    steps = [*(np.sqrt(shares) * BINS), 2 * np.log2(1 + len(words)), 2 * len(text) / (len(words) + 1),
             BINS * len(set(words)) / (len(words) + 1), BINS * len(set(lines)) / len(lines), 2 * np.log2(1 + len(words) / len(lines))]
    return [i * BINS + min(BINS - 1, int(step)) for i, step in enumerate(steps)]


def metadata_cells(lang: str | None, source: str | None, n_chars: int | None) -> list[int]:
    """Language, source and the magnitude of the recorded length; null is a value too."""
    size = None if n_chars is None else int(2 * np.log2(1 + max(0, n_chars)))
    return [i * CATEGORIES + zlib.crc32(repr(value).encode()) % CATEGORIES for i, value in enumerate((lang, source, size))]


SIZES = 13 * BINS, 3 * CATEGORIES  # cells of the text view and of the metadata view


class Logistic:
    """Logistic regression on standardised features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0):
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = np.column_stack([np.ones(len(x)), (x - self.mean) / self.spread])
        self.beta = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.beta, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(x.shape[1])
            self.beta += np.linalg.solve(curve, x.T @ (y - p) - penalty * self.beta)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.beta[0] + ((x - self.mean) / self.spread) @ self.beta[1:], -30, 30)


class View:
    """Log-odds of a good document per cell, from counts of (class, cell), and the weight of
    each feature, from held-out documents."""

    def __init__(self, counts: np.ndarray, cells: np.ndarray, y: np.ndarray):
        bad, good = counts
        share = good.sum() / counts.sum()
        self.odds = np.log((good + SHRINK * share) / (bad + SHRINK * (1 - share))) - np.log(share / (1 - share))
        self.weights = Logistic(self.odds[cells], y)
        margin = self.margin(cells)
        self.error = float(np.logaddexp(0, np.where(y == 1, -margin, margin)).mean())

    def margin(self, cells: np.ndarray) -> np.ndarray:
        return self.weights.margin(self.odds[cells])


class CoTrained:
    """Both views and the regression that combines their margins."""

    def __init__(self, views: list[View], combined: Logistic | None):
        self.views, self.combined = views, combined

    def score(self, cells: list[np.ndarray]) -> np.ndarray:
        if self.combined is None:
            return np.full(len(cells[0]), 0.5)
        return 1 / (1 + np.exp(-self.combined.margin(np.column_stack([v.margin(c) for v, c in zip(self.views, cells)]))))


def sure_from(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Margins up to which and from which a view labels well enough to teach the other.

    Labels must be right for the share ``SURE`` of held-out documents, and wrong for at most
    half as many as if all documents had the label. Infinite where no margin is good enough.
    """
    bounds = []
    for sign, right in ((-1, y == 0), (1, y == 1)):
        order = np.argsort(-sign * margin, kind="stable")
        n = np.arange(1, len(y) + 1)
        share = np.cumsum(right[order]) / n
        last = np.append(np.diff(margin[order]) != 0, True)  # documents with equal margins are taught together
        good = np.flatnonzero(last & (share >= max(SURE, 1 - (1 - right.mean()) / 2)) & (n >= MIN_TAUGHT))
        bounds.append(margin[order[good[-1]]] if len(good) else sign * np.inf)
    return bounds[0], bounds[1]


def _cells(columns: list[pa.Array]) -> list[np.ndarray]:
    n = len(columns[0])
    return [np.array([text_cells(t.as_py()) for t in columns[0]], np.int64).reshape(n, -1),
            np.array([metadata_cells(*m) for m in zip(*(c.to_pylist() for c in columns[1:]))], np.int64).reshape(n, -1)]


def _featured(batches):
    for batch in batches:
        if batch.num_rows:
            cells = [pa.array(list(c.astype(np.int32)), pa.list_(pa.int32())) for c in _cells(batch.columns[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *cells], ["doc_id", "texts", "metadata"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.int64)


def _count(rows: DataFrame, teach) -> list[np.ndarray]:
    """Counts of (class, cell) for both views over all ``rows``; ``teach`` gives the label that
    each view learns for every row of a batch, or -1. Partitions count first; only the sums
    per cell reach the driver."""
    def count(batches):
        for batch in batches:
            if batch.num_rows:
                cells = [_matrix(batch.column(name)) for name in ("texts", "metadata")]
                keys = [np.concatenate([(cells[v][taught == y] + y * SIZES[v]).ravel() + v * 2 * SIZES[0] for y in (0, 1)])
                        for v, taught in enumerate(teach(batch.column("y"), cells))]
                found, n = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["cell", "n"])

    sums = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    flat = np.zeros(2 * sum(SIZES))
    flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return [flat[:2 * SIZES[0]].reshape(2, -1), flat[2 * SIZES[0]:].reshape(2, -1)]


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, rounds: int = ROUNDS) -> CoTrained:
    """Co-train on all labelled and all unlabelled documents.

    Two thirds of the labels teach, by a hash of the id; about ``sample`` of the others of
    either class calibrate. A round is kept for a view unless its held-out error grows.
    Without labels of both classes on either side, every score is 0.5. Repeated rows count as
    often as they occur. Null ids and labels teach nothing.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("y"))
    # The labels meet the features, not the texts, and by a shuffle at every size, as both grow.
    featured = documents.select("doc_id", "text", *METADATA).mapInArrow(
        _featured, documents.select("doc_id").schema.simpleString()[7:-1].replace(":", " ") + ", texts array<int>, metadata array<int>")
    rows = stored(featured.join(known.hint("merge"), "doc_id", "left").withColumn("doc_id", F.xxhash64("doc_id")), "quality-features")
    held_out = F.pmod(F.col("doc_id"), F.lit(3)) == 0
    labelled = _count(rows.where(F.col("y").isNotNull() & ~held_out), lambda y, cells: [y.to_numpy(), y.to_numpy()])
    check = sample_by(rows.where(F.col("y").isNotNull() & held_out), F.col("y"), F.col("doc_id"), sample).orderBy("doc_id").toArrow()
    y = check["y"].to_numpy()
    if len(set(y)) < 2 or min(labelled[0].sum(axis=1)) == 0:
        return CoTrained([], None)
    cells = [_matrix(check[name]) for name in ("texts", "metadata")]

    views = [View(counts, c, y) for counts, c in zip(labelled, cells)]
    for _ in range(rounds):
        bounds = [sure_from(view.margin(c), y) for view, c in zip(views, cells)]
        if not np.isfinite(bounds).any():
            break
        teachers = list(zip(views, bounds))

        def teach(_, batch: list[np.ndarray]) -> list[np.ndarray]:
            said = [np.where(m >= high, 1, np.where(m <= low, 0, -1))
                    for m, (low, high) in ((view.margin(c), sure) for (view, sure), c in zip(teachers, batch))]
            return said[::-1]  # each view learns what the other is sure of

        taught = _count(rows.where("y is null"), teach)
        better = [View(own + new, c, y) for own, new, c in zip(labelled, taught, cells)]
        kept = [new if new.error <= old.error + SLACK else old for new, old in zip(better, views)]
        if kept == views:
            break
        views = kept
    return CoTrained(views, Logistic(np.column_stack([v.margin(c) for v, c in zip(views, cells)]), y))


def score_quality(documents: DataFrame, model) -> DataFrame:
    """``documents`` as (doc_id, score), 0 to 1, higher for better; ``model`` is a broadcast.

    Null and empty texts and null metadata are scored like any other value.
    """
    @F.arrow_udf("double")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        if not len(text):
            return pa.array([], pa.float64())
        return pa.array(model.value.score(_cells([text, lang, source, n_chars])), pa.float64())

    return documents.select("doc_id", score("text", *METADATA).alias("score"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its quality score and whether it is good enough to keep."""
    documents = read_table(spark, tables_dir, "documents")
    model = spark.sparkContext.broadcast(learn_quality(documents, read_table(spark, tables_dir, "labels")))
    return score_quality(documents, model).withColumn("keep", F.col("score") >= 0.5)
