"""Language identification by prediction by partial matching (PPM).

For every language, a tree of byte contexts of up to three bytes holds how often each next byte
followed in a sample of labelled texts. A text is scored by the exact number of bits that each
language's frozen tree needs to encode it: a byte unseen in a context costs the context's escape
probability and is then looked for in the next shorter context. The language with the shortest
code wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.llm.staging import sample_by
from dbcourier.sources.tables import read_table

SAMPLE = 1000  # labelled texts per language that the trees are built from
ORDERS = 4  # contexts of zero to three bytes
MIN_SEEN = 8  # a three-byte context that a language has less often is left to its shorter contexts
START = b"\n\n\n"
UNKNOWN = "und"
CELLS = 1 << 20  # (byte, language) pairs scored at a time


def _grams(batches):
    """Counts of (three bytes of context, next byte) per language."""
    for batch in batches:
        for lang in pc.unique(batch.column(0)):
            texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
            codes = [_codes(START + text.as_py().encode("utf-8", "replace")) for text in texts]
            found, counts = np.unique(np.concatenate(codes), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang.as_py()] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"])


def _codes(data: bytes) -> np.ndarray:
    """Each byte after the third, with the three before it, as one number."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    return (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]


class _Costs:
    """Bits by (code, language), for the pairs that occur; entries are sorted by code."""

    def __init__(self, codes: np.ndarray, lang: np.ndarray, bits: np.ndarray):
        self.codes, first = np.unique(codes, return_index=True)
        self.first = np.append(first, len(codes))
        self.lang, self.bits = lang.astype(np.int32), bits.astype(np.float32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(position in ``wanted``, language, bits) of all entries of the wanted codes."""
        at = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
        known = np.flatnonzero(self.codes[at] == wanted)
        first, end = self.first[at[known]], self.first[at[known] + 1]
        n = end - first
        entries = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        return np.repeat(known, n), self.lang[entries], self.bits[entries]


class ContextTrees:
    """Code lengths of every language's context tree.

    ``grams``, ``lang`` and ``counts`` list how often each four-byte sequence occurs in each
    language; the counts of shorter contexts are sums of these. Memory grows with the sequences
    that languages have, not with all combinations.
    """

    def __init__(self, languages: list[str], grams: np.ndarray, lang: np.ndarray, counts: np.ndarray):
        self.languages, self.counts, self.seen, self.escapes = languages, counts, [], []
        if not languages:
            return
        for order in range(ORDERS):
            code = grams.astype(np.int64) & (1 << 8 * (order + 1)) - 1
            pairs, at = np.unique(code * len(languages) + lang, return_inverse=True)
            n = np.bincount(at, counts)
            code, language = pairs // len(languages), pairs % len(languages)
            contexts, at = np.unique((code >> 8) * len(languages) + language, return_inverse=True)
            total, kinds = np.bincount(at, n), np.bincount(at)
            often = total >= (MIN_SEEN if order == ORDERS - 1 else 1)
            # Method C: the escape weighs as much as the number of different next bytes.
            bits, use = -np.log2(n / (total + kinds)[at]), often[at]
            self.seen.append(_Costs(code[use], language[use], bits[use]))
            escape = -np.log2(kinds / (total + kinds))
            self.escapes.append(_Costs(contexts[often] // len(languages), contexts[often] % len(languages), escape[often]))

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """The cost of each code's last byte after its first three, per language."""
        out = np.full((len(codes), len(self.languages)), 8, np.float32)
        codes = codes.astype(np.int64)
        for order, (seen, escapes) in enumerate(zip(self.seen, self.escapes)):
            code = codes & (1 << 8 * (order + 1)) - 1
            if len(seen.codes):
                row, lang, bits = escapes.find(code >> 8)
                out[row, lang] += bits
                row, lang, bits = seen.find(code)
                out[row, lang] = bits
        return out

    def _pieces(self, texts: list[str | None]):
        """(places of texts, lengths, codes) of pieces that are scored together."""
        size = max(1024, CELLS // len(self.languages))
        places, codes, total = [], [], 0
        for i, text in enumerate(texts):
            data = START + (text or "").encode("utf-8", "replace")
            for at in range(0, len(data) - 3, size):
                places.append(i)
                codes.append(_codes(data[at:at + size + 3]))
                total += len(codes[-1])
                if total >= size:
                    yield places, [len(c) for c in codes], np.concatenate(codes)
                    places, codes, total = [], [], 0
        if codes:
            yield places, [len(c) for c in codes], np.concatenate(codes)

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """The bits that each language's tree needs for each text."""
        out = np.zeros((len(texts), len(self.languages)))
        for places, lengths, codes in self._pieces(texts) if self.languages else ():
            different, at = np.unique(codes, return_inverse=True)
            cost = self.bits(different)[at]
            np.add.at(out, places, np.add.reduceat(cost, np.cumsum([0, *lengths[:-1]]), axis=0, dtype=np.float64))
        return out

    def score(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's language and its share of the probability over all languages."""
        out = []
        for text, length in zip(texts, self.code_lengths(texts)):
            if self.languages and any(map(str.isalpha, text or "")):
                share = np.exp2(np.maximum(length.min() - length, -1000))
                out.append((self.languages[int(length.argmin())], float(1 / share.sum())))
            else:
                out.append((UNKNOWN, 0.0))
        return out


def learn_languages(labelled: DataFrame, sample: int = SAMPLE, text: str = "text", lang: str = "lang") -> ContextTrees:
    """Context trees from about ``sample`` different texts per language, chosen by a hash of the text.

    Copies of a text count once, so they neither crowd out other texts nor weigh more. Null labels
    and null or empty texts teach nothing; a language without other texts is not learned. What
    reaches the driver are counts of the sample.
    """
    known = labelled.where(F.col(lang).isNotNull() & (F.col(text) != "")) \
        .select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    texts = sample_by(known, F.col("lang"), F.col("text"), sample, copies=True).distinct()
    counts = texts.mapInArrow(_grams, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(counts["lang"]).to_pylist())
    place = {name: i for i, name in enumerate(languages)}
    return ContextTrees(languages, counts["gram"].to_numpy(), np.array([place[x] for x in counts["lang"].to_pylist()], np.int64),
                        counts["n"].to_numpy().astype(np.float64))


def predict_language(text: Column, trees) -> Column:
    """struct<lang, score> of a text column; ``trees`` is a broadcast of ContextTrees.

    Text that is null or has no letter gets the language ``und`` and score 0. Of languages with
    equal code lengths, the first in alphabetical order wins. Repeated rows are scored alike.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = trees.value.score(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(text)


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language and its score; one third is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", held_out("doc_id", 3, 1))
    trees = spark.sparkContext.broadcast(learn_languages(documents.where("not held_out")))
    out = documents.select("doc_id", "held_out", predict_language(F.col("text"), trees).alias("p"))
    return out.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
