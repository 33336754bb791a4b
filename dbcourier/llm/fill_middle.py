"""Fill-in-the-middle transformation: documents cut in three and reordered for infilling models.

Texts are cut between units: whole words of ASCII letters, or single other characters. A batch
of texts is indexed once, as a wavelet matrix over the classes of its bytes. Ranks of classes
add up to the number of units, or of characters, before any position, so both cuts of all
texts are found by bisection on ranks, without a list of units.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_FROM = 90  # of 100 documents, those from here on stay as they are
SUFFIX_FIRST = 20  # of 100 others, so many begin with the suffix

# Classes of UTF-8 bytes: a letter inside a word, the first letter of a word, a later byte of
# a character, and the first byte of any other character.
INSIDE, WORD, TAIL, OTHER = range(4)
CLASS_BITS = 2


class WaveletMatrix:
    """Counts of a symbol before any position, from one bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.planes = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:-(-len(symbols) // 8)] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.planes.append((bit, packed, before, len(symbols) - before[-1]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` symbols are ``symbol``."""
        start, end = np.zeros_like(at), at
        for bit, packed, before, zeros in self.planes:
            ones = [before[p >> 6] + np.bitwise_count(packed[p >> 6] & ((np.uint64(1) << (p & 63).astype(np.uint64)) - np.uint64(1)))
                    for p in (start, end)]
            if symbol >> bit & 1:
                start, end = (zeros + n for n in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return end - start


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of texts that begin at ``starts``."""
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[starts[starts < len(data)]] = False
    classes = np.full(len(data), OTHER, np.uint8)
    classes[data & 0xC0 == 0x80] = TAIL
    classes[letter] = WORD
    classes[inside] = INSIDE
    return classes


def find_cuts(texts: pa.Array, draws: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The number of units of each text, and its cuts in characters, in ascending order.

    A cut lies after ``draw % (units + 1)`` units.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    start, end = ends[:-1] - ends[0], ends[1:] - ends[0]
    index = WaveletMatrix(byte_classes(data, start), CLASS_BITS)
    units_before = lambda at: index.rank(WORD, at) + index.rank(OTHER, at)
    first = units_before(start)
    units = units_before(end) - first
    skipped = start - index.rank(TAIL, start)
    cuts = []
    for wanted in np.sort([draw % (units + 1) for draw in draws], axis=0):
        # The last position with no more units before it: where the next unit starts.
        low, high = start, end
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = units_before(middle) - first <= wanted
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        cuts.append(low - index.rank(TAIL, low) - skipped)
    return units, cuts


def _cuts(text: Column, *draws: Column) -> Column:
    @F.arrow_udf("units long, first long, second long")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        units, cuts = find_cuts(texts, [first.to_numpy(), second.to_numpy()])
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (units, *cuts)], ["units", "first", "second"])

    return cut(text, *draws)


def fill_in_middle(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: str = "1",
                   detail: str = "fim") -> DataFrame:
    """``documents`` with ``text`` rearranged for infilling and a new column ``detail``.

    ``detail`` holds units, form, prefix_chars and middle_chars. The form is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``. Plain texts are unchanged:
    a tenth of all, and those that are null, empty or hold a marker. The choices depend on
    the id and the seed alone, so repeated rows agree and reruns repeat them. All rows without
    an id make the same choices.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    cut = _cuts(whole, draw[0], draw[1])
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains(whole, F.lit(marker))
    form = F.when((whole == "") | marked | (draw[2] % 100 >= PLAIN_FROM), "plain") \
        .when(draw[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    cutting = F.when(form != "plain", cut["first"]), F.when(form != "plain", cut["second"] - cut["first"])
    with_detail = documents.select("*", F.struct(
        cut["units"].alias("units"), form.alias("form"), cutting[0].alias("prefix_chars"),
        cutting[1].alias("middle_chars")).alias(detail))
    return with_detail.select(*[_arranged(F.col(text), F.col(detail)).alias(c) if c == text else F.col(f"`{c}`")
                                for c in with_detail.columns])


def _arranged(text: Column, detail: Column) -> Column:
    first, length = detail["prefix_chars"].cast("int"), detail["middle_chars"].cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, first + length + 1))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, first + 1, length))
    return F.when(detail["form"] == "psm", F.concat(prefix, suffix, middle)) \
        .when(detail["form"] == "spm", F.concat(suffix, prefix, middle)).otherwise(text)


def restore_text(arranged: Column, form: Column) -> Column:
    """The text before the transformation. No text that was rearranged holds a marker."""
    def split(whole: Column, marker: Column) -> tuple[Column, Column]:
        at = F.position(marker, whole)
        return F.substr(whole, F.lit(1), at - 1), F.substr(whole, at + F.length(marker))

    _, body = split(arranged, F.when(form == "psm", PREFIX).otherwise(SUFFIX))
    first, rest = split(body, F.when(form == "psm", SUFFIX).otherwise(PREFIX))
    second, middle = split(rest, F.lit(MIDDLE))
    return F.when(form == "psm", F.concat(first, middle, second)) \
        .when(form == "spm", F.concat(second, middle, first)).otherwise(arranged)


def fill_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its units, form and cuts, and digests of the new and the restored text."""
    out = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = lambda text: F.sha2(F.coalesce(text, F.lit("")), 256)
    return out.select("doc_id", F.col("fim.units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
                      digest(F.col("text")).alias("output_sha256"),
                      digest(restore_text(F.col("text"), F.col("fim.form"))).alias("restored_sha256"))
