"""Benchmark decontamination: find benchmark passages in documents by multi-pattern search.

The patterns are windows of 13 consecutive words of each benchmark item (a shorter item is one
window). The search follows Wu and Manber over words instead of characters: a shift table,
indexed by the hash of a block of words, tells how far the window can move without missing a
pattern; a shift of 0 selects the patterns whose last block has the same hash, and comparing
the words themselves confirms an occurrence.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.llm.staging import free_name, stored
from dbcourier.sources.tables import read_table

WINDOW = 13
BLOCK = 3
MAX_PATTERN_BYTES = 32 * 1024 ** 2
MIN_SHARE = 20  # a document is contaminated if at least 1 of so many words is hit

# Digits, letters in lower case and all bytes of other scripts; anything else parts words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = "struct<n_words: long, hits: array<int>, items: array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class WindowTable:
    """Shift table and suffix buckets for the windows of one length."""

    def __init__(self, length: int, items: list[tuple[int, list[bytes]]]):
        self.length, self.block = length, min(BLOCK, length)
        self.words = [word for _, words in items for word in words]
        bits = max(12, (4 * len(self.words)).bit_length())
        self.mask = 2 ** bits - 1
        self.shift = bytearray([length - self.block + 1]) * (self.mask + 1)
        hashes, ends, owners, base = [], [], [], 0
        for owner, words in items:
            for end in range(self.block - 1, len(words)):
                h = hash(tuple(words[end - self.block + 1:end + 1]))
                # The first window that this block can belong to ends so many words later.
                self.shift[h & self.mask] = min(self.shift[h & self.mask], max(0, length - 1 - end))
                if end >= length - 1:
                    hashes.append(h)
                    ends.append(base + end)
                    owners.append(owner)
            base += len(words)
        order = np.argsort(np.array(hashes, np.int64), kind="stable")
        self.hashes = np.array(hashes, np.int64)[order]
        self.ends = np.array(ends, np.int64)[order]
        self.owners = np.array(owners, np.int64)[order]

    def find(self, words: list[bytes]):
        """(end, owner) of every window of ``words`` that equals a pattern."""
        length, block, shift, mask = self.length, self.block, self.shift, self.mask
        end, last = length - 1, len(words)
        while end < last:
            h = hash(tuple(words[end - block + 1:end + 1]))
            skip = shift[h & mask]
            if skip:
                end += skip
                continue
            low, high = (np.searchsorted(self.hashes, h, side) for side in ("left", "right"))
            if low < high:
                window = words[end - length + 1:end + 1]
                for at in range(low, high):
                    stop = self.ends[at] + 1
                    if self.words[stop - length:stop] == window:
                        yield end, self.owners[at]
            end += 1


class Patterns:
    """The windows of a list of (item id, text); search tables are built once per process."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int = WINDOW):
        self.items, self.width = items, width

    def __reduce__(self):
        return Patterns, (self.items, self.width)

    @functools.cached_property
    def tables(self) -> list[WindowTable]:
        by_length: dict[int, list[tuple[int, list[bytes]]]] = {}
        for owner, (_, text) in enumerate(self.items):
            if words := words_of(text):
                by_length.setdefault(min(self.width, len(words)), []).append((owner, words))
        return [WindowTable(length, items) for length, items in by_length.items()]

    def search(self, text: str | None) -> dict:
        """The number of words, the positions of those in a pattern, and the items found."""
        words = words_of(text)
        hit, owners = bytearray(len(words)), set()
        for table in self.tables:
            for end, owner in table.find(words):
                hit[end - table.length + 1:end + 1] = b"\1" * table.length
                owners.add(owner)
        items = sorted({self.items[o][0] for o in owners if self.items[o][0] is not None})
        return {"n_words": len(words), "hits": np.flatnonzero(np.frombuffer(hit, np.int8)),
                "items": items}


def _search(patterns) -> Column:
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        found = [patterns.value.search(text.as_py()) for text in texts]
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())),
                                          ("items", pa.list_(pa.string()))]))

    return search


def pattern_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text",
                   max_bytes: int = MAX_PATTERN_BYTES) -> list[DataFrame]:
    """The benchmark's different (id, text) rows in parts of about ``max_bytes`` of text each.

    The size is measured first; a larger benchmark becomes more parts, of which the driver and
    the executors hold one at a time.
    """
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, -(-size // max_bytes))
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).distinct()
    part = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    return [items.where(part == i) for i in range(blocks)]


def mark_contamination(documents: DataFrame, benchmark: DataFrame, found: str = "found", text: str = "text",
                       max_bytes: int = MAX_PATTERN_BYTES) -> DataFrame:
    """``documents`` with a column ``found`` (n_words, hits, items).

    ``hits`` are the positions of the words in benchmark passages, and ``items`` the ids of the
    benchmark items with a window in the text, sorted as strings. A null or empty text has
    no words; items without words match nothing, and an item without an id counts for hits
    only. All rows and columns of ``documents`` are kept.
    """
    spark = documents.sparkSession

    def patterns(block: DataFrame):
        return spark.sparkContext.broadcast(Patterns([tuple(row) for row in block.toLocalIterator()]))

    blocks = pattern_blocks(benchmark, max_bytes=max_bytes)
    if len(blocks) == 1:
        return documents.withColumn(found, _search(patterns(blocks[0]))(F.col(text)))
    # One pass per block, written before the next block is fetched. Two hashes name a row; equal
    # rows have equal hits, and after the first pass only rows with hits are written.
    columns = [F.col(f"`{c}`") for c in documents.columns]
    first, second = free_name(documents, "row_hash"), free_name(documents, "row_check")
    keyed = documents.withColumns({first: F.xxhash64(*columns), second: F.hash(*columns)})
    written = []
    for block in blocks:
        table = patterns(block)
        hits = keyed.select(first, second, _search(table)(F.col(text)).alias("f")).select(first, second, "f.*")
        written.append(stored(hits.where(F.size("hits") > 0) if written else hits, "contamination"))
        table.destroy()
    united = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
    hits = functools.reduce(DataFrame.union, written).groupBy(first, second) \
        .agg(F.max("n_words").alias("n_words"), united("hits"), united("items"))
    return keyed.join(hits.select(first, second, F.struct("n_words", "hits", "items").alias(found)), [first, second], "left") \
        .select(*columns, found)


def contaminated(found: str = "found", min_share: int = MIN_SHARE) -> Column:
    """Whether at least one word in ``min_share`` lies in a benchmark passage."""
    n_hit = F.size(f"{found}.hits")
    return (n_hit > 0) & (min_share * n_hit >= F.col(f"{found}.n_words"))


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words in benchmark passages, the items found and the verdict."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = mark_contamination(documents, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "found.n_words", F.size("found.hits").cast("long").alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
