"""Removal of passages that repeat earlier text, word window by word window.

Every window of ``width`` words is assigned to a cell of a count-min sketch. The cell is the hash
of the window's least short phrase, so neighbouring windows share cells and equal windows always
do: a cell counts at least as often as each of its windows occurs. Every batch of documents sums
up its own sketch, as (cell, count) rows, and the sketches are merged by adding them. The sketch
is spread over the cluster and grows with the corpus; it is never broadcast.

Only windows in cells that were counted twice are looked at again. They are grouped exactly, by
128-bit hashes, to find the first document of each. The rest cannot have been repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.llm.shingles import mix
from dbcourier.llm.staging import free_name
from dbcourier.sources.tables import read_table

WIDTH = 20
PIECE = 1 << 20  # bytes of a text that are split into words at once
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def split_words(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size. ASCII white space separates words."""
    data, start = (text or "").encode("utf-8", "replace"), 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        yield data[start:end].split()
        start = end


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word; the same on every machine."""
    parts = [pd.util.hash_array(np.array(words, object), categorize=False) for words in split_words(text) if words]
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def run_hashes(words: np.ndarray, width: int, factor: np.uint64 = _FACTORS[0]) -> np.ndarray:
    """One hash for each run of ``width`` words."""
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = out * factor + words[i:len(out) + i]
    return mix(out)


def window_cells(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All phrases' cells, and for every window the place of its cell among them.

    A window takes the least of its phrases, the first if several are equal. Equal windows thus
    take equal phrases at the same distance from their starts.
    """
    phrases = run_hashes(words, (width + 1) // 2).view(np.int64)
    span = width - (width + 1) // 2 + 1
    return phrases, sliding_window_view(phrases, span).argmin(axis=1) + np.arange(len(words) - width + 1)


def _document_cells(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for text in texts:
        words = word_hashes(text.as_py())
        if len(words) >= width:
            phrases, chosen = window_cells(words, width)
            yield phrases[np.unique(chosen)]
        else:
            yield np.empty(0, np.int64)


def sketch(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """(cell, n): the merged sketch of the windows of (place, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(_document_cells(batch.column("text"), width))
            cells, n = np.unique(np.concatenate(parts or [np.empty(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n.astype(np.int64))], ["cell", "n"])

    return documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))


def _repeated_cells(documents: DataFrame, width: int) -> DataFrame:
    """(place, cells): per document, its cells that were counted more than once."""
    def list_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(cells) for cells in _document_cells(batch.column("text"), width)]
            place = np.repeat(batch.column("place").to_numpy(), [len(p) for p in parts])
            cells = np.concatenate(parts or [np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int64()), pa.array(cells)], ["place", "cell"])

    owned = documents.mapInArrow(list_cells, "place long, cell long")
    return owned.join(sketch(documents, width).where("n > 1").select("cell"), "cell", "left_semi") \
        .groupBy("place").agg(F.collect_set("cell").alias("cells"))


def _suspects(words: np.ndarray, cells: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows in the given cells, and two hashes of each window."""
    phrases, chosen = window_cells(words, width)
    starts = np.flatnonzero(np.isin(phrases, cells)[chosen])
    return starts, *(run_hashes(words, width, factor)[starts].view(np.int64) for factor in _FACTORS)


def _first_places(marked: DataFrame, columns: list[str], width: int) -> DataFrame:
    """(place, firsts): per document, the suspected windows that no earlier document holds.

    ``columns`` names the place, the text and the repeated cells. ``marked`` is read with all its
    columns, so its shuffle also serves the final step.
    """
    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, text, cells in zip(*(batch.column(c) for c in columns)):
                if not cells.is_valid:
                    continue
                _, a, b = _suspects(word_hashes(text.as_py()), cells.values.to_numpy(), width)
                _, once = np.unique(a, return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[once]), pa.array(b[once]), pa.array(np.full(len(once), place.as_py(), np.int64))], ["a", "b", "place"])

    windows = marked.mapInArrow(list_windows, "a long, b long, place long")
    return windows.groupBy("a", "b").agg(F.min("place").alias("place")).groupBy("place").agg(F.collect_list("a").alias("firsts"))


def _kept(text: Column, cells: Column, firsts: Column, width: int) -> Column:
    @F.arrow_udf("n_words long, n_removed long, text string")
    def keep(texts: pa.Array, cells: pa.Array, firsts: pa.Array) -> pa.Array:
        rows = []
        for text, suspected, first in zip(texts, cells, firsts):
            text = text.as_py()
            removed = None
            if suspected.is_valid:
                words = word_hashes(text)
                starts, a, _ = _suspects(words, suspected.values.to_numpy(), width)
                # Of windows that are first in this document, its own later copies go as well.
                fresh = np.zeros(len(a), bool)
                fresh[np.unique(a, return_index=True)[1]] = True
                if first.is_valid:
                    fresh &= np.isin(a, first.values.to_numpy())
                else:
                    fresh[:] = False
                edges = np.zeros(len(words) + 1, np.int64)
                edges[starts[~fresh]] += 1
                edges[starts[~fresh] + width] -= 1
                removed = np.cumsum(edges[:-1]) > 0
            n, kept = 0, []
            for piece in split_words(text):
                kept += piece if removed is None else [w for w, out in zip(piece, removed[n:n + len(piece)]) if not out]
                n += len(piece)
            rows.append((n, n - len(kept), b" ".join(kept).decode()))
        return pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(
            zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "text"])

    return keep(text, cells, firsts)


def drop_repeated_passages(documents: DataFrame, width: int = WIDTH, doc_id: str = "doc_id", text: str = "text",
                           detail: str = "passages") -> DataFrame:
    """``documents`` without the words of windows that also start earlier, and a column ``detail``.

    Earlier means in a document with a smaller id, or before in the same document. ``detail``
    holds n_words and n_removed. All rows stay; their remaining words are joined by single
    spaces, so a null text becomes empty. Ids must be integers. Rows that share an id have
    one place: none of them is earlier than another, so repeated rows lose the same words.
    Documents without an id come last, in the order of a hash of their text.
    """
    place, extra = free_name(documents, "place"), [free_name(documents, c) for c in ("cells", "firsts")]
    last = F.lit(2 ** 62) + F.pmod(F.xxhash64(text), F.lit(2 ** 62))
    placed = documents.withColumn(place, F.coalesce(F.col(doc_id).cast("long"), last))
    cells = _repeated_cells(placed.select(F.col(place).alias("place"), F.col(text).alias("text")), width)
    marked = placed.join(cells.withColumnsRenamed({"place": place, "cells": extra[0]}), place, "left")
    firsts = _first_places(marked, [place, text, extra[0]], width)
    joined = marked.join(firsts.withColumnsRenamed({"place": place, "firsts": extra[1]}), place, "left")
    done = joined.withColumn(detail, _kept(F.col(text), *map(F.col, extra), width))
    return done.select(*[F.col(detail)["text"].alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns],
                       F.struct(f"{detail}.n_words", f"{detail}.n_removed").alias(detail))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words removed as repeats, and the SHA-256 of what stays."""
    out = drop_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("text", 256).alias("kept_sha256"))
