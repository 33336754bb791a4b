"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space online packing: every partition keeps a fixed number of open windows. A document
goes to the window that it fills best. If it fits none, the fullest window is topped up with
the head of the document and emitted. Windows still open at the end of a partition are merged
with those of other partitions, level by level, until one small partition is left.
"""

from __future__ import annotations

import functools
import os
import string
import struct
import sys
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.session import new_run_dir
from dbcourier.sources.tables import read_table

LENGTH = 2048
OPEN_WINDOWS = 16
MIN_CUT = 8  # a smaller gap is padded rather than filled with so short a piece
MERGE = 32  # partitions whose open windows are merged at the next level
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
CACHED_BYTES = 192 << 20
CACHED_CHARS = 64  # longer pieces hardly ever repeat
ENTRY_BYTES = 100  # what the table needs for an entry besides its text and ids


def _keeps_letters(piece: str) -> bool:
    """Whether composing and lower-casing leave every letter a letter. Of composed letters, only
    the dotted capital I gets a mark of its own in lower case."""
    return piece.isascii() or (unicodedata.is_normalized("NFC", piece) and "İ" not in piece)


class WordIds(dict):
    """The token ids of space-free pieces of text, as little-endian 32-bit bytes.

    The tokenizer never joins tokens over white space, so a text can be encoded piece by piece,
    and short pieces are looked up when they repeat. Letters and the marks after them are encoded apart,
    as the tokenizer splits them too, unless it would turn a letter into several characters. It ignores
    case, so plain letters are looked up in lower case. The table is bounded in bytes and starts anew
    when it is full.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.vocabulary, self.bytes = vocabulary, 0

    def __reduce__(self):
        return WordIds, (self.vocabulary,)

    @functools.cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.vocabulary)

    @functools.cached_property
    def model(self):
        return self.tokenizer.model

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(string.punctuation)
        if word != piece and word.isalpha() and _keeps_letters(word):
            ids = self[word] + self[piece[len(word):]]
        elif word.isascii() and word.isalpha():
            # The tokenizer only lower-cases such a word before its model cuts it.
            ids = self[word.lower()] if not word.islower() else b"".join(
                struct.pack("<I", token.id) for token in self.model.tokenize(word))
        else:
            found = self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(piece) <= CACHED_CHARS:
            self.bytes += sys.getsizeof(piece) + sys.getsizeof(ids) + ENTRY_BYTES
            if self.bytes > CACHED_BYTES:
                self.clear()
                self.bytes = 0
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


class Packer:
    """Places pieces (doc_id, start, ids, doc_tokens) into windows and lists finished rows."""

    def __init__(self, first_sequence: int, length: int, windows: int):
        self.next_sequence, self.length, self.windows = first_sequence, length, windows
        self.open: list[tuple[int, list[tuple]]] = []  # (free tokens, pieces)
        self.rows: list[tuple] = []

    def add(self, doc_id, start: int, ids: bytes, doc_tokens: int) -> None:
        while ids:
            n = len(ids) // 4
            fits = [i for i, (free, _) in enumerate(self.open) if free >= n]
            if n >= self.length:
                self.emit([(doc_id, start, ids[:4 * self.length], doc_tokens)])
                start, ids = start + self.length, ids[4 * self.length:]
            elif fits:
                at = min(fits, key=lambda i: self.open[i][0])
                free, pieces = self.open[at]
                pieces.append((doc_id, start, ids, doc_tokens))
                self.open[at] = free - n, pieces
                if free == n:
                    self.emit(self.open.pop(at)[1])
                return
            elif len(self.open) < self.windows:
                self.open.append((self.length - n, [(doc_id, start, ids, doc_tokens)]))
                return
            else:
                free, pieces = self.open.pop(min(range(len(self.open)), key=lambda i: self.open[i][0]))
                if free >= MIN_CUT:
                    pieces.append((doc_id, start, ids[:4 * free], doc_tokens))
                    start, ids = start + free, ids[4 * free:]
                self.emit(pieces)

    def emit(self, pieces: list[tuple], still_open: bool = False) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, ids, doc_tokens, self.next_sequence, offset, still_open))
            offset += len(ids) // 4
        self.next_sequence += 1

    def finish(self, last: bool) -> None:
        """Hand the open windows on, or on the last level fill them up from each other."""
        if last:
            left, self.open = [piece for _, pieces in self.open for piece in pieces], []
            self.windows = 1
            for piece in left:
                self.add(*piece)
        for _, pieces in self.open:
            self.emit(pieces, not last)


def _schema(doc_id: pa.DataType) -> pa.Schema:
    long = pa.int64()
    return pa.schema([("doc_id", doc_id), ("start", long), ("length", long), ("ids", pa.binary()),
                      ("doc_tokens", long), ("sequence_id", long), ("offset", long), ("open", pa.bool_())])


def _pack(batches: Iterator[pa.RecordBatch], level: int, last: bool, length: int, windows: int,
          words=None, end_id: int = END_ID) -> Iterator[pa.RecordBatch]:
    # Every task numbers its own sequences: level, partition and count in one 64-bit id.
    packer = Packer((level << 56) + (TaskContext.get().partitionId() << 32), length, windows)
    schema, end = None, struct.pack("<I", end_id)
    for batch in batches:
        schema = schema or _schema(batch.schema.field(0).type)
        if words is None:
            for piece in zip(*(column.to_pylist() for column in batch.columns)):
                packer.add(*piece)
        else:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.value.encode(text.as_py()) + end
                packer.add(doc_id, 0, ids, len(ids) // 4)
        yield _taken(packer, schema)
    if schema:
        packer.finish(last)
        yield _taken(packer, schema)


def _taken(packer: Packer, schema: pa.Schema) -> pa.RecordBatch:
    rows, packer.rows = packer.rows, []
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def pack_documents(documents: DataFrame, vocabulary_file: str, length: int = LENGTH,
                   windows: int = OPEN_WINDOWS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents with their place in a sequence and their token ids.

    Columns: doc_id, start (tokens of the document before the piece), length, ids (binary,
    little-endian unsigned 32-bit), doc_tokens, sequence_id and offset. Each document is its
    tokens and one end id, so a null or empty text is the end id alone. Every token is in exactly
    one piece, and repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        words = spark.sparkContext.broadcast(WordIds(file.read()))
    work = new_run_dir(spark, "packing")
    id_type = documents.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    source, level, closed = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), 0, []
    parts = 0
    while True:
        last = parts == 1
        pack = functools.partial(_pack, level=level, last=last, length=length, windows=windows,
                                 words=None if level else words)
        path = f"{work}/level-{level}"
        source.mapInArrow(pack, schema + ", open boolean").write.partitionBy("open").parquet(path)
        written = spark.read.schema(schema + ", open boolean").parquet(path)
        closed.append(written.where("not open").drop("open"))
        left = written.where("open").drop("open")
        # A merging task takes the windows that so many packing tasks leave open.
        parts = -(-left.agg(F.count_distinct("sequence_id")).first()[0] // (MERGE * windows))
        if last or not parts:
            return functools.reduce(DataFrame.union, closed)
        source, level = left.select("doc_id", "start", "ids", "doc_tokens").coalesce(parts), level + 1


def packing_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per piece: its document, place and length, the CRC-32 of its ids, and its sequence."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
