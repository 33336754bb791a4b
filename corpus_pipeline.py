"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, tables_dir) and returns a DataFrame. All but the last
return the columns of the documents table, so stages can be run and inspected one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.llm.decontaminate import contaminated, mark_contamination
from dbcourier.llm.line_dedup import dedup_lines
from dbcourier.llm.ngram_join import near_duplicates
from dbcourier.llm.packing import VOCABULARY, pack_documents
from dbcourier.llm.staging import free_name, stored
from dbcourier.llm.toxicity import toxicity_score, train_lexicon
from dbcourier.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents with a toxicity score below 0.5."""
    return docs.where(toxicity_score(F.col("text"), train_lexicon(spark, tables_dir)) < 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the lines that ten or more documents share; every document stays."""
    out = dedup_lines(docs)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least id.

    Of rows that repeat an id one stays. Rows without an id stay, but for exact copies.
    """
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    nameless = free_name(docs, "nameless")
    row = F.when(F.col("doc_id").isNull(), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    return docs.join(others, "doc_id", "left_anti").withColumn(nameless, row) \
        .dropDuplicates(["doc_id", nameless]).select([F.col(f"`{c}`") for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that do not consist of benchmark passages to a twentieth or more."""
    found = free_name(docs, "found")
    marked = mark_contamination(docs, read_table(spark, tables_dir, "benchmark"), found)
    return marked.where(~contaminated(found)).drop(found)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("ngram_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
