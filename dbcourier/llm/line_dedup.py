"""Removal of lines that many documents share, with levelled sorted runs of line counts.

The runs work like the levels of a log-structured table. Each batch of documents is counted
once per line key, merge-anti-joined with the lines that the runs already know to be common,
and written as a sorted run of its own. When a level holds ``fan_in`` runs, they are merged
into one run of the next level. Everything is DataFrame code: line keys are hashed twice with
64-bit hashes, counted with a map-side step, and never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.llm.staging import free_name, stored
from dbcourier.session import new_run_dir
from dbcourier.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COMMON_AT = 10
HASHES = ["line_a", "line_b"]


def line_keys(text: Column) -> Column:
    """The key of every line: white space stripped at both ends, A-Z in lower case.

    Null or empty text is one empty line. ``lower`` is the fast way for plain ASCII; other
    texts take ``translate``, which leaves letters outside A-Z alone.
    """
    text = F.coalesce(text, F.lit(""))
    folded = F.when(F.octet_length(text) == F.length(text), F.lower(text)) \
        .otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.transform(F.split(folded, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def _hashed(key: Column) -> list[Column]:
    # Two hashes with independent seeds: 128 bits tell any two lines of a corpus apart.
    return [F.xxhash64(key).alias(HASHES[0]), F.xxhash64(F.lit(1), key).alias(HASHES[1])]


class LineRuns:
    """Sorted runs of (line hash, number of documents) in levels below ``folder``.

    A line is common once ``common_at`` documents hold its key and the key has at least
    ``min_chars`` characters. Batches must not share documents.
    """

    def __init__(self, spark: SparkSession, folder: str, common_at: int = COMMON_AT,
                 min_chars: int = 1, fan_in: int = 4):
        self.spark, self.folder = spark, folder
        self.common_at, self.min_chars, self.fan_in = common_at, min_chars, fan_in
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def add(self, documents: DataFrame, text: str = "text") -> None:
        """Count one batch of documents and add its run, then compact full levels."""
        counts = (documents.select(F.explode(F.array_distinct(line_keys(F.col(text)))).alias("key"))
                  .where(F.length("key") >= self.min_chars)
                  .groupBy(*_hashed(F.col("key"))).agg(F.count(F.lit(1)).alias("n_docs")))
        if any(self.levels):
            counts = counts.join(self._settled(), HASHES, "left_anti")
        self._write(counts, 0)
        level = 0
        while level < len(self.levels):
            if len(self.levels[level]) >= self.fan_in:
                merged = self._summed(self.levels[level])
                self.levels[level] = []
                self._write(merged, level + 1)
            level += 1

    def common(self) -> DataFrame:
        """The hashes of all common lines, as a written table of known size."""
        runs = [path for level in self.levels for path in level]
        counts = self._read(runs) if len(runs) == 1 else self._summed(runs)
        return stored(counts.where(F.col("n_docs") >= self.common_at).select(HASHES), "common-lines")

    def _settled(self) -> DataFrame:
        # A count that reaches the threshold within one run needs no further counting. The
        # filter is pushed into the scan, so a batch meets few rows of the older runs.
        runs = [path for level in self.levels for path in level]
        return self._read(runs).where(F.col("n_docs") >= self.common_at).select(HASHES)

    def _summed(self, runs: list[str]) -> DataFrame:
        return self._read(runs).groupBy(HASHES).agg(F.sum("n_docs").alias("n_docs"))

    def _read(self, runs: list[str]) -> DataFrame:
        return self.spark.read.schema("line_a long, line_b long, n_docs long").parquet(*runs)

    def _write(self, counts: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        path = f"{self.folder}/level-{level}-run-{self._written}"
        self._written += 1
        counts.sortWithinPartitions(HASHES).write.parquet(path)
        self.levels[level].append(path)


def drop_lines(documents: DataFrame, common: DataFrame, text: str = "text", min_chars: int = 1,
               detail: str | None = None) -> DataFrame:
    """``documents`` with every common line removed from ``text``; the other lines stay.

    ``detail`` names an extra column for (n_lines, n_dropped). All rows and columns are kept.
    A text that loses every line becomes empty. A null text stays null when no ``detail`` is
    asked for and counts as one empty line.
    """
    row, drop = free_name(documents, "row_hash"), free_name(documents, "drop_at")
    # The row hash only has to bring a row and its own line numbers together. It covers all
    # columns, so copies of one text spread over the partitions.
    marked = documents.withColumn(row, F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns]))
    lines = marked.select(F.col(row).alias("row"), F.posexplode(line_keys(F.col(text))).alias("at", "key"))
    found = (lines.where(F.length("key") >= min_chars).select("row", "at", *_hashed(F.col("key")))
             .join(common, HASHES, "left_semi")
             .groupBy("row").agg(F.sort_array(F.collect_set("at")).alias(drop))
             .withColumnRenamed("row", row))
    joined = marked.join(found, row, "left")

    def without(lines: Column) -> Column:
        # The kept lines lie in the gaps between the dropped ones.
        starts = F.concat(F.array(F.lit(0)), F.transform(drop, lambda at: at + 1))
        ends = F.concat(F.col(drop), F.array(F.size(lines)))
        gaps = F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))
        return F.array_join(F.flatten(gaps), "\n")

    whole = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    kept = F.when(F.col(drop).isNull(), F.col(text)) \
        .otherwise(F.transform(F.array(whole), without)[0])
    columns = [kept.alias(c) if c == text else F.col(f"`{c}`") for c in documents.columns]
    if detail:
        columns.append(F.struct(
            F.size(whole).cast("long").alias("n_lines"),
            F.coalesce(F.size(drop), F.lit(0)).cast("long").alias("n_dropped")).alias(detail))
    return joined.select(*columns)


def dedup_lines(documents: DataFrame, common_at: int = COMMON_AT, min_chars: int = 1,
                batches: int = 4, text: str = "text", detail: str | None = None) -> DataFrame:
    """Remove from every document the lines whose key ``common_at`` documents share.

    Documents read from files are counted in ``batches`` of whole files, so each file is read
    once for counting; other frames are one batch. Repeated rows count as documents of their
    own. An empty table gives an empty table.
    """
    spark = documents.sparkSession
    runs = LineRuns(spark, new_run_dir(spark, "line-runs"), common_at, min_chars)
    for batch in _file_batches(documents, batches):
        runs.add(batch, text)
    return drop_lines(documents, runs.common(), text, min_chars, detail)


def _file_batches(documents: DataFrame, batches: int) -> list[DataFrame]:
    if len(documents.inputFiles()) < 2:
        return [documents]
    part = F.pmod(F.xxhash64(F.col("_metadata.file_path")), F.lit(batches))
    return [documents.where(part == i) for i in range(batches)]


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, the lines dropped as common, and the SHA-256 of what stays."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = dedup_lines(documents, detail="lines")
    return out.select("doc_id", "lines.n_lines", "lines.n_dropped",
                      F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
