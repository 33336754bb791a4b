"""Near duplicates: documents whose word shingle sets have a Jaccard similarity of 80 % or more.

1. Texts with the same shingle set become one class, so copies cost one row each.
2. MinHash band keys bring similar classes together, more keys for a lower threshold. Two classes
   at exactly the threshold share no key with probability 1e-9 at most, more similar ones with less.
3. Every class is first compared with the least class it shares a key with, then, if still
   needed, with the first and last class of each of its keys. In most groups of copies these few
   comparisons already connect everything.
4. Keys whose classes are still in several components are compared in tiles. A tile holds
   classes of neighbouring size bands, as sets of very different sizes cannot be similar. Bit
   counts of hashed bitmaps bound the overlap from above; only pairs that pass are intersected
   exactly, as sorted arrays. Large tiles are split, and every pair of parts is compared.
5. Links become components by repeated joins.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.llm import shingles as sh
from dbcourier.llm.components import connected_components
from dbcourier.llm.staging import free_name, stored
from dbcourier.sources.tables import read_table

PERCENT = 80
ROWS, MISSED = 4, 1e-9  # MinHash values per band key, and the chance that a pair at the threshold shares no key
BITS = 2048
TILE_SHINGLES, TILE_SETS = 2_000_000, 4096  # bounds on one side of a tile
BROADCAST_ROWS = 1_000_000  # of 24 bytes


def _bands(percent: int) -> int:
    """Band keys needed at a threshold; above 80 % as many as at 80 %."""
    return math.ceil(math.log(MISSED) / math.log(1 - (min(percent, 80) / 100) ** ROWS))


def _sketch(batches: Iterator[pa.RecordBatch], width: int, bands: int) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, n_shingles, set digest, band keys); the last two null without words."""
    hasher = sh.MinHasher(bands, ROWS)
    for batch in batches:
        sets = [sh.shingle_set(text.as_py(), width) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([sh.set_digest(s) if len(s) else None for s in sets], pa.binary()),
            pa.array([hasher.keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ], ["id", "n_shingles", "class", "keys"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(class, text) to (class, sorted shingle hashes), for texts of that class only."""
    for batch in batches:
        names, out = [], []
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            shingles = sh.shingle_set(text.as_py(), width)
            if len(shingles) and sh.set_digest(shingles) == name:
                names.append(name)
                out.append(shingles.tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(out, pa.binary())],
                                         ["class", "hashes"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, hashes of a, hashes of b) that are similar enough."""
    for batch in batches:
        keep = [_similar(*(np.frombuffer(v.as_buffer(), np.uint64) for v in pair), percent)
                for pair in zip(batch.column(2), batch.column(3))]
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if not sh.similar(len(a), len(b), min(len(a), len(b)), percent):
        return False
    return bool(sh.similar(len(a), len(b), len(np.intersect1d(a, b, assume_unique=True)), percent))


def _compare_tile(table: pa.Table, percent: int) -> pa.Table:
    """Links between components within one tile, each found once.

    Rows of part 0 meet each other and the rows of part 1 (part 1 holds the smaller size band
    or the other half of a split tile). Pairs already connected are not compared again.
    """
    sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["hashes"]]
    root = table["root"].to_pylist()
    part = table["part"].to_numpy()
    inner = bool(table["inner"][0].as_py())
    size = np.array([len(s) for s in sets], np.int64)
    maps = np.array([sh.bitmap(s, BITS) for s in sets])
    names, group = np.unique(np.array(root, object), return_inverse=True)
    found = []
    for i in np.flatnonzero(part == 0):
        other = (group != group[i]) & ((part == 1) | (inner & (np.arange(len(sets)) > i)))
        at = np.flatnonzero(other)
        if len(at):
            bound = sh.overlap_bound(size[i], maps[i], size[at], maps[at])
            for j in at[sh.similar(size[i], size[at], bound, percent)]:
                if group[j] != group[i] and _similar(sets[i], sets[j], percent):
                    found.append((root[i], root[j]))
                    group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([f[0] for f in found], pa.binary()),
                     "b": pa.array([f[1] for f in found], pa.binary())})


def _tile_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components among ``members`` (key, class, root, n), found tile by tile."""
    # Keys that bring the same classes together would only repeat each other's comparisons.
    same = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("class")), F.bit_xor(F.xxhash64(F.lit(1), "class"))]
    keys = members.groupBy("key").agg(*[c.alias(f"c{i}") for i, c in enumerate(same)]) \
        .groupBy("c0", "c1", "c2").agg(F.min("key").alias("key")).select("key")
    # A size band ends where sizes double. Beyond its own band, a set can only be similar to one
    # in the next band, and only if both sizes are close enough to the edge between them.
    band = F.length(F.bin("n")) - 1
    members = stored(members.join(keys, "key", "left_semi").select("key", "class", "root", "n", band.alias("band")), "tiled")
    need = F.greatest(F.sum("n") / TILE_SHINGLES, F.count(F.lit(1)) / TILE_SETS)
    parts = members.groupBy("key", "band").agg(F.ceil(need).alias("parts"))
    salted = members.join(parts, ["key", "band"]).withColumn("mine", F.pmod(F.xxhash64("class"), F.col("parts")))

    def rows(frame: DataFrame, others: str, tile_band: Column, kind: str, low: Column, high: Column,
             part: Column, inner: Column) -> DataFrame:
        # A member meets every part of its own band, or of the neighbouring one.
        return frame.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(others) - 1))).select(
            "key", tile_band.alias("tile_band"), F.lit(kind).alias("kind"), low.alias("low"), high.alias("high"),
            part.alias("part"), inner.alias("inner"), "class", "root")

    mine, other, own = F.col("mine"), F.col("other"), F.col("band")
    neighbour = lambda step, name: parts.select("key", (F.col("band") + step).alias("band"), F.col("parts").alias(name))
    near_floor = F.col("n") * percent <= 100 * F.pow(F.lit(2), own)
    near_top = F.col("n") * 100 >= percent * F.pow(F.lit(2), own + 1)
    tiles = rows(salted, "parts", own, "own", F.least(mine, other), F.greatest(mine, other),
                 F.when(mine <= other, 0).otherwise(1), mine == other)
    tiles = tiles.union(rows(salted.where(near_floor).join(neighbour(1, "below"), ["key", "band"]), "below", own, "next",
                             mine, other, F.lit(0), F.lit(False)))
    tiles = tiles.union(rows(salted.where(near_top).join(neighbour(-1, "above"), ["key", "band"]), "above", own + 1, "next",
                             other, mine, F.lit(1), F.lit(False)))
    tile = ["key", "tile_band", "kind", "low", "high"]
    # Only tiles that hold more than one component are worth fetching the sets for.
    mixed = tiles.groupBy(tile).agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b").select(tile)

    def compare(table: pa.Table) -> pa.Table:
        return _compare_tile(table, percent)

    return tiles.join(mixed, tile, "left_semi").join(sets, "class").groupBy(tile).applyInArrow(compare, "a binary, b binary")


def near_duplicates(documents: DataFrame, percent: int = PERCENT, width: int = sh.WIDTH,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    ``component_id`` is the least id reachable over links of at least ``percent`` similarity.
    It must be 50 or more. A document without words (null, empty or white space) is linked with nothing. Repeated
    rows are copies; null ids are kept and name a component only if it has no other id.
    """
    docs = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketch = functools.partial(_sketch, width=width, bands=_bands(percent))
    sketches = stored(docs.mapInArrow(sketch, sketch_schema(docs)), "sketches")
    worded = sketches.where("class is not null")
    classes = stored(worded.groupBy("class").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"),
                                                 F.first("keys").alias("keys")), "classes")

    # Classes that share a key with another class.
    keyed = classes.select(F.explode("keys").alias("key"), "class")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("key")
    members = stored(keyed.join(shared, "key", "left_semi"), "members")
    wanted = stored(members.select("class").distinct().join(classes.select("class", "id"), "class"), "wanted")
    if wanted.count() <= BROADCAST_ROWS:  # then the texts need not be shuffled
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, docs["id"].eqNullSafe(wanted["id"])).select("class", "text")
    sets = stored(texts.mapInArrow(functools.partial(_sets, width=width), "class binary, hashes binary")
                  .dropDuplicates(["class"]), "shingle-sets")

    leaders = members.groupBy("key").agg(F.min("class").alias("leader"), F.max("class").alias("last"))
    pairs = members.join(leaders, "key").groupBy("class").agg(F.min("leader").alias("leader")) \
        .where("class != leader")
    links = _verified(pairs.toDF("a", "b"), sets, percent)

    # Classes that their least neighbour did not connect try the first and last class of each key.
    labelled = _open_members(members, _followed(links))
    ends = leaders.select("key", F.explode(F.array("leader", "last")).alias("end"))
    ends = ends.join(labelled.select("key", F.col("class").alias("end"), F.col("root").alias("end_root")), ["key", "end"])
    pairs = labelled.join(ends, "key").where("root != end_root").select(F.col("class").alias("a"), F.col("end").alias("b"))
    links = links.union(_verified(pairs.distinct(), sets, percent))

    roots = stored(connected_components(links), "roots")
    open_members = _open_members(members, roots).join(classes.select("class", "n"), "class")
    more = stored(_tile_links(open_members, sets, percent).distinct(), "tile-links")

    named = classes.join(roots, classes["class"] == roots["node"], "left") \
        .select("class", "id", F.coalesce("root", "class").alias("root"))
    if not more.isEmpty():  # these link roots, so only roots need new names
        merged = connected_components(more).toDF("root", "merged")
        named = named.join(merged, "root", "left").select("class", "id", F.coalesce("merged", "root").alias("root"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = named.join(least, "root").select("class", "component_id")
    out = sketches.join(named, "class", "left")
    return out.select(F.col("id").alias(doc_id), "n_shingles",
                      F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _followed(links: DataFrame) -> DataFrame:
    """(node, root) for links (a, b) with one row per a, followed up to four steps.

    That connects most groups. Where it ends early, a few more pairs are compared later.
    """
    for _ in range(2):
        onward = links.select(F.col("a").alias("b"), F.col("b").alias("c"))
        links = links.join(onward, "b", "left").select("a", F.coalesce("c", "b").alias("b"))
    return links.toDF("node", "root")


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, class, root) of the keys whose classes are in several components."""
    labelled = members.join(roots, members["class"] == roots["node"], "left") \
        .select("key", "class", F.coalesce("root", "class").alias("root"))
    split = labelled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")) \
        .where("low != high").select("key")
    return stored(labelled.join(split, "key", "left_semi"), "open-members")


def sketch_schema(docs: DataFrame) -> str:
    return f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, class binary, keys array<long>"


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    a, b = sets.toDF("a", "hashes_a"), sets.toDF("b", "hashes_b")
    return stored(pairs.join(a, "a").join(b, "b").select("a", "b", "hashes_a", "hashes_b")
                  .mapInArrow(functools.partial(_linked, percent=percent), "a binary, b binary"), "pair-links")


def ngram_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the least id of its near-duplicate group."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
