"""Grouping of spelling variants: words that differ by one inserted, deleted or replaced letter.

Permuterm rotations: a word is marked with a terminator and rotated so that the edited letter
comes last. All words that agree but for that letter then share the rest of the rotation as a
prefix, so they are neighbours in the sorted rotations. A group holds at most one word per
letter of the alphabet, and the word without the letter. Nothing compares words pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbcourier.llm.line_dedup import UPPER
from dbcourier.llm.staging import stored
from dbcourier.sources.tables import read_table

LETTERS = "A-Za-zÀ-ÿ"
MIN_CHARS = 7
MIN_COUNT = 2
DOMINANCE = 10  # a form occurs at least so many times as often as its variant
END = "$"


def distort(word: Column, doc_id: Column, one_in: int = 31) -> Column:
    """``word``, without one letter in a share of the documents, chosen by a hash of both.

    This plants misspellings with a known origin.
    """
    draw = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word))
    at = (draw % F.length(word)).cast("int")
    shorter = F.concat(F.substr(word, F.lit(1), at), F.substr(word, at + 2))
    return F.when(draw % one_in == 0, shorter).otherwise(word)


def count_words(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                min_count: int = MIN_COUNT, one_in: int = 31) -> DataFrame:
    """(word, n) of all whole texts: runs of letters with A-Z in lower case, after ``distort``."""
    # Shorter runs cannot become words; a longer match always is a whole run.
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))
    words = documents.select(F.col(doc_id).alias("d"), F.explode(runs).alias("run")) \
        .select(distort(F.translate("run", UPPER, UPPER.lower()), F.col("d"), one_in).alias("word"))
    return words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): each word with near words, their number, and the most frequent one.

    ``best`` is (n, word); ties go to the smallest word in code-point order.
    """
    word, size = F.col("word"), F.length("word")
    turned = lambda before, after: F.concat(after, F.lit(END), before)
    upto = lambda i: F.substr(word, F.lit(1), i)
    edited = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        turned(upto(i - 1), F.substr(word, i + 1)).alias("stem"), F.substr(word, i, F.lit(1)).alias("letter")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        turned(upto(i), F.substr(word, i + 1)).alias("stem"), F.lit("").alias("letter")))
    turns = words.select(F.explode(F.concat(edited, whole)).alias("r"), "n").select("r.stem", "r.letter", "n")
    # Only the stem, the letter and the count are shuffled; the word follows from them.
    parts = F.split("stem", r"\$")
    turns = turns.repartition("stem").select("stem", "letter", F.struct(
        (-F.col("n")).alias("less"), F.concat(parts[1], "letter", parts[0]).alias("word")).alias("rank"))

    group = Window.partitionBy("stem")
    ranked = group.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # A letter next to its like can be inserted on either side. Such a pair shares two stems,
    # and counts only where the letter differs from the one before it.
    repeats = F.col("letter") == F.substr("stem", F.lit(-1))
    deleted, is_whole = F.col("letter") != "", F.col("letter") == ""
    scanned = turns.select(
        "rank", F.count(F.lit(1)).over(ranked).alias("size"), F.first("rank").over(ranked).alias("first"),
        F.nth_value("rank", 2).over(ranked).alias("second"), deleted.alias("deleted"), repeats.alias("repeats"),
        F.max(is_whole).over(ranked).alias("has_whole"), F.max(deleted & repeats).over(ranked).alias("has_repeat"))
    twice = F.when(F.col("deleted"), F.col("repeats") & F.col("has_whole")).otherwise(F.col("has_repeat"))
    near = scanned.where("size > 1").select(
        F.col("rank.word").alias("word"), (F.col("size") - 1 - twice.cast("int")).alias("n_near"),
        F.when(F.col("first") == F.col("rank"), F.col("second")).otherwise(F.col("first")).alias("best"))
    best = F.min("best")
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.struct(
        (-best["less"]).alias("n"), best["word"].alias("word")).alias("best"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for all rows of (word, form): the last word reached by following forms.

    Each step doubles the length of the path followed. Paths are short, as the counts grow
    at least tenfold with every form.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """Every row of (word, n) with its form, its root, and its near words.

    Columns: word, form, root, n, n_near, form_n. The form is the most frequent near word if it
    is at least ``dominance`` times as frequent as the word. The root ends the path of forms; a
    word without a form is its own root. Words must be distinct and free of the terminator.
    """
    with_near = stored(words.join(near_words(words), "word", "left"), "near-words")
    is_form = F.col("best.n") >= dominance * F.col("n")
    found = with_near.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n",
                             F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                             F.when(is_form, F.col("best.n")).alias("form_n"))
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word of seven letters or more: its usual form, root and near words."""
    return group_variants(stored(count_words(read_table(spark, tables_dir, "documents")), "words"))
