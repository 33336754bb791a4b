"""Detection of personal data: candidate spans scored by gradient-boosted trees.

Generators with high recall propose spans, which may overlap. Strict rules (number ranges, the
Luhn check, digit counts) settle the plain cases. Others pass the same checks in a disguise or in
a longer run, such as "name (at) host (dot) com" or a card number that runs into the next number.
Order numbers and the like can pass a check by chance, so boosted trees judge the format and
context of these spans. The trees learn from all candidates that a check confirmed or refuted,
without seeing what the checks compute. A threshold per kind, set on held-out
candidates, selects the spans to add. All steps are DataFrame functions and Spark ML.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from dbcourier.llm.staging import stored
from dbcourier.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
# Other numbers that pass a kind's check by chance, for each one that fails: one in nine for the
# Luhn check; for the other checks as many pass as fail.
BY_CHANCE = {"card": 1 / 9}
PRIOR = 4  # candidates of an even share that each word's share of confirmed ones starts from
CONTEXT = 24  # characters before a candidate that serve as context

# (kind, needed character, pattern). The first of each kind is the strict form; repetitions are
# possessive and matches begin at the start of a run, so that long runs take linear time.
_LOCAL = "[A-Za-z0-9._%+-]"
GENERATORS = [
    ("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    ("card", None, r"[0-9](?:[\x20-]?[0-9]){12,}+"),
    ("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("email", "(", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?\(at\) ?[A-Za-z0-9-]++(?:(?: ?\(dot\) ?|\.| ?\. ?(?=[a-z]))[A-Za-z0-9-]++)++"),
    ("card", None, r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,7}+(?![0-9])"),
    ("phone", "+", r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{1,4}\)?[\x20.-]?[0-9]{2,4}[\x20.-]?[0-9]{3,4}(?![0-9])"),
]
BASE = 4
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# No feature tells a disguised or adjoining span from a plain one, as only plain ones are confirmed.
FEATURES = ["kind", "n_chars", "n_marks", "first", "different", "after_letter", "cue", "word_share"]


def _found(text: Column, needs: str | None, pattern: str) -> Column:
    """All matches as structs: characters since the last match, text around it, and the match."""
    empty = F.array().cast("array<struct<gap: int, before: string, match: string, after: string>>")
    between, matches = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    hits = F.transform(F.array(F.struct(between.alias("b"), matches.alias("m"))), lambda s: F.transform(
        s["m"], lambda match, i: F.struct(
            F.length(s["b"][i]).alias("gap"), F.right(s["b"][i], F.lit(CONTEXT)).alias("before"),
            match.alias("match"), F.left(s["b"][i + 1], F.lit(2)).alias("after"))))[0]
    likely = F.contains(text, F.lit(needs)) if needs else text.rlike("[0-9][0-9 -]{11,}[0-9]")
    return F.when(likely, hits).otherwise(empty)


def _luhn(digits: Column) -> Column:
    """Whether the last of up to 19 digits is the check digit of the others."""
    digits = F.lpad(digits, 19, "0")
    total = F.lit(0)
    for i in range(1, 20):
        digit = F.substring(digits, i, 1).cast("int")
        total = total + (digit if i % 2 else F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))
    return total % 10 == 0


def _undisguised(match: Column) -> Column:
    """The match with "@" and "." for their spelled-out forms, and hyphens for other spaces."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(match, r" ?\(at\) ?", "@"), r" ?(?:\(dot\)|\.) ?", "."), " ", "-")


def find_candidates(documents: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, DataFrame]:
    """All rows as (row, doc_id), and the proposed spans with features and rule verdicts."""
    text = F.coalesce(F.col(text), F.lit(""))
    found = stored(documents.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                                    *[_found(text, needs, pattern).alias(f"g{i}")
                                      for i, (_, needs, pattern) in enumerate(GENERATORS)]), "personal-data")
    spans = reduce(DataFrame.union, [
        found.where(F.size(f"g{i}") > 0).select("row", F.lit(i).alias("generator"), F.lit(KINDS.index(kind)).alias("kind"),
                                                F.posexplode(f"g{i}").alias("at", "c")).select("row", "generator", "kind", "at", "c.*")
        for i, (kind, _, _) in enumerate(GENERATORS)])
    passed = Window.partitionBy("row", "generator").orderBy("at")
    spans = spans.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(passed)) \
        .withColumn("start", F.col("end") - F.length("match"))
    digits = F.regexp_replace("match", "[^0-9]", "")
    spans = spans.withColumn("digits", digits).withColumn("plain", _undisguised(F.col("match")))
    n = F.length("digits")
    number = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    spans = spans.select(
        "row", "generator", F.col("kind").cast("double").alias("kind"), "start", "end", n.alias("n_digits"),
        F.xxhash64("plain").alias("value"), F.xxhash64(F.lower(F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1))).alias("word"),
        F.length("plain").cast("double").alias("n_chars"),
        F.coalesce(F.substring("digits", 1, 1).try_cast("double"), F.lit(-1.0)).alias("first"),
        F.length(F.regexp_replace("plain", "[^().-]", "")).cast("double").alias("n_marks"),
        number((F.col("kind") == 2) & (n <= 19) & _luhn(F.col("digits"))).alias("luhn"),
        number(F.col("match").rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")).alias("valid_parts"),
        number(F.col("plain").rlike(r"@.*\.[A-Za-z][A-Za-z0-9-]*[A-Za-z0-9]$")).alias("domain"),
        F.size(F.array_distinct(F.split(F.col("digits"), ""))).cast("double").alias("different"),
        number(F.col("before").rlike(r"\p{L}$")).alias("after_letter"),
        number(F.lower("before").rlike("mail|contact|phone|tel|call|fax|mobile|card|visa|pay|address|host|ip")).alias("cue"))
    valid = (F.when(F.col("kind") == 1, F.col("valid_parts") == 1)
             .when(F.col("kind") == 2, F.col("n_digits").between(13, 19) & (F.col("luhn") == 1))
             .when(F.col("kind") == 3, F.col("n_digits").between(9, 15))
             .otherwise((F.col("generator") < BASE) | (F.col("domain") == 1)))
    # Too long a run may hold a number of its own, so its length refutes nothing.
    refuted = ~F.col("valid") & (F.when(F.col("kind") == 2, F.col("n_digits") <= 19).when(F.col("kind") == 3, F.col("n_digits") < 9).otherwise(True))
    return found.select("row", "doc_id"), stored(spans.withColumn("valid", valid).withColumn("refuted", refuted).withColumn(
        "base", (F.col("generator") < BASE) & F.col("valid")), "candidates")


def _thresholds(judged: list[Row]) -> dict[int, int]:
    """Per kind, the lowest score from which on most spans that pass the check are real.

    ``judged`` counts held-out candidates by kind and score: ``right`` were confirmed, some of
    them by chance, and ``wrong`` refuted.
    """
    best = {}
    for kind in {int(row["kind"]) for row in judged}:
        gain, most, best[kind] = 0.0, 0.0, 101
        for row in sorted((r for r in judged if r["kind"] == kind), key=lambda r: -r["score"]):
            gain += row["right"] - 2 * row["wrong"] * BY_CHANCE.get(KINDS[kind], 1)
            if gain >= most:
                most, best[kind] = gain, row["score"]
    return best


def _accepted(spans: DataFrame) -> DataFrame:
    """Valid spans beside the confirmed ones that the trees accept.

    A third of the examples tells how often each preceding word goes with a confirmed span, a
    third grows the trees and a third sets the thresholds; copies of a span stay together. A kind
    that lacks confirmed or refuted examples in a third has nothing to learn from, so its check
    alone decides. Examples that look alike are counted and weigh as many.
    """
    open_spans = spans.where("valid and not base")
    examples = spans.where("base or refuted").withColumn("label", F.col("base").cast("double")) \
        .withColumn("part", F.pmod("value", F.lit(3)))
    examples = stored(examples.select("kind", "word", "label", "part", *FEATURES[1:-1]), "examples")
    seen = examples.groupBy("kind").agg(F.count_distinct("label", "part").alias("n")).where("n = 6").collect()
    taught = F.col("kind").isin([row["kind"] for row in seen])
    if not seen:
        return open_spans
    examples = examples.where(taught)
    words = stored(examples.where("part = 0").groupBy("kind", "word").agg(
        ((F.sum("label") + PRIOR / 2) / (F.count(F.lit(1)) + PRIOR)).alias("word_share")), "words")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    shares = lambda rows: rows.join(words, ["kind", "word"], "left").fillna(0.5, ["word_share"])
    alike = lambda part: assembler.transform(shares(examples.where(F.col("part") == part)).groupBy(*FEATURES, "label").agg(
        F.count(F.lit(1)).cast("double").alias("n")))
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=1, weightCol="n").fit(alike(1))
    score = F.floor(vector_to_array("probability")[1] * 100)
    judged = model.transform(alike(2)).groupBy("kind", score.alias("score")) \
        .agg(F.sum(F.col("n") * F.col("label")).alias("right"), F.sum(F.col("n") * (1 - F.col("label"))).alias("wrong")).collect()
    enough = F.lit(False)
    for kind, threshold in _thresholds(judged).items():
        enough = enough | ((F.col("kind") == kind) & (score >= threshold))
    return model.transform(assembler.transform(shares(open_spans))).where(~taught | enough)


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, spans) for every row; a span is (kind, start, end) in characters.

    ``base`` holds the spans that the strict rules confirm, ``spans`` those and the added ones,
    sorted by kind (an index of ``KINDS``), then start; ends are exclusive. An added span never
    overlaps a confirmed one of its kind. A null or empty text has no spans. Repeated rows are
    documents of their own.
    """
    rows, spans = find_candidates(documents, doc_id, text)
    place = F.struct(F.col("kind").cast("int").alias("kind"), F.col("start").cast("long").alias("start"),
                     F.col("end").cast("long").alias("end"))
    base = spans.where("base").groupBy("row").agg(F.sort_array(F.collect_set(place)).alias("base"))
    more = _accepted(spans).groupBy("row").agg(F.collect_set(place).alias("more"))
    none = F.array().cast("array<struct<kind: int, start: long, end: long>>")
    out = rows.join(base, "row", "left").join(more, "row", "left") \
        .select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("more", none).alias("more"))
    free = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["kind"] == m["kind"]) & (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return out.select("doc_id", "base", F.sort_array(F.concat("base", free)).alias("spans"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: confirmed spans by kind with their digest, and all spans to redact."""
    out = find_personal_data(read_table(spark, tables_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return out.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
                      F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
