"""Secret scanning with multipart credential linking.

Strong findings (assigned passwords and tokens, cloud access keys, long hex strings) stand on
their own. Weak candidates are reported only in company: a secret-looking value counts if an
access identifier or an endpoint lies within the same scope, and so do those parts. The parts
meet in an interval join: positions are dealt into buckets of the scope's reach.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dbcourier.llm.staging import stored
from dbcourier.sources.tables import read_table

REACH = 200  # characters between the parts of one credential
KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
STRONG = 3  # the first kinds stand on their own

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_KEYWORDS = "password", "passwd", "secret", "token", "api"
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Parts that mean little alone: names of accounts and keys, short or unusually named secrets,
# and addresses of services.
_IDENTIFIER = re.compile(r"""\b(?:user(?:name|_id)?|login|account|client_id|(?:access_)?key_id)["']?\x20?[:=]\x20?["']?([\w.@+-]{3,})""",
                         re.ASCII | re.IGNORECASE)
_SECRET = re.compile(r"""\b(?:password|passwd|pass|pwd|secret|token|api_?key|private_key|credentials?)["']?\x20?[:=]\x20?["']?([^\s"'<>,;]{4,})""",
                     re.ASCII | re.IGNORECASE)
_ENDPOINT = re.compile(r"""\b(?:https?|ftp|ssh|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|\b(?:host(?:name)?|server|endpoint)["']?\x20?[:=]\x20?["']?([\w.:-]{3,})""",
                       re.ASCII | re.IGNORECASE)

SPANS = "array<struct<kind: int, start: long, end: long>>"


def find_parts(text: str | None) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all strong findings and weak candidates, ends exclusive."""
    text, found = text or "", []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(1, *m.span()) for m in _ACCESS.finditer(text)]
    found += [(2, *m.span()) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        strong = [span[1:] for span in found]
        for kind, pattern in ((3, _IDENTIFIER), (4, _SECRET), (5, _ENDPOINT)):
            found += [(kind, *m.span()) for m in pattern.finditer(text)
                      if not any(start < m.end() and m.start() < end for start, end in strong)]
    return found


def _parts(text: Column) -> Column:
    @F.arrow_udf(SPANS)
    def parts(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array([[dict(zip(("kind", "start", "end"), part)) for part in find_parts(t.as_py())] for t in texts],
                        pa.list_(kind))

    return parts(text)


def link_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """Weak parts (row, kind, start, end) with a complementary part at most ``reach`` away.

    A secret part needs an identifier or an endpoint, and those need a secret. Assigned values
    and long hex strings serve as secrets, access keys as identifiers.
    """
    secret = F.col("kind").isin(0, 2, 4)
    bucket = lambda position: F.floor(position / reach)
    # A secret lies in the bucket of its start. The other parts go to every bucket in which a
    # secret close enough could start, so each bucket holds only parts of one neighbourhood;
    # secrets longer than the reach are entered at every bucket that they cover.
    secrets = parts.where(secret).select("row", F.explode(F.sequence(bucket(F.col("start")), bucket(F.col("end")))).alias("bucket"),
                                         F.struct("kind", "start", "end").alias("s"))
    others = parts.where(~secret).select("row", F.explode(F.sequence(
        bucket(F.greatest(F.col("start") - reach, F.lit(0))), bucket(F.col("end") + reach))).alias("bucket"),
        F.struct("kind", "start", "end").alias("o"))
    near = (F.col("s.start") <= F.col("o.end") + reach) & (F.col("o.start") <= F.col("s.end") + reach)
    pairs = secrets.join(others, ["row", "bucket"]).where(near)
    return pairs.select("row", F.explode(F.array("s", "o")).alias("part")).where(F.col("part.kind") >= STRONG).distinct()


def scan_secrets(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """(doc_id, spans) for every row; a span is (kind, start, end) in characters, end exclusive.

    Spans are sorted by start, then kind (an index of ``KINDS``). A null or empty text has
    none. Repeated rows are scanned as documents of their own.
    """
    found = stored(documents.select(F.col(doc_id).alias("doc_id"), _parts(F.col(text)).alias("parts"))
                   .withColumn("row", F.monotonically_increasing_id()), "secret-parts")
    weak = found.where(F.exists("parts", lambda p: p["kind"] >= STRONG))
    linked = link_parts(weak.select("row", F.explode("parts").alias("p")).select("row", "p.*"), reach) \
        .groupBy("row").agg(F.collect_list("part").alias("linked"))
    strong = F.filter("parts", lambda p: p["kind"] < STRONG)
    spans = F.concat(strong, F.coalesce("linked", F.array().cast(SPANS)))
    in_order = F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))),
                           lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(linked, "row", "left").select("doc_id", in_order.alias("spans"))


def span_text(spans: Column, kinds: list[str]) -> Column:
    """kind:start:end of all spans, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: strong findings by kind with their digest, and all reported spans."""
    out = scan_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    strong = F.filter("spans", lambda s: s["kind"] < STRONG)
    return out.select("doc_id", *[count(i).alias(f"n_{KINDS[i]}") for i in range(STRONG)],
                      F.sha2(span_text(strong, KINDS), 256).alias("base_sha256"), span_text(F.col("spans"), KINDS).alias("spans"))
