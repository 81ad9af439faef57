"""Personal data found by fixed forms and by contexts learned from them.

E-mail addresses, IP addresses, card numbers and phone numbers of a fixed form
are certain.  They are the seeds of a bootstrap: the words before a seed form
lexical patterns, a pattern is scored by how many of the distinct identifiers it
introduces are known and of one kind, and patterns of high confidence make the
unknown identifiers they introduce known, which in turn scores more patterns.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.tables import bound_batches
from tidewell.sinks.files import stage_table

KINDS = ("email", "ip", "card", "phone")
# Tried only where a run of digits begins, so that long runs stay linear.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# What else may identify a person: seven or more digits, written in groups or not.
NUMBER = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
BEFORE = re.compile(r"[^\W\d_]+|[^\w\s]")
CONTEXT = 60


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def digits_of(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def emails(text: str):
    """``LOCAL+@DOMAIN``, leftmost and non-overlapping, found from each ``@`` so that long runs stay linear."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """Certain personal data by kind and start."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(is_octet, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


def identifiers(text: str | None) -> list[tuple]:
    """Spans ``(kind, start, end, value, near, wide)``: kind is null for what only looks like an identifier.

    ``near`` and ``wide`` are the one and two words (or marks) before the span.
    """
    if not text:
        return []
    spans = fixed_forms(text)
    certain = sorted((start, end) for _, start, end in spans)
    at = 0
    for m in NUMBER.finditer(text):
        while at < len(certain) and certain[at][1] <= m.start():
            at += 1
        if at == len(certain) or certain[at][0] >= m.end():
            spans.append((None, *m.span()))
    out = []
    for kind, start, end in spans:
        words = [w.lower() for w in BEFORE.findall(text, max(0, start - CONTEXT), start)[-2:]]
        value = text[start:end].lower() if kind == "email" else digits_of(text[start:end])
        out.append((kind, start, end, value, words[-1] if words else "", " ".join(words) if len(words) > 1 else ""))
    return out


def learned_kinds(found: DataFrame, rounds: int, min_support: int, min_confidence: float) -> DataFrame:
    """``value, pattern_kind`` of unknown identifiers that confident patterns introduce.

    ``found`` has ``kind, value, near, wide``.  Each round scores the patterns over
    the distinct values they introduce and lets those with ``min_support`` known
    values and ``min_confidence`` share of one kind name the rest.
    """
    edges = found.select("kind", "value", F.explode(F.array_distinct(F.array("near", "wide"))).alias("pattern"))
    edges = stage_table(edges.where("pattern != ''").groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pii-edges")
    known = edges.select("pattern", "value", "kind", F.lit(1.0).alias("weight"))
    named = None
    for _ in range(rounds):
        by_kind = known.groupBy("pattern", "kind").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("n"))
        patterns = by_kind.groupBy("pattern").agg(
            F.sum("n").alias("n"), F.max(F.when(F.col("kind").isNotNull(), F.struct("weight", "kind"))).alias("top"))
        patterns = patterns.where(F.col("top.weight") >= min_support).select(
            "pattern", F.col("top.kind").alias("named"), (F.col("top.weight") / F.col("n")).alias("confidence"))
        patterns = patterns.where(F.col("confidence") >= min_confidence)
        named = edges.where("kind is null").join(patterns, "pattern").groupBy("value").agg(
            F.max(F.struct("confidence", "named")).alias("best"))
        named = stage_table(named.select("value", "best.*"), "pii-named")
        known = edges.join(named, "value", "left").select(
            "pattern", "value", F.coalesce("kind", "named").alias("kind"), F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("confidence")).alias("weight"))
    return named.select("value", F.col("named").alias("pattern_kind"))


def find_personal_data(docs: DataFrame, rounds: int = 3, min_support: int = 8, min_confidence: float = 0.8) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``: ``array<struct<kind, start, end, base>>``.

    Offsets are code points, ends exclusive; spans are ordered by kind (email, ip,
    card, phone), then start.  ``base`` marks those of a fixed form, which the
    learned ones never replace or overlap.  Null and empty texts have no spans;
    repeated rows each get their own.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, found array<struct<kind:string,start:int,end:int,value:string,near:string,wide:string>>"

    def run(frames):
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "found": [identifiers(t) for t in frame["text"]]})

    scanned = docs.select("doc_id", "text").mapInPandas(run, schema).withColumn("row", F.monotonically_increasing_id())
    scanned = stage_table(scanned, "pii-scan")
    each = scanned.select("row", F.explode("found").alias("f")).select("row", "f.*")
    named = learned_kinds(each, rounds, min_support, min_confidence)
    added = each.where("kind is null").join(named, "value").groupBy("row").agg(
        F.collect_list(F.struct(F.col("pattern_kind").alias("kind"), "start", "end", F.lit(False).alias("base"))).alias("added"))
    base = F.transform(F.filter("found", lambda s: s["kind"].isNotNull()),
                       lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(True).alias("base")))
    order = F.array(*map(F.lit, KINDS))
    ranked = F.transform(F.concat(base, F.coalesce("added", F.expr("cast(array() as array<struct<kind:string,start:int,end:int,base:boolean>>)"))),
                         lambda s: F.struct(F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s.alias("span")))
    return scanned.join(added, "row", "left").select("doc_id", F.array_sort(ranked)["span"].alias("spans"))
