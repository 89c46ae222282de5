"""Personal data in texts, and the terms that give it away.

Identifiers (e-mail addresses, IP addresses, payment cards, phone numbers) are
found by pattern. Each identifier is a protected entity. Other words of the
documents that name it may reveal it as well as the identifier itself does: a
nickname that only ever occurs together with one address, say. How strongly a
term reveals an entity is their pointwise mutual information over the documents
of the corpus, held against the entity's own information content. A term
discloses an entity when it carries at least ``DISCLOSURE`` of that content and
occurs with the entity in at least ``SUPPORT`` different texts; copies of one
text count once. ``sanitise`` puts the name of its kind in place of each
identifier, and ``[term]`` in place of each occurrence of a disclosing term in
the documents that name its entity.

A null text counts as empty. Rows are told apart by key and text: each of several
rows under one key gets the spans of its own text.

Each text is searched once. Texts that name an entity, a small part of a corpus,
are kept beside what was found in them, and later steps read only those.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlsift.llm.batches import bound_batches, slices, text_digest
from urlsift.llm.spans import SPANS
from urlsift.llm.storage import stored

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
SUPPORT = 3
DISCLOSURE = 0.9

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A dotted number can only start where a run of digits does, which saves trying each digit of a long run.
DOTTED = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        free = at + 1  # an address cannot reach back over another @
        if start < at and (domain := DOMAIN.match(text, at)):
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _passes_luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c not in " -"]
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _is_address(dotted: str) -> bool:
    parts = [part.lstrip("0") for part in dotted.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """Identifiers by kind, then place; those of one kind do not overlap."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in DOTTED.finditer(text) if _is_address(m[0])]
    found += [("card", *m.span()) for m in DIGITS.finditer(text) if m.end() - m.start() >= 16 and _passes_luhn(m[0])]
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def words(text: str) -> Iterator[tuple[str, int, int]]:
    """Words outside identifiers, in lower case, with their places."""
    at = 0
    for start, end in [*sorted((s, e) for _, s, e in identifiers(text)), (len(text), len(text))]:
        for m in WORD.finditer(text, at, max(at, start)):
            yield m[0].lower(), *m.span()
        at = max(at, end)


def scan_column(text: str | Column) -> Column:
    """Identifiers of a text, and the entities that they name."""
    @F.arrow_udf(f"struct<spans:{SPANS},entities:array<string>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
                          ("entities", pa.list_(pa.string()))])
        rows = []
        for begin, stop in slices(texts):
            for text in texts[begin:stop].to_pylist():
                found = identifiers(text or "")
                rows.append({"spans": [dict(zip(("kind", "start", "end"), span)) for span in found],
                             "entities": sorted({f"{k}:{text[s:e].lower()}" for k, s, e in found})})
        return pa.array(rows, kind)

    return scan(text)


def terms_column(text: str | Column) -> Column:
    """The different words of a text outside its identifiers."""
    @F.arrow_udf("array<string>")
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({word for word, _, _ in words(text.as_py() or "")}) for text in texts], pa.list_(pa.string()))

    return terms(text)


def places_column(text: str | Column, terms: str | Column) -> Column:
    """Spans of every occurrence of the given terms."""
    @F.arrow_udf(SPANS)
    def places(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = []
        for text, each in zip(texts, wanted):
            each = set(each.as_py())
            rows.append([{"kind": TERM, "start": s, "end": e} for word, s, e in words(text.as_py() or "") if word in each])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return places(text, terms)


def _disclosing(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(entity, term): the terms that disclose an entity, from whole documents."""
    total = found.count()
    named = (found.where(F.size("entities") > 0).groupBy("copy")
             .agg(F.count("*").alias("copies"), F.first("entities").alias("entities")))
    named = named.select("copy", "copies", F.explode("entities").alias("entity"))
    entities = (named.groupBy("entity").agg(F.sum("copies").alias("entity_docs"), F.count("*").alias("texts"))
                .where((F.col("texts") >= SUPPORT) & (F.col("entity_docs") < total)).drop("texts"))
    named = stored(named.join(entities, "entity"), "recurring-entities")
    terms = (found.join(named.select("copy").distinct(), "copy", "left_semi")
             .select("copy", F.explode(terms_column("text")).alias("term")).distinct())
    split = F.array_distinct(F.split(F.lower("text"), "[^\\p{L}]+"))
    term_docs = texts.select(F.explode(split).alias("term")).groupBy("term").agg(F.count("*").alias("term_docs")).where(F.col("term_docs") >= SUPPORT)
    content = -F.log2(F.col("entity_docs") / total)

    def discloses(together: Column) -> Column:
        return F.log2(together * float(total) / F.col("entity_docs") / F.col("term_docs")) >= DISCLOSURE * content

    # A term too common to disclose an entity, even if it were in all of its documents, is not counted with it.
    return (terms.join(term_docs, "term").join(named, "copy").where(discloses(F.col("entity_docs")))
            .groupBy("entity", "term", "entity_docs", "term_docs").agg(F.count("*").alias("texts"), F.sum("copies").alias("together"))
            .where((F.col("texts") >= SUPPORT) & discloses(F.col("together"))).select("entity", "term"))


def find(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per document: its key, ``copy`` (a digest of its text) and ``spans``, the identifiers and disclosing terms in it."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    found = texts.select("key", "text", scan_column("text").alias("found")).select(
        "key", text_digest("text").alias("copy"), "found.*", F.when(F.size("found.entities") > 0, F.col("text")).alias("text"))
    found = stored(found, "identifiers")
    terms = stored(_disclosing(texts, found), "disclosing-terms")
    wanted = stored(found.select("copy", F.explode("entities").alias("entity")).distinct().join(terms, "entity")
                    .groupBy("copy").agg(F.collect_set("term").alias("wanted")), "disclosing-terms-by-text")
    naming, others = found.where(F.size("entities") > 0), found.where(F.size("entities") == 0)
    added = places_column("text", F.coalesce("wanted", F.array().cast("array<string>")))
    return (naming.join(wanted, "copy", "left").select("key", "copy", F.concat("spans", added).alias("spans"))
            .union(others.select("key", "copy", "spans")).withColumnRenamed("key", key))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the first stands for all."""
    parts, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def sanitise(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows with personal data and disclosing terms replaced in their text; null texts stay null."""
    @F.arrow_udf("string")
    def rewritten(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([None if t is None else redact(t, [(s["kind"], s["start"], s["end"]) for s in found or []])
                         for t, found in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    found = find(docs, key, text).where(F.size("spans") > 0).select("copy", "spans").dropDuplicates(["copy"]).toDF("_found_copy", "_found_spans")
    joined = docs.join(found, text_digest(F.coalesce(text, F.lit(""))) == F.col("_found_copy"), "left")
    return joined.withColumn(text, rewritten(F.col(text), F.col("_found_spans"))).select(docs.columns)
