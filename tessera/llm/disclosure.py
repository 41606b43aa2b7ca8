"""Sanitise texts by how much their terms disclose about protected values.

Protected values are found by pattern: email and IP addresses, payment cards
and phone numbers.  Other words of the same texts can give a value away too.
Over all documents, the operator estimates the information that a term carries
about a value: log p(value | term) / p(value), as a share of the information of
the value itself.  In documents that hold the value, a term that discloses more
than ``threshold`` of it is generalised, and one that gives it away entirely is
removed.  Copies of a text count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.grouping import text_key
from tessera.llm.words import plain_words
from tessera.session import write_and_reread

#: Each kind with its pattern.  Matches start where a run of their characters
#: starts, or where the match before ended, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
NOT_A_BYTE = r"(^|\.)0*([1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(\.|$)"
#: Matches that are handled together; see ``blocks``.
BLOCK = 256
SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def blocks(items: Column) -> Column:
    """An array in parts of BLOCK elements.  Steps that extend an array copy it,
    so they run inside parts; a text full of matches then takes linear time."""
    def cut(held: Column) -> Column:
        last = F.greatest(F.ceil(F.size(held) / F.lit(BLOCK)).cast("int"), F.lit(1)) - 1
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(held, i * BLOCK + 1, F.lit(BLOCK)))

    # Bound by an outer step, so that the array is made once and not for each part.
    return F.transform(F.array(items), cut)[0]


def located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of a pattern as structs (kind, start, end, value), counted
    in characters: the pieces between matches give their places."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.split(text, pattern, -1)
    pairs = F.arrays_zip(F.slice(pieces, F.lit(1), F.size(matches)).alias("piece"),
                         matches.alias("value"))
    pairs = F.transform(pairs, lambda p: F.struct(p["piece"].alias("piece"), p["value"].alias("value")))
    no_spans = F.array().cast(SPANS)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["piece"])
        end = start + F.char_length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        found = F.aggregate(block, F.struct(state["at"].alias("at"), no_spans.alias("spans")), add)
        return F.transform(F.array(found), lambda f: F.struct(
            f["at"].alias("at"), F.concat(state["parts"], F.array(f["spans"])).alias("parts")))[0]

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
    return F.when(F.size(matches) > 0, F.aggregate(
        blocks(pairs), begin, add_block, lambda state: F.flatten(state["parts"]))).otherwise(no_spans)


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                        lambda acc, i: acc + value(i))
    return total % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return ~value.rlike(NOT_A_BYTE)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def protected_values(text: Column) -> Column:
    """The spans of all protected values, by kind and then by place."""
    def valid_spans(kind: str) -> Column:
        return F.filter(located(text, F.lit(PATTERNS[kind]), kind),
                        lambda span: is_valid(kind, span["value"]))

    return F.concat(*map(valid_spans, PATTERNS))


def telling_terms(found: DataFrame, docs: DataFrame, text_col: str, threshold: float,
                  support: int) -> DataFrame:
    """Terms (value, term, removed) that disclose more than ``threshold`` of a
    value.  ``found`` holds text_key, text and spans."""
    texts = found.dropDuplicates(["text_key"])
    values = texts.select("text_key", F.explode(F.array_distinct("spans.value")).alias("value"))
    # No term stands beside a value in more texts than hold the value.
    holders = write_and_reread(values.groupBy("value").agg(F.count("*").alias("holders"))
                               .where(F.col("holders") >= support), "holders-of-values")
    held = values.join(holders, "value").groupBy("text_key").agg(F.collect_list("value").alias("values"))
    together = (texts.join(held, "text_key")
                .select(F.array_distinct(plain_words(F.col("text"))).alias("words"),
                        F.explode("values").alias("value"))
                .select("value", F.explode(F.array_except("words", plain_words(F.col("value")))).alias("term"))
                .groupBy("value", "term").agg(F.count("*").alias("both"))
                .where(F.col("both") >= support))
    together = write_and_reread(together, "terms-beside-values")
    words = (docs.select(text_key(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
             .dropDuplicates(["text_key"])
             .select(F.explode(F.array_distinct(plain_words(F.col("text")))).alias("term")))
    uses = words.groupBy("term").agg(F.count("*").alias("texts"))
    total = docs.select(text_key(F.col(text_col))).distinct().count()
    surprise = -F.log2(F.col("holders") / F.lit(total))
    return (together.join(uses, "term").join(holders, "value")
            .withColumn("given", F.col("both") / F.col("texts"))
            .where(surprise + F.log2("given") > threshold * surprise)
            .select("value", "term", (F.col("given") == 1).alias("removed")))


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = 0.9, support: int = 3) -> DataFrame:
    """id, text, spans and removed terms of every document.

    Spans (kind, start, end, value) cover protected values and telling terms,
    by kind and then by place.  Null and empty texts have none; an empty table
    gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    marked = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                         text.alias("text"), protected_values(text).alias("spans"))
    found = write_and_reread(marked.where(F.size("spans") > 0), "protected-values")
    terms = telling_terms(found, docs, text_col, threshold, support)
    by_text = (found.select("text_key", F.explode(F.array_distinct("spans.value")).alias("value"))
               .distinct().join(terms, "value").groupBy("text_key").agg(
                   F.collect_set("term").alias("terms"),
                   F.collect_set(F.when(F.col("removed"), F.col("term"))).alias("removed")))
    by_text = write_and_reread(by_text, "telling-terms")
    none = F.array().cast("array<string>")
    edge = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pattern = F.concat(F.lit(f"(?i)(?<!{edge})(?:"), F.array_join("terms", "|"), F.lit(f")(?!{edge})"))
    # A term inside a protected value is replaced with the value.
    outside = F.filter(located(F.col("text"), pattern, "term"), lambda term: ~F.exists(
        "spans", lambda span: (term["start"] < span["end"]) & (span["start"] < term["end"])))
    return marked.join(by_text, "text_key", "left").select(
        "id", "text", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(
            F.concat("spans", outside)).alias("spans"),
        F.coalesce("removed", none).alias("removed"))


def sanitized(text: Column, spans: Column, removed: Column) -> Column:
    """The text with each span generalised to its kind, or removed.  Of spans
    that overlap, the one that ends last is replaced."""
    no_parts = F.array().cast("array<string>")

    def replace(part: Column, base: Column):
        """Keep what stands between a span and the one after it, then its label."""
        def step(state: Column, span: Column) -> Column:
            gone = (span["kind"] == "term") & F.array_contains(removed, F.lower(span["value"]))
            label = F.when(gone, "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
            behind = F.substring(part, (span["end"] - base).cast("int") + 1,
                                 (state["free"] - span["end"]).cast("int"))
            return F.when(span["end"] <= state["free"], F.struct(
                span["start"].alias("free"),
                F.concat(state["parts"], F.array(behind, label)).alias("parts"))).otherwise(state)
        return step

    def replace_block(state: Column, block: Column) -> Column:
        # Places are counted from the start of a text, so a block first cuts out its own part.
        base = F.array_min(F.transform(block, lambda span: span["start"]))
        own = F.struct(base.alias("base"), F.substring(
            text, base.cast("int") + 1, (state["free"] - base).cast("int")).alias("part"))
        found = F.transform(F.array(own), lambda o: F.aggregate(
            block, F.struct(state["free"].alias("free"), no_parts.alias("parts")),
            replace(o["part"], o["base"])))
        return F.transform(found, lambda f: F.struct(
            f["free"].alias("free"), F.concat(state["parts"], F.array(f["parts"])).alias("parts")))[0]

    last_first = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["end"].alias("end"), s["start"].alias("start"), s["kind"].alias("kind"),
        s["value"].alias("value"))), asc=False)
    begin = F.struct(F.char_length(text).cast("long").alias("free"),
                     F.array().cast("array<array<string>>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(blocks(last_first), begin, replace_block, lambda state: F.concat(
        F.substring(text, F.lit(1), state["free"].cast("int")),
        F.array_join(F.reverse(F.flatten(state["parts"])), "")))).otherwise(text)


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, its protected values and telling terms, and a digest
    of the sanitised text."""
    found = find_disclosures(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"), *map(count, PATTERNS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.sha2(sanitized(F.col("text"), F.col("spans"), F.col("removed")), 256)
        .alias("sanitized_sha256"))
