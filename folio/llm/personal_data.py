"""Personal data in text, and the terms that give it away.

E-mail and network addresses, payment cards and phone numbers are found by their form. A
term in the same text can disclose such an entity even once the entity is gone: a name beside its
address, an account far below its card. The corpus tells how much. With P(e) the share of
texts that mention entity e, and P(e|t) the share of those with term t that mention it,
the term reveals log(P(e|t) / P(e)) of the -log P(e) bits that it takes to name e. Terms that
reveal more than a threshold share of them are marked wherever they stand in a text with the entity.

All shares are of different texts, so copies of a document change none. P(e|t) is estimated as
if ``PRIOR`` more texts had the term and mentioned the entity no more often than others do: a
rare term with a rare entity counts, but for less than one that always comes with it.

What a term reveals depends only on which texts have it and which have the entity. Terms found in
the same texts are therefore judged together, and so are entities: a long text with
thousands of both, found nowhere else, makes one pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.spans import blanked, once, redacted, running
from folio.llm.tables import saved, texts

# Each starts where a run of its characters does: later starts in the run can't match either,
# and trying them would take time that grows with the square of the run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"  # shorter runs are no cards, and some texts are full of them
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
TERM = r"\p{L}[\p{L}\p{N}'-]*+"
PRIOR = 2
FOUND = "array<struct<kind:string, start:int, end:int, value:string>>"


def _matches(text: str, pattern: str, kind: str) -> Column:
    """Leftmost, non-overlapping matches of ``pattern`` with their places.

    The text falls into gaps and matches in turn, so a match starts where the lengths before
    it add up to.
    """
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast(FOUND)
    pairs = F.filter(
        F.zip_with(gaps, values, lambda gap, value: F.struct((F.length(gap) + F.length(value)).alias("length"), value.alias("value"))),
        lambda p: p["value"].isNotNull(),
    )
    placed = once(pairs, lambda own: F.zip_with(
        own, running(F.transform(own, lambda p: p["length"]), lambda a, b: a + b),
        lambda p, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(p["value"])).alias("start"), end.alias("end"), p["value"].alias("value")
        ),
    ))
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(none)


def entities(text: str) -> Column:
    """Entities in a text column, by kind and then place."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    some = F.array().cast(FOUND)
    email = F.when(F.contains(F.col(text), F.lit("@")), _matches(text, EMAIL, "email")).otherwise(some)
    ip = F.filter(_matches(text, ADDRESS, "ip"), lambda s: F.forall(
        F.split(s["value"], r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (part.cast("double") <= 255)
    ))
    card = F.filter(_matches(text, CARD, "card"), lambda s: F.length(digits(s)).between(16, 19) & F.call_function("luhn_check", digits(s)))
    phone = F.when(F.contains(F.col(text), F.lit("+")), F.filter(
        _matches(text, PHONE, "phone"), lambda s: F.length(digits(s)).between(8, 15)
    )).otherwise(some)
    return F.concat(email, ip, card, phone)


def _different(docs: DataFrame) -> DataFrame:
    """Every different text once, as ``text_hash`` and ``text``."""
    hashed = texts(docs).select(F.xxhash64("text").alias("text_hash"), "text")
    # Most texts have no copy, so few of them need a shuffle.
    copied = saved(hashed.groupBy("text_hash").agg(F.count("*").alias("copies")).where("copies > 1").select("text_hash"), "copied-texts")
    return hashed.join(copied, "text_hash", "left_anti").unionByName(
        hashed.join(copied, "text_hash", "left_semi").groupBy("text_hash").agg(F.first("text").alias("text"))
    )


def _same_texts() -> Column:
    """A number for the set of texts in a group: equal sets have the same one."""
    return F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("text_hash")), F.bit_xor(F.xxhash64("text_hash", F.lit(1))))


def _telling(docs: DataFrame, mentions: DataFrame, places: DataFrame, disclosure: float) -> DataFrame:
    """``text_hash, term``: the terms that reveal an entity of their text.

    ``mentions`` has every ``entity`` of a text once, ``places`` every ``term`` of a text with entities.
    """
    different = _different(docs)
    words = different.select("text_hash", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    by_term = words.groupBy("term").agg(F.count("*").alias("with_term"), _same_texts().alias("terms"))
    by_entity = mentions.groupBy("entity").agg(F.count("*").alias("with_entity"), _same_texts().alias("entities"))
    share = F.col("with_entity") / F.lit(different.count())

    def reveals(together: str) -> Column:
        given = (F.col(together) + PRIOR * share) / (F.greatest("with_term", together) + PRIOR)
        return (F.log(given / share) >= -disclosure * F.log(share)) & (share < 1)

    own_terms = saved(places.select("text_hash", "term").distinct().join(by_term, "term"), "terms")
    own_entities = mentions.join(by_entity, "entity").select("text_hash", "entities", "with_entity").distinct()
    # A term is together with an entity in no more texts than mention the entity: too common ones need no count.
    pairs = saved(
        own_terms.select("text_hash", "terms", "with_term").distinct().join(own_entities, "text_hash").where(reveals("with_entity")), "pairs"
    )
    telling = pairs.groupBy("terms", "entities", "with_term", "with_entity").agg(F.count("*").alias("together")).where(reveals("together"))
    found = pairs.join(telling.select("terms", "entities"), ["terms", "entities"], "left_semi").select("text_hash", "terms").distinct()
    return own_terms.join(found, ["text_hash", "terms"], "left_semi").select("text_hash", "term")


def personal_data(docs: DataFrame, disclosure: float = 0.8) -> DataFrame:
    """``doc_id``, ``spans`` and ``text`` for every row of ``docs``: entities by kind and place, then terms.

    ``text`` has every entity and every marked term replaced by its kind in angle brackets.
    A term is marked in a text with an entity of which it reveals at least the share ``disclosure``.
    Null and empty texts have no spans.
    """
    found = saved(
        texts(docs).withColumn("found", entities("text")).select(
            "doc_id",
            "text",
            F.xxhash64("text").alias("text_hash"),
            F.transform("found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"),
            F.array_distinct(F.transform("found", lambda s: F.lower(s["value"]))).alias("entities"),
        ),
        "entities",
    )
    own = found.where(F.size("spans") > 0)
    mentions = own.select("text_hash", F.explode("entities").alias("entity")).distinct()
    # Letters of an entity are no terms.
    rest = own.groupBy("text_hash").agg(F.first(F.struct("text", "spans")).alias("own")).select(
        "text_hash", blanked(F.col("own.text"), F.col("own.spans")).alias("rest")
    )
    places = saved(
        rest.select("text_hash", F.inline(_matches("rest", TERM, "term"))).select("text_hash", F.lower("value").alias("term"), "start", "end"),
        "places",
    )
    marked = saved(
        places.join(_telling(docs, mentions, places, disclosure), ["text_hash", "term"])
        .groupBy("text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("terms")),
        "marked-terms",
    )
    terms = F.transform("terms", lambda s: F.struct(F.lit("term").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    with_terms = own.join(marked, "text_hash", "left").select(
        "doc_id", "text", F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.concat("spans", terms)).alias("spans")
    )
    # Texts without an entity, nearly all of a corpus, have no terms to look up.
    return found.where(F.size("spans") == 0).select("doc_id", "text", "spans").unionByName(with_terms).select(
        "doc_id", "spans", redacted(F.col("text"), F.col("spans")).alias("text")
    )
