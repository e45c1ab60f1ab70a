"""Removal of personal data and of the words that give it away.

Direct identifiers are found by their form. What else points to them is a
matter of information: if a word shares texts with an identifier far more often than
chance allows, reading the word reveals the identifier even when that is gone.
The disclosure of identifier e by word t is their pointwise mutual information
as a share of all the information in e,

    log(p(e | t) / p(e)) / log(1 / p(e)),

estimated from how many different texts hold the word, the identifier, and
both. A word that discloses an identifier is generalised to its first letters
if these disclose less than the threshold, and removed otherwise, in all texts
and wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.spans import matches, replace_spans
from comptoir.operators.joins import IDS_BROADCAST_MAX_ROWS, bounded_broadcast, skew_aware_join
from comptoir.session import stored

KINDS = ("email", "ip", "card", "phone")
# Matches start where a run of their characters starts, or where the last match
# ended, and never give characters back: long runs are read once. What stands
# before a match is looked at only once its first character fits.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
# a whole run of digits, single spaces or hyphens between them, if it has 14 to 19 digits
_CARD = r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# rows of a key and the few words of one text that are to be replaced
TEXTS_BROADCAST_MAX_ROWS = 200_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Every second digit from the right counts double, less 9 if over 9; the sum ends in 0."""
    digits = F.reverse(F.split(_digits(value), ""))
    doubled = F.transform(digits, lambda digit, place: F.when(place % 2 == 1, digit.cast("int") * 2)
                          .otherwise(digit.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, digit: total + digit - F.when(digit > 9, 9).otherwise(0)) % 10 == 0


def identifiers(text: Column) -> Column:
    """E-mail and IP addresses, card and phone numbers: ``first``, ``end``, ``kind`` (place in KINDS), ``value``."""
    small = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
    in_range = lambda part: F.when(small(part), F.concat(F.lit("0"), F.right(part, F.lit(3))).cast("int") <= 255).otherwise(False)
    # the last entry is a character without which a text has no such match
    rules = [(_EMAIL, lambda value: F.lit(True), "@"),
             (_IP, lambda value: F.forall(F.split(value, r"\."), in_range), "."),
             (_CARD, _passes_luhn, ""),
             (_PHONE, lambda value: F.length(_digits(value)).between(10, 15), "+")]

    def of_kind(kind: int, pattern: str, rule, needed: str) -> Column:
        sound = F.filter(matches(F.when(text.contains(needed), text).otherwise(""), pattern),
                         lambda span: rule(span["value"]))
        return F.transform(sound, lambda span: F.struct(
            span["first"].alias("first"), span["end"].alias("end"), F.lit(kind).alias("kind"), span["value"].alias("value")))

    return F.array_sort(F.concat(*(of_kind(kind, *rule) for kind, rule in enumerate(rules))))


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.split(F.lower(text), r"[\x20\x09-\x0D]+"))


def _disclosing_words(texts: DataFrame, threshold: float, least_texts: int, kept_letters: int) -> DataFrame:
    """Each ``word`` that discloses an identifier, with ``instead``, what replaces it.

    ``texts`` has every text once, as ``text``, with its identifiers ``base``.
    """
    shown = (texts.where(F.size("base") > 0)
             .select("text", F.explode(F.array_distinct(F.transform("base", lambda span: F.lower(span["value"])))).alias("value")))
    often = stored(shown.groupBy("value").agg(F.count(F.lit(1)).alias("often")).where(F.col("often") >= least_texts), "identifier_texts")
    together = stored(shown.join(bounded_broadcast(often, IDS_BROADCAST_MAX_ROWS), "value")
                      .select("value", "often", F.explode(_words(F.col("text"))).alias("word"))
                      .where((F.col("word") != "") & ~F.col("word").contains(F.col("value")))
                      .groupBy("value", "often", "word").agg(F.count(F.lit(1)).alias("together"))
                      .where(F.col("together") >= least_texts), "words_with_identifiers")
    wanted = bounded_broadcast(together.select("word").distinct(), IDS_BROADCAST_MAX_ROWS)
    totals = stored(texts.select(F.explode(_words(F.col("text"))).alias("word")).join(wanted, "word", "left_semi")
                    .groupBy("word").agg(F.count(F.lit(1)).alias("total")), "word_totals")
    information = -F.log(F.col("often") / F.lit(max(texts.count(), 2)))

    def disclosure(total: Column) -> Column:
        given_word = F.least(F.col("together") / total, F.lit(1.0))
        return F.when(information > 0, (F.log(given_word) + information) / information).otherwise(0.0)

    # words that share their first letters are what the generalised word could stand for
    short = F.substring("word", 1, kept_letters)
    general = totals.groupBy(short.alias("start")).agg(F.sum("total").alias("general_total"))
    vague = (disclosure(F.col("general_total")) < threshold) & (F.length("word") > kept_letters)
    return (together.join(totals, "word").where(disclosure(F.col("total")) >= threshold)
            .join(general, short == F.col("start")).groupBy("word").agg(F.every(vague).alias("vague"))
            .select("word", F.when(F.col("vague"), F.concat(short, F.lit("*"))).otherwise("[removed]").alias("instead")))


def _places(text: Column, instead: Column) -> Column:
    """Where the words of the map ``instead`` stand in a text: ``first``, ``end`` and ``instead``."""
    nothing = F.array().cast("array<struct<first:int,end:int,instead:string>>")

    def add(done: Column, word: Column) -> Column:
        end = done["at"] + F.length(word)
        found = F.try_element_at(instead, F.lower(word))
        span = F.struct(done["at"].alias("first"), end.alias("end"), found.alias("instead"))
        return F.struct((end + 1).alias("at"), F.when(found.isNull(), done["spans"])
                        .otherwise(F.array_append(done["spans"], span)).alias("spans"))

    # every white space character ends a piece, so pieces and single characters make up the text
    return F.aggregate(F.split(text, r"[\x20\x09-\x0D]", -1), F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add)["spans"]


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       threshold: float = 0.8, least_texts: int = 3, kept_letters: int = 3) -> DataFrame:
    """Identifiers of every text, and all words in it that disclose one.

    Returns one row per input row: ``id_column``, ``text_key`` (MD5 of the
    text), ``base`` (see ``identifiers``) and ``words``: ``first``, ``end`` and
    ``instead``, what replaces the word. A word discloses an identifier if at
    least ``least_texts`` different texts hold both and its disclosure reaches
    ``threshold``; it is then marked in every text, also in those without the
    identifier. Null texts are empty. Copies of a text count once as evidence,
    however many there are, and each gets the same result. Other columns are
    ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = stored(docs.select(text.alias("text")).distinct()
                   .select("text", F.md5("text").alias("text_key"), identifiers(F.col("text")).alias("base")), "distinct_texts")
    disclosing = stored(_disclosing_words(texts, threshold, least_texts, kept_letters), "disclosing_words")
    held = (texts.select("text_key", F.explode(_words(F.col("text"))).alias("word"))
            .join(bounded_broadcast(disclosing, IDS_BROADCAST_MAX_ROWS), "word")
            .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("word", "instead"))).alias("instead")))
    held = bounded_broadcast(stored(held, "texts_to_clean"), TEXTS_BROADCAST_MAX_ROWS)
    # a word that touches an identifier goes with it
    free = F.filter(_places(F.col("text"), F.col("instead")), lambda word: ~F.exists(
        "base", lambda span: (word["first"] < span["end"]) & (word["end"] > span["first"])))
    nothing = F.array().cast("array<struct<first:int,end:int,instead:string>>")
    found = stored(texts.join(held, "text_key", "left").where((F.size("base") > 0) | F.col("instead").isNotNull())
                   .select("text_key", "base", F.when(F.col("instead").isNull(), nothing).otherwise(free).alias("words")), "personal_data")
    rows = docs.select(F.col(id_column), F.md5(text).alias("text_key"))
    return (skew_aware_join(rows, found, "text_key", "left")
            .select(id_column, "text_key", F.coalesce("base", F.array().cast(found.schema["base"].dataType)).alias("base"),
                    F.coalesce("words", nothing).alias("words")))


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with identifiers replaced by their kind and disclosing words generalised or removed.

    Every row stays, repeated ones too; null texts become empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = (find_personal_data(docs).where((F.size("base") > 0) | (F.size("words") > 0))
             .select(F.col("text_key").alias("key"), "base", "words").dropDuplicates(["key"]))
    kind = F.array(*(F.lit(f"[{name}]") for name in KINDS))
    spans = F.concat(F.transform("base", lambda span: F.struct(
        span["first"].alias("first"), span["end"].alias("end"), F.element_at(kind, span["kind"] + 1).alias("instead"))), "words")
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.md5(text).alias("key"))
    cleaned = F.when(F.col("base").isNull(), F.col("text")).otherwise(replace_spans(F.col("text"), spans))
    return skew_aware_join(rows, found, "key", "left").select(
        *((cleaned if name == "text" else F.col("row").getField(name)).alias(name) for name in docs.columns))


def documents_personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    base = F.transform("base", lambda span: F.struct(span["first"].alias("first"), span["kind"].alias("kind"), F.concat_ws(
        ":", F.element_at(names, span["kind"] + 1), span["first"], span["end"]).alias("told")))
    words = F.transform("words", lambda span: F.struct(span["first"].alias("first"), F.lit(len(KINDS)).alias("kind"),
                                                       F.concat_ws(":", F.lit("word"), span["first"], span["end"]).alias("told")))
    listed = lambda spans: F.concat_ws(",", F.transform(F.array_sort(spans), lambda span: span["told"]))
    of_kind = lambda kind: F.filter("base", lambda span: span["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.concat(base, words)).alias("spans"))
