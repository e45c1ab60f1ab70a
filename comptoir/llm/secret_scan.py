"""Credentials in texts, told from harmless strings by a random forest.

A scan lists every long run of key-like characters with a digit, and what is
assigned to a credential's name from eight characters on. Most are not secret:
card and order numbers, checksums, file names, compound words. A forest
trained on labelled findings removes those false positives. It sees how long a
finding is, how its characters change from letters to digits and case to case,
how much of it common words cover, whether it looks like a path, and which
words stand beside it. A corpus labels few paths and identifiers by itself, so
made-up ones are among the labelled findings.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.spans import matches, replace_spans
from comptoir.operators.joins import join_dimension
from comptoir.session import stored

_KEY = "[A-Za-z0-9+/_=-]"
# a whole run of at least 16 key characters with a digit; long runs are read once
_FINDING = rf"{_KEY}(?<!{_KEY}{_KEY})(?:(?<=[0-9])|(?=[A-Za-z+/_=-]*+[0-9])){_KEY}{{15,}}+"
_CREDENTIAL = r"(?i)(token|secret|passw(or)?d|api[ _-]?key|access[ _-]?key|credential|auth|bearer)"
_HARMLESS = r"(?i)(sha-?[0-9]+|md5|checksum|digest|commit|revision|uuid|card|order|invoice|phone|version)"
# what may follow a credential's name: a number or further parts, as in API_KEY_2
_SUFFIX = r"([0-9]|[_-][A-Za-z0-9_-]{0,20})?"
# a known name and its assignment at the start of a run, as in API_KEY=9f8e...; padding assigns nothing
_LEADING_NAME = rf"^.{{0,40}}?({_CREDENTIAL}|{_HARMLESS}){_SUFFIX}=+(?=[^=]{_KEY}{{7}})"
_ASSIGNED = rf"{_CREDENTIAL}{_SUFFIX}[\"'`]?\s*+(=+>?|:)\s*+"
# in quotes a password may have any characters but white space and quotes
_NAMED_FINDING = rf"{_ASSIGNED}([\"'`][^\s\"'`]{{8,}}+|{_KEY}{{8,}}+)"
FEATURES = {
    "size": lambda: F.length("value"),
    "letter_share": lambda: _share("[A-Za-z]"),
    "digit_share": lambda: _share("[0-9]"),
    "kind_changes": lambda: _share(r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"),
    "case_changes": lambda: _share(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
    "repeats": lambda: _share(r"(?<=(.))(?=\1)"),
    "path": lambda: F.regexp_count("value", F.lit("[/_=-]")) + F.col("before").rlike(r"[/\\.:]$").cast("int"),
    "longest_part": lambda: F.array_max(F.transform(F.split("value", "[/_=-]+"), F.length)) / F.length("value"),
    "credential_before": lambda: F.col("before").rlike(_CREDENTIAL).cast("int"),
    "harmless_before": lambda: F.col("before").rlike(_HARMLESS).cast("int"),
    "assigned": lambda: F.col("before").rlike(r"[=:] ?[\"'`]?$").cast("int"),
    "quoted_after": lambda: F.col("after").rlike(r"^[\"'`]").cast("int"),
}


def _share(pattern: str) -> Column:
    """How often a pattern occurs, per character."""
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def _without_names(spans: Column, name: str) -> Column:
    """Spans from the end of the name that their value starts with."""
    def cut(span: Column) -> Column:
        size = F.length(F.regexp_extract(span["value"], name, 0))
        return F.struct((span["first"] + size).alias("first"), span["end"].alias("end"),
                        F.substring(span["value"], size + 1, F.length(span["value"])).alias("value"))

    return F.transform(spans, cut)


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", context: int = 30) -> DataFrame:
    """All findings: ``id``, ``text_key``, ``first``, ``end``, ``value`` and the characters ``before`` and ``after``.

    A known name that is assigned the value without a space is not part of it.
    Where a value assigned to a credential's name overlaps a key-like run, it
    takes the run's place.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    around = F.transform("spans", lambda span: F.struct(
        span["first"].alias("first"), span["end"].alias("end"), span["value"].alias("value"),
        F.substring("text", F.greatest(span["first"] - context, F.lit(0)) + 1, F.least(span["first"], F.lit(context))).alias("before"),
        F.substring("text", span["end"] + 1, F.lit(context)).alias("after")))
    runs = _without_names(matches(F.col("text"), _FINDING), _LEADING_NAME)
    named = _without_names(matches(F.col("text"), _NAMED_FINDING), rf"^{_ASSIGNED}[\"'`]?")
    rows = rows.withColumns({"runs": runs, "named": named})
    other = F.filter("runs", lambda run: ~F.exists(
        "named", lambda span: (run["first"] < span["end"]) & (run["end"] > span["first"])))
    rows = rows.withColumn("spans", F.concat("named", other))
    return rows.select("id", F.md5("text").alias("text_key"), F.explode(around).alias("found")).select(
        "id", "text_key", "found.*")


def common_words(docs: DataFrame, text_column: str = "text", count: int = 150) -> list[str]:
    """The most frequent words of four to twelve ASCII letters in all texts."""
    words = docs.select(F.explode(F.split(F.lower(text_column), r"[^a-z]+")).alias("word"))
    counted = words.where(F.length("word").between(4, 12)).groupBy("word").count()
    return [row["word"] for row in counted.orderBy(F.desc("count"), "word").limit(count).collect()]


def label_by_context(findings: DataFrame) -> DataFrame:
    """Label findings by the name before them.

    1 if a credential's name stands directly before the value, assigned or not
    (``Bearer 9f8e...``), and the value mixes letters with digits or both cases;
    0 if the value is a plain number, has the name of something harmless before
    it or is a plain word without quotes (``password: required``); null if
    neither.
    """
    named = F.col("before").rlike(_CREDENTIAL + _SUFFIX + r"[\"'`]?\s*(=+|:|=>)?\s*[\"'`]?$")
    letters = F.col("value").rlike("[A-Za-z]")
    mixed = letters & F.col("value").rlike("[0-9]|[a-z][A-Z]")
    word = F.col("value").rlike("^([A-Z]?[a-z]+|[A-Z]+)$") & ~F.col("before").rlike("[\"'`]$")
    harmless = ~letters & F.col("value").rlike("^[0-9+/_=-]+$") | F.col("before").rlike(_HARMLESS) | word
    return findings.withColumn("label", F.when(named & mixed, 1.0).when(harmless, 0.0))


def look_alikes(spark: SparkSession, words: list[str], count: int = 3000) -> DataFrame:
    """Made-up harmless findings, labelled 0: UUIDs, paths, file names, class names and times.

    They are put together from ``words`` and hashed numbers, so every run makes
    the same ones.
    """
    known = F.array(*map(F.lit, words or ["part", "main", "name", "test"]))
    pick = lambda choices, place: F.element_at(choices, (F.pmod(F.xxhash64("id", F.lit(place)), F.size(choices)) + 1).cast("int"))
    number = lambda place, low, high: F.lpad((F.pmod(F.xxhash64("id", F.lit(place)), F.lit(high - low + 1)) + low).cast("string"), len(str(high)), "0")
    word = lambda place: pick(known, place)
    year, month, day = number(1, 1990, 2039), number(2, 1, 12), number(3, 1, 28)
    join = lambda sign, *parts: F.concat_ws(sign, *parts)
    kinds = F.array(
        F.regexp_replace(F.md5(F.col("id").cast("string")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        join("/", word(4), year, month, join("-", word(5), word(6), number(7, 0, 99))),
        join("/", word(4), word(5), F.concat(word(6), number(7, 0, 9)), word(8)),
        join("_", word(4), word(5), F.concat(year, month, day)),
        join("-", word(4), word(5), number(6, 100, 999), word(7)),
        F.concat(F.initcap(word(4)), F.initcap(word(5)), number(6, 1, 9), F.initcap(word(7))),
        join("-", year, month, F.concat(day, F.lit("T"), number(4, 0, 23)), number(5, 0, 59), number(6, 0, 59)))
    signs = lambda *choices: F.array(*map(F.lit, choices))
    return spark.range(count).select(
        pick(kinds, 0).alias("value"),
        F.concat(F.lit(" "), word(9), pick(signs(" ", " ", ": ", ' "', "=", ".example/", " /"), 10)).alias("before"),
        F.concat(pick(signs(" ", " ", ".", ",", '"', ".png", "/"), 11), word(12)).alias("after"), F.lit(0.0).alias("label"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_column: str = "doc_id",
                 text_column: str = "text", threshold: float = 0.5, sample_rows: int = 20_000,
                 trees: int = 20, seed: int = 5) -> DataFrame:
    """All findings with ``score``, the chance that they are secret, and ``is_secret``.

    ``labelled`` has ``value``, ``before``, ``after`` and ``label`` (1 or 0);
    without it the findings are labelled by their context, and look-alikes are
    added to them. At most
    ``sample_rows`` of them, chosen by hash, train the forest. If all labels
    are alike, that label is every finding's score; without labels nothing is
    secret. Null and empty texts have no findings; repeated rows have theirs
    each. Other columns are ignored.
    """
    findings = stored(scan(docs, id_column, text_column), "secret_findings")
    known = label_by_context(findings) if labelled is None else labelled
    sample = stored(known.where("label is not null").select("value", "before", "after", F.col("label").cast("double").alias("label"))
                    .distinct().orderBy(F.xxhash64("value", "before"), "value", "before", "after", "label").limit(sample_rows), "labelled_findings")
    words = common_words(docs, text_column)
    if labelled is None:
        sample = stored(sample.unionByName(look_alikes(docs.sparkSession, words)), "labelled_findings")

    def described(rows: DataFrame) -> DataFrame:
        covered = (F.length(F.regexp_replace(F.lower("value"), "|".join(sorted(words, key=lambda word: (-len(word), word))), ""))
                   if words else F.length("value"))
        return rows.withColumns({f"f_{name}": feature().cast("double") for name, feature in FEATURES.items()}
                                | {"f_words": 1 - covered / F.length("value")})

    labels = [row["label"] for row in sample.select("label").distinct().limit(3).collect()]
    if len(labels) < 2:
        scored = findings.withColumn("score", F.lit(labels[0] if labels else 0.0))
    else:
        inputs = [f"f_{name}" for name in FEATURES] + ["f_words"]
        assembler = VectorAssembler(inputCols=inputs, outputCol="features")
        forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed, featuresCol="features", labelCol="label")
        model = forest.fit(assembler.transform(described(sample)))
        scored = model.transform(assembler.transform(described(findings))).withColumn(
            "score", vector_to_array("probability")[1])
    return scored.select(F.col("id").alias(id_column), "text_key", "first", "end", "value", "score",
                         (F.col("score") >= threshold).alias("is_secret"))


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key-like string in the documents and whether it is a secret."""
    return find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[secret]``; all rows and columns stay."""
    spans = F.collect_set(F.struct("first", "end", F.lit("[secret]").alias("instead")))
    found = stored(find_secrets(docs).where("is_secret").groupBy("text_key").agg(spans.alias("spans")), "secrets")
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    joined = join_dimension(rows, found, "text_key", "left")
    cleaned = F.when(F.col("spans").isNull(), F.col("text")).otherwise(replace_spans(F.col("text"), F.col("spans")))
    return joined.select(*((cleaned if name == "text" else F.col("row").getField(name)).alias(name) for name in docs.columns))
