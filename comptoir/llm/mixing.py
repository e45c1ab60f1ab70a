"""Mixing sources to target weights along a training curriculum.

Every source has a weight that moves in a straight line from the start of
training to its end. Integrated over training, the weights give each source's
share of the words; integrated up to a moment, they give the words that the
source must have supplied by then. Inverting that demand gives each document
the moment at which it is due, and sorting by it gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ramped_schedule(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), tilt: float = 0.5) -> DataFrame:
    """Weights for the sources in code point order, null last, repeating ``weights`` as means.

    Every other source starts ``tilt`` above its mean and ends as far below
    it; the ones between do the reverse.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    mean = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    lean = F.when(F.col("place") % 2 == 0, tilt).otherwise(-tilt)
    return (sources.select("source").distinct().withColumn("place", place)
            .select("source", (mean * (1 + lean)).alias("starts"), (mean * (1 - lean)).alias("ends")))


def source_targets(sizes: DataFrame, schedule: DataFrame, share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """Words to take from each source.

    All sources together supply ``share`` of their words, by integrated
    weight. No source supplies more than ``most_repeats`` times its size: what
    it can't supply goes to the others by weight. Works on one row per source.
    """
    mean = (F.col("starts") + F.col("ends")) / 2
    limit = F.col("source_size") * most_repeats
    everything = Window.partitionBy()
    by_fullness = Window.orderBy(F.col("limit") / F.col("mean"), F.col("source").asc_nulls_last())
    # sources that reach their limit come first; each row's level is what remains
    # per weight if all before it are full, and the highest such level holds for all
    remaining = F.col("total") - (F.sum("limit").over(by_fullness) - F.col("limit"))
    weight_left = F.col("all_weight") - (F.sum("mean").over(by_fullness) - F.col("mean"))
    return (sizes.join(schedule.withColumnRenamed("source", "scheduled"),
                       F.col("source").eqNullSafe(F.col("scheduled"))).drop("scheduled")
            .withColumns({"mean": mean, "limit": limit.cast("double")})
            .withColumns({"total": F.sum("source_size").over(everything) * F.lit(share),
                          "all_weight": F.sum("mean").over(everything)})
            .withColumn("level", remaining / F.greatest(weight_left, F.lit(1e-12)))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "starts", "ends",
                    F.least("limit", F.col("level") * F.col("mean")).alias("target")))


def assign_positions(docs: DataFrame, source: Column, size: Column, order: Column,
                     schedule: DataFrame | None = None, share: float = 1.5, most_repeats: int = 2,
                     part_rows: int = 10_000) -> DataFrame:
    """Give every document the moments of training, from 0 to 1, at which it is read.

    Returns one row per input row: ``row`` (all its columns), ``size``,
    ``source_size``, ``target`` and ``positions``, an array that is empty for a
    document that is left out and holds several moments for one that is
    repeated. Documents of a source are taken in the order of ``order``, a
    hash; a document is taken if its middle word is. A null source is a source
    of its own. Documents without words belong to no moment.

    Running totals are taken within parts of about ``part_rows`` documents and
    over the parts, so a source of any size is spread over many tasks.
    """
    rows = docs.select(F.struct("*").alias("row"), source.alias("source"), size.alias("size"), order.alias("order"))
    parts = rows.count() // part_rows + 1
    rows = rows.withColumn("part", F.pmod(F.col("order"), F.lit(parts)))
    sums = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("part_size")), "mix_parts")
    sizes = sums.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(sizes, ramped_schedule(sizes) if schedule is None else schedule, share, most_repeats)
    over_parts = Window.partitionBy("source").orderBy("part")
    before = (sums.withColumn("before", F.sum("part_size").over(over_parts) - F.col("part_size"))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(F.col("source").alias("of"), F.col("part").alias("of_part"), "before", "source_size",
                      "target", "starts", "ends"))
    within = Window.partitionBy("source", "part").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    copies = F.when(F.col("size") > 0, F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")))

    def due(copy: Column) -> Column:
        # the moment t at which starts * t + (ends - starts) * t^2 / 2 reaches the document's part of the demand
        supplied = ((F.col("middle") + copy * F.col("source_size")) / F.col("target")
                    * (F.col("starts") + F.col("ends")) / 2)
        return 2 * supplied / (F.col("starts") + F.sqrt(F.col("starts") * F.col("starts")
                                                        + 2 * (F.col("ends") - F.col("starts")) * supplied))

    return (rows.join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
            .withColumn("middle", middle)
            .withColumn("copies", F.coalesce(F.greatest(copies, F.lit(0)), F.lit(0)).cast("int"))
            .withColumn("positions", F.when(F.col("copies") > 0, F.transform(
                F.sequence(F.lit(0), F.greatest(F.col("copies") - 1, F.lit(0))), due))
                .otherwise(F.array().cast("array<double>")))
            .select("row", "size", "source_size", "target", "positions"))


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix takes, and when it is first due; in training order."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64("doc_id", "text").alias("order")), "document_sizes")
    planned = assign_positions(sized, F.col("source"), F.col("size"), F.col("order"))
    return (planned.select("row.doc_id", "size", "source_size", "target",
                           (F.col("size") * F.size("positions")).alias("taken"),
                           F.try_element_at("positions", F.lit(1)).alias("first_due"))
            .orderBy(F.col("first_due").asc_nulls_last(), "doc_id"))


def mix_documents(docs: DataFrame, share: float = 1.5) -> DataFrame:
    """The training sequence: documents in the order in which they are due, repeats included.

    All columns of ``docs``, and ``due`` (replacing a column of that name).
    Documents without words are left out.
    """
    planned = assign_positions(docs, F.col("source"), word_count(F.col("text")),
                               F.xxhash64("doc_id", "text"), share=share)
    names = [F.col("row").getField(name).alias(name) for name in docs.columns if name.lower() != "due"]
    return planned.select(*names, F.explode("positions").alias("due")).orderBy("due", "doc_id")
