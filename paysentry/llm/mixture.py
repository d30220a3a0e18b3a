"""Mix sources to target weights that change over the course of training.

Each source's weight runs along a straight line from the start to the end of
training. The area under the line sets the source's share; documents of a source are
laid end to end in hash order, and the point in training at which the source's
cumulative demand reaches a document is that document's position.

Positions inside a source come from sums over hash slices and, inside a slice, over
documents, so a source that holds a third of all rows spreads over all tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.text import WORD_PATTERN


class Ramp(NamedTuple):
    """A source's weight at the start and at the end of training."""

    start: float
    end: float


#: Weights 5, 2 and 1 on average: the first kind of source leads early, the third late.
RAMPS = (Ramp(6, 4), Ramp(2, 2), Ramp(0.5, 1.5))


def word_count(text: str = "text") -> Column:
    """White-space separated words of a column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _source_targets(slice_sums: DataFrame, ramps: tuple[Ramp, ...], share: float, passes: int) -> DataFrame:
    """One row per source: size, average weight, ramp and target."""
    names = Window.orderBy(F.col("source").asc_nulls_last())
    ramp = F.element_at(
        F.array(*(F.struct(F.lit(float(r.start)).alias("start"), F.lit(float(r.end)).alias("end")) for r in ramps)),
        (F.pmod(F.row_number().over(names) - 1, F.lit(len(ramps))) + 1).cast("int"),
    )
    sources = (
        slice_sums.groupBy("source_key", "source")
        .agg(F.sum("slice_size").alias("source_size"))
        .withColumn("ramp", ramp)
        .withColumn("weight", (F.col("ramp.start") + F.col("ramp.end")) / 2)
        .withColumn("most", (passes * F.col("source_size")).cast("double"))
    )
    # Sources fill up in order of their limit for each unit of weight. The level is what
    # a unit gets once all sources before this one are full; the first source that
    # stays below its limit at that level sets it for all the rest.
    fill = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    full = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everywhere = Window.partitionBy()
    level = (share * F.sum("source_size").over(everywhere) - full) / open_weight
    holds = F.col("level") * F.col("weight") <= F.col("most")
    return (
        sources.withColumn("level", level)
        .withColumn("place", F.row_number().over(fill))
        .withColumn("common", F.min_by("level", F.when(holds, F.col("place"))).over(everywhere))
        .select(
            "source_key",
            "source_size",
            "ramp",
            F.least(F.coalesce(F.col("common") * F.col("weight"), F.col("most")), F.col("most")).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    size: Column | None = None,
    ramps: tuple[Ramp, ...] = RAMPS,
    share: float = 1.5,
    passes: int = 2,
    slices: int = 4096,
    seed: int = 1,
) -> DataFrame:
    """Add column ``mix`` to ``docs``: how much of each document is trained on, and when.

    Sources take the ``ramps`` in turn, ordered by name with null last. Together they get
    ``share`` times all sizes. No source gets more than ``passes`` times its own size;
    what is left over goes to the others by weight. ``size`` is a document's size, by
    default its words.

    ``mix`` holds ``size``, ``source_size``, ``target`` (of the source), ``taken`` and
    ``passes``: for each pass over the document its ``position`` in training (0 to 1) and
    the words ``taken``. The document where a source's target ends is taken in part, so a
    source's ``taken`` sums to its target, rounded.

    The same input gives the same mix. Null texts and null ids are allowed; documents of
    size 0 have no passes. All other columns stay; a ``mix`` of the input is replaced.
    One row per source is ordered in a single task.
    """
    docs = docs.drop("mix")
    order = F.xxhash64(F.lit(seed), "doc_id")
    keys = [
        (word_count() if size is None else size).alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        order.alias("order"),
        F.pmod(F.shiftrightunsigned(order, 20), F.lit(slices)).cast("int").alias("slice"),
    ]
    sized = docs.select(F.struct("*").alias("row"), *keys)
    slice_sums = (
        docs.select("source", *keys).groupBy("source_key", "source", "slice").agg(F.sum("size").alias("slice_size"))
    )
    before = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slice_sums.select("source_key", "slice", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("slice_start"))
        .join(_source_targets(slice_sums, ramps, share, passes), "source_key")
    )
    within = Window.partitionBy("source_key", "slice").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.withColumn("end", F.sum("size").over(within))
        .join(offsets, ["source_key", "slice"])
        .withColumn("begin", F.col("slice_start") + F.col("end") - F.col("size"))
    )
    target = F.round("target").cast("long")

    def one_pass(number: Column) -> Column:
        begin = F.col("begin") + number * F.col("source_size")
        taken = F.greatest(F.least(target - begin, F.col("size")), F.lit(0))
        mean = (F.col("ramp.start") + F.col("ramp.end")) / 2
        demand = mean * begin / F.greatest(target, F.lit(1))
        slope = F.col("ramp.end") - F.col("ramp.start")
        root = F.sqrt(F.greatest(F.col("ramp.start") ** 2 + 2 * slope * demand, F.lit(0.0)))
        position = F.when(demand > 0, 2 * demand / (F.col("ramp.start") + root)).otherwise(0.0)
        return F.struct(position.alias("position"), taken.alias("taken"))

    taken = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), one_pass), lambda p: p["taken"] > 0)
    total = F.aggregate("passes", F.lit(0).cast("long"), lambda sum_, p: sum_ + p["taken"])
    return placed.withColumn("passes", taken).select(
        "row.*", F.struct("size", "source_size", "target", total.alias("taken"), "passes").alias("mix")
    )


def arrange_for_training(mixed: DataFrame) -> DataFrame:
    """One row for each pass over a document, sorted by position.

    Replaces ``mix`` by ``position`` and ``taken``, the number of leading words to use;
    documents that the mix leaves out go.
    """
    kept = mixed.drop("position", "taken")
    return (
        kept.select(F.struct(*(c for c in kept.columns if c != "mix")).alias("row"), F.explode("mix.passes").alias("step"))
        .select("row.*", "step.position", "step.taken")
        .orderBy("position", "doc_id")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, in training order: its size, its source's size and target, and the words taken."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count().alias("words"))
    first = F.get("mix.passes", F.lit(0))["position"]
    return (
        mix_sources(sized, F.col("words"))
        .select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", first.alias("first_position"))
        .orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
    )


def training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix in training order, once for each pass, with ``position`` and ``taken``."""
    return arrange_for_training(mix_sources(docs))
