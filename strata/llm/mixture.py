"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of all characters to its
target. A document's number of copies is that Poisson distribution inverted at a uniform
number from a hash of the document, so it is the same in every run and on every
executor, and no source has to be sorted, counted out or gathered anywhere.

A Poisson count is the sum of independent ones with smaller means. High rates are therefore
split into parts of at most :data:`PART_RATE` copies on average, which are drawn one by one
and spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import written

#: Highest mean number of copies that is drawn at once.
PART_RATE = 64.0
#: Copy numbers of one part; no part comes near so many copies.
PART_COPIES = 1000


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None, temperature: float,
                     epochs: float, most_repeats: float | None, source_col: str, text_col: str) -> DataFrame:
    """source and its mean number of copies per document."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_col), F.lit(0))).alias("chars"))
    if weights is None:
        weight = F.pow(F.col("chars").cast("double"), F.lit(temperature))
    else:
        given = [F.when(F.col("source") == k, F.lit(float(v))) for k, v in weights.items()]
        weight = F.coalesce(*given, F.lit(0.0))
    sizes = written(sizes.withColumn("weight", weight), "sources")
    total = sizes.agg(F.sum("chars"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(total[1] or 1.0)
    rate = F.when(F.col("chars") > 0, F.lit(epochs * (total[0] or 0)) * share / F.col("chars"))
    rate = F.coalesce(rate, F.lit(epochs)).cast("double")
    return sizes.select("source", (rate if most_repeats is None else F.least(rate, F.lit(most_repeats))).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """P(count <= 0), P(count <= 1), ... until what is left is below double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.ln(rate) - F.ln(k)
        step = F.element_at(state["steps"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(state["steps"], F.array(step)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.7,
                epochs: float = 1.0, most_repeats: float | None = None, seed: int = 42, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Copies of the rows of ``docs``, in random order, with each source near its target weight.

    ``weights`` gives target shares of characters by source (others get none); without it a
    source weighs its characters to the power ``temperature``, which lifts small sources.
    The result has about ``epochs`` times the input's characters. With ``most_repeats``, a row
    is repeated so many times on average at most, and a source so small that this binds
    stays below its target.

    With a rate of 1, a row has no copy with a probability of 37%, as Poisson counts do; the
    higher ``epochs``, the fewer rows are left out.

    Returns the columns of ``docs`` and ``copy``, a number that tells a row's copies apart (it
    replaces a column of that name). A null source is a source of its own, null texts count no
    characters, a source without characters is repeated ``epochs`` times on average,
    equal rows get equal counts, and an empty table gives no rows.
    """
    rates = repetition_rates(docs, weights, temperature, epochs, most_repeats, source_col, text_col)
    # Written, so that its size is known: Spark then sends it to all tasks only if it is small.
    parts = F.greatest(F.ceil(F.col("rate") / PART_RATE), F.lit(1))
    steps = written(rates.select("source", parts.alias("__parts"), poisson_steps(F.col("rate") / parts).alias("__steps")), "rates")
    most_parts = steps.agg(F.max("__parts")).first()[0] or 1
    steps = steps.withColumnRenamed("source", "__source")
    joined = docs.join(steps, docs[source_col].eqNullSafe(steps["__source"]))
    drawn = joined.withColumn("__part", F.explode(F.sequence(F.lit(1), F.col("__parts"))))
    row_hash = F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col), F.col("__part"))
    if most_parts > 1:
        drawn = drawn.repartition(row_hash)
    uniform = F.shiftrightunsigned(row_hash, 11) / F.lit(float(1 << 53))
    counted = drawn.withColumn("__u", uniform).withColumn(
        "__copies", F.expr("size(filter(__steps, s -> s <= __u))")).filter("__copies > 0")
    first = (F.col("__part") - 1) * PART_COPIES
    copies = counted.withColumn("copy", F.explode(F.sequence(first + 1, first + F.col("__copies"))))
    order = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col("copy"), F.col("__u"))
    shuffled = copies.withColumn("__order", order).select(
        *[c for c in docs.columns if c != "copy"], "copy", "__order")
    return shuffled.repartition("__order").sortWithinPartitions("__order").drop("__order")
