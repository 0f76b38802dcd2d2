"""Enrolment periods per number, and unknown numbers that mistype a known one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def overlaps_and_gaps(plans: DataFrame) -> DataFrame:
    """Longest runs of days that several enrolments of a number cover, or none between two covered days.

    A sweep over the days on which coverage changes: enrolments are first
    summed per number and day, so a number with very many of them costs a row a
    day. ``to_date`` is NULL for an overlap that never ends.
    """
    covered = plans.where("plan_end_date is null or plan_end_date >= plan_start_date")
    begins = covered.select("subscriber_msisdn", F.col("plan_start_date").alias("day"), F.lit(1).alias("step"))
    ends = covered.where("plan_end_date is not null").select(
        "subscriber_msisdn", F.date_add("plan_end_date", 1).alias("day"), F.lit(-1).alias("step"))
    steps = begins.unionByName(ends).where("day is not null").groupBy("subscriber_msisdn", "day").agg(F.sum("step").alias("step"))
    order = Window.partitionBy("subscriber_msisdn").orderBy("day")
    stretches = steps.select("*", F.sum("step").over(order).alias("count"), F.lead("day").over(order).alias("next_day"))
    kind = F.when(F.col("count") > 1, "OVERLAP").when(F.col("count") == 0, "GAP").otherwise("ONE")
    runs = stretches.withColumn("kind", kind).withColumn(
        "run", F.sum(F.when(F.col("kind").eqNullSafe(F.lag("kind").over(order)), 0).otherwise(1)).over(order))
    open_end = F.bool_or(F.col("next_day").isNull())
    return runs.groupBy("subscriber_msisdn", "kind", "run").agg(
        F.min("day").alias("from_date"), F.when(~open_end, F.date_sub(F.max("next_day"), 1)).alias("to_date"),
        F.max("count").cast("bigint").alias("most_enrolments")).where(
        "kind = 'OVERLAP' or (kind = 'GAP' and to_date is not null)").drop("run").select(
        "subscriber_msisdn", "kind", "from_date", "to_date", "most_enrolments")


def _shortened(number: Column) -> Column:
    """(place, rest) for every character that can be left out."""
    return F.transform(F.sequence(F.lit(1), F.length(number)), lambda i: F.struct(
        i.alias("place"), F.concat(F.substring(number, 1, i - 1), F.substring(number, i + 1, F.length(number))).alias("rest")))


def one_edit_apart(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Per ``number`` of ``unknown`` its ``candidates`` among ``known`` (both distinct, in column ``number``).

    One inserted, deleted or replaced character turns the number into a
    candidate. Two numbers that differ in one character are equal without it,
    and a number that lacks one equals the other without it; so every number is
    filed under what remains when one character is left out, and pairs meet by
    equality. Also returns ``repaired``, the candidate if there is just one.
    """
    def filed(numbers: DataFrame, own: str, without: str) -> DataFrame:
        parts = _shortened(F.col("number"))
        keys = F.concat(
            F.transform(parts, lambda p: F.concat(F.lit("replaced:"), p["place"].cast("string"), F.lit(":"), p["rest"])),
            F.array(F.concat(F.lit(own), F.col("number"))),
            F.transform(parts, lambda p: F.concat(F.lit(without), p["rest"])))
        return numbers.where("length(number) > 0").select("number", F.explode(F.array_distinct(keys)).alias("key"))

    wanted = filed(unknown, "missing:", "extra:")
    held = filed(known, "extra:", "missing:").withColumnRenamed("number", "candidate")
    # Every number has some 25 keys, which Spark's size estimates leave out: unasked, it would send them all to every task.
    pairs = wanted.join(held.hint("merge"), "key").select("number", "candidate").where("number <> candidate").distinct()
    found = pairs.groupBy("number").agg(F.count("*").alias("candidates"), F.min("candidate").alias("first"))
    return found.select("number", "candidates", F.when(F.col("candidates") == 1, F.col("first")).alias("repaired"))
