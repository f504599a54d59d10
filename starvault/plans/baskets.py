"""Tracks that are bought on the same invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starvault.plans.lookups import skew_aware_join, tasks_for

# A task counts the pairs of its lines in memory: three or four for a line on usual invoices.
LINES_PER_TASK = 250_000


def bought_together(invoice_line: DataFrame, track: DataFrame, k: int = 10) -> DataFrame:
    """For each track, its ``k`` most frequent companions: track_id, rank (from 1), other_track_id, invoices.

    Two tracks meet once on an invoice, however many lines they have there. Of equally frequent
    companions the one with the smaller id comes first. Each pair is counted once and then
    listed for both tracks; counts are summed in the tasks that find the pairs before they move.
    The lines of a hot track are dealt over many tasks.
    """
    lines = invoice_line.select("invoice_id", "track_id").dropna()
    known = skew_aware_join(lines, track.select("track_id").distinct(), "track_id", "left_semi")
    bought = known.repartition(tasks_for(lines, LINES_PER_TASK), "invoice_id").select("invoice_id", "track_id").distinct()
    other = bought.select("invoice_id", F.col("track_id").alias("other_track_id"))
    pairs = bought.join(other, "invoice_id").where("track_id < other_track_id")
    counts = pairs.groupBy("track_id", "other_track_id").agg(F.count(F.lit(1)).alias("invoices"))
    sides = F.array(F.struct("track_id", "other_track_id"), F.struct(F.col("other_track_id").alias("track_id"), F.col("track_id").alias("other_track_id")))
    both = counts.select(F.explode(sides).alias("p"), "invoices").select("p.*", "invoices")
    order = Window.partitionBy("track_id").orderBy(F.desc("invoices"), "other_track_id")
    ranked = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("track_id", "rank", "other_track_id", "invoices")
