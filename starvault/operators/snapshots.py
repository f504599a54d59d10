"""Daily extracts of the customer table: typing, one state per day, dedup and diffs.

The extractor stored ``support_rep_id`` as a float (integers with NULLs became floats),
re-sent some rows days later, ran one extract past midnight, and repeats some rows
exactly. These operators make the extracts usable without guessing:

* :func:`conform_snapshot` casts ``support_rep_id`` back to bigint, failing on any value
  that is not a whole, finite, in-range number;
* :func:`daily_states` keeps one state per customer and snapshot day: the row with the
  greatest ``extracted_at`` (rows tied on it are copies), loaded at midnight UTC of ``dt``;
* :func:`latest_states` keeps each customer's most recent extracted state;
* :func:`marked_states` tells which states are new since the day before, and
  :func:`customer_versions` makes each customer's versions with their days of them;
* :func:`snapshot_day` reads exactly one day and fails when that day is missing;
* :func:`snapshot_diff` lists customers added, removed or changed between two days.

Every per-customer choice is a ``max_by`` aggregation, which Spark pre-aggregates before
the shuffle, so a customer repeated many times costs one row per task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starvault.schemas import CUSTOMER_COLUMNS
from starvault.sources.tables import strict_cast

SNAPSHOT_COLUMNS = ["dt", "extracted_at", *CUSTOMER_COLUMNS]


class MissingSnapshot(LookupError):
    """The requested day has no snapshot."""


def conform_snapshot(snapshot: DataFrame) -> DataFrame:
    """All 15 columns unchanged except ``support_rep_id``, cast to bigint exactly."""
    rep_type = dict((f.name, f.dataType) for f in snapshot.schema.fields)["support_rep_id"]
    rep = strict_cast(F.col("support_rep_id"), "support_rep_id", rep_type, LongType())
    return snapshot.select(*[rep.alias(c) if c == "support_rep_id" else F.col(c) for c in SNAPSHOT_COLUMNS])


def day_start(dt: Column) -> Column:
    """Midnight UTC at the start of a date, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(dt).cast("bigint") * 86400)


def daily_states(snapshot: DataFrame) -> DataFrame:
    """One row per (customer_id, dt): the day's latest extracted row, with ``load_dt``."""
    conformed = conform_snapshot(snapshot).where(F.col("customer_id").isNotNull())
    rest = [c for c in SNAPSHOT_COLUMNS if c not in ("customer_id", "dt")]
    latest = F.max_by(F.struct(*rest), F.col("extracted_at")).alias("_s")
    return (
        conformed.groupBy("customer_id", "dt")
        .agg(latest)
        .select("dt", *[F.col(f"_s.{c}").alias(c) if c in rest else F.col(c) for c in SNAPSHOT_COLUMNS[1:]])
        .withColumn("load_dt", day_start(F.col("dt")))
    )


def marked_states(snapshot: DataFrame) -> DataFrame:
    """:func:`daily_states` with ``next_dt``, the day that follows in the extract, and ``is_new``.

    A state is new if its customer had none on the day before in the extract, or another one
    (NULL equals NULL but not empty text). Days are those of the extract, whatever the calendar.
    """
    ordered = Window.orderBy("dt")
    days = snapshot.select("dt").where("dt is not null").distinct()
    days = days.select("dt", F.lag("dt").over(ordered).alias("_before"), F.lead("dt").over(ordered).alias("next_dt"))
    by_customer = Window.partitionBy("customer_id").orderBy("dt")
    content = F.struct(*CUSTOMER_COLUMNS[1:])
    same = (F.lag("dt").over(by_customer) == F.col("_before")) & F.lag(content).over(by_customer).eqNullSafe(content)
    # There is one row a day at most in what is broadcast.
    states = daily_states(snapshot).join(F.broadcast(days), "dt")
    return states.withColumn("is_new", ~F.coalesce(same, F.lit(False))).drop("_before")


def customer_versions(snapshot: DataFrame) -> DataFrame:
    """Every version of every customer with the days on which it was valid.

    A version is an unbroken run of the extract's days with one content. ``valid_from`` is its
    first day, ``valid_to`` the day after its last one in the extract (NULL, and ``is_current``
    true, for a run that reaches the extract's last day). A customer that is deleted and
    returns starts a new version.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("dt")
    numbered = marked_states(snapshot).withColumn("_version", F.count_if("is_new").over(by_customer))
    runs = numbered.groupBy("customer_id", "_version").agg(
        F.any_value(F.struct(*CUSTOMER_COLUMNS[1:])).alias("_s"), F.min("dt").alias("valid_from"), F.max_by("next_dt", "dt").alias("valid_to")
    )
    return runs.select("customer_id", "_s.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def latest_states(snapshot: DataFrame) -> DataFrame:
    """One row per customer: the row with the greatest ``dt``, then ``extracted_at``.

    All 15 columns are returned unchanged (``support_rep_id`` stays as extracted).
    """
    rest = [c for c in SNAPSHOT_COLUMNS if c != "customer_id"]
    order = F.struct(F.col("dt"), F.col("extracted_at"))
    latest = F.max_by(F.struct(*rest), order).alias("_s")
    return (
        snapshot.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(latest)
        .select(*[F.col("customer_id") if c == "customer_id" else F.col(f"_s.{c}").alias(c) for c in SNAPSHOT_COLUMNS])
    )


def day_or_today(day: _dt.date | None) -> _dt.date:
    """``day``, or for a daily run that names none the current date in UTC."""
    return day or _dt.datetime.now(_dt.timezone.utc).date()


def snapshot_day(snapshot: DataFrame, day: _dt.date | None = None) -> DataFrame:
    """The rows of one snapshot day (default: today in UTC), every column but ``dt``, as stored.

    No other day is ever substituted; a day without rows raises :class:`MissingSnapshot`.
    """
    day = day_or_today(day)
    rows = snapshot.where(F.col("dt") == F.lit(day))
    if rows.limit(1).count() == 0:
        raise MissingSnapshot(f"no snapshot for {day.isoformat()}")
    return rows.drop("dt")


def snapshot_diff(snapshot: DataFrame, day_a: _dt.date, day_b: _dt.date) -> DataFrame:
    """Customers whose state differs between ``day_a`` and ``day_b``.

    ``change`` is ``added`` (only on ``day_b``), ``removed`` (only on ``day_a``) or
    ``changed``; ``changed_columns`` lists differing columns in table order (NULL equals
    NULL, NULL differs from empty text, text compared exactly).
    """
    states = daily_states(snapshot.where(F.col("dt").isin(day_a, day_b)))
    compared = CUSTOMER_COLUMNS[1:]
    a = states.where(F.col("dt") == F.lit(day_a)).select(
        "customer_id", *[F.col(c).alias(f"a_{c}") for c in compared], F.lit(True).alias("_in_a")
    )
    b = states.where(F.col("dt") == F.lit(day_b)).select(
        "customer_id", *[F.col(c).alias(f"b_{c}") for c in compared], F.lit(True).alias("_in_b")
    )
    both = a.join(b, "customer_id", "full")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in compared])
    )
    change = (
        F.when(F.col("_in_a").isNull(), "added")
        .when(F.col("_in_b").isNull(), "removed")
        .when(F.size(differing) > 0, "changed")
    )
    empty = F.array().cast("array<string>")
    return (
        both.select(
            "customer_id",
            change.alias("change"),
            F.when(change == "changed", differing).otherwise(empty).alias("changed_columns"),
        )
        .where(F.col("change").isNotNull())
    )
