"""Sales marts over the fact, as candidate DataFrames (validated when published).

* :func:`sales_by_customer`: per buying customer.
* :func:`sales_by_artist`: per day, artist and genre **name**. The store's original mart
  writes the artist's *id* into ``artist_name``; this function reproduces that, and
  :func:`sales_by_artist_corrected` returns the real id and name.
* :func:`sales_by_employee`: per representative. The original mart joins customers on
  the employee rather than on the sale, which multiplies each employee's sale count and
  revenue by the number of clients; this function reproduces the totals from
  pre-aggregated sums (no fan-out join), and :func:`sales_by_employee_corrected` drops
  the factor.

Measures per customer and employee are aggregated before any join, so the fact is shuffled once
per mart and a hot customer or employee is collapsed by partial aggregation. Sales per artist need
their track's genre first; those of a hot track are dealt over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starvault.functions.text import full_name
from starvault.plans.lookups import JOINED_PER_TASK, skew_aware_join, tasks_for

# Few sales share day, artist and genre, so the totals of a task take as much memory as its sales.
SALES_PER_TASK = 250_000


def sales_by_customer(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """One row per customer with sales: name, country, purchase span, revenue, quantity."""
    totals = fact.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
    )
    people = customer.select(
        "customer_id", full_name("first_name", "last_name").alias("full_name"), "country"
    )
    return totals.join(people, "customer_id").select(
        "customer_id", "full_name", "country", "first_purchase", "last_purchase", "revenue", "quantity"
    )


def exact_average(total_cents: str, n: str) -> Column:
    """``total_cents / n`` in currency units, rounded half away from zero to cents, exactly.

    Integer division on whole cents (``div`` is exact for decimals), so a mean of
    ``x.xx5`` rounds up however many rows it covers; ``avg`` on decimals rounds twice.
    """
    cents = F.expr(f"signum({total_cents}) * ((abs({total_cents}) * 2 + {n}) div ({n} * 2))")
    return cents.cast("decimal(20,0)") * F.lit(0.01).cast("decimal(2,2)")


def _artist_genre_totals(fact: DataFrame, track: DataFrame, genre: DataFrame, artist: DataFrame) -> DataFrame:
    """Totals per day, artist and genre name. Sales get their genre first, so that they are totalled only once."""
    genres = track.select("track_id", "genre_id").join(genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id")
    sales = fact.select("invoice_date", "artist_id", "track_id", "unit_price", "total_amount", "quantity")
    named = skew_aware_join(sales, genres.select("track_id", "genre_name"), "track_id", per_task=JOINED_PER_TASK)
    dealt = named.drop("track_id").repartition(tasks_for(fact, SALES_PER_TASK), "invoice_date", "artist_id")
    totals = dealt.groupBy("invoice_date", "artist_id", "genre_name").agg(
        F.sum((F.col("unit_price") * 100).cast("decimal(38,0)")).alias("_price_cents"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.col("quantity").cast("decimal(38,0)")).alias("quantity"),
    )
    return totals.join(artist.select("artist_id").distinct(), "artist_id", "left_semi")


def sales_by_artist(fact: DataFrame, track: DataFrame, genre: DataFrame, artist: DataFrame) -> DataFrame:
    """Per day, artist id and genre name; ``artist_name`` holds the artist id as text."""
    t = _artist_genre_totals(fact, track, genre, artist)
    return t.select(
        "invoice_date",
        F.col("artist_id").cast("string").alias("artist_name"),
        "genre_name",
        exact_average("_price_cents", "_n").alias("avg_price_track"),
        "revenue",
        "quantity",
    )


def sales_by_artist_corrected(
    fact: DataFrame, track: DataFrame, genre: DataFrame, artist: DataFrame
) -> DataFrame:
    """As :func:`sales_by_artist`, with the artist's id and its real name."""
    t = _artist_genre_totals(fact, track, genre, artist)
    names = artist.groupBy("artist_id").agg(F.max("name").alias("artist_name"))
    return t.join(names, "artist_id").select(
        "invoice_date",
        "artist_id",
        "artist_name",
        "genre_name",
        exact_average("_price_cents", "_n").alias("avg_price_track"),
        "revenue",
        "quantity",
    )


def _employee_totals(fact: DataFrame, employee: DataFrame, customer: DataFrame) -> DataFrame:
    sales = fact.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("_sales"), F.sum("total_amount").alias("_revenue")
    )
    clients = (
        customer.where(F.col("support_rep_id").isNotNull())
        .groupBy(F.col("support_rep_id").alias("employee_id"))
        .agg(F.count_distinct("customer_id").alias("clients_count"))
    )
    names = employee.select("employee_id", full_name("last_name", "first_name").alias("full_name"))
    return (
        sales.join(names, "employee_id")
        .join(clients, "employee_id", "left")
        .withColumn("clients_count", F.coalesce("clients_count", F.lit(0)).cast("bigint"))
    )


def sales_by_employee(fact: DataFrame, employee: DataFrame, customer: DataFrame) -> DataFrame:
    """Per representative with sales, with the original mart's client fan-out.

    ``purchase_count`` and ``revenue_amount`` are multiplied by ``max(clients_count, 1)``,
    which is what joining every client of the employee to every sale produces.
    """
    t = _employee_totals(fact, employee, customer)
    factor = F.greatest(F.col("clients_count"), F.lit(1))
    return t.select(
        "employee_id",
        "full_name",
        "clients_count",
        (F.col("_sales") * factor).alias("purchase_count"),
        (F.col("_revenue") * factor.cast("decimal(20,0)")).alias("revenue_amount"),
    )


def sales_by_team(sales: DataFrame, employee: DataFrame, team: DataFrame) -> DataFrame:
    """Per employee: members of the team below (itself included), their sales and revenue.

    ``team`` has a row ``(employee_id, member_id)`` per member. Sales are summed per representative
    first. Sales without a representative in ``employee`` belong to no team.
    """
    own = sales.groupBy(F.col("employee_id").alias("member_id")).agg(
        F.count(F.lit(1)).alias("_sales"), F.sum("total_amount").cast("decimal(38,2)").alias("_revenue")
    )
    totals = team.join(own, "member_id", "left").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("team_size"),
        F.coalesce(F.sum("_sales"), F.lit(0)).alias("sales_count"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    names = employee.select("employee_id", full_name("last_name", "first_name").alias("full_name"))
    return names.join(totals, "employee_id").select("employee_id", "full_name", "team_size", "sales_count", "revenue")


def sales_by_employee_corrected(fact: DataFrame, employee: DataFrame, customer: DataFrame) -> DataFrame:
    """Per representative with sales: clients, invoice lines sold, revenue."""
    t = _employee_totals(fact, employee, customer)
    return t.select(
        "employee_id",
        "full_name",
        "clients_count",
        F.col("_sales").alias("purchase_count"),
        F.col("_revenue").alias("revenue_amount"),
    )
