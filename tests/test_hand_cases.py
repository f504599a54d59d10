"""Small hand-built tables whose results are worked out by hand.

The sales case covers genres sharing a name (merged), artists sharing a name (kept
apart), an average of exactly 0.995, a NULL country, a client who never buys, an
employee with no sales, two lines for one invoice and track, and a line whose track
does not exist.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starvault.jobs.star_refresh import StarRefresh, fact_revenue_reconcile
from starvault.operators.contracts import ContractViolation
from starvault.plans import marts, star
from starvault.sources.store import StoreSources

LOAD_TS = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)


def _sales_tables(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    return {
        "artist": df([(1, "Alder"), (2, "Birch"), (3, "Alder")], "artist_id bigint, name string"),
        "genre": df([(1, "Rock"), (2, "Jazz"), (3, "Rock")], "genre_id bigint, name string"),
        "album": df([(10, "A", 1), (20, "B", 2), (30, "C", 3)], "album_id bigint, title string, artist_id bigint"),
        "track": df(
            [(100, "t", 10, 1, 1, None, 1000, 1, D("0.99")), (101, "t", 10, 1, 3, None, 1000, 1, D("0.99")),
             (200, "t", 20, 1, 2, None, 1000, 1, D("0.99")), (300, "t", 30, 1, 1, None, 1000, 1, D("0.99"))],
            "track_id bigint, name string, album_id bigint, media_type_id bigint, genre_id bigint, "
            "composer string, milliseconds bigint, bytes bigint, unit_price decimal(10,2)",
        ),
        "employee": df(
            [(1, "Stone", "Sam"), (2, "Reed", "Robin"), (3, "Vale", "Val")],
            "employee_id bigint, last_name string, first_name string",
        ).select(
            "employee_id", "last_name", "first_name", *[F.lit(None).cast(t).alias(c) for c, t in [
                ("title", "string"), ("reports_to", "bigint"), ("birth_date", "timestamp_ntz"),
                ("hire_date", "timestamp_ntz"), ("address", "string"), ("city", "string"), ("state", "string"),
                ("country", "string"), ("postal_code", "string"), ("phone", "string"), ("fax", "string"),
                ("email", "string")]],
        ),
        "store_customer": df(
            [(1, "Ari", "Ames", "DE", 1), (2, "Bo", "Berg", None, 1), (3, "Cy", "Cole", "US", 1), (4, "Di", "Dunn", "FR", 2)],
            "customer_id bigint, first_name string, last_name string, country string, support_rep_id bigint",
        ).select(
            "customer_id", "first_name", "last_name", F.lit(None).cast("string").alias("company"),
            *[F.lit(None).cast("string").alias(c) for c in ["address", "city", "state"]], "country",
            *[F.lit(None).cast("string").alias(c) for c in ["postal_code", "phone", "fax"]],
            F.lit("x@example.com").alias("email"), "support_rep_id",
        ),
        "invoice": df(
            [(1, 1, dt.datetime(2021, 1, 3, 23, 59, 59)), (2, 1, dt.datetime(2021, 2, 1)),
             (3, 2, dt.datetime(2021, 1, 3, 8)), (4, 4, dt.datetime(2021, 3, 5, 12))],
            "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz",
        ).select("*", *[F.lit(None).cast("string").alias(c) for c in [
            "billing_address", "billing_city", "billing_state", "billing_country", "billing_postal_code"]],
            F.lit(D("1.00")).cast("decimal(10,2)").alias("total")),
        "invoice_line": df(
            [(1, 1, 100, D("0.99"), 1), (2, 3, 101, D("1.00"), 3), (3, 2, 200, D("1.99"), 2), (4, 1, 300, D("0.50"), 1),
             (5, 4, 200, D("1.99"), 1), (6, 4, 200, D("0.99"), 2), (7, 4, 999, D("5.00"), 1)],
            "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price decimal(10,2), quantity bigint",
        ),
    }


@pytest.fixture()
def refresh(spark, scratch):
    return StarRefresh(spark, StoreSources(spark, tables=_sales_tables(spark)), scratch, LOAD_TS, analyze=False)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_fact_drops_the_line_without_track(refresh):
    fact = refresh.table("fact_sales")
    assert fact.count() == 6
    assert fact.agg(F.sum("total_amount")).first()[0] == D("12.44")
    assert fact.where("sale_id = 7").count() == 0
    assert set(fact.select("created_at").distinct().first()) == {LOAD_TS.replace(tzinfo=None)}


def test_mart_by_customer(refresh):
    d = dt.date
    assert rows(refresh.table("mart_sales_by_customer"), "customer_id") == [
        (1, "Ari Ames", "DE", d(2021, 1, 3), d(2021, 2, 1), D("5.47"), 4),
        (2, "Bo Berg", None, d(2021, 1, 3), d(2021, 1, 3), D("3.00"), 3),
        (4, "Di Dunn", "FR", d(2021, 3, 5), d(2021, 3, 5), D("3.97"), 3),
    ]


def test_mart_by_artist_merges_genre_names_and_writes_the_id(refresh):
    d = dt.date
    assert rows(refresh.table("mart_sales_by_artist"), "invoice_date", "artist_name") == [
        (d(2021, 1, 3), "1", "Rock", D("1.00"), D("3.99"), D("4.00")),
        (d(2021, 1, 3), "3", "Rock", D("0.50"), D("0.50"), D("1.00")),
        (d(2021, 2, 1), "2", "Jazz", D("1.99"), D("3.98"), D("2.00")),
        (d(2021, 3, 5), "2", "Jazz", D("1.49"), D("3.97"), D("3.00")),
    ]


def test_mart_by_artist_corrected_keeps_artists_sharing_a_name_apart(refresh):
    got = rows(refresh.table("mart_sales_by_artist_corrected").select("invoice_date", "artist_id", "artist_name"),
               "invoice_date", "artist_id")
    assert [(a, n) for _, a, n in got] == [(1, "Alder"), (3, "Alder"), (2, "Birch"), (2, "Birch")]


def test_mart_by_employee_with_and_without_fan_out(refresh):
    assert rows(refresh.table("mart_sales_by_employee"), "employee_id") == [
        (1, "Stone Sam", 3, 12, D("25.41")), (2, "Reed Robin", 1, 2, D("3.97")),
    ]
    assert rows(refresh.table("mart_sales_by_employee_corrected"), "employee_id") == [
        (1, "Stone Sam", 3, 4, D("8.47")), (2, "Reed Robin", 1, 2, D("3.97")),
    ]


def test_revenue_reconciles_except_for_the_fan_out(refresh):
    got = {r.mart_name: r.matches for r in fact_revenue_reconcile(refresh).collect()}
    assert got == {
        "mart_sales_by_customer": True, "mart_sales_by_artist": True, "mart_sales_by_artist_corrected": True,
        "mart_sales_by_employee": False, "mart_sales_by_employee_corrected": True,
    }


def test_average_price_is_exact(spark):
    # 10,000 prices of 1.00 and 10,001 of 0.99 average 0.99499975...: 0.99, not 1.00.
    lines = spark.range(20001).select(
        F.lit(dt.date(2021, 1, 1)).alias("invoice_date"), F.lit(1).cast("bigint").alias("artist_id"),
        F.lit(1).cast("bigint").alias("track_id"),
        F.when(F.col("id") < 10000, F.lit(D("1.00"))).otherwise(F.lit(D("0.99"))).cast("decimal(12,2)").alias("unit_price"),
        F.lit(D("1.00")).cast("decimal(12,2)").alias("total_amount"), F.lit(1).alias("quantity"),
    )
    track = spark.createDataFrame([(1, 1)], "track_id bigint, genre_id bigint")
    genre = spark.createDataFrame([(1, "Rock")], "genre_id bigint, name string")
    artist = spark.createDataFrame([(1, "A")], "artist_id bigint, name string")
    got = marts.sales_by_artist(lines, track, genre, artist).select("avg_price_track").first()[0]
    assert got == D("0.99")


@pytest.mark.parametrize(
    "day, key, dow, day_name, month_name",
    [(dt.date(2009, 1, 4), 20090104, 0, "Sunday   ", "January  "),
     (dt.date(2012, 2, 29), 20120229, 3, "Wednesday", "February ")],
)
def test_calendar_conventions(spark, day, key, dow, day_name, month_name):
    r = star.dim_date(spark, day, day).first()
    assert (r.date_key, r.date, r.day_of_week, r.day_name, r.month_name) == (key, day, dow, day_name, month_name)


def test_calendar_default_bounds(spark):
    assert star.dim_date(spark).count() == 15340


@pytest.mark.parametrize(
    "table, change",
    [
        ("artist", lambda t: t.union(t.limit(1))),  # a duplicate id
        ("artist", lambda t: t.withColumn("name", F.when(F.col("artist_id") == 2, None).otherwise(F.col("name")))),
        ("artist", lambda t: t.withColumn("name", F.when(F.col("artist_id") == 2, F.lit("x" * 121)).otherwise(F.col("name")))),
    ],
)
def test_a_refused_load_keeps_the_published_rows(spark, scratch, table, change):
    good = _sales_tables(spark)
    StarRefresh(spark, StoreSources(spark, tables=good), scratch, LOAD_TS, analyze=False).publish("dim_artist")
    before = rows(scratch.table("dim_artist"), "artist_id")
    bad = dict(good, **{table: change(good[table])})
    with pytest.raises(ContractViolation):
        StarRefresh(spark, StoreSources(spark, tables=bad), scratch, LOAD_TS, analyze=False).publish("dim_artist")
    assert rows(scratch.table("dim_artist"), "artist_id") == before


def test_a_buyer_without_representative_fails_the_fact(spark, scratch):
    t = _sales_tables(spark)
    t["store_customer"] = t["store_customer"].withColumn(
        "support_rep_id", F.when(F.col("customer_id") == 1, None).otherwise(F.col("support_rep_id"))
    )
    with pytest.raises(ContractViolation, match="not_null"):
        StarRefresh(spark, StoreSources(spark, tables=t), scratch, LOAD_TS, analyze=False).publish("fact_sales")


def test_an_amount_that_overflows_fails_the_fact(spark, scratch):
    t = _sales_tables(spark)
    # 9.99 x 2,000,000,000 = 19,980,000,000.00 does not fit decimal(12,2).
    t["invoice_line"] = t["invoice_line"].withColumns({
        "unit_price": F.when(F.col("invoice_line_id") == 1, F.lit(D("9.99"))).otherwise(F.col("unit_price")).cast("decimal(10,2)"),
        "quantity": F.when(F.col("invoice_line_id") == 1, F.lit(2_000_000_000)).otherwise(F.col("quantity")),
    })
    with pytest.raises(ContractViolation, match="range"):
        StarRefresh(spark, StoreSources(spark, tables=t), scratch, LOAD_TS, analyze=False).publish("fact_sales")
    assert not scratch.exists("fact_sales")


def test_rejects_and_fact_add_up_to_the_lines(spark):
    t = StoreSources(spark, tables=_sales_tables(spark))
    rejects = star.fact_sales_rejects(t["invoice_line"], t["invoice"], t["track"], t["album"], t["store_customer"])
    assert rows(rejects, "invoice_line_id") == [(7, 4, 999, "no_track")]


def test_a_write_that_fails_midway_keeps_the_published_rows(spark, scratch):
    good = _sales_tables(spark)
    StarRefresh(spark, StoreSources(spark, tables=good), scratch, LOAD_TS, analyze=False).publish("dim_genre")
    before = rows(scratch.table("dim_genre"), "genre_id")
    broken = dict(good, genre=good["genre"].withColumn(
        "name", F.when(F.col("genre_id") == 3, F.raise_error(F.lit("source went away"))).otherwise(F.col("name"))
    ))
    with pytest.raises(Exception, match="source went away"):
        StarRefresh(spark, StoreSources(spark, tables=broken), scratch, LOAD_TS, analyze=False).publish("dim_genre")
    assert rows(scratch.table("dim_genre"), "genre_id") == before


def test_a_refused_target_fails_the_refresh_and_keeps_its_rows(spark, scratch):
    good = _sales_tables(spark)
    StarRefresh(spark, StoreSources(spark, tables=good), scratch, LOAD_TS, analyze=False).run()
    artists_before = rows(scratch.table("dim_artist"), "artist_id")
    later = LOAD_TS + dt.timedelta(days=1)
    bad = dict(good, artist=good["artist"].withColumn(
        "name", F.when(F.col("artist_id") == 2, None).otherwise(F.col("name"))
    ))
    with pytest.raises(ContractViolation, match="dim_artist"):
        StarRefresh(spark, StoreSources(spark, tables=bad), scratch, later, analyze=False).run()
    assert rows(scratch.table("dim_artist"), "artist_id") == artists_before
    # Targets of the same group that passed were published with the new load time.
    assert scratch.table("dim_genre").select("created_at").first()[0] == later.replace(tzinfo=None)
