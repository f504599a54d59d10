"""Operators on small hand-built rows, including odd ones, and plan shape checks."""

import datetime as dt

import pytest

import oracle
from pyspark.sql import functions as F

from starvault.jobs import vault_load
from starvault.operators import snapshots
from starvault.operators.hierarchy import reporting_chain
from starvault.operators.mapping import MissingColumn, project_columns
from starvault.queries.common import scratch_warehouse
from starvault.schemas import SOURCE_SPECS
from starvault.sources.tables import SchemaMismatch, typed_scan

UTC = dt.timezone.utc


def test_reporting_chain_with_cycle_and_dangling_manager(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6), (8, 6)]
    got = {r.employee_id: (r.top_manager_id, r.depth, r.chain) for r in
           reporting_chain(spark.createDataFrame(rows, "employee_id bigint, reports_to bigint")).collect()}
    assert got[1] == (1, 0, [])
    assert got[4] == (1, 3, [3, 2, 1])
    assert got[5] == (5, 0, [])  # its manager id names no employee
    assert got[6] == (None, None, None) and got[7] == (None, None, None)
    assert got[8] == (None, None, None)  # its chain runs into a cycle


def _snapshot(spark, rows):
    cols = ["dt", "extracted_at", "customer_id", "first_name", "last_name", "company", "address", "city",
            "state", "country", "postal_code", "phone", "fax", "email", "support_rep_id"]
    full = [(d, e, c, "F", "L", comp, None, None, None, None, None, None, None, "e@x", rep) for d, e, c, comp, rep in rows]
    return spark.createDataFrame(full, ", ".join(
        f"{c} {t}" for c, t in zip(cols, ["date", "timestamp"] + ["bigint"] + ["string"] * 11 + ["double"])))


def test_snapshot_diff_and_latest_state(spark):
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    t1, t2 = dt.datetime(2025, 6, 1, 2, tzinfo=UTC), dt.datetime(2025, 6, 2, 2, tzinfo=UTC)
    snap = _snapshot(spark, [
        (d1, t1, 1, None, 1.0), (d2, t2, 1, "", 1.0),       # NULL company becomes empty text
        (d1, t1, 2, "A", 1.0), (d2, t2, 2, "A", 2.0),       # new representative
        (d1, t1, 3, "A", 1.0),                              # removed
        (d2, t2, 4, "A", None), (d2, t2, 4, "A", None),     # added, repeated exactly
        (d1, t1, 5, "A", 1.0), (d2, t2, 5, "A", 1.0),       # unchanged
    ])
    got = {r.customer_id: (r.change, r.changed_columns) for r in snapshots.snapshot_diff(snap, d1, d2).collect()}
    assert got == {1: ("changed", ["company"]), 2: ("changed", ["support_rep_id"]), 3: ("removed", []), 4: ("added", [])}
    latest = snapshots.latest_states(snap)
    assert latest.count() == 5 and latest.where("customer_id = 3").first().dt == d1


def test_missing_snapshot_day_fails(spark):
    snap = _snapshot(spark, [(dt.date(2025, 6, 1), dt.datetime(2025, 6, 1, tzinfo=UTC), 1, None, 1.0)])
    with pytest.raises(snapshots.MissingSnapshot):
        snapshots.snapshot_day(snap, dt.date(2025, 6, 2))


def test_conform_snapshot_refuses_a_fractional_representative(spark):
    snap = _snapshot(spark, [(dt.date(2025, 6, 1), dt.datetime(2025, 6, 1, tzinfo=UTC), 1, None, 1.5)])
    with pytest.raises(Exception, match="does not fit"):
        snapshots.conform_snapshot(snap).collect()


def test_typed_scan_fails_rather_than_guessing(spark):
    lines = spark.createDataFrame([(1, 1, 1, 1.0, 3_000_000_000)],
                                  "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price double, quantity bigint")
    lines = lines.withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
    with pytest.raises(Exception, match="does not fit int"):
        typed_scan(lines, SOURCE_SPECS["invoice_line"]).collect()
    with pytest.raises(SchemaMismatch):
        typed_scan(lines.drop("quantity"), SOURCE_SPECS["invoice_line"])


@pytest.mark.parametrize("price, kind", [(0.994, "double"), ("1.239", "string"), (float("nan"), "double")])
def test_typed_scan_never_rounds(spark, price, kind):
    columns = "invoice_line_id bigint, invoice_id bigint, track_id bigint, quantity int, unit_price "
    good = spark.createDataFrame([(1, 1, 1, 1, 0.99 if kind == "double" else "1.50")], columns + kind)
    assert typed_scan(good, SOURCE_SPECS["invoice_line"]).count() == 1
    typed_scan(good, SOURCE_SPECS["invoice_line"]).collect()
    with pytest.raises(Exception, match="does not fit decimal"):
        typed_scan(spark.createDataFrame([(1, 1, 1, 1, price)], columns + kind), SOURCE_SPECS["invoice_line"]).collect()


def test_a_quantity_too_large_is_counted(spark, tables_dir):
    from starvault.jobs.star_refresh import StarRefresh
    from starvault.operators.contracts import violations
    from starvault.schemas import STAR_SPECS
    from starvault.sources.store import StoreSources

    root = f"{tables_dir}/sf0.001"
    lines = spark.read.parquet(f"{root}/invoice_line.parquet")
    sold = StoreSources(spark, root)
    one = lines.join(sold["track"], "track_id", "left_semi").join(sold["invoice"], "invoice_id", "left_semi").agg(F.min("invoice_line_id")).first()[0]
    lines = lines.withColumn("quantity", F.when(F.col("invoice_line_id") == one, 3_000_000_000).otherwise(F.col("quantity")))
    src = StoreSources(spark, root, tables={"invoice_line": lines}, typed=False)
    fact = StarRefresh(spark, src, scratch_warehouse(spark, "overflow"), analyze=False).candidate("fact_sales")
    got = {(r.rule, r.column_name): r.violations for r in violations(fact, STAR_SPECS["fact_sales"], "fact_sales").collect()}
    assert got["range", "quantity"] == 1


def test_column_mapping(spark):
    df = spark.createDataFrame([(1, "a", "x")], "artist_id bigint, name string, extra string")
    assert project_columns(df, [("name", "name"), ("id", "artist_id")]).columns == ["name", "id"]
    with pytest.raises(MissingColumn):
        project_columns(df, [("x", "nope")])


def test_customer_history_replay_resumes_after_a_stop(spark, tables_dir):
    snap = spark.read.parquet(f"{tables_dir}/sf0.001/customer_snapshot.parquet")
    stopped = scratch_warehouse(spark, "replay-stop")
    vault_load.replay_customer_history(spark, stopped, snap, through=dt.date(2025, 6, 3))
    report = vault_load.replay_customer_history(spark, stopped, snap)
    straight = scratch_warehouse(spark, "replay-once")
    expected = vault_load.replay_customer_history(spark, straight, snap)
    assert sorted(report.collect()) == sorted(expected.collect())
    for name in vault_load.CUSTOMER_HISTORY_TARGETS:
        cols = stopped.table(name).columns
        assert oracle.normalise(stopped.table(name).select(*cols).collect()) == oracle.normalise(
            straight.table(name).select(*cols).collect()
        )


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_or_cartesian_or_unpartitioned_window(spark, tables_dir):
    from starvault.plans import marts, star
    from starvault.sources.store import StoreSources

    s = StoreSources(spark, f"{tables_dir}/sf0.001")
    fact = star.fact_sales(s["invoice_line"], s["invoice"], s["track"], s["album"], s["store_customer"])
    plans = [
        fact,
        star.customer_purchase_span(fact),
        marts.sales_by_customer(fact, s["store_customer"]),
        marts.sales_by_artist(fact, s["track"], s["genre"], s["artist"]),
        marts.sales_by_employee(fact, s["employee"], s["store_customer"]),
        snapshots.daily_states(spark.read.parquet(f"{tables_dir}/sf0.001/customer_snapshot.parquet")),
    ]
    for df in plans:
        text = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text
        assert "Window [" not in text or "partitionBy" in text or "SinglePartition" not in text


def test_snapshot_day_filter_reaches_the_scan(spark, tables_dir):
    snap = spark.read.parquet(f"{tables_dir}/sf0.001/customer_snapshot.parquet")
    text = _plan(snapshots.snapshot_day(snap, dt.date(2025, 6, 3)))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2025-06-03)]" in text


def test_small_key_sets_are_broadcast_and_large_ones_are_not(spark):
    from starvault.plans.lookups import broadcast_if_small, restrict_to_keys

    big = spark.range(200_000).withColumnRenamed("id", "k")
    few = spark.range(10).withColumnRenamed("id", "k")
    text = _plan(restrict_to_keys(big, few, ["k"]))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1024")
    try:
        assert broadcast_if_small(big) is None
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_hot_key_is_dealt_over_salts_in_one_join(spark):
    from starvault.plans.lookups import hot_keys, skew_aware_join

    # One key holds half of the rows.
    big = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id")).cast("bigint").alias("k"), "id"
    ).union(spark.createDataFrame([(None, -1)], "k bigint, id bigint"))
    small = spark.range(0, 5000, 3).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    assert 1 in hot_keys(big, "k", share=0.25)
    for how in ("inner", "left"):
        split = skew_aware_join(big, small, "k", how, share=0.25)
        plain = big.join(small, "k", how)
        assert oracle.normalise(split.collect()) == oracle.normalise(plain.collect())
        assert "_salt" in _plan(split) and _plan(split).count("Join") == _plan(plain).count("Join")


@pytest.mark.parametrize("hot", [False, True])
def test_a_lookup_gets_more_tasks_as_rows_grow(spark, capsys, hot):
    from starvault.plans.lookups import skew_aware_join

    big = spark.range(570).selectExpr(f"if({hot} and id % 5 = 0, 3, id) AS k", "id")
    big = big.union(spark.createDataFrame([(None, -1), (None, -1), (7, 7)], "k bigint, id bigint"))
    small = spark.range(0, 600, 3).selectExpr("nullif(id, 6) AS k", "id * 10 AS v")
    joined = lambda: skew_aware_join(big, small, "k", per_task=10)
    assert oracle.normalise(joined().collect()) == oracle.normalise(big.join(small, "k").collect())
    if not hot:  # rows stay where they are when the lookup is small enough to be sent to them
        assert "ENSURE_REQUIREMENTS" not in _explained(joined(), capsys)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = [line for line in _explained(joined(), capsys).splitlines() if "Exchange hashpartitioning(k" in line]
        assert len(shuffles) == 2 and all(", 58)" in line for line in shuffles)
        assert oracle.normalise(joined().collect()) == oracle.normalise(big.join(small, "k").collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_joins_of_the_fact_get_more_tasks_as_lines_grow(spark, capsys, monkeypatch):
    from starvault.plans import star

    monkeypatch.setattr(star, "JOINED_PER_TASK", 10)
    lines = spark.range(570).selectExpr("id AS invoice_line_id", "id AS invoice_id", "id AS track_id", "1.00BD AS unit_price", "1 AS quantity")
    invoice = spark.range(570).selectExpr("id AS invoice_id", "id AS customer_id", "current_timestamp() AS invoice_date")
    track, album = spark.range(570).selectExpr("id AS track_id", "id AS album_id"), spark.range(570).selectExpr("id AS album_id", "id AS artist_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = star.fact_sales(lines, invoice, track, album, spark.range(570).selectExpr("id AS customer_id", "1L AS support_rep_id"))
        plan = _explained(fact, capsys)
        for key in ("invoice_id", "track_id", "customer_id"):
            assert [line for line in plan.splitlines() if f"hashpartitioning({key}#" in line and ", 57)" in line]
        assert fact.count() == 570
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_replaying_an_older_day_is_refused(spark, tables_dir):
    from starvault.plans.vault import StaleSnapshot

    snap = spark.read.parquet(f"{tables_dir}/sf0.001/customer_snapshot.parquet")
    wh = scratch_warehouse(spark, "replay-old")
    vault_load.replay_customer_history(spark, wh, snap)
    with pytest.raises(StaleSnapshot):
        vault_load.replay_customer_history(spark, wh, snap, through=dt.date(2025, 6, 3))


def test_marts_read_only_the_fact_columns_they_need(spark, tables_dir):
    from starvault.jobs.star_refresh import StarRefresh
    from starvault.plans import marts
    from starvault.sources.store import StoreSources

    refresh = StarRefresh(spark, StoreSources(spark, f"{tables_dir}/sf0.001"), scratch_warehouse(spark, "prune"),
                          analyze=False)
    mart = marts.sales_by_customer(refresh.table("fact_sales"), refresh.src["store_customer"])
    scans = [line for line in _plan(mart).splitlines() if "FileScan parquet" in line and "fact_sales" in line]
    assert scans
    for line in scans:
        schema = line[line.index("ReadSchema:"):]
        assert "track_id" not in schema and "created_at" not in schema and "total_amount" in schema


def _explained(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_sales_are_dealt_by_number_before_they_are_totalled(spark, capsys, monkeypatch):
    from starvault.plans import marts

    monkeypatch.setattr(marts, "SALES_PER_TASK", 10)
    columns = "id AS track_id", "id AS artist_id", "current_date() AS invoice_date", "1.00BD AS unit_price", "1L AS quantity"
    sales = spark.range(570).selectExpr(*columns, "1.00BD AS total_amount")
    genre = spark.createDataFrame([(1, "Rock")], "genre_id bigint, name string")
    mart = marts.sales_by_artist(sales, sales.selectExpr("track_id", "1L AS genre_id"), genre, sales.select("artist_id"))
    assert ", 57), REPARTITION_BY_NUM" in _explained(mart, capsys)
    assert mart.count() == 570


def test_sales_per_artist_are_totalled_once_and_a_hot_track_is_dealt(spark, capsys):
    from starvault.plans import marts

    columns = "if(id % 2 = 0, 1, id) AS track_id", "id % 3 AS artist_id", "current_date() AS invoice_date"
    sales = spark.range(600).selectExpr(*columns, "1.50BD AS unit_price", "2L AS quantity", "3.00BD AS total_amount")
    genre = spark.createDataFrame([(0, "Rock"), (1, "Rock"), (2, "Jazz")], "genre_id bigint, name string")
    track = spark.range(600).selectExpr("id AS track_id", "id % 3 AS genre_id")
    mart = marts.sales_by_artist(sales, track, genre, spark.range(2).toDF("artist_id"))
    plan = _explained(mart, capsys)
    assert "_salt" in plan
    totals = [line for line in plan.splitlines() if "Aggregate(" in line and "sum(" in line]
    assert len(totals) == 2 and all("genre_name" in line for line in totals)  # in the task and at its end
    assert {(r.artist_name, r.genre_name, str(r.avg_price_track), int(r.revenue), int(r.quantity)) for r in mart.collect()} == {
        ("0", "Rock", "1.50", 600, 400), ("1", "Rock", "1.50", 600, 400)}


def test_many_keys_are_dealt_before_they_are_counted(spark, capsys, monkeypatch):
    from starvault.operators import contracts

    monkeypatch.setattr(contracts, "KEYS_PER_TASK", 10)
    keys = spark.range(560).selectExpr("id AS a", "string(id) AS b")
    keys = keys.union(spark.createDataFrame([(1, "1"), (None, "x"), (None, "x"), (None, None), (3, None)], "a bigint, b string"))
    many, few = (contracts.duplicate_key_rows(keys, ("a", "b"), n) for n in (565, 0))
    assert many.first()["n"] == few.first()["n"] == 4
    plan = _explained(many, capsys)
    dealt = plan.index(", 57), REPARTITION_BY_NUM")
    assert "keys=[a" in plan[:dealt] and "keys=[a" not in plan[dealt:]  # counted only after the shuffle


def test_revenue_check_builds_its_marts_side_by_side(spark):
    import threading

    from starvault.jobs.star_refresh import StarRefresh, fact_revenue_reconcile

    all_there = threading.Barrier(5, timeout=20)

    class Waiting(StarRefresh):
        """Each mart is done only when all five have begun."""

        def publish(self, name):
            if name.startswith("mart_") and name not in self.published:
                all_there.wait()
            self.published[name] = 1
            return 1

        def table(self, name):
            self.publish(name)
            return spark.range(1).selectExpr("2.00BD AS total_amount", "2.00BD AS revenue", "4.00BD AS revenue_amount")

    got = {r.mart_name: r.matches for r in fact_revenue_reconcile(Waiting(spark, None, None)).collect()}
    assert len(got) == 5 and [m for m, same in got.items() if not same] == ["mart_sales_by_employee", "mart_sales_by_employee_corrected"]


def test_lines_are_dealt_by_number_before_pairs_are_counted(spark, capsys, monkeypatch):
    from starvault.plans import baskets

    monkeypatch.setattr(baskets, "LINES_PER_TASK", 10)
    lines = spark.range(570).selectExpr("id div 2 AS invoice_id", "if(id % 2 = 0, 1, id) AS track_id")
    pairs = baskets.bought_together(lines, lines.select("track_id"))
    plan = _explained(pairs, capsys)
    assert ", 57), REPARTITION_BY_NUM" in plan
    assert "_salt" in plan  # half of the lines are of track 1
    assert pairs.count() == 294
