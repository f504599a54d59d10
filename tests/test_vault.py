"""Vault loaders on small hand-built batches."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starvault.functions.hashing import hub_hash
from starvault.jobs import vault_load
from starvault.plans import vault
from starvault.plans.vault_model import HUB_BY_NAME, LINK_BY_NAME, SAT_BY_NAME

UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2025, 6, n, tzinfo=UTC)


def batch(spark, rows, schema, load_ts):
    return spark.createDataFrame(rows, schema).withColumn("load_dt", F.lit(load_ts).cast("timestamp"))


def test_hub_key_of_one(spark):
    got = spark.createDataFrame([(1,), (None,)], "k bigint").select(hub_hash("k").alias("h")).collect()
    assert [r.h for r in got] == ["6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b", None]


def test_link_key_of_one_and_ten(spark):
    got = spark.createDataFrame([(1, 10)], "a bigint, b bigint").select(vault.link_hash(["a", "b"])).first()[0]
    assert got == "92f213720abd750a633a5b4b97964276d70b3f65d3df0196acad8b7a8350d342"


def test_hub_append_repeats_and_incremental_does_not(spark, scratch):
    artists = [(1, "Alder"), (2, "Birch"), (3, "Alder")]
    spec = HUB_BY_NAME["hub_artist"]
    for n in (1, 2):
        vault.append_hub(scratch, spec, batch(spark, artists, "artist_id bigint, name string", day(n)), "chinook")
    assert scratch.table("hub_artist").count() == 6
    inc = vault_load.load_target
    from starvault.queries.common import scratch_warehouse

    other = scratch_warehouse(spark, "inc")
    assert inc(other, "hub_artist", batch(spark, artists, "artist_id bigint, name string", day(1))) == 3
    assert inc(other, "hub_artist", batch(spark, artists, "artist_id bigint, name string", day(2))) == 0
    assert other.table("hub_artist").count() == 3
    assert {r.load_dt for r in other.table("hub_artist").collect()} == {dt.datetime(2025, 6, 1)}


def test_link_skips_a_null_key(spark, scratch):
    tracks = batch(spark, [(1, 10), (2, None)], "track_id bigint, genre_id bigint", day(1))
    assert vault.load_link(scratch, LINK_BY_NAME["link_genre_track"], tracks, "chinook") == 1


def _names(spark, names):
    rows = [(7, n) for n in names]
    return [batch(spark, [r], "artist_id bigint, name string", day(i + 1)) for i, r in enumerate(rows)]


def test_satellite_keeps_a_return_to_an_earlier_value(spark, scratch):
    spec = SAT_BY_NAME["sat_artist"]
    for b in _names(spark, ["A", "A", "B", "A"]):
        vault.load_satellite(scratch, spec, b, "chinook")
    got = [(r.name, r.load_dt.day) for r in scratch.table("sat_artist").orderBy("load_dt").collect()]
    assert got == [("A", 1), ("B", 3), ("A", 4)]


def test_satellite_loaded_at_once_equals_day_by_day(spark, scratch):
    from starvault.queries.common import scratch_warehouse

    spec = SAT_BY_NAME["sat_artist"]
    days = _names(spark, ["A", "A", "B", "A"])
    together = days[0]
    for b in days[1:]:
        together = together.unionByName(b)
    vault.load_satellite(scratch, spec, together, "chinook")
    one_by_one = scratch_warehouse(spark, "daily")
    for b in days:
        vault.load_satellite(one_by_one, spec, b, "chinook")
    key = ["load_dt"]
    assert scratch.table("sat_artist").orderBy(key).collect() == one_by_one.table("sat_artist").orderBy(key).collect()


def test_null_to_empty_text_is_a_change(spark, scratch):
    spec = SAT_BY_NAME["sat_artist"]
    for b in _names(spark, [None, ""]):
        vault.load_satellite(scratch, spec, b, "chinook")
    assert scratch.table("sat_artist").count() == 2


def test_rerun_adds_nothing_and_older_snapshot_is_refused(spark, scratch):
    spec = SAT_BY_NAME["sat_artist"]
    b1, b2 = _names(spark, ["A", "B"])
    vault.load_satellite(scratch, spec, b2, "chinook")
    assert vault.load_satellite(scratch, spec, b2, "chinook") == 0
    with pytest.raises(vault.StaleSnapshot):
        vault.load_satellite(scratch, spec, b1, "chinook")


def test_unknown_entity_fails_before_writing(spark, scratch):
    snap = spark.createDataFrame([(dt.date(2025, 6, 1),)], "dt date")
    with pytest.raises(ValueError, match="unknown vault entity"):
        vault_load.load_entity_day(scratch, "nobody", snap, dt.date(2025, 6, 1), day(1))
    assert [t.name for t in spark.catalog.listTables(scratch.database) if not t.isTemporary] == []


def test_invoice_lines_for_one_track_stay_apart(spark, scratch):
    lines = batch(
        spark, [(1, 5, 9, 1.0, 1), (2, 5, 9, 1.0, 1)],
        "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price double, quantity bigint", day(1),
    ).withColumn("unit_price", F.col("unit_price").cast("decimal(10,2)"))
    assert vault.load_satellite(scratch, SAT_BY_NAME["sat_invoice_line"], lines, "chinook") == 2
    assert vault.load_link(scratch, LINK_BY_NAME["link_invoice_track"], lines, "chinook") == 1


def test_full_load_twice_adds_nothing_the_second_time(spark, tables_dir):
    from starvault.plans.vault_model import VAULT_TARGETS
    from starvault.queries.common import scratch_warehouse
    from starvault.sources.store import StoreSources

    src = StoreSources(spark, f"{tables_dir}/sf0.001")
    wh = scratch_warehouse(spark, "twice")
    first = vault_load.full_load(spark, src, wh, day(8))
    second = vault_load.full_load(spark, src, wh, day(9))
    assert set(first) == set(VAULT_TARGETS)
    assert all(isinstance(first[n], int) and first[n] > 0 for n in VAULT_TARGETS)
    assert all(second[n] == 0 for n in VAULT_TARGETS)


def test_a_new_session_continues_a_bucketed_vault(spark, tables_dir):
    from starvault.sinks.warehouse import Warehouse
    from starvault.queries.common import scratch_warehouse

    rows = batch(spark, [(1, "A"), (2, "B")], "artist_id bigint, name string", day(1))
    wh = scratch_warehouse(spark, "reopen")
    assert vault_load.load_target(wh, "hub_artist", rows) == 2
    # The same folder opened under another database name, as a later session would.
    reopened = Warehouse(spark, wh.root, wh.database + "_again", buckets=wh.buckets)
    more = batch(spark, [(2, "B"), (3, "C")], "artist_id bigint, name string", day(2))
    assert vault_load.load_target(reopened, "hub_artist", more) == 1
    assert reopened.table("hub_artist").count() == 3


def test_an_older_day_never_loaded_is_refused_before_any_write(spark, scratch, tables_dir):
    snap = spark.read.parquet(f"{tables_dir}/sf0.001/customer_snapshot.parquet")
    skipped = dt.date(2025, 6, 2)
    vault_load.replay_customer_history(spark, scratch, snap.where(F.col("dt") != F.lit(skipped)))
    before = {name: scratch.table(name).count() for name in vault_load.CUSTOMER_HISTORY_TARGETS}
    with pytest.raises(vault.StaleSnapshot):
        vault_load.replay_customer_history(spark, scratch, snap)
    assert before == {name: scratch.table(name).count() for name in vault_load.CUSTOMER_HISTORY_TARGETS}


def _late_day_snapshot(spark, rows):
    """Rows (day, customer, company, representative) as the daily extract holds them."""
    from starvault.operators.snapshots import SNAPSHOT_COLUMNS

    full = [(dt.date(2025, 6, d), day(d), c, "F", "L", company, *[None] * 7, "e@x", rep) for d, c, company, rep in rows]
    types = ["date", "timestamp", "bigint", *["string"] * 11, "double"]
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in zip(SNAPSHOT_COLUMNS, types, strict=True)))


def test_a_late_day_corrects_the_history_once(spark, scratch):
    from starvault.operators.snapshots import MissingSnapshot
    from starvault.plans.corrections import backfill_customer_day
    from starvault.queries.common import scratch_warehouse

    rows = [(2, 1, "A", 1.0), (3, 1, "B", 1.0), (4, 1, "A", 1.0)]  # A, B, A
    rows += [(2, 2, "A", 1.0), (3, 2, "B", 2.0), (4, 2, "B", 2.0)]  # A, B, B: the version and the link move
    rows += [(3, 3, "A", 1.0), (4, 3, "A", 1.0), (3, 4, "A", None), (2, 5, "A", 1.0), (3, 5, "B", 1.0), (5, 5, "A", 1.0)]
    snapshot, late = _late_day_snapshot(spark, rows), dt.date(2025, 6, 3)
    vault_load.replay_customer_history(spark, scratch, snapshot.where(F.col("dt") != F.lit(late)))
    changes = [(r.table_name, r.load_dt.day, r.change) for r in backfill_customer_day(scratch, snapshot, late).collect()]
    assert sorted(c for c in changes if c[0] == "sat_customer") == sorted(
        ("sat_customer", d, c) for d, c in [(3, "added"), (4, "added"), (3, "added"), (4, "removed"), (3, "added"), (4, "removed"), (3, "added"), (3, "added"), (5, "added")]
    )
    in_order = scratch_warehouse(spark, "in_order")
    vault_load.replay_customer_history(spark, in_order, snapshot)
    for name in vault_load.CUSTOMER_HISTORY_TARGETS:
        assert scratch.table(name).exceptAll(in_order.table(name)).count() == in_order.table(name).exceptAll(scratch.table(name)).count() == 0
    assert backfill_customer_day(scratch, snapshot, late).count() == 0
    with pytest.raises(MissingSnapshot):
        backfill_customer_day(scratch, snapshot, dt.date(2025, 6, 9))


def test_changes_of_a_second_day_reach_the_satellites(spark, scratch):
    from starvault.sources.store import StoreSources

    artist = spark.createDataFrame([(1, "A"), (2, "B")], "artist_id bigint, name string")
    others = {"genre", "playlist", "album", "employee", "track", "store_customer", "invoice", "invoice_line", "playlist_track"}
    assert vault_load.full_load(spark, StoreSources(spark, tables={"artist": artist}), scratch, day(1), skip_sources=others)["sat_artist"] == 2
    renamed = artist.withColumn("name", F.concat("name", F.col("artist_id").cast("string")))
    assert vault_load.full_load(spark, StoreSources(spark, tables={"artist": renamed}), scratch, day(2), skip_sources=others)["sat_artist"] == 2


def _moved_columns(df, capsys):
    """The columns of the rows that a query moves between tasks, one text for each exchange."""
    capsys.readouterr()
    df.explain("formatted")
    sections = re.split(r"\n\n+", capsys.readouterr().out)
    return [re.search(r"Input \[\d+\]: \[(.*)\]", s).group(1) for s in sections if re.match(r"\(\d+\) Exchange", s.strip())]


def test_links_and_satellites_move_ids_instead_of_hashes(spark, capsys):
    lines = spark.range(10).selectExpr(
        "id AS invoice_line_id", "id AS invoice_id", "id AS track_id", "1.00BD AS unit_price", "1L AS quantity", "current_timestamp() AS load_dt"
    )
    link = vault.link_rows(lines, LINK_BY_NAME["link_invoice_track"], "test", 4)
    satellite = vault.satellite_rows(lines, SAT_BY_NAME["sat_invoice_line"], True, 4)
    for rows in (link, satellite):
        moved = _moved_columns(rows, capsys)
        assert len(moved) == 1
        assert "_hk" not in moved[0] and "hash_diff" not in moved[0]


def test_hash_keys_are_stored_compressed(spark, scratch):
    rows = batch(spark, [(1, 10)], "invoice_id bigint, track_id bigint", day(1))
    for _ in range(2):  # the second load appends to the table that the first one made
        vault_load.load_target(scratch, "link_invoice_track", rows)
        rows = rows.withColumn("track_id", F.lit(11).cast("bigint"))
    files = [f.removeprefix("file://") for f in scratch.table("link_invoice_track").inputFiles()]
    assert [pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files] == ["ZSTD"] * 2


def test_a_large_first_load_deals_a_bucket_over_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(vault, "ROWS_PER_TASK", 10)
    lines = spark.range(1000).selectExpr("id AS invoice_line_id", "id div 2 AS invoice_id", "id % 2 AS track_id", "1.00BD AS unit_price", "1L AS quantity")
    lines = lines.withColumn("load_dt", F.lit(day(1)).cast("timestamp"))
    for name in ("link_invoice_track", "sat_invoice_line"):
        assert vault_load.load_target(scratch, name, lines, single_date=True) == 1000
        assert len(scratch.table(name).inputFiles()) > 5 * scratch.buckets
        assert vault_load.load_target(scratch, name, lines, single_date=True) == 0


def test_a_table_with_sorted_buckets_takes_further_loads(spark, scratch):
    spec = HUB_BY_NAME["hub_artist"]
    rows = batch(spark, [(1,), (2,)], "artist_id bigint", day(1))
    first = vault.hub_rows(rows.where("artist_id = 1"), spec, "test")
    first.write.bucketBy(scratch.buckets, spec.key).sortBy(spec.key).option("path", scratch.path(spec.name)).saveAsTable(scratch.qualified(spec.name))
    assert vault.load_hub(scratch, spec, rows, "test") == 1
    scratch.replace(scratch.table(spec.name), spec.name, [spec.key])
    assert vault.load_hub(scratch, spec, rows, "test") == 0
    assert scratch.table(spec.name).count() == 2
