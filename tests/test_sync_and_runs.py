"""Sync replays, warehouse runs, rebuilds and resumed loads."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from collistar import jobs, spec
from collistar.operators.corrections import label_key_map
from collistar.operators.facts import fact_build
from collistar.operators.quality import foreign_key_check
from collistar.plans import sync, warehouse
from collistar.plans.staging import stage_records
from collistar.plans.star import load_star
from collistar.sources.store import Store
from tests.rows import raw_frame, raw_row


def runs(spark):
    def at(batch):
        return dict(fetch_batch=batch, fetched_at=dt.datetime(2020, batch, 1, 4, 0, 0))

    rows = [
        raw_row(collision_id="10", **at(1)),
        raw_row(collision_id="20", **at(1)),
        raw_row(collision_id="15", **at(2)),  # late: below the mark, never extracted
        raw_row(collision_id="30", **at(2), latitude="0"),  # filtered: does not raise the mark
        raw_row(collision_id="25", **at(2)),
        raw_row(collision_id="20", **at(3), number_of_persons_injured="3"),  # edit of a staged id
        raw_row(collision_id="40", **at(3), crash_date=""),  # rejected: does not raise the mark
        raw_row(collision_id="35", **at(4)),
    ]
    return raw_frame(spark, rows)


def test_replay_loop_equals_one_pass(spark):
    raw = runs(spark)
    root = tempfile.mkdtemp(prefix="replay-")
    looped = sync.replay_extract(raw, f"{root}/staging", f"{root}/rejects")
    one_pass = sync.high_water_mark_staging(raw)
    assert sorted(r["collision_id"] for r in looped.collect()) == [10, 20, 25, 35]
    cols = spec.STAGING_COLUMNS
    assert sorted(map(tuple, looped.select(*cols).collect())) == sorted(map(tuple, one_pass.select(*cols).collect()))
    again = sync.replay_extract(raw, f"{root}/staging", f"{root}/rejects")
    assert again.count() == 4


def test_upsert_changes_and_reconciliation(spark):
    raw = runs(spark)
    changes = sorted((r["fetch_batch"], r["collision_id"], r["action"]) for r in sync.staging_changes(stage_records(raw, by=[spec.FETCH_BATCH]).rows).collect())
    assert changes == [(1, 10, "insert"), (1, 20, "insert"), (2, 15, "insert"), (2, 25, "insert"), (3, 20, "update"), (4, 35, "insert")]
    missed = sorted(
        (r["collision_id"], r["reason"], r["fetch_batch"])
        for r in sync.missed_late_records(stage_records(raw), sync.high_water_mark_staging(raw)).collect()
    )
    assert missed == [(15, "missed", 2), (20, "stale", 3)]


def log(changes):
    return sorted((r["fetch_batch"], r["collision_id"], r["action"]) for r in changes.collect())


def test_upserts_in_several_calls_equal_one(spark):
    raw = runs(spark)
    late = raw_frame(spark, [raw_row(collision_id="36", fetch_batch=4), raw_row(collision_id="10", fetch_batch=0, number_of_persons_injured="9")])
    root = tempfile.mkdtemp(prefix="upsert-")
    paths = f"{root}/staging", f"{root}/rejects"
    assert log(sync.upsert_runs(raw.where("fetch_batch <= 2"), *paths)) == [(1, 10, "insert"), (1, 20, "insert"), (2, 15, "insert"), (2, 25, "insert")]
    assert log(sync.upsert_runs(raw, *paths)) == [(3, 20, "update"), (4, 35, "insert")]
    assert log(sync.upsert_runs(raw, *paths)) == []
    assert log(sync.upsert_runs(late, *paths)) == [(4, 36, "insert")]
    merged = {r.collision_id: (r.fetch_batch, r.number_of_persons_injured) for r in sync.read_upserted(spark, paths[0]).collect()}
    assert merged == {10: (1, 0), 15: (2, 0), 20: (3, 3), 25: (2, 0), 35: (4, 0), 36: (4, 0)}
    assert [r.collision_id for r in sync.read_rejects(spark, paths[1]).collect()] == ["40"]


def test_warehouse_takes_new_runs_late_rows_and_edited_corrections(spark, small):
    raw, root = runs(spark), tempfile.mkdtemp(prefix="warehouse-")
    given = jobs.given_corrections(spark, small), jobs.given_label_dimensions(spark, small)
    run = lambda rows, **options: dict(warehouse.run_warehouse(rows, *given, root, **options).collect())
    first = run(raw.where("fetch_batch <= 3"))
    assert (first["staging"], first["rejects"], first["fact_accidents"]) == (4, 1, 4)
    second = run(raw)
    assert (second["staging"], second["rejects"], second["fact_accidents"]) == (5, 1, 5)
    more = raw.union(raw_frame(spark, [raw_row(collision_id="50", fetch_batch=4, contributing_factor_vehicle_1="Made-up cause")]))
    stopped = run(more, stop_on_pending=True)
    assert (stopped["staging"], stopped["fact_accidents"]) == (6, 5)
    done = run(more)
    assert (done["staging"], done["rejects"], done["fact_accidents"]) == (6, 1, 6)
    fact = warehouse.Warehouse(spark, root).fact()
    assert fact.where("collision_id = 50 AND contributing_factor1_id IS NOT NULL").count() == 1


def test_warehouse_rerun_changes_no_count(spark, small):
    root = tempfile.mkdtemp(prefix="warehouse-")
    args = (jobs.raw_records(spark, small), jobs.given_corrections(spark, small), jobs.given_label_dimensions(spark, small), root)
    first = dict(warehouse.run_warehouse(*args).collect())
    second = dict(warehouse.run_warehouse(*args).collect())
    assert first == second
    assert first["fact_accidents"] == first["staging"] == stage_records(args[0]).staging.count()
    fact = warehouse.Warehouse(spark, root).fact()
    assert fact.select("accident_id").distinct().count() == fact.count()
    assert fact.agg(F.min("accident_id"), F.max("accident_id")).collect()[0] == (1, fact.count())


def test_stop_on_pending_then_complete(spark, small):
    root = tempfile.mkdtemp(prefix="warehouse-")
    args = (jobs.raw_records(spark, small), jobs.given_corrections(spark, small), jobs.given_label_dimensions(spark, small), root)
    stopped = dict(warehouse.run_warehouse(*args, stop_on_pending=True).collect())
    assert stopped["fact_accidents"] == 0 and stopped["staging"] > 0
    done = dict(warehouse.run_warehouse(*args, stop_on_pending=True).collect())
    assert done["fact_accidents"] == done["staging"]


def test_incremental_load_keeps_first_facts(spark, small):
    fact = jobs.incremental_star_load(spark, small)
    staged = sync.high_water_mark_staging(jobs.raw_records(spark, small))
    key_map = label_key_map(jobs.given_corrections(spark, small))
    full = fact_build(staged.select(*spec.STAGING_COLUMNS), key_map)
    assert fact.count() == staged.count()
    assert fact.select("collision_id").distinct().count() == fact.count()
    measures = ["accident_id", "collision_id", "timestamp_id", "address_id", "coordinate_id", "n_victims", "n_vehicles"]
    common = fact.select(*measures).join(full.select(*measures), measures, "left_anti")
    assert common.count() == 0


def test_rebuild_and_resume_equal_a_fresh_load(spark, small):
    fresh = jobs.load_star_schema(spark, small)
    rebuilt = jobs.rebuild_star(spark, small)
    cols = spec.FACT_COLUMNS
    assert sorted(map(tuple, fresh.select(*cols).collect())) == sorted(map(tuple, rebuilt.select(*cols).collect()))


def test_compaction_leaves_few_files_and_earlier_readers(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="compact-"))
    rows = [raw_row(collision_id=str(i % 60), fetch_batch=i, fetched_at=dt.datetime(2020, 1, 1) + dt.timedelta(i), number_of_persons_injured=str(i)) for i in range(100)]
    raw = raw_frame(spark, rows)
    sync.store_runs(store, raw.where("fetch_batch < 50"), width=30)
    earlier = store.snapshot()
    sync.store_runs(store, raw, width=30)
    held = lambda snapshot: {r.collision_id: r.number_of_persons_injured for r in sync.read_stored(snapshot).collect()}
    files = lambda: sum(len(f) for f in store.snapshot().ranges("versions").values())
    newest = held(store.snapshot())
    assert newest == {i: i + 60 if i < 40 else i for i in range(60)} and files() == 100
    sync.compact_runs(store)
    removed = store.remove_unneeded(earlier)
    assert files() == 2 and len(removed) == 50
    assert held(store.snapshot()) == newest and held(earlier) == {i: i for i in range(50)}
    sync.compact_runs(store)
    assert held(store.snapshot()) == newest
    assert len(store.remove_unneeded()) == 50 and held(store.snapshot()) == newest


def test_figures_move_between_years(spark):
    rows = [
        raw_row(collision_id="1", number_of_persons_injured="2"),
        raw_row(collision_id="1", fetch_batch=2, fetched_at=dt.datetime(2020, 2, 1), crash_date="2020-01-01T00:00", number_of_persons_killed="1"),
        raw_row(collision_id="2", fetch_batch=3, number_of_persons_injured="1"),
        raw_row(collision_id="2", fetch_batch=4, number_of_persons_injured="1"),
    ]
    got = sorted(map(tuple, sync.published_figure_changes(sync.staged_per_run(raw_frame(spark, rows))).collect()))
    assert got == [(1, 2019, 1, 2, 0, 1, 2, 0), (2, 2019, 0, 0, 0, -1, -2, 0), (2, 2020, 1, 0, 1, 1, 0, 1), (3, 2019, 1, 1, 0, 1, 1, 0)]


def test_orphans_of_each_dimension_are_listed(spark):
    staged = stage_records(raw_frame(spark, [raw_row(collision_id="7"), raw_row(collision_id="8", crash_time="9:00", borough="B", latitude="1", vehicle_type_code1="Bus")])).staging
    star = load_star(staged, spark.createDataFrame([], "slot_group string, line_no bigint, original string, corrected string"))
    parts = [star.time.where("hour <> 9"), star.address.where("borough <> 'B'"), star.coordinates.where("latitude > 1"), star.labels.where("label <> 'Bus'")]
    got = {r.key_column: tuple(r)[1:] for r in foreign_key_check(star.fact, *parts).collect()}
    assert len(got) == 13
    orphans = {"timestamp_id", "address_id", "coordinate_id", "vehicle1_id"}
    assert all(got[c] == ((2, 1, 1, 8) if c in orphans else (2 if c == "contributing_factor1_id" else 0, 0, 0, None)) for c in got)
