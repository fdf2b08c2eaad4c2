"""The stored star: what a change writes, what it leaves, and stops part way."""

import datetime as dt
import tempfile

import pytest

from collistar import spec
from collistar.plans import stored_cubes, stored_star, sync
from collistar.plans.staging import stage_records
from collistar.sources.store import Draft, Store
from tests.rows import raw_frame, raw_row

CORRECTIONS = "slot_group string, line_no bigint, original string, corrected string"


def corrections(spark):
    return spark.createDataFrame([("factor", 1, "Glare", "Sun"), ("vehicle", 1, "Sedan", None)], CORRECTIONS)


def staged(spark, *rows):
    return stage_records(raw_frame(spark, [raw_row(**r) for r in rows])).staging


def facts(store):
    rows = stored_star.labelled_facts(store).collect()
    return {r.collision_id: (r.accident_id, r.n_injured, r.vehicle_type, r.contributing_factor) for r in rows}


def test_catch_up_rewrites_only_ranges_that_change(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="star-"))
    first = [dict(collision_id="5"), dict(collision_id="105", latitude="nan"), dict(collision_id="205"), dict(collision_id="305")]
    stored_star.store_star(store, staged(spark, *first), corrections(spark), width=100)
    before, labels = store.snapshot(), store.snapshot().read("dim_labels").collect()
    assert set(before.ranges("fact_accidents")) == {"0", "1", "2", "3"}

    late = [dict(collision_id="7", vehicle_type_code1="Tram"), dict(collision_id="205", number_of_persons_injured="2")]
    target = staged(spark, first[0], first[1], first[3], *late)
    actions = {r.collision_id: r.action for r in stored_star.catch_up(store, target).collect()}
    assert actions == {7: "inserted", 205: "updated"}
    after = store.snapshot()
    for name in ("fact_accidents", "staging"):
        same = {r for r, folders in before.ranges(name).items() if after.ranges(name)[r] == folders}
        assert same == {"1", "3"}
    assert facts(store) == {
        5: (1, 0, "Sedan", "Sun"), 105: (2, 0, "Sedan", "Sun"), 205: (3, 2, "Sedan", "Sun"), 305: (4, 0, "Sedan", "Sun"), 7: (5, 0, "Tram", "Sun"),
    }
    assert set(labels) < set(after.read("dim_labels").collect())
    assert before.read("fact_accidents").count() == 4  # an earlier reader still has its rows

    assert stored_star.catch_up(store, target).where("action <> 'kept'").count() == 0
    assert store.snapshot().number == after.number


def feed(spark):
    at = lambda run: dict(fetch_batch=run, fetched_at=dt.datetime(2020, run, 1))
    return raw_frame(spark, [
        raw_row(collision_id="10", **at(1)),
        raw_row(collision_id="10", **at(1)),
        raw_row(collision_id="20", contributing_factor_vehicle_1="Fog", **at(1)),
        raw_row(collision_id="15", **at(2)),  # below the mark
        raw_row(collision_id="30", crash_time="25:00", **at(2)),
        raw_row(collision_id=None, **at(2)),
        raw_row(collision_id="25", vehicle_type_code1="Fog", **at(3)),
        raw_row(collision_id="40", crash_time="", **at(3)),
        raw_row(collision_id="50", borough="A", **at(4)),
        raw_row(collision_id="50", borough="B", **at(4)),
    ])


LOG = [(1, None, 2, 2, 0, 1, 2), (2, 20, 1, 0, 1, 0, 2), (3, 20, 2, 1, 1, 1, 3), (4, 25, 2, 0, 2, 0, 3)]


def contents(store):
    now = store.snapshot()
    return {name: sorted(map(str, now.read(name).collect())) for name in now.state["tables"]}


def test_runs_are_logged_and_published_one_by_one(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="runs-"))
    stored_star.start_runs(store, corrections(spark))
    stored_star.run_syncs(store, feed(spark))
    assert sorted(map(tuple, stored_star.run_log(store).collect())) == LOG
    rows = [store.snapshot(n).read("fact_accidents").count() for n in store.snapshot_numbers()]
    assert rows == [0, 2, 2, 3, 3]
    whole = contents(store)
    assert [len(whole[name]) for name in ("staging", "rejects", "dim_timestamps", "dim_addresses", "dim_coordinates")] == [3, 4, 1, 1, 1]
    stored_star.run_syncs(store, feed(spark))
    assert contents(store) == whole


@pytest.mark.parametrize("stop_at", ["write 4", "publish 2"])
def test_runs_go_on_after_a_stop(spark, monkeypatch, stop_at):
    want = Store(spark, tempfile.mkdtemp(prefix="runs-"))
    stored_star.start_runs(want, corrections(spark))
    stored_star.run_syncs(want, feed(spark))

    store = Store(spark, tempfile.mkdtemp(prefix="stopped-"))
    stored_star.start_runs(store, corrections(spark))
    step, left = stop_at.split()
    calls, real = iter(range(100)), getattr(Draft, step)

    def stopping(self, *args, **options):
        if next(calls) == int(left):
            raise KeyboardInterrupt
        return real(self, *args, **options)

    with monkeypatch.context() as patched:
        patched.setattr(Draft, step, stopping)
        with pytest.raises(KeyboardInterrupt):
            stored_star.run_syncs(store, feed(spark))
    stored_star.run_syncs(store, feed(spark))
    assert contents(store) == contents(want)
    assert sorted(map(tuple, stored_star.run_log(store).collect())) == LOG


def test_later_runs_continue_the_log(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="runs-"))
    stored_star.start_runs(store, corrections(spark))
    for last in (1, 3, 4):
        stored_star.run_syncs(store, feed(spark).where(f"{spec.FETCH_BATCH} <= {last}"))
    assert sorted(map(tuple, stored_star.run_log(store).collect())) == LOG
    assert sorted(facts(store)) == sorted(r.collision_id for r in sync.high_water_mark_staging(feed(spark)).collect())


def test_null_and_blank_correction_lines(spark):
    rows = [("vehicle", 1, None, "Bus"), ("vehicle", 2, "", None), ("vehicle", 3, None, ""), ("vehicle", 4, "Ant", None), ("factor", 1, "b", "a"), ("factor", 2, "A", None)]
    store = Store(spark, tempfile.mkdtemp(prefix="labels-"))
    stored_star.start_runs(store, spark.createDataFrame(rows, CORRECTIONS))
    got = sorted(map(tuple, store.snapshot().read("dim_labels").collect()))
    assert got == [("factor", 1, "A"), ("factor", 2, "a"), ("vehicle", 1, "Bus"), ("vehicle", 2, "Ant")]


def test_cubes_follow_the_star(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="cubes-"))
    old = dict(collision_id="5", crash_date="2018-03-01")
    stored_star.store_star(store, staged(spark, old, dict(collision_id="6"), dict(collision_id="7", vehicle_type_code1="")), corrections(spark), cubes=True)
    before = store.snapshot()
    target = staged(spark, old, dict(collision_id="6", borough="A"), dict(collision_id="7", vehicle_type_code1=""), dict(collision_id="8", borough="A"))
    stored_star.catch_up(store, target)
    after = store.snapshot()
    changes = {(r.cube, r.year, r.month, r.borough): (r.accidents_before, r.accidents_after) for r in stored_cubes.changed_cells(before, after).where("cube = 'cube_time_borough'").collect()}
    total, a, blank = (3, 4), (0, 2), (2, 1)
    assert {k[1:]: v for k, v in changes.items() if k[3] == "A"} == {(y, m, "A"): a for y in (None, 2019) for m in (None, 12)}
    assert changes["cube_time_borough", None, None, None] == total and changes["cube_time_borough", 2019, None, ""] == blank
    assert before.ranges("cubes")["2018"] == after.ranges("cubes")["2018"]
    stored_star.catch_up(store, target)
    assert stored_cubes.changed_cells(after, store.snapshot()).count() == 0
    fresh = Store(spark, tempfile.mkdtemp(prefix="cubes-"))
    stored_star.store_star(fresh, target, corrections(spark), cubes=True)
    assert contents(fresh)["cubes"] == contents(store)["cubes"]


def test_new_corrections_change_only_their_facts(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="relabel-"))
    rows = [dict(collision_id="5"), dict(collision_id="105", contributing_factor_vehicle_1="Fog"), dict(collision_id="205")]
    stored_star.store_star(store, staged(spark, *rows), corrections(spark), width=100)
    before = store.snapshot()
    new = spark.createDataFrame([("factor", 1, "Fog", "Weather"), ("factor", 2, "Glare", "Sun")], CORRECTIONS)
    assert [r.collision_id for r in stored_star.relabel(store, new).collect()] == [105]
    after = store.snapshot()
    assert [r for r in ("0", "1", "2") if before.ranges("fact_accidents")[r] != after.ranges("fact_accidents")[r]] == ["1"]
    assert facts(store)[105] == (2, 0, "Sedan", "Weather")
    assert set(before.read("dim_labels").collect()) < set(after.read("dim_labels").collect())
    assert stored_star.relabel(store, new).count() == 0
    assert contents(store)["fact_accidents"] == sorted(map(str, after.read("fact_accidents").collect()))
