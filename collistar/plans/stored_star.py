"""A star that is stored once and then follows its source.

Late records and edits reach it as staged rows: new ones become facts, changed ones
replace theirs. Stored keys never change, dimension rows are only added, and only the
id ranges that hold a change are written again. All tables of a change appear at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from collistar import spec
from collistar.functions import parse_long
from collistar.operators.corrections import (
    GROUP,
    apply_corrections,
    first_uses,
    label_dimension_by_spelling,
    new_label_keys,
    pending_corrections,
    slot_vocabulary,
)
from collistar.operators.dimensions import address_dimension, coordinate_dimension, time_dimension
from collistar.operators.facts import FACTOR_KEYS, SLOT_KEYS, VEHICLE_KEYS, fact_build, fact_measures, fact_rows
from collistar.operators.keys import consecutive_keys
from collistar.plans import stored_cubes
from collistar.plans.staging import REJECT_COLUMNS, REJECT_SCHEMA, STAGING_SCHEMA, raw_digest, row_digest, stage_records
from collistar.plans.star import Star, keys_from_labels
from collistar.sources.store import IDS_PER_PART, RANGE, Draft, Snapshot, Store
from collistar.sources.tables import materialize, shared_keys, temporary_tables

ID = "collision_id"


def changed_rows(target: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``target`` that ``stored`` lacks or holds with other values; only digests of the stored rows are shuffled."""
    known = stored.select(ID, *row_digest())
    return target.select("*", *row_digest()).join(known, [ID, "_d1", "_d2"], "left_anti").select(*spec.STAGING_COLUMNS)


def _add_dimension_rows(draft: Draft, name: str, rows: DataFrame, key: str) -> None:
    if draft.ranges(name):
        # The few new keys go to the stored ones, not the other way round.
        known = draft.read(name).select(key).join(rows.select(key), key, "left_semi")
        rows = rows.join(known, key, "left_anti")
    draft.append(name, rows)


def _add_dimensions(draft: Draft, rows: DataFrame) -> None:
    _add_dimension_rows(draft, "dim_timestamps", time_dimension(rows), "timestamp_id")
    _add_dimension_rows(draft, "dim_addresses", address_dimension(rows), "address_id")
    _add_dimension_rows(draft, "dim_coordinates", coordinate_dimension(rows), "coordinates_id")


def put_corrections(draft: Draft, corrections: DataFrame) -> None:
    """Stores correction tables and numbers their labels."""
    draft.replace("corrections", corrections.select(GROUP, "line_no", "original", "corrected"))
    draft.replace("dim_labels", label_dimension_by_spelling(draft.read("corrections")).select(GROUP, "label_id", "label"))


def create_tables(draft: Draft, width: int) -> None:
    """The tables that grow with the source, all of them empty."""
    none = draft.store.spark.createDataFrame([], STAGING_SCHEMA)
    draft.create("staging", STAGING_SCHEMA, ID, width)
    draft.create("rejects", REJECT_SCHEMA)
    draft.create("dim_timestamps", time_dimension(none).schema)
    draft.create("dim_addresses", address_dimension(none).schema)
    draft.create("dim_coordinates", coordinate_dimension(none).schema)
    facts = fact_measures(none).schema
    keys = {f.name: f.dataType for f in facts.fields}
    draft.create("fact_accidents", T.StructType([T.StructField(c, keys.get(c, T.LongType())) for c in spec.FACT_COLUMNS]), ID, width)


def blank_lines(values: DataFrame) -> DataFrame:
    """Correction lines without a correction, for ``original`` values."""
    none = F.lit(None)
    return values.withColumn("line_no", none.cast("bigint")).withColumn("corrected", none.cast("string"))


def load_rows(draft: Draft, rows: DataFrame) -> DataFrame:
    """Brings the star in ``draft`` up to date with staged ``rows`` that are new or have changed.

    Dimension rows are written first, then the facts. Facts that are stored keep
    their accident_id, new ones continue after the highest in collision_id order.
    Returns the facts that were replaced, as they were.
    """
    pending = materialize(blank_lines(pending_corrections(draft.read("corrections"), slot_vocabulary(rows))), "pending")
    if not pending.isEmpty():
        draft.append("corrections", pending)
        draft.append("dim_labels", new_label_keys(draft.read("dim_labels"), pending, order="spelling", first=1))
    _add_dimensions(draft, rows)
    draft.merge("staging", rows)
    return load_facts(draft, rows)


def load_first_rows(draft: Draft, staging: DataFrame) -> None:
    """Fills the empty tables in ``draft``, whose corrections list all labels of ``staging``.

    Rows are moved and written once, in collision_id order, as the staging table; their
    numbers and facts are worked out from its files.
    """

    def store(ordered: DataFrame) -> DataFrame:
        draft.append("staging", ordered, in_order=True)
        return draft.read("staging", schema=ordered.drop(RANGE).schema)

    ranged = draft.with_range("staging", staging.select(*spec.STAGING_COLUMNS))
    numbered = consecutive_keys(ranged, [RANGE, ID], "accident_id", store=store, rows=staging.count())
    _add_dimensions(draft, staging)
    keys = keys_from_labels(draft.read("corrections"), draft.read("dim_labels"))
    draft.append("fact_accidents", fact_rows(numbered, keys, keep=["accident_id"]).select(*spec.FACT_COLUMNS), in_order=True)
    if draft.has("cubes"):
        facts = draft.read("fact_accidents")
        stored_cubes.count_changes(draft, facts, draft.store.spark.createDataFrame([], facts.schema))


def load_facts(draft: Draft, rows: DataFrame) -> DataFrame:
    """Inserts or replaces the facts of staged ``rows``, whose labels and dimension rows are stored, and the cells that count them."""
    keys = keys_from_labels(draft.read("corrections"), draft.read("dim_labels"))
    facts = draft.read("fact_accidents")
    highest = facts.agg(F.max("accident_id")).first()[0] or 0
    replaced = materialize(facts.join(shared_keys(facts, rows, ID), ID, "left_semi"), "replaced")
    new = fact_build(rows.join(replaced.select(ID), ID, "left_anti"), keys, highest)
    if not replaced.isEmpty():
        updated = fact_rows(rows.join(replaced.select(ID), ID, "left_semi"), keys).join(replaced.select(ID, "accident_id"), ID)
        new = updated.select(*spec.FACT_COLUMNS).unionByName(new)
    new = materialize(new, "new_facts")
    draft.merge("fact_accidents", new)
    if draft.has("cubes"):
        stored_cubes.count_changes(draft, new, replaced)
    return replaced


def store_star(store: Store, staging: DataFrame, corrections: DataFrame, width: int = IDS_PER_PART, cubes: bool = False) -> None:
    """The first load: staging, corrections and star of an empty store, published together.

    With ``cubes`` the counts of the four cubes are stored too, and follow every later load.
    """
    draft = store.draft()
    with temporary_tables(store.spark):
        staging = materialize(staging, "to_load")
        pending = blank_lines(pending_corrections(corrections, slot_vocabulary(staging)))
        put_corrections(draft, corrections.select(*pending.columns).unionByName(pending))
        create_tables(draft, width)
        if cubes:
            stored_cubes.create(draft)
        load_first_rows(draft, staging)
    draft.publish()


def read_star(snapshot: Snapshot) -> Star:
    """A stored star as reports and cubes take it; each table is read where a report needs it."""
    star = Star(snapshot.read("staging"), snapshot.read("corrections"), snapshot.read("dim_labels"))
    star.time, star.address, star.coordinates = (snapshot.read(f"dim_{name}") for name in ("timestamps", "addresses", "coordinates"))
    star.fact = star.facts = star.measures = snapshot.read("fact_accidents")
    return star


def catch_up(store: Store, target: DataFrame) -> DataFrame:
    """Inserts and updates the facts whose staged rows ``target`` has and the store lacks or holds differently.

    Returns collision_id and ``action`` ('inserted' or 'updated') of these facts; all others are kept.
    """
    draft = store.draft()
    actions = None
    changed = materialize(changed_rows(target, draft.read("staging")), "changed")
    if not changed.isEmpty():
        known = draft.read("fact_accidents").select(ID, F.lit("updated").alias("action"))
        known = known.join(changed.select(ID), ID, "left_semi")
        actions = materialize(changed.select(ID).join(known, ID, "left").na.fill("inserted", ["action"]), "actions")
        with temporary_tables(store.spark):
            load_rows(draft, changed)
        draft.publish()
    return actions if actions is not None else changed.select(ID, F.lit("kept").alias("action"))


def relabel(store: Store, corrections: DataFrame) -> DataFrame:
    """Newly reviewed ``corrections`` take the place of the stored ones, and reach the facts whose labels they change.

    A group that ``corrections`` doesn't name keeps its lines. Labels that are stored
    keep their keys. Returns the collision_id of the facts that changed.
    """
    draft = store.draft()
    stored = draft.read("corrections")
    reviewed = stored.join(corrections.select(GROUP).distinct(), GROUP, "left_semi")
    before = apply_corrections(reviewed)
    after = apply_corrections(corrections).withColumnRenamed("label", "_new")
    # The stored lines list every value in use, so a value that the new ones lack is its own label.
    moved = before.join(after, [GROUP, "original"], "left").where(F.coalesce("_new", "original") != F.col("label"))
    moved = materialize(moved.where(F.col("original") != "").select(GROUP, "original"), "moved")
    slots = F.array(*[F.struct(F.lit(g).alias(GROUP), F.col(c).alias("original")) for g, cols in spec.GROUPS.items() for c in cols])
    used = draft.read("staging").select(ID, F.explode(F.filter(slots, lambda s: s["original"] != "")).alias("s")).select(ID, "s.*")
    ids = materialize(used.join(moved, [GROUP, "original"], "left_semi").select(ID).distinct(), "relabelled")
    with temporary_tables(store.spark):
        unlisted = reviewed.join(corrections.select(GROUP, "original"), [GROUP, "original"], "left_anti")
        lines = corrections.select(*stored.columns).unionByName(blank_lines(unlisted.select(GROUP, "original").distinct()).select(*stored.columns))
        lines = lines.unionByName(stored.join(corrections.select(GROUP).distinct(), GROUP, "left_anti").select(*stored.columns))
        draft.replace("corrections", materialize(lines, "lines"))
        draft.append("dim_labels", materialize(new_label_keys(draft.read("dim_labels"), draft.read("corrections"), order="spelling", first=1), "labels"))
        if not ids.isEmpty():
            load_facts(draft, materialize(draft.read("staging").join(ids, ID, "left_semi"), "rows"))
    draft.publish()
    return ids


def slot_labels(store: Store) -> DataFrame:
    """Per stored fact the labels of its five vehicle and five factor slots, null for a blank one."""
    now = store.snapshot()
    facts = now.read("fact_accidents").select(ID, *VEHICLE_KEYS, *FACTOR_KEYS)
    names = {"vehicle": "vehicle_types", "factor": "contributing_factors"}
    for group, keys in SLOT_KEYS.items():
        labels = now.read("dim_labels").where(F.col(GROUP) == group)
        for key in keys:
            facts = facts.join(labels.select(F.col("label_id").alias(key), F.col("label").alias(f"_{key}")), key, "left")
        facts = facts.withColumn(names[group], F.array(*[F.col(f"_{key}") for key in keys]))
    return facts.select(ID, *names.values())


def labelled_facts(store: Store) -> DataFrame:
    """Stored facts with the labels of their first vehicle and factor."""
    now = store.snapshot()
    facts, labels = now.read("fact_accidents"), now.read("dim_labels")
    for group, key, name in (("vehicle", "vehicle1_id", "vehicle_type"), ("factor", "contributing_factor1_id", "contributing_factor")):
        named = labels.where(F.col(GROUP) == group).select(F.col("label_id").alias(key), F.col("label").alias(name))
        facts = facts.join(named, key, "left")
    return facts


def start_runs(store: Store, corrections: DataFrame, width: int = IDS_PER_PART) -> None:
    """Puts the reviewed correction tables and empty tables into an empty store."""
    draft = store.draft()
    put_corrections(draft, corrections)
    create_tables(draft, width)
    draft.publish()


def _new_labels(draft: Draft, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Correction lines for labels that no line lists, and new keys, both with the run that used the label first."""
    lines = first_uses(rows, spec.FETCH_BATCH).join(draft.read("corrections").select(GROUP, "original"), [GROUP, "original"], "left_anti")
    lines = materialize(blank_lines(lines), "pending")
    labels = draft.read("dim_labels")
    highest = labels.groupBy(GROUP).agg(F.max("label_id").alias("_start"))
    new = lines.withColumnRenamed("original", "label").join(labels.select(GROUP, "label"), [GROUP, "label"], "left_anti")
    new = new.join(F.broadcast(highest), GROUP, "left").na.fill(0, ["_start"])
    keys = consecutive_keys(new, [spec.FETCH_BATCH, F.lower("label"), "label"], "label_id", start="_start", within=[GROUP])
    return lines, keys.select(GROUP, "label_id", "label", spec.FETCH_BATCH)


def run_syncs(store: Store, raw: DataFrame) -> None:
    """Warehouse runs for every sync run in ``raw`` that the log lacks, in their order.

    A run fetches rows above the highest staged id, stages them, adds their new
    labels to the corrections and their facts to the star. All open runs are worked
    out in one pass; then each is published on its own, with its log entry. So a run
    is visible as a whole or not at all, and a stopped call can be made again.
    """
    draft = store.draft()
    log, mark = draft.notes.get("runs", {}), draft.notes.get("mark")
    number = parse_long(ID)
    raw = raw.where(F.col(spec.FETCH_BATCH) > max(map(int, log), default=-1))
    runs = [r[0] for r in raw.select(spec.FETCH_BATCH).distinct().orderBy(spec.FETCH_BATCH).collect()]
    if not runs:
        return
    raw = raw.where(number.isNotNull() if mark is None else number > mark)
    with temporary_tables(store.spark):
        staged = stage_records(raw, by=[spec.FETCH_BATCH])
        rows = materialize(staged.rows, "rows")
        highest = dict(rows.groupBy(spec.FETCH_BATCH).agg(F.max(ID)).collect())  # one row per run
        marks = {}
        for run in runs:
            marks[run] = mark
            mark = max((m for m in (mark, highest.get(run)) if m is not None), default=None)
        table = F.broadcast(store.spark.createDataFrame(list(marks.items()), f"{spec.FETCH_BATCH} int, _mark bigint"))

        def above(df: DataFrame) -> DataFrame:
            return df.join(table, spec.FETCH_BATCH).where(F.col("_mark").isNull() | (parse_long(F.col(ID).cast("string")) > F.col("_mark"))).drop("_mark")

        rows = above(rows)
        lines, labels = _new_labels(draft, rows)
        tables = {
            "rejects": materialize(above(staged.rejects).select(*REJECT_COLUMNS, spec.FETCH_BATCH), "rejects"),
            "corrections": lines,
            "dim_labels": labels,
        }
        dimensions = {"dim_timestamps": time_dimension, "dim_addresses": address_dimension, "dim_coordinates": coordinate_dimension}
        for name, dimension in dimensions.items():
            stored = draft.read(name)
            new = dimension(rows, first=spec.FETCH_BATCH).select(*stored.columns, spec.FETCH_BATCH)
            key = stored.columns[0]
            tables[name] = new.join(stored.select(key), key, "left_anti") if draft.ranges(name) else new
        written = {name: draft.write(name, df, by=spec.FETCH_BATCH) for name, df in tables.items()}

        def write_staging(ordered: DataFrame) -> DataFrame:
            written["staging"] = draft.write("staging", ordered, by="_run", in_order=True)
            return draft.read_written(written["staging"], ordered.drop("_run", RANGE).schema)

        # A run's ids are above those of the runs before it, so rows in id order are in the order of runs too.
        start = sum(e["staged"] for e in log.values())
        ranged = draft.with_range("staging", rows.select(spec.FETCH_BATCH, *spec.STAGING_COLUMNS, F.col(spec.FETCH_BATCH).alias("_run")))
        new = sum(n for _, n in rows.groupBy(spec.FETCH_BATCH).count().collect())  # one row per run
        numbered = consecutive_keys(ranged, ["_run", RANGE, ID], "accident_id", start=start, store=write_staging, rows=rows.count())
        keys = keys_from_labels(draft.read("corrections").unionByName(lines.drop(spec.FETCH_BATCH)), draft.read("dim_labels").unionByName(labels.drop(spec.FETCH_BATCH)))
        facts = fact_rows(numbered, keys, keep=["accident_id", spec.FETCH_BATCH]).select(*spec.FACT_COLUMNS, spec.FETCH_BATCH)
        written["fact_accidents"] = draft.write("fact_accidents", facts, by=spec.FETCH_BATCH, in_order=True)
        # Repeated rows are told by digest, so that the rows themselves aren't shuffled.
        fetched = dict(above(raw).select(spec.FETCH_BATCH, *raw_digest()).distinct().groupBy(spec.FETCH_BATCH).count().collect())
        counted = {"rejects": tables["rejects"], "corrections": lines, "fact_accidents": rows}
        counts = {name: dict(df.groupBy(spec.FETCH_BATCH).count().collect()) for name, df in counted.items()}
    total = sum(e["staged"] for e in log.values())
    for run in runs:
        draft = store.draft()
        for name, parts in written.items():
            draft.add(name, parts.get(str(run), {}))
        new = counts["fact_accidents"].get(run, 0)
        total += new
        draft.notes.setdefault("runs", {})[str(run)] = dict(
            mark=marks[run],
            fetched=fetched.get(run, 0),
            staged=new,
            rejected=counts["rejects"].get(run, 0),
            new_labels=counts["corrections"].get(run, 0),
            facts=total,
        )
        draft.notes["mark"] = max((m for m in (marks[run], highest.get(run)) if m is not None), default=None)
        draft.publish()


def run_log(store: Store) -> DataFrame:
    """What every run so far fetched, staged, rejected and loaded."""
    columns = ["mark", "fetched", "staged", "rejected", "new_labels", "facts"]
    rows = [(int(run), *(entry[c] for c in columns)) for run, entry in store.snapshot().notes.get("runs", {}).items()]
    return store.spark.createDataFrame(rows, f"{spec.FETCH_BATCH} int, " + ", ".join(f"{c} bigint" for c in columns))
