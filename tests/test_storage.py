"""Snapshots on disk: export, publish, bulk load, schema checks, intake loading, rebase."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import D, TS, frame, member, plan, sub, tables
from turnstile.model import SCHEMAS, Tables
from turnstile.plans import jobs
from turnstile.sources import storage
from turnstile.sources.tables import load_intake_batches, load_tables, table_path


@pytest.fixture()
def small(spark):
    return tables(spark, gym_member=[member(1), member(2), member(2)], membership_plan=[plan(1, 100, 1)],
                  subscription=[sub(1, 1, 1, D(2025, 1, 31), D(2025, 3, 3))])


def test_export_writes_tables_then_manifest(spark, small, scratch_dir):
    target = os.path.join(scratch_dir, "export")
    manifest = {r.table_name: r.row_count for r in storage.snapshot_export(spark, small, target).collect()}
    assert manifest["gym_member"] == 3 and manifest["booking"] == 0 and len(manifest) == 8
    back = storage.read_snapshot(spark, target)
    assert back.gym_member.count() == 3
    with pytest.raises(FileExistsError):
        storage.snapshot_export(spark, small, target)


def test_snapshot_without_manifest_is_refused(spark, small, scratch_dir):
    storage.write_table(small.gym_member, scratch_dir, "gym_member")
    with pytest.raises(FileNotFoundError):
        storage.read_snapshot(spark, scratch_dir)


def test_appending_writes_only_the_new_rows(spark, small, scratch_dir):
    stored, first, second = (os.path.join(scratch_dir, x) for x in ("stored", "first", "second"))
    storage.snapshot_export(spark, small, stored)
    new = lambda *ids: frame(spark, "gym_member", [member(i) for i in ids])
    storage.append_rows(spark, stored, "gym_member", new(3, 4), first)
    storage.append_rows(spark, first, "gym_member", new(5), second)
    own = lambda folder: sorted(r[0] for r in spark.read.parquet(table_path(folder, "gym_member")).select("member_id").collect())
    whole = lambda folder: sorted(r.member_id for r in storage.read_snapshot(spark, folder).gym_member.collect())
    assert (own(first), own(second)) == ([3, 4], [5])
    assert (whole(stored), whole(first), whole(second)) == ([1, 2, 2], [1, 2, 2, 3, 4], [1, 2, 2, 3, 4, 5])


def test_jobs_that_append_leave_stored_rows_in_place(spark, data_root, monkeypatch, scratch_dir):
    source, run = os.path.join(data_root, "odd"), os.path.join(scratch_dir, "run")
    monkeypatch.setattr(jobs, "new_run_dir", lambda *_: run)
    accepted = {r.payment_id for r in jobs.record_payments(spark, source).where("outcome = 'accepted'").collect()}
    assert accepted and {r.payment_id for r in spark.read.parquet(table_path(run, "payment")).collect()} == accepted
    stored = spark.read.parquet(table_path(source, "payment")).count()
    assert storage.read_snapshot(spark, run).payment.count() == stored + len(accepted)


def test_load_if_empty_loads_once(spark, small, scratch_dir):
    first = {r.table_name: (r.rows_loaded, r.rows_after) for r in storage.load_if_empty(spark, small, scratch_dir).collect()}
    second = {r.table_name: (r.rows_loaded, r.rows_after) for r in storage.load_if_empty(spark, small, scratch_dir).collect()}
    assert first["gym_member"] == (3, 3) and first["class_type"] == (0, 0)
    assert second["gym_member"] == (0, 3) and all(v[0] == 0 for v in second.values())


def test_publish_keeps_existing_tables_unless_reset(spark, small, scratch_dir):
    storage.write_table(small.gym_member.limit(1), scratch_dir, "gym_member")
    out = {r.table_name: (r.written, r.row_count) for r in storage.publish_dataset(spark, small, scratch_dir).collect()}
    assert out["gym_member"] == (False, 1) and out["membership_plan"] == (True, 1)
    assert spark.table("active_members").columns[0] == "member_id"
    out = {r.table_name: (r.written, r.row_count)
           for r in storage.publish_dataset(spark, small, os.path.join(scratch_dir, "other"), reset=True).collect()}
    assert out["gym_member"] == (True, 3)


def test_an_interrupted_reset_leaves_the_old_tables(spark, small, scratch_dir):
    storage.publish_dataset(spark, small, scratch_dir)
    one = small.replace(gym_member=small.gym_member.limit(1))
    failing = one.replace(subscription=small.subscription.withColumn("status", F.raise_error(F.lit("lost")).cast("string")))
    with pytest.raises(Exception, match="lost"):
        storage.publish_dataset(spark, failing, scratch_dir, reset=True)
    assert storage.read_snapshot(spark, scratch_dir).gym_member.count() == 3
    storage.publish_dataset(spark, one, scratch_dir, reset=True)
    assert storage.read_snapshot(spark, scratch_dir).gym_member.count() == 1
    again = storage.publish_dataset(spark, small, scratch_dir).collect()
    assert not any(r.written for r in again) and storage.read_snapshot(spark, scratch_dir).gym_member.count() == 1


def test_load_tables_flags_a_mistyped_column(spark, small, scratch_dir):
    for name, df in small.items():
        if name == "gym_member":
            df = df.withColumn("birth_date", F.col("birth_date").cast("string"))
        if name != "booking":
            df.write.parquet(table_path(scratch_dir, name))
    got = {r.table_name: (r.row_count, r.columns_ok) for r in load_tables(spark, scratch_dir).collect()}
    assert got["gym_member"] == (0, False)
    assert got["booking"] == (0, False)
    assert got["membership_plan"] == (1, True)


def test_intake_batches_drop_copies_and_quarantine_null_seq(spark, scratch_dir):
    at = TS(2025, 11, 15, 13)
    rows = {
        "member_form": [dict(seq=1, action="create", submitted_at=at), dict(seq=1, action="create", submitted_at=at),
                        dict(seq=2, action="create", submitted_at=at), dict(seq=2, action="delete", submitted_at=at),
                        dict(seq=None, action="create", submitted_at=at)],
        "subscription_request": [], "payment_intake": [], "booking_request": []}
    for name, r in rows.items():
        frame(spark, name, r).write.parquet(table_path(scratch_dir, name))
    got = {r.batch_name: (r.rows_read, r.rows_kept, r.seq_conflicts, r.null_seq)
           for r in load_intake_batches(spark, scratch_dir).collect()}
    assert got["member_form"] == (5, 3, 1, 1)
    assert got["booking_request"] == (0, 0, 0, 0)


def test_rebase_moves_every_temporal_value(spark, small):
    days = (dt.date(2026, 1, 1) - dt.date(2025, 11, 15)).days
    moved = storage.rebase_tables(small, days)
    assert moved.subscription.first().end_date == D(2025, 3, 3) + dt.timedelta(days=days)
    changes = storage.rebase_changes(small).collect()
    assert len(changes) == 3 + 2
    assert all(r.new_value - r.old_value == dt.timedelta(days=days) for r in changes)
    assert set(SCHEMAS) == {n for n, _ in Tables.items(small)}


def test_half_written_table_is_refused(spark, small, scratch_dir):
    os.makedirs(os.path.join(table_path(scratch_dir, "gym_member"), "_temporary"))
    with pytest.raises(FileExistsError):
        storage.publish_dataset(spark, small, scratch_dir)


def test_part_without_a_required_column_is_flagged(spark, small, scratch_dir):
    for name, df in small.items():
        df.write.parquet(table_path(scratch_dir, name))
    small.gym_member.drop("national_id").write.mode("append").parquet(table_path(scratch_dir, "gym_member"))
    got = {r.table_name: r.columns_ok for r in load_tables(spark, scratch_dir).collect()}
    assert got.pop("gym_member") is False and all(got.values())
