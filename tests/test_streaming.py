"""Streams read in several files and micro-batches, with a restart and redelivered copies."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import TS, frame, request
from tests.test_admission import random_world
from turnstile.operators import admission
from turnstile.plans import jobs
from turnstile.streaming import admission as stream_admission
from turnstile.streaming import requests as req_stream

AS_OF = TS(2025, 11, 15, 12, 0)


_ARROW = pa.schema([("seq", pa.int64()), ("member_id", pa.int64()), ("class_id", pa.int64()),
                    ("requested_at", pa.timestamp("us")), ("channel", pa.string())])


def _write_file(folder, i, rows):
    """One Parquet file per arrival, straight into the watched folder."""
    os.makedirs(folder, exist_ok=True)
    cols = {f.name: [r[f.name] for r in rows] for f in _ARROW}
    pq.write_table(pa.table(cols, schema=_ARROW), os.path.join(folder, f"part-{i:03d}.parquet"))


def _write_parts(spark, folder, parts):
    for i, rows in enumerate(parts):
        _write_file(folder, i, rows)


def _split(rows, n):
    size = (len(rows) + n - 1) // n
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def test_daily_counts_survive_restart_and_copies(spark):
    root = tempfile.mkdtemp(prefix="turnstile-stream-")
    source, out, ck = (os.path.join(root, x) for x in ("source", "out", "ck"))
    start = TS(2025, 11, 15, 12)
    # Requests an hour apart in seq order; every tenth one carries a client clock 30 hours behind.
    rows = [request(s, s % 7, s % 3, start + dt.timedelta(hours=s - (30 if s % 10 == 0 else 0)))
            for s in range(1, 121)]
    late = request(500, 1, 1, TS(2025, 11, 19, 23))  # arrives after later-timed rows, within 48 hours
    parts = _split(sorted(rows, key=lambda r: r["seq"]), 4)
    _write_parts(spark, source, parts[:2])
    req_stream.run_to_table(req_stream.daily_requests(req_stream.request_stream(spark, source, 1)), out, ck)
    for i, rows_i in enumerate(parts[2:] + [[late] + parts[0][:5]], start=2):
        _write_file(source, i, rows_i)
    req_stream.run_to_table(req_stream.daily_requests(req_stream.request_stream(spark, source, 1)), out, ck)
    all_rows = frame(spark, "booking_request", rows + [late] + parts[0][:5])
    got = sorted(req_stream.daily_result(spark, out, all_rows).collect())
    expected = sorted(req_stream.daily_requests_batch(all_rows).collect())
    assert got == expected
    closed = spark.read.parquet(out).collect()
    assert closed and len({r.day for r in closed}) == len(closed)


def test_stream_admission_equals_batch_after_restart(spark):
    t, reqs, _ = random_world(spark, 11, n_requests=90)
    rows = sorted([r.asDict() for r in reqs.collect()], key=lambda r: r["seq"])
    root = tempfile.mkdtemp(prefix="turnstile-admit-")
    source, state, ck = (os.path.join(root, x) for x in ("source", "state", "ck"))
    parts = _split(rows, 3)
    _write_parts(spark, source, parts[:1])
    stream_admission.run_admission_stream(spark, t, req_stream.request_stream(spark, source, 1), state, ck, AS_OF)
    for i, rows_i in enumerate([parts[1], parts[2] + parts[0][:4]], start=1):
        _write_file(source, i, rows_i)
    stream_admission.run_admission_stream(spark, t, req_stream.request_stream(spark, source, 1), state, ck, AS_OF)
    got = sorted(tuple(r) for r in stream_admission.admission_results(spark, state)
                 .select("seq", "member_id", "class_id", "outcome", "booking_id").collect())
    expected = sorted(tuple(r) for r in admission.admit_bookings(t, reqs, AS_OF).collect())
    assert got == expected


def test_replaying_a_batch_changes_nothing(spark):
    t, reqs, _ = random_world(spark, 12, n_requests=40)
    state = tempfile.mkdtemp(prefix="turnstile-replay-")
    handler = stream_admission.StreamAdmission(spark, t, state, AS_OF)
    handler(reqs, 0)
    first = sorted(stream_admission.admission_results(spark, state).collect())
    handler(reqs, 0)
    handler(reqs, 1)
    again = sorted(stream_admission.admission_results(spark, state).collect())
    assert first == again
    assert stream_admission.booking_table(spark, t, state).count() == t.booking.count() + sum(
        1 for r in first if r.outcome == "accepted")


def test_windows_ignore_the_session_time_zone(spark):
    root = tempfile.mkdtemp(prefix="turnstile-tz-")
    source, out, ck = (os.path.join(root, x) for x in ("source", "out", "ck"))
    rows = [request(s, s, 1, TS(2025, 11, 15, 23, 30) + dt.timedelta(hours=6 * s)) for s in range(1, 20)]
    _write_file(source, 0, rows)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        req_stream.run_to_table(req_stream.hourly_class_demand(req_stream.request_stream(spark, source)), out, ck)
        got = req_stream.hourly_result(spark, out, frame(spark, "booking_request", rows)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(r.window_start for r in got) == sorted(r["requested_at"].replace(minute=0) for r in rows)


def test_jobs_resume_in_their_stream_folder(spark):
    root = tempfile.mkdtemp(prefix="turnstile-stream-")
    source, kept = os.path.join(root, "booking_request.parquet"), os.path.join(root, "kept")
    rows = [request(s, s % 7, s % 3, TS(2025, 11, 1) + dt.timedelta(hours=s)) for s in range(200)]
    for k, part in enumerate(_split(rows, 4)):
        _write_file(source, k, part)
        if k in (1, 3):
            days = jobs.daily_activity_stream(spark, root, stream_dir=kept, files_per_batch=1).collect()
    assert sorted(tuple(r) for r in days) == [
        (dt.date(2025, 11, 1 + d), min(24, 200 - 24 * d), 7) for d in range(9)]
    closed = spark.read.parquet(os.path.join(kept, "daily_requests"))
    assert 0 < closed.count() == closed.select("day").distinct().count() < 9


def test_admission_refuses_requests_out_of_order(spark):
    t, rows = random_world(spark, 5)[:2]
    handler = stream_admission.StreamAdmission(spark, t, tempfile.mkdtemp(prefix="turnstile-stream-"), AS_OF)
    handler(frame(spark, "booking_request", [request(8, 1, 1), request(9, 2, 1)]), 0)
    handler(frame(spark, "booking_request", [request(8, 1, 1), request(10, 2, 1)]), 1)  # a late copy does no harm
    with pytest.raises(ValueError, match="request 7 came after request 10"):
        handler(frame(spark, "booking_request", [request(7, 3, 1)]), 2)


def test_window_state_is_kept_on_disk(spark):
    root = tempfile.mkdtemp(prefix="turnstile-state-")
    source, out, ck = (os.path.join(root, x) for x in ("source", "out", "ck"))
    _write_file(source, 0, [request(s, s, 1, TS(2025, 11, 15) + dt.timedelta(hours=s)) for s in range(60)])
    names = [*req_stream.STATE_ON_DISK, "spark.sql.shuffle.partitions"]
    before = [spark.conf.get(name, None) for name in names]
    req_stream.run_to_table(req_stream.hourly_class_demand(req_stream.request_stream(spark, source)), out, ck)
    with open(os.path.join(ck, "offsets", "0")) as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert [spark.conf.get(name, None) for name in names] == before


def test_stream_admission_works_in_the_callers_session(spark, monkeypatch):
    t, reqs, _ = random_world(spark, 13, n_requests=20)
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "3")
    batch = own.createDataFrame([tuple(r) for r in reqs.collect()], reqs.schema)
    used = []

    def admit(t, rows, *args, **kw):
        used.append(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return admission.admit_bookings(t, rows, *args, **kw)

    monkeypatch.setattr(stream_admission, "admit_bookings", admit)
    stream_admission.StreamAdmission(spark, t, tempfile.mkdtemp(prefix="turnstile-session-"), AS_OF)(batch, 0)
    assert used == [spark.conf.get("spark.sql.shuffle.partitions")] != ["3"]
