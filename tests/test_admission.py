"""Bulk booking admission against a row-by-row model, on random batches with odd rows."""

import random

import pytest

from tests.builders import D, TS, booking, ctype, frame, klass, member, plan, request, sub, tables, trainer
from tests.models import admit_row_by_row
from turnstile.operators import admission, class_limit
from turnstile.operators.ids import dense_ids, running_count

AS_OF = TS(2025, 11, 15, 12, 0)


def random_world(spark, seed: int, n_requests: int = 120):
    rnd = random.Random(seed)
    member_ids = list(range(1, 16))
    plans_rows = [plan(1, 10000, 1, 2), plan(2, 20000, 3, None), plan(3, 30000, 1, 1)]
    subs = []
    for i, m in enumerate(member_ids[:12], start=1):
        end = rnd.choice([D(2025, 11, 10), D(2025, 11, 15), D(2025, 12, 20)])
        subs.append(sub(i, m, rnd.choice([1, 2, 3]), D(2025, 10, 1), end,
                        rnd.choice(["activa", "activa", "activa", "cancelada", "vencida"])))
    subs.append(sub(99, 77, 1, D(2025, 10, 1), D(2026, 1, 1)))  # a member that does not exist
    class_rows = [klass(c, 1, 1, TS(2025, 11, rnd.choice([20, 28]), 9) if c % 2 else TS(2025, 12, 3, 9), 60,
                        rnd.choice([1, 2, 3, 5])) for c in range(1, 7)]
    stored = [booking(i, rnd.choice(member_ids), rnd.choice([1, 2, 3, 4, 5, 6]), TS(2025, 11, 1),
                      rnd.choice(["confirmada", "confirmada", "pendiente", "cancelada"])) for i in range(1, 9)]
    reqs = []
    for seq in range(1, n_requests + 1):
        m = 77 if rnd.random() < 0.05 else rnd.choice(member_ids + [1, 2, 3])
        c = rnd.choice([1, 1, 1, 2, 3, 4, 5, 6, 42])
        reqs.append(request(seq * 3, m, c))
        if rnd.random() < 0.1:
            reqs.append(request(seq * 3, m, c))  # an exact redelivered copy
    t = tables(spark, gym_member=[member(m) for m in member_ids], membership_plan=plans_rows, subscription=subs,
               class_type=[ctype(1, "Yoga")], trainer=[trainer(1, "Ana", "Paz")], class_session=class_rows,
               booking=stored)
    model_input = dict(
        members=set(member_ids),
        subs=[(s["subscription_id"], s["member_id"], s["plan_id"], s["start_date"], s["end_date"], s["status"])
              for s in subs],
        classes={k["class_id"]: (k["capacity"], k["starts_at"]) for k in class_rows},
        bookings=[(b["member_id"], b["class_id"], b["status"]) for b in stored],
        plans={p["plan_id"]: p["class_limit"] for p in plans_rows},
        requests=[(r["seq"], r["member_id"], r["class_id"]) for r in reqs],
        today=AS_OF.date())
    return t, frame(spark, "booking_request", reqs), model_input


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_admission_matches_row_by_row(spark, seed):
    t, reqs, model = random_world(spark, seed)
    expected = admit_row_by_row(**model, with_limit=False)
    got = admission.admit_bookings(t, reqs.repartition(5), AS_OF).collect()
    assert {r.seq: r.outcome for r in got} == expected
    accepted = sorted((r.seq, r.booking_id) for r in got if r.outcome == "accepted")
    assert [b for _, b in accepted] == list(range(9, 9 + len(accepted)))
    assert all(r.booking_id is None for r in got if r.outcome != "accepted")


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_class_limit_admission_matches_row_by_row(spark, seed):
    t, reqs, model = random_world(spark, seed)
    expected = admit_row_by_row(**model, with_limit=True)
    got = class_limit.admit_bookings_with_class_limit(t, reqs, AS_OF).collect()
    assert {r.seq: r.outcome for r in got} == expected
    assert "class_limit" in set(expected.values()) or seed != 4


def test_results_do_not_depend_on_partitioning(spark):
    t, reqs, _ = random_world(spark, 7)
    a = admission.admit_bookings(t, reqs.coalesce(1), AS_OF).collect()
    b = admission.admit_bookings(t, reqs.repartition(7, "member_id"), AS_OF).collect()
    assert sorted(a) == sorted(b)


def test_accepted_plus_rejected_is_the_batch(spark):
    t, reqs, _ = random_world(spark, 8)
    got = admission.admit_bookings(t, reqs, AS_OF)
    assert got.count() == reqs.select("seq").distinct().count()
    assert got.select("seq").distinct().count() == got.count()


def test_dense_ids_and_running_counts_cross_buckets(spark):
    # Width 4 forces many buckets, so offsets must carry across bucket edges.
    df = spark.createDataFrame([(s, s % 3) for s in [5, 1, 9, 2, 30, 7, 12, 13, 40, 41]], "seq long, k long")
    ids = {r.seq: r.new_id for r in dense_ids(df, "seq", 100, bucket_bits=2, group_bits=4).collect()}
    assert [ids[s] for s in sorted(ids)] == list(range(101, 111))
    counts = {r.seq: r.earlier for r in running_count(df, ["k"], "seq", bucket_bits=2, group_bits=4).collect()}
    for s, k in [(r.seq, r.k) for r in df.collect()]:
        assert counts[s] == len([x for x in ids if x % 3 == k and x < s])


def test_one_far_off_seq_leaves_ids_dense(spark):
    df = spark.createDataFrame([(s,) for s in [3, 10**13, 1, 70_000, 2]], "seq long")
    ids = {r.seq: r.new_id for r in dense_ids(df, "seq", 7).collect()}
    assert ids == {1: 8, 2: 9, 3: 10, 70_000: 11, 10**13: 12}


def test_running_counts_with_large_small_and_null_keys(spark):
    rows = [(s, None if s % 5 == 0 else (1 if s % 5 < 4 else s)) for s in range(60)]
    df = spark.createDataFrame(rows, "seq long, k long")
    counts = {r.seq: r.earlier for r in running_count(df, ["k"], "seq", bucket_bits=2, group_bits=4).collect()}
    assert counts == {s: len([x for x, other in rows if other == k and x < s]) for s, k in rows}
