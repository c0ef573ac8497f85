"""Queries without DuckDB SQL, checked against plain Python versions."""

import random

from tests.builders import D, TS, ctype, frame, klass, member, plan, sub, tables, trainer
from turnstile.operators import classes, renewals

AS_OF = TS(2025, 11, 15, 12, 0)


def edit_distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, start=1):
        cur = [i]
        for j, cb in enumerate(b, start=1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def matches(term: str, name: str, trainer_name: str, type_name: str) -> bool:
    t = term.strip().lower()
    if not t:
        return True
    n, r, y = name.lower(), trainer_name.lower(), type_name.lower()
    if t in n or t in r or t in y:
        return True
    return any(5 * edit_distance(t, x) < 4 * max(len(t), len(x)) for x in (n, r))


def test_class_search_matches_python(spark):
    rnd = random.Random(3)
    words = ["Yoga", "Avanzado", "Pilates", "Núcleo", "Spinning", "Ñandú", "Zumba", "Intensivo", "Básico", "yoga"]
    types = [ctype(1, "Yoga"), ctype(2, "Ciclo Indoor"), ctype(3, "Pilates")]
    trainers = [trainer(1, "Ámbar", "Orellana"), trainer(2, "Iñaki", "Peña"), trainer(3, "Yoana", "Avaria")]
    rows = [klass(i, rnd.choice([1, 2, 3]), rnd.choice([1, 2, 3]), AS_OF, 60, 10,
                  name=" ".join(rnd.sample(words, rnd.choice([1, 2])))) for i in range(1, 80)]
    rows.append(klass(500, 9, 1, AS_OF, 60, 10, name="Yoga Avanzado"))  # unknown trainer: not in the schedule
    t = tables(spark, class_type=types, trainer=trainers, class_session=rows)
    tname = {x["trainer_id"]: f'{x["first_name"]} {x["last_name"]}' for x in trainers}
    yname = {x["type_id"]: x["type_name"] for x in types}
    for term in ["yoga avanzado", "  PILATES ", "nandu", "peña", "", "zumba intensivo", "ámbar"]:
        got = [r.class_id for r in classes.class_search(t, term).collect()]
        want = sorted(k["class_id"] for k in rows if k["trainer_id"] in tname
                      and matches(term, k["class_name"], tname[k["trainer_id"]], yname[k["type_id"]]))
        assert sorted(got) == want, term


def test_search_over_listings(spark):
    t = tables(spark, class_type=[ctype(1, "Yoga")], trainer=[trainer(1, "Ana", "Paz")],
               class_session=[klass(1, 1, 1, TS(2025, 11, 10, 9), 60, 10, name="Yoga Suave"),
                              klass(2, 1, 1, TS(2025, 11, 20, 9), 60, 10, name="Yoga Suave"),
                              klass(3, 1, 1, TS(2025, 11, 21, 9), 60, 10, name="Zumba")])
    assert [r.class_id for r in classes.class_search(t, "yoga", "upcoming", AS_OF).collect()] == [2, 3]
    assert [r.class_id for r in classes.class_search(t, "suave", "past", AS_OF).collect()] == [1]
    assert [r.class_id for r in classes.class_search(t, "suave", "bookable", AS_OF).collect()] == [2]


def test_renewals_chain_after_the_current_end(spark):
    t = tables(spark, gym_member=[member(1), member(2), member(3, active=False)],
               membership_plan=[plan(1, 30000, 1), plan(2, 80000, 3)],
               subscription=[sub(1, 1, 1, D(2025, 11, 1), D(2026, 1, 31)), sub(2, 2, 2, D(2025, 9, 1), D(2025, 12, 1)),
                             sub(3, 3, 1, D(2025, 11, 1), D(2025, 12, 1))])
    at = TS(2025, 11, 15, 13)
    intake = frame(spark, "payment_intake", [
        dict(seq=1, member_id=1, amount=None, method="Webpay ", submitted_at=at),
        dict(seq=2, member_id=2, amount=None, method="efectivo", submitted_at=at),
        dict(seq=3, member_id=1, amount=None, method="tarjeta", submitted_at=at),
        dict(seq=4, member_id=3, amount=None, method="tarjeta", submitted_at=at),  # soft-deleted: refused
        dict(seq=5, member_id=1, amount=None, method="cheque", submitted_at=at)])  # not a method: refused
    result, after = renewals.renew_on_payment(t, intake, AS_OF)
    got = sorted((r.seq, r.renewed_subscription_id, r.subscription_id, r.start_date, r.end_date)
                 for r in result.accepted.collect())
    # Member 1's monthly plan ends on 2026-01-31: the two renewals run to one and two months
    # after that same end date (03-03, then 03-31), each starting where the last one ended.
    assert got == [(1, 1, 4, D(2026, 1, 31), D(2026, 3, 3)), (2, 2, 5, D(2025, 12, 1), D(2026, 3, 1)),
                   (3, 1, 6, D(2026, 3, 3), D(2026, 3, 31))]
    assert after.subscription.count() == 6
    paid = {r.seq: r.amount for r in result.rejected.collect()}
    assert sorted(paid) == [4, 5]
