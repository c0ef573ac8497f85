"""Validated bulk writes. Each takes a whole batch and returns the new table, the accepted
rows (with new dense ids) and the rejected rows with sorted, distinct reason codes.

Reason codes: missing_required, bad_value, missing_parent, duplicate, no_subscription.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import add_months_rollover, as_of_ts, parse_ymd, today
from turnstile.functions.text import blank_to_null, strip_ws
from turnstile.model import (ACTIVE, AS_OF, CANCELLED, COMPLETED, CONFIRMED, EXPIRED, PAYMENT_METHODS, SCHEMAS,
                             SUBSCRIPTION_STATUSES, Tables, WriteResult)
from turnstile.operators.cleaning import MIN_ID_LENGTH, normalize_records, reasons
from turnstile.operators.ids import dense_ids, high_water_mark
from turnstile.operators.subscriptions import current_subscription_any_plan, plans
from turnstile.sources.scratch import Scratch
from turnstile.sources.tables import distinct_seq


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _known(df: DataFrame, key: str, name: str, alias: str | None = None) -> DataFrame:
    return df.select(F.col(key).alias(alias or key)).distinct().withColumn(name, F.lit(True))


def _finish(checked: DataFrame, id_col: str, base: int) -> tuple[DataFrame, DataFrame]:
    """Split on an empty reason list and number the accepted rows in seq order.

    The checked batch and the numbered rows are written to the shared folder, so the outcome
    table, the reject table and the new snapshot all derive from one evaluation (and survive
    the loss of an executor without recomputing the validation).
    """
    scratch = Scratch(checked.sparkSession, "validated")
    checked = scratch.keep(checked, "checked")
    accepted = dense_ids(checked.where(F.size("reasons") == 0), "seq", base, out=id_col)
    accepted = scratch.keep(accepted.withColumn("outcome", F.lit("accepted")), "accepted")
    rejected = (checked.where(F.size("reasons") > 0).withColumn(id_col, F.lit(None).cast("long"))
                .withColumn("outcome", F.lit("rejected")))
    return accepted, rejected


def _both(result: WriteResult, columns: list[str]) -> DataFrame:
    return result.accepted.select(*columns).unionByName(result.rejected.select(*columns))


# Members -----------------------------------------------------------------------------

def _member_form_checks(norm: DataFrame) -> DataFrame:
    """missing_required / bad_value flags shared by creation and edit forms."""
    missing = _blank("national_id") | _blank("first_name") | _blank("last_name") | _blank("birth_date")
    return (norm.withColumn("birth", parse_ymd(F.col("birth_date")))
            .withColumn("missing", missing)
            .withColumn("bad", (~_blank("national_id") & (F.char_length("national_id") < MIN_ID_LENGTH))
                        | (~_blank("birth_date") & F.col("birth").isNull())))


def register_members(t: Tables, forms: DataFrame) -> WriteResult:
    """Creation forms in seq order: normalise, validate, reject taken national ids (stored,
    soft-deleted included, or taken by an earlier accepted form), append the rest."""
    norm = normalize_records(distinct_seq(forms).where(F.col("action") == "create"))
    checked = _member_form_checks(norm)
    stored = _known(t.gym_member, "national_id", "id_stored")
    checked = checked.join(stored, "national_id", "left").withColumn(
        "id_stored", F.coalesce("id_stored", F.lit(False)))
    # The first otherwise valid form for an id is accepted; later forms with that id are
    # duplicates of it, whatever else is wrong with them.
    valid_first = (checked.where(~F.col("missing") & ~F.col("bad") & ~F.col("id_stored"))
                   .groupBy("national_id").agg(F.min("seq").alias("first_valid")))
    checked = checked.join(valid_first, "national_id", "left").withColumn(
        "reasons", reasons((F.col("missing"), "missing_required"), (F.col("bad"), "bad_value"),
                           (F.col("id_stored") | (F.col("first_valid") < F.col("seq")), "duplicate")))
    accepted, rejected = _finish(checked, "member_id", high_water_mark(t.gym_member, "member_id"))
    new_rows = accepted.select("member_id", "national_id", "first_name", "last_name", "second_last_name",
                               F.col("birth").alias("birth_date"), "phone", "address",
                               F.lit(True).alias("active"))
    return WriteResult(t.gym_member.unionByName(new_rows), accepted, rejected, {"added": new_rows})


REGISTER_COLUMNS = ["seq", "outcome", "member_id", "national_id", "reasons"]


def register_members_outcomes(result: WriteResult) -> DataFrame:
    return _both(result, REGISTER_COLUMNS)


MEMBER_FIELDS = ["national_id", "first_name", "last_name", "second_last_name", "birth_date", "phone", "address"]


def update_members(t: Tables, forms: DataFrame) -> WriteResult:
    """Edit forms as an upsert of the seven personal fields; the last valid edit per member
    wins. A winner is rejected when its national id is stored for another member or is
    claimed by another member's winner with a smaller seq. Unknown members are ignored."""
    norm = normalize_records(distinct_seq(forms).where(F.col("action") == "update"))
    checked = _member_form_checks(norm).withColumn("valid", ~F.col("missing") & ~F.col("bad"))
    known = _known(t.gym_member, "member_id", "member_known")
    checked = checked.join(known, "member_id", "left").withColumn(
        "member_known", F.coalesce("member_known", F.lit(False)))
    last_valid = (checked.where(F.col("valid") & F.col("member_known")).groupBy("member_id")
                  .agg(F.max("seq").alias("seq")))
    winners = checked.join(last_valid, ["member_id", "seq"], "left_semi")
    holders = t.gym_member.select("national_id", F.col("member_id").alias("holder"))
    taken_by_other = (winners.join(holders, "national_id")
                      .where(F.col("holder") != F.col("member_id"))
                      .select("seq").distinct().withColumn("held", F.lit(True)))
    first_claim = winners.groupBy("national_id").agg(F.min("seq").alias("first_claim"))
    judged = (winners.join(taken_by_other, "seq", "left").join(first_claim, "national_id", "left")
              .withColumn("reasons", reasons((F.coalesce("held", F.lit(False))
                                              | (F.col("first_claim") < F.col("seq")), "duplicate"))))
    accepted = judged.where(F.size("reasons") == 0).withColumn("outcome", F.lit("accepted"))
    losers = (checked.where("member_known").join(last_valid, ["member_id", "seq"], "left_anti").withColumn(
        "reasons", reasons((F.col("missing"), "missing_required"), (F.col("bad"), "bad_value"),
                           (F.col("valid"), "superseded"))))
    rejected = (judged.where(F.size("reasons") > 0).unionByName(losers, allowMissingColumns=True)
                .withColumn("outcome", F.lit("rejected")))
    edits = accepted.select("member_id", *[F.col(c).alias("_new_" + c) for c in MEMBER_FIELDS if c != "birth_date"],
                            F.col("birth").alias("_new_birth_date"), F.lit(True).alias("_hit"))
    merged = t.gym_member.join(edits, "member_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new_table = merged.select(
        "member_id", *[F.when(hit, F.col("_new_" + c)).otherwise(F.col(c)).alias(c) for c in MEMBER_FIELDS],
        "active")
    return WriteResult(new_table, accepted, rejected)


def soft_delete_members(t: Tables, forms: DataFrame) -> DataFrame:
    """Clear the active flag of members named in delete forms; idempotent."""
    keys = (forms.where((F.col("action") == "delete") & F.col("member_id").isNotNull())
            .select("member_id").distinct().withColumn("_hit", F.lit(True)))
    return (t.gym_member.join(keys, "member_id", "left")
            .withColumn("active", F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("active")))
            .select(*SCHEMAS["gym_member"].fieldNames()))


# Subscriptions -----------------------------------------------------------------------

def create_subscriptions(t: Tables, requests: DataFrame) -> WriteResult:
    """Validate requests, end date = start + plan months (surplus days carried forward),
    append accepted ones. Overlaps are allowed."""
    req = distinct_seq(requests)
    members = _known(t.gym_member, "member_id", "member_known")
    plan = plans(t, "months").withColumn("plan_known", F.lit(True))
    checked = (req.join(members, "member_id", "left").join(plan, "plan_id", "left")
               .withColumn("reasons", reasons(
                   (F.col("member_id").isNull() | F.col("plan_id").isNull() | F.col("start_date").isNull()
                    | F.col("status").isNull(), "missing_required"),
                   (F.col("status").isNotNull() & ~F.col("status").isin(*SUBSCRIPTION_STATUSES), "bad_value"),
                   ((F.col("member_id").isNotNull() & F.col("member_known").isNull())
                    | (F.col("plan_id").isNotNull() & F.col("plan_known").isNull()), "missing_parent"))))
    accepted, rejected = _finish(checked, "subscription_id", high_water_mark(t.subscription, "subscription_id"))
    accepted = accepted.withColumn("end_date", add_months_rollover("start_date", "months"))
    rejected = rejected.withColumn("end_date", F.lit(None).cast("date"))
    new_rows = accepted.select(*SCHEMAS["subscription"].fieldNames())
    return WriteResult(t.subscription.unionByName(new_rows), accepted, rejected, {"added": new_rows})


SUBSCRIPTION_OUTCOME_COLUMNS = ["seq", "outcome", "subscription_id", "member_id", "plan_id", "start_date",
                                "end_date", "status", "reasons"]


def refresh_subscription_status(t: Tables, as_of: dt.datetime = AS_OF, keep_cancelled: bool = False) -> DataFrame:
    """Status from the end date: 'activa' if it ends on or after as_of's date, else 'vencida'.
    Without keep_cancelled this also revives cancelled subscriptions."""
    by_date = F.when(F.col("end_date") >= today(as_of), F.lit(ACTIVE)).otherwise(F.lit(EXPIRED))
    if keep_cancelled:
        by_date = F.when(F.col("status") == CANCELLED, F.col("status")).otherwise(by_date)
    return t.subscription.withColumn("status", by_date)


# Payments ----------------------------------------------------------------------------

def _clean_payment(df: DataFrame) -> DataFrame:
    return df.withColumns({"method": F.lower(strip_ws("method")), "receipt": blank_to_null("receipt")})


def _payment_rules() -> list[tuple[Column, str]]:
    return [(F.col("subscription_id").isNull() | F.col("amount").isNull() | F.col("method").isNull(),
             "missing_required"),
            ((F.col("amount") <= 0) | (F.col("method").isNotNull() & ~F.col("method").isin(*PAYMENT_METHODS)),
             "bad_value")]


def _stamp_payments(accepted: DataFrame, rejected: DataFrame, as_of: dt.datetime):
    accepted = accepted.withColumns({"paid_on": today(as_of), "status": F.lit(COMPLETED)})
    rejected = rejected.withColumns({"paid_on": F.lit(None).cast("date"), "status": F.lit(None).cast("string")})
    return accepted, rejected


def record_payments(t: Tables, intake: DataFrame, as_of: dt.datetime = AS_OF) -> WriteResult:
    """Payments given by subscription id: clean method and receipt, validate, append the
    accepted ones dated as_of and completed. Subscriptions are not extended."""
    pay = _clean_payment(distinct_seq(intake))
    subs = _known(t.subscription, "subscription_id", "sub_known")
    checked = pay.join(subs, "subscription_id", "left").withColumn("reasons", reasons(
        *_payment_rules(),
        (F.col("subscription_id").isNotNull() & F.col("sub_known").isNull(), "missing_parent")))
    accepted, rejected = _finish(checked, "payment_id", high_water_mark(t.payment, "payment_id"))
    accepted, rejected = _stamp_payments(accepted, rejected, as_of)
    new_rows = accepted.select(*SCHEMAS["payment"].fieldNames())
    return WriteResult(t.payment.unionByName(new_rows), accepted, rejected, {"added": new_rows})


PAYMENT_OUTCOME_COLUMNS = ["seq", "outcome", "payment_id", "subscription_id", "paid_on", "amount", "method",
                           "status", "receipt", "reasons"]


def route_payments(t: Tables, intake: DataFrame, as_of: dt.datetime = AS_OF) -> WriteResult:
    """Desk payments by member: attach each to the member's current subscription, default
    the amount to that plan's price (never times the months), then apply the payment rules."""
    pay = _clean_payment(distinct_seq(intake)).drop("subscription_id")
    listed = t.gym_member.where(F.col("active")).select("member_id").distinct().withColumn("listed", F.lit(True))
    current = (current_subscription_any_plan(t, as_of).join(plans(t, "price"), "plan_id", "left")
               .select("member_id", "subscription_id", "price"))
    joined = (pay.join(listed, "member_id", "left").join(current, "member_id", "left")
              .withColumn("amount", F.coalesce(F.col("amount"), F.col("price"))))
    no_parent = F.col("member_id").isNull() | F.col("listed").isNull()
    no_sub = F.col("subscription_id").isNull()
    bad = (~F.coalesce(F.col("amount") > 0, F.lit(False))) | ~F.coalesce(
        F.col("method").isin(*PAYMENT_METHODS), F.lit(False))
    checked = joined.withColumn("reasons", F.when(no_parent, F.array(F.lit("missing_parent")))
                                .when(no_sub, F.array(F.lit("no_subscription")))
                                .otherwise(reasons((bad, "bad_value"))))
    accepted, rejected = _finish(checked, "payment_id", high_water_mark(t.payment, "payment_id"))
    accepted, rejected = _stamp_payments(accepted, rejected, as_of)
    new_rows = accepted.select(*SCHEMAS["payment"].fieldNames())
    return WriteResult(t.payment.unionByName(new_rows), accepted, rejected, {"added": new_rows})


ROUTE_OUTCOME_COLUMNS = ["seq", "outcome", "payment_id", "member_id", "subscription_id", "amount", "method",
                         "reasons"]


def column_defaults(as_of: dt.datetime = AS_OF) -> dict[str, dict[str, Column]]:
    """Per table, the value a column takes when an insert omits it."""
    return {
        "payment": {"paid_on": today(as_of), "status": F.lit(COMPLETED)},
        "subscription": {"status": F.lit(ACTIVE)},
        "booking": {"booked_at": as_of_ts(as_of), "status": F.lit(CONFIRMED), "attended": F.lit(False)},
        "gym_member": {"active": F.lit(True)},
    }


def fill_omitted(rows: DataFrame, table: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Add the defaulted columns that `rows` lacks. Columns it has keep their values,
    explicit NULLs included: a default applies to an omitted column only."""
    defaults = column_defaults(as_of).get(table, {})
    return rows.withColumns({k: v for k, v in defaults.items() if k not in rows.columns})


def apply_defaults(intake: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Add the columns a payment submission omits (date, status); given columns, explicit
    NULLs included, keep their values."""
    return (fill_omitted(distinct_seq(intake), "payment", as_of)
            .select("seq", "member_id", "subscription_id", "amount", "method", "receipt", "paid_on", "status"))


# Classes -----------------------------------------------------------------------------

def next_week_requests(t: Tables, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """The coming week's timetable rolled forward by `days` days as class requests."""
    d0 = as_of.date()
    lo = F.lit(dt.datetime(d0.year, d0.month, d0.day).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    hi = F.lit((dt.datetime(d0.year, d0.month, d0.day) + dt.timedelta(days=days))
               .strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (t.class_session.where((F.col("starts_at") >= lo) & (F.col("starts_at") < hi))
            .select(F.col("class_id").alias("seq"), "trainer_id", "type_id",
                    strip_ws("class_name").alias("class_name"), blank_to_null("description").alias("description"),
                    (F.col("starts_at") + F.expr(f"INTERVAL {days} DAYS")).alias("starts_at"),
                    "minutes", "capacity"))


def schedule_classes(t: Tables, requests: DataFrame) -> WriteResult:
    """Validate class requests (name, positive minutes and seats, known trainer and type) and
    append accepted classes. Trainer clashes are not checked here."""
    trainers = _known(t.trainer, "trainer_id", "trainer_known")
    types = _known(t.class_type, "type_id", "type_known")
    checked = requests.join(trainers, "trainer_id", "left").join(types, "type_id", "left").withColumn(
        "reasons", reasons(
            (F.col("class_name").isNull() | (F.col("class_name") == ""), "missing_required"),
            (~F.coalesce(F.col("minutes") > 0, F.lit(False)) | ~F.coalesce(F.col("capacity") > 0, F.lit(False)),
             "bad_value"),
            (F.col("trainer_known").isNull() | F.col("type_known").isNull(), "missing_parent")))
    accepted, rejected = _finish(checked, "class_id", high_water_mark(t.class_session, "class_id"))
    new_rows = accepted.select(*SCHEMAS["class_session"].fieldNames())
    return WriteResult(t.class_session.unionByName(new_rows), accepted, rejected, {"added": new_rows})


CLASS_OUTCOME_COLUMNS = ["seq", "outcome", "class_id", "starts_at", "reasons"]


# Deletes and key changes -------------------------------------------------------------

def cascade_delete(t: Tables, forms: DataFrame) -> Tables:
    """Hard-delete members named in delete forms with their subscriptions, those
    subscriptions' payments, and their bookings. Classes, plans and trainers stay."""
    keys = (forms.where((F.col("action") == "delete") & F.col("member_id").isNotNull())
            .select("member_id").distinct())
    gone_subs = t.subscription.join(keys, "member_id", "left_semi").select("subscription_id")
    return t.replace(
        gym_member=t.gym_member.join(keys, "member_id", "left_anti"),
        subscription=t.subscription.join(keys, "member_id", "left_anti"),
        payment=t.payment.join(gone_subs, "subscription_id", "left_anti"),
        booking=t.booking.join(keys, "member_id", "left_anti"))


def restrict_delete(t: Tables) -> DataFrame:
    """For every plan, trainer and class type: blocked while anything refers to it."""
    def judge(kind: str, parent: DataFrame, pk: str, child: DataFrame, fk: str) -> DataFrame:
        uses = child.groupBy(F.col(fk).alias(pk)).agg(F.count(F.lit(1)).alias("uses"))
        return (parent.select(pk).join(uses, pk, "left")
                .select(F.lit(kind).alias("kind"), F.col(pk).alias("id"),
                        F.coalesce("uses", F.lit(0)).alias("uses"))
                .withColumn("outcome", F.when(F.col("uses") > 0, "blocked").otherwise("deleted"))
                .select("kind", "id", "outcome", "uses"))
    return (judge("plan", t.membership_plan, "plan_id", t.subscription, "plan_id")
            .unionByName(judge("trainer", t.trainer, "trainer_id", t.class_session, "trainer_id"))
            .unionByName(judge("class_type", t.class_type, "type_id", t.class_session, "type_id")))


def cascade_key_update(t: Tables, mapping: DataFrame) -> Tables:
    """Apply (old_id, new_id) plan id changes to the plans and to every subscription."""
    m = mapping.select(F.col("old_id").alias("plan_id"), "new_id")
    plan = t.membership_plan.join(m, "plan_id", "left").withColumn(
        "plan_id", F.coalesce("new_id", "plan_id")).select(*SCHEMAS["membership_plan"].fieldNames())
    subs = t.subscription.join(m, "plan_id", "left").withColumn(
        "plan_id", F.coalesce("new_id", "plan_id")).select(*SCHEMAS["subscription"].fieldNames())
    return t.replace(membership_plan=plan, subscription=subs)


def shifted_plan_ids(t: Tables, offset: int = 1000) -> DataFrame:
    """A mapping that moves every catalog plan id up by `offset`."""
    return t.membership_plan.select(F.col("plan_id").alias("old_id"),
                                    (F.col("plan_id") + F.lit(offset)).alias("new_id"))


# DuckDB SQL stating what the writes return at the default as_of.
_WS = r"'^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$'"


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, {_WS}, '', 'g')"


_PARSE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
          "THEN try_strptime({c}, '%Y-%m-%d')::DATE END")
_OUTCOME = "CASE WHEN len(reasons) = 0 THEN 'accepted' ELSE 'rejected' END"


def _new_id(table: str, col: str) -> str:
    return (f"CASE WHEN len(reasons) = 0 THEN (SELECT coalesce(max({col}), 0) FROM {table}) "
            f"+ row_number() OVER (PARTITION BY len(reasons) = 0 ORDER BY seq) END")


def _codes(*cases: str) -> str:
    return "list_sort(list_filter([" + ", ".join(cases) + "], lambda x: x IS NOT NULL))"


REGISTER_MEMBERS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (seq) * FROM member_form WHERE action = 'create' ORDER BY seq),
n AS (SELECT seq, {_strip_sql('national_id')} AS nid, {_strip_sql('first_name')} AS fn,
             {_strip_sql('last_name')} AS ln, {_strip_sql('birth_date')} AS bd FROM f),
c AS (SELECT *,
        coalesce(nid, '') = '' OR coalesce(fn, '') = '' OR coalesce(ln, '') = '' OR coalesce(bd, '') = '' AS missing,
        (coalesce(nid, '') <> '' AND length(nid) < 9) OR (coalesce(bd, '') <> '' AND ({_PARSE.format(c='bd')}) IS NULL)
          AS bad,
        coalesce(nid IN (SELECT national_id FROM gym_member), false) AS stored
      FROM n),
v AS (SELECT nid, min(seq) AS first_valid FROM c WHERE NOT missing AND NOT bad AND NOT stored GROUP BY nid),
r AS (SELECT c.*, {_codes("CASE WHEN missing THEN 'missing_required' END", "CASE WHEN bad THEN 'bad_value' END",
                          "CASE WHEN stored OR v.first_valid < c.seq THEN 'duplicate' END")} AS reasons
      FROM c LEFT JOIN v ON v.nid = c.nid)
SELECT seq, {_OUTCOME} AS outcome, {_new_id('gym_member', 'member_id')} AS member_id, nid AS national_id, reasons
FROM r"""

UPDATE_MEMBERS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (seq) * FROM member_form WHERE action = 'update' ORDER BY seq),
n AS (SELECT seq, member_id, {_strip_sql('national_id')} AS nid, {_strip_sql('first_name')} AS fn,
             {_strip_sql('last_name')} AS ln, nullif({_strip_sql('second_last_name')}, '') AS sln,
             {_strip_sql('birth_date')} AS bd, nullif({_strip_sql('phone')}, '') AS ph,
             nullif({_strip_sql('address')}, '') AS ad FROM f),
p AS (SELECT *, {_PARSE.format(c='bd')} AS birth FROM n),
v AS (SELECT * FROM p WHERE coalesce(nid, '') <> '' AND coalesce(fn, '') <> '' AND coalesce(ln, '') <> ''
        AND coalesce(bd, '') <> '' AND length(nid) >= 9 AND birth IS NOT NULL
        AND member_id IN (SELECT member_id FROM gym_member)),
w AS (SELECT * FROM v QUALIFY seq = max(seq) OVER (PARTITION BY member_id)),
ok AS (SELECT w.* FROM w
       WHERE NOT EXISTS (SELECT 1 FROM gym_member g WHERE g.national_id = w.nid AND g.member_id <> w.member_id)
         AND NOT EXISTS (SELECT 1 FROM w w2 WHERE w2.nid = w.nid AND w2.seq < w.seq))
SELECT g.member_id,
       CASE WHEN ok.member_id IS NULL THEN g.national_id ELSE ok.nid END AS national_id,
       CASE WHEN ok.member_id IS NULL THEN g.first_name ELSE ok.fn END AS first_name,
       CASE WHEN ok.member_id IS NULL THEN g.last_name ELSE ok.ln END AS last_name,
       CASE WHEN ok.member_id IS NULL THEN g.second_last_name ELSE ok.sln END AS second_last_name,
       CASE WHEN ok.member_id IS NULL THEN g.birth_date ELSE ok.birth END AS birth_date,
       CASE WHEN ok.member_id IS NULL THEN g.phone ELSE ok.ph END AS phone,
       CASE WHEN ok.member_id IS NULL THEN g.address ELSE ok.ad END AS address,
       g.active
FROM gym_member g LEFT JOIN ok ON ok.member_id = g.member_id"""

SOFT_DELETE_MEMBERS_SQL = """
SELECT member_id, national_id, first_name, last_name, second_last_name, birth_date, phone, address,
       CASE WHEN member_id IN (SELECT member_id FROM member_form WHERE action = 'delete' AND member_id IS NOT NULL)
            THEN false ELSE active END AS active
FROM gym_member"""

CREATE_SUBSCRIPTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM subscription_request ORDER BY seq),
c AS (SELECT r.*, p.months, {_codes(
    "CASE WHEN r.member_id IS NULL OR r.plan_id IS NULL OR r.start_date IS NULL OR r.status IS NULL "
    "THEN 'missing_required' END",
    "CASE WHEN r.status IS NOT NULL AND r.status NOT IN ('activa', 'vencida', 'cancelada') THEN 'bad_value' END",
    "CASE WHEN (r.member_id IS NOT NULL AND r.member_id NOT IN (SELECT member_id FROM gym_member)) "
    "OR (r.plan_id IS NOT NULL AND p.plan_id IS NULL) THEN 'missing_parent' END")} AS reasons
      FROM r LEFT JOIN membership_plan p ON p.plan_id = r.plan_id)
SELECT seq, {_OUTCOME} AS outcome, {_new_id('subscription', 'subscription_id')} AS subscription_id,
       member_id, plan_id, start_date,
       CASE WHEN len(reasons) = 0 THEN CAST(date_trunc('month', start_date) + to_months(months)
            + to_days(day(start_date) - 1) AS DATE) END AS end_date,
       status, reasons
FROM c"""

REFRESH_SUBSCRIPTION_STATUS_SQL = """
SELECT subscription_id, member_id, plan_id, start_date, end_date,
       CASE WHEN end_date >= DATE '2025-11-15' THEN 'activa' ELSE 'vencida' END AS status
FROM subscription"""

_METHODS = "('transferencia', 'webpay', 'tarjeta', 'efectivo')"
RECORD_PAYMENTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM payment_intake ORDER BY seq),
c AS (SELECT seq, subscription_id, amount, lower({_strip_sql('method')}) AS method,
             nullif({_strip_sql('receipt')}, '') AS receipt
      FROM r),
d AS (SELECT c.*, {_codes(
    "CASE WHEN subscription_id IS NULL OR amount IS NULL OR method IS NULL THEN 'missing_required' END",
    f"CASE WHEN amount <= 0 OR (method IS NOT NULL AND method NOT IN {_METHODS}) THEN 'bad_value' END",
    "CASE WHEN subscription_id IS NOT NULL AND subscription_id NOT IN (SELECT subscription_id FROM subscription) "
    "THEN 'missing_parent' END")} AS reasons FROM c)
SELECT seq, {_OUTCOME} AS outcome, {_new_id('payment', 'payment_id')} AS payment_id, subscription_id,
       CASE WHEN len(reasons) = 0 THEN DATE '2025-11-15' END AS paid_on, amount, method,
       CASE WHEN len(reasons) = 0 THEN 'completado' END AS status, receipt, reasons
FROM d"""

ROUTE_PAYMENTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (seq) * FROM payment_intake ORDER BY seq),
latest AS (SELECT s.* FROM subscription s
           WHERE s.end_date = (SELECT max(end_date) FROM subscription s2 WHERE s2.member_id = s.member_id)),
cur AS (SELECT member_id, max(subscription_id) AS sid FROM latest
        WHERE status = 'activa' AND end_date >= DATE '2025-11-15' GROUP BY member_id),
c AS (SELECT r.seq, r.member_id, cur.sid AS subscription_id, coalesce(r.amount, p.price) AS amount,
             lower({_strip_sql('r.method')}) AS method,
             r.member_id IS NULL OR r.member_id NOT IN (SELECT member_id FROM gym_member WHERE active) AS no_parent
      FROM r LEFT JOIN cur ON cur.member_id = r.member_id
      LEFT JOIN subscription s ON s.subscription_id = cur.sid
      LEFT JOIN membership_plan p ON p.plan_id = s.plan_id),
d AS (SELECT c.*, CASE WHEN no_parent THEN ['missing_parent']
                       WHEN subscription_id IS NULL THEN ['no_subscription']
                       WHEN NOT coalesce(amount > 0, false) OR NOT coalesce(method IN {_METHODS}, false)
                         THEN ['bad_value']
                       ELSE CAST([] AS VARCHAR[]) END AS reasons FROM c)
SELECT seq, {_OUTCOME} AS outcome, {_new_id('payment', 'payment_id')} AS payment_id, member_id, subscription_id,
       amount, method, reasons
FROM d"""

APPLY_DEFAULTS_SQL = """
SELECT DISTINCT ON (seq) seq, member_id, subscription_id, amount, method, receipt,
       DATE '2025-11-15' AS paid_on, 'completado' AS status
FROM payment_intake ORDER BY seq"""

SCHEDULE_CLASSES_SQL = f"""
WITH r AS (SELECT class_id AS seq, trainer_id, type_id, {_strip_sql('class_name')} AS class_name, minutes, capacity,
                  starts_at + INTERVAL 7 DAY AS starts_at
           FROM class_session
           WHERE starts_at >= TIMESTAMP '2025-11-15 00:00:00' AND starts_at < TIMESTAMP '2025-11-22 00:00:00'),
c AS (SELECT r.*, {_codes(
    "CASE WHEN class_name IS NULL OR class_name = '' THEN 'missing_required' END",
    "CASE WHEN NOT coalesce(minutes > 0, false) OR NOT coalesce(capacity > 0, false) THEN 'bad_value' END",
    "CASE WHEN trainer_id IS NULL OR type_id IS NULL OR trainer_id NOT IN (SELECT trainer_id FROM trainer) "
    "OR type_id NOT IN (SELECT type_id FROM class_type) THEN 'missing_parent' END")} AS reasons FROM r)
SELECT seq, {_OUTCOME} AS outcome, {_new_id('class_session', 'class_id')} AS class_id, starts_at, reasons
FROM c"""

CASCADE_DELETE_SQL = """
WITH k AS (SELECT DISTINCT member_id FROM member_form WHERE action = 'delete' AND member_id IS NOT NULL),
gs AS (SELECT subscription_id FROM subscription WHERE member_id IN (SELECT member_id FROM k))
SELECT 'gym_member' AS table_name, count(*) FILTER (WHERE member_id IN (SELECT member_id FROM k)) AS removed,
       count(*) FILTER (WHERE member_id NOT IN (SELECT member_id FROM k)) AS remaining FROM gym_member
UNION ALL
SELECT 'subscription', count(*) FILTER (WHERE member_id IN (SELECT member_id FROM k)),
       count(*) FILTER (WHERE member_id NOT IN (SELECT member_id FROM k)) FROM subscription
UNION ALL
SELECT 'payment', count(*) FILTER (WHERE subscription_id IN (SELECT subscription_id FROM gs)),
       count(*) FILTER (WHERE subscription_id NOT IN (SELECT subscription_id FROM gs)) FROM payment
UNION ALL
SELECT 'booking', count(*) FILTER (WHERE member_id IN (SELECT member_id FROM k)),
       count(*) FILTER (WHERE member_id NOT IN (SELECT member_id FROM k)) FROM booking"""

RESTRICT_DELETE_SQL = """
SELECT 'plan' AS kind, p.plan_id AS id,
       CASE WHEN count(s.subscription_id) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome, count(s.subscription_id) AS uses
FROM membership_plan p LEFT JOIN subscription s ON s.plan_id = p.plan_id GROUP BY p.plan_id
UNION ALL
SELECT 'trainer', t.trainer_id, CASE WHEN count(c.class_id) > 0 THEN 'blocked' ELSE 'deleted' END, count(c.class_id)
FROM trainer t LEFT JOIN class_session c ON c.trainer_id = t.trainer_id GROUP BY t.trainer_id
UNION ALL
SELECT 'class_type', ct.type_id, CASE WHEN count(c.class_id) > 0 THEN 'blocked' ELSE 'deleted' END, count(c.class_id)
FROM class_type ct LEFT JOIN class_session c ON c.type_id = ct.type_id GROUP BY ct.type_id"""

CASCADE_KEY_UPDATE_SQL = """
SELECT subscription_id, member_id,
       CASE WHEN plan_id IN (SELECT plan_id FROM membership_plan) THEN plan_id + 1000 ELSE plan_id END AS plan_id,
       start_date, end_date, status
FROM subscription"""
