"""Integrity rules as audits over stored tables: required columns, value rules, unique
keys, references, trainer birth dates, class capacity and booking eligibility.

Each audit reads every table once and emits one row per violation; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import today
from turnstile.model import (AS_OF, BOOKING_STATUSES, FOREIGN_KEYS, PAYMENT_METHODS, PAYMENT_STATUSES,
                             PRIMARY_KEYS, REQUIRED, SUBSCRIPTION_STATUSES, UNIQUE_KEYS, Tables)
from turnstile.operators.classes import confirmed_counts
from turnstile.operators.subscriptions import is_valid


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _explode_codes(df: DataFrame, table: str, pairs: list[tuple[Column, str]], code_name: str) -> DataFrame:
    """One row per (row, true condition): conditions are evaluated in one projection."""
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]))
    return (df.select(F.col(PRIMARY_KEYS[table]).cast("long").alias("row_id"), codes.alias("_c"))
            .where(F.size("_c") > 0)
            .select(F.lit(table).alias("table_name"), "row_id", F.explode("_c").alias(code_name)))


def check_required(t: Tables) -> DataFrame:
    """One row per stored row and required column that is NULL (empty text passes)."""
    parts = [_explode_codes(t.get(table), table, [(F.col(c).isNull(), c) for c in cols], "column_name")
             for table, cols in REQUIRED.items()]
    return _union(parts)


def value_rules() -> dict[str, list[tuple[str, Callable[[], Column]]]]:
    """Per table: (rule name, condition that must hold). A NULL condition passes."""
    return {
        "gym_member": [("member_id_length", lambda: F.char_length("national_id") >= 9)],
        "trainer": [("trainer_id_length", lambda: F.char_length("national_id") >= 9)],
        "membership_plan": [("plan_price", lambda: F.col("price") > 0),
                            ("plan_months", lambda: F.col("months") > 0),
                            ("plan_limit", lambda: F.col("class_limit") > 0)],
        "subscription": [("subscription_dates", lambda: F.col("end_date") > F.col("start_date")),
                         ("subscription_status", lambda: F.col("status").isin(*SUBSCRIPTION_STATUSES))],
        "payment": [("payment_amount", lambda: F.col("amount") > 0),
                    ("payment_method", lambda: F.col("method").isin(*PAYMENT_METHODS)),
                    ("payment_status", lambda: F.col("status").isin(*PAYMENT_STATUSES))],
        "class_session": [("class_minutes", lambda: F.col("minutes") > 0),
                          ("class_capacity", lambda: F.col("capacity") > 0)],
        "booking": [("booking_status", lambda: F.col("status").isin(*BOOKING_STATUSES))],
    }


def check_domains(t: Tables) -> DataFrame:
    """One row per stored row and value rule it breaks."""
    parts = [_explode_codes(t.get(table), table, [(~F.coalesce(rule(), F.lit(True)), name)
                                                   for name, rule in rules], "rule")
             for table, rules in value_rules().items()]
    return _union(parts)


def unique_keys() -> list[tuple[str, tuple[str, ...]]]:
    return [(table, (pk,)) for table, pk in PRIMARY_KEYS.items()] + list(UNIQUE_KEYS)


def _key_text(cols: tuple[str, ...]) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def check_unique(t: Tables) -> DataFrame:
    """One row per unique key and value held by more than one row (NULLs ignored)."""
    parts = []
    for table, cols in unique_keys():
        df = t.get(table)
        for c in cols:
            df = df.where(F.col(c).isNotNull())
        parts.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
                     .where(F.col("row_count") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_name"),
                             _key_text(cols).alias("key_value"), "row_count"))
    return _union(parts)


def _orphans(t: Tables, child: str, col: str, parent: str) -> DataFrame:
    parents = t.get(parent).select(F.col(PRIMARY_KEYS[parent]).alias(col))
    return (t.get(child).where(F.col(col).isNotNull()).join(parents, col, "left_anti")
            .select(F.lit(child).alias("table_name"), F.col(PRIMARY_KEYS[child]).alias("row_id"),
                    F.lit(col).alias("column_name"), F.col(col).alias("missing_id")))


def check_foreign_keys(t: Tables) -> DataFrame:
    """One row per child row and reference whose parent row is missing."""
    return _union([_orphans(t, child, col, parent) for child, col, parent in FOREIGN_KEYS])


def check_trainer_birth_date(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Trainers whose birth date is today or later."""
    return t.trainer.where(F.col("birth_date") >= today(as_of)).select("trainer_id", "birth_date")


def check_capacity(t: Tables) -> DataFrame:
    """Classes whose confirmed bookings exceed their capacity."""
    return (t.class_session.join(confirmed_counts(t.booking), "class_id")
            .where(F.col("confirmed") > F.col("capacity"))
            .select("class_id", "capacity", "confirmed",
                    (F.col("confirmed") - F.col("capacity")).alias("excess")))


def valid_subscription_counts(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per member: how many 'activa' subscriptions end on or after as_of's date."""
    return (t.subscription.where(is_valid(as_of)).groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("valid_subscriptions")))


def check_eligibility(t: Tables, requests: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """For each distinct member asking to book: do they hold any valid subscription?"""
    asking = requests.select("member_id").distinct()
    return (asking.join(valid_subscription_counts(t, as_of), "member_id", "left")
            .select("member_id", F.coalesce("valid_subscriptions", F.lit(0)).alias("valid_subscriptions"))
            .withColumn("eligible", F.col("valid_subscriptions") > 0)
            .select("member_id", "eligible", "valid_subscriptions"))


def _as_json(df: DataFrame) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]))


def violations(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every violating row of every rule family: table_name, rule, row_id and the row
    itself as JSON (one layout for all tables, so quarantined rows keep every value)."""
    parts = []
    rules_by_table = value_rules()
    # Required columns and value rules of a table are tested in one projection: one scan each.
    for table, cols in REQUIRED.items():
        df = t.get(table)
        pairs = [(F.col(c).isNull(), "required:" + c) for c in cols]
        pairs += [(~F.coalesce(rule(), F.lit(True)), name) for name, rule in rules_by_table.get(table, [])]
        parts.append(_tagged_rows(df, table, pairs))
    for table, cols in unique_keys():
        df = t.get(table)
        for c in cols:
            df = df.where(F.col(c).isNotNull())
        held = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
        parts.append(df.join(held, list(cols), "left_semi").select(
            F.lit(table).alias("table_name"), F.lit("unique:" + ",".join(cols)).alias("rule"),
            F.col(PRIMARY_KEYS[table]).alias("row_id"), _as_json(df).alias("row")))
    for child, col, parent in FOREIGN_KEYS:
        df = t.get(child)
        parents = t.get(parent).select(F.col(PRIMARY_KEYS[parent]).alias(col))
        parts.append(df.where(F.col(col).isNotNull()).join(parents, col, "left_anti").select(
            F.lit(child).alias("table_name"), F.lit("reference:" + col).alias("rule"),
            F.col(PRIMARY_KEYS[child]).alias("row_id"), _as_json(df).alias("row")))
    trainers = t.trainer
    parts.append(_tagged_rows(trainers, "trainer", [(F.col("birth_date") >= today(as_of), "trainer_birth_date")]))
    classes = t.class_session
    over = classes.join(confirmed_counts(t.booking), "class_id").where(F.col("confirmed") > F.col("capacity"))
    parts.append(over.select(F.lit("class_session").alias("table_name"), F.lit("capacity").alias("rule"),
                             F.col("class_id").alias("row_id"), _as_json(classes).alias("row")))
    return _union(parts)


def _tagged_rows(df: DataFrame, table: str, pairs: list[tuple[Column, str]]) -> DataFrame:
    """One row per (row, true condition), carrying the row as JSON."""
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in pairs]))
    return (df.select(F.col(PRIMARY_KEYS[table]).cast("long").alias("row_id"), _as_json(df).alias("row"),
                      codes.alias("_c"))
            .where(F.size("_c") > 0)
            .select(F.lit(table).alias("table_name"), F.explode("_c").alias("rule"), "row_id", "row"))


def data_quality_summary(found: DataFrame) -> DataFrame:
    return (found.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
            .orderBy("table_name", "rule"))


# DuckDB SQL for the audits, generated from the same rule lists so every table and column is covered.
def _required_sql() -> str:
    parts = []
    for table, cols in REQUIRED.items():
        pk = PRIMARY_KEYS[table]
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, {pk} AS row_id, '{c}' AS column_name "
                         f"FROM {table} WHERE {c} IS NULL")
    return "\nUNION ALL ".join(parts)


def _in(values: tuple[str, ...]) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


_DOMAIN_RULES_SQL = {
    "gym_member": [("member_id_length", "length(national_id) >= 9")],
    "trainer": [("trainer_id_length", "length(national_id) >= 9")],
    "membership_plan": [("plan_price", "price > 0"), ("plan_months", "months > 0"),
                        ("plan_limit", "class_limit > 0")],
    "subscription": [("subscription_dates", "end_date > start_date"),
                     ("subscription_status", f"status IN {_in(SUBSCRIPTION_STATUSES)}")],
    "payment": [("payment_amount", "amount > 0"), ("payment_method", f"method IN {_in(PAYMENT_METHODS)}"),
                ("payment_status", f"status IN {_in(PAYMENT_STATUSES)}")],
    "class_session": [("class_minutes", "minutes > 0"), ("class_capacity", "capacity > 0")],
    "booking": [("booking_status", f"status IN {_in(BOOKING_STATUSES)}")],
}


def _domains_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS row_id, '{name}' AS rule "
        f"FROM {table} WHERE NOT coalesce({cond}, true)"
        for table, rules in _DOMAIN_RULES_SQL.items() for name, cond in rules)


def _unique_sql() -> str:
    parts = []
    for table, cols in unique_keys():
        key = " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        notnull = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        parts.append(f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_name, {key} AS key_value, "
                     f"count(*) AS row_count FROM {table} WHERE {notnull} GROUP BY {', '.join(cols)} "
                     f"HAVING count(*) > 1")
    return "\nUNION ALL ".join(parts)


def _fk_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{child}' AS table_name, c.{PRIMARY_KEYS[child]} AS row_id, '{col}' AS column_name, "
        f"c.{col} AS missing_id FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{PRIMARY_KEYS[parent]} = c.{col})"
        for child, col, parent in FOREIGN_KEYS)


CHECK_REQUIRED_SQL = _required_sql()
CHECK_DOMAINS_SQL = _domains_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _fk_sql()
CHECK_TRAINER_BIRTH_DATE_SQL = "SELECT trainer_id, birth_date FROM trainer WHERE birth_date >= DATE '2025-11-15'"
CHECK_CAPACITY_SQL = """
SELECT class_id, capacity, n AS confirmed, n - capacity AS excess
FROM (SELECT c.class_id, c.capacity,
             (SELECT count(*) FROM booking b WHERE b.class_id = c.class_id AND b.status = 'confirmada') AS n
      FROM class_session c)
WHERE n > capacity"""
CHECK_ELIGIBILITY_SQL = """
SELECT r.member_id, count(s.subscription_id) > 0 AS eligible, count(s.subscription_id) AS valid_subscriptions
FROM (SELECT DISTINCT member_id FROM booking_request) r
LEFT JOIN subscription s ON s.member_id = r.member_id AND s.status = 'activa' AND s.end_date >= DATE '2025-11-15'
GROUP BY r.member_id"""
DATA_QUALITY_AUDIT_SQL = f"""
WITH v AS (
  SELECT table_name, 'required:' || column_name AS rule FROM ({CHECK_REQUIRED_SQL})
  UNION ALL SELECT table_name, rule FROM ({CHECK_DOMAINS_SQL})
  UNION ALL SELECT table_name, 'unique:' || key_name AS rule FROM ({CHECK_UNIQUE_SQL}) u,
            range(CAST(u.row_count AS BIGINT)) r
  UNION ALL SELECT table_name, 'reference:' || column_name AS rule FROM ({CHECK_FOREIGN_KEYS_SQL})
  UNION ALL SELECT 'trainer', 'trainer_birth_date' FROM ({CHECK_TRAINER_BIRTH_DATE_SQL})
  UNION ALL SELECT 'class_session', 'capacity' FROM ({CHECK_CAPACITY_SQL}))
SELECT table_name, rule, count(*) AS violations FROM v GROUP BY table_name, rule"""
