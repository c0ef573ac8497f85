"""Class schedule, seat availability, alerts, search and class statistics.

Seats are counted once per class (a partial plus final aggregate, so a hot class
never lands whole in one task) and then joined to the far smaller class table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import as_of_ts, day_start, time_label, today
from turnstile.functions.similarity import fuzzy_match
from turnstile.functions.text import full_name, nocase, strip_ws
from turnstile.model import AS_OF, CONFIRMED, Tables
from turnstile.operators.cleaning import reasons

MIN_MINUTES = 15

SCHEDULE_COLUMNS = ["class_id", "class_name", "type_name", "trainer_name", "starts_at",
                    "minutes", "capacity"]
AVAILABILITY_COLUMNS = ["class_id", "class_name", "description", "type_name", "trainer_name",
                        "starts_at", "minutes", "capacity", "free_seats"]


def confirmed_counts(booking: DataFrame) -> DataFrame:
    """Confirmed bookings per class; every row counts, repeated pairs included."""
    return (booking.where(F.col("status") == CONFIRMED)
            .groupBy("class_id").agg(F.count(F.lit(1)).alias("confirmed")))


def _named_classes(t: Tables, classes: DataFrame | None = None) -> DataFrame:
    """Classes with an existing type and trainer, carrying their names."""
    classes = t.class_session if classes is None else classes
    types = t.class_type.select("type_id", "type_name")
    trainers = t.trainer.select("trainer_id", full_name().alias("trainer_name"))
    return classes.join(types, "type_id").join(trainers, "trainer_id")


def _with_free_seats(classes: DataFrame, booking: DataFrame) -> DataFrame:
    return (classes.join(confirmed_counts(booking), "class_id", "left")
            .withColumn("free_seats",
                        F.col("capacity").cast("long") - F.coalesce(F.col("confirmed"), F.lit(0))))


def class_schedule(t: Tables) -> DataFrame:
    """Every class with its type and trainer names, by start time."""
    return _named_classes(t).select(*SCHEDULE_COLUMNS).orderBy("starts_at", "class_id")


def class_labels(t: Tables) -> DataFrame:
    """The class list as text for exports: name, type, trainer, start, and free seats out of capacity."""
    text = lambda c: F.coalesce(c, F.lit("\u2014"))  # a dash where there is no text
    trainers = t.trainer.select("trainer_id", full_name().alias("trainer_name"))
    rows = t.class_session.join(t.class_type.select("type_id", "type_name"), "type_id").join(trainers, "trainer_id")
    seats = F.concat(F.col("free_seats").cast("string"), F.lit("/"), F.col("capacity").cast("string"))
    return _with_free_seats(rows, t.booking).select(
        "class_id", text(F.col("class_name")).alias("class_label"), text(F.col("type_name")).alias("type_label"),
        text(F.col("trainer_name")).alias("trainer_label"),
        text(time_label("starts_at")).alias("time_label"), text(seats).alias("seats_label"))


def check_class_forms(requests: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every rule of the class form that each request breaks, whether or not it could be scheduled."""
    codes = reasons(
        (F.col("class_name").isNull() | (strip_ws("class_name") == ""), "name_blank"),
        (F.col("trainer_id").isNull(), "no_trainer"), (F.col("type_id").isNull(), "no_type"),
        (F.to_date("starts_at") < today(as_of), "past_date"),
        (F.col("minutes") < MIN_MINUTES, "too_short"), (F.col("capacity") < 1, "no_seats"))
    return requests.select("seq", "starts_at", codes.alias("codes")).withColumn("ok", F.size("codes") == 0)


def _availability(t: Tables, classes: DataFrame | None = None) -> DataFrame:
    return _with_free_seats(_named_classes(t, classes), t.booking).select(*AVAILABILITY_COLUMNS)


def class_availability(t: Tables) -> DataFrame:
    """Every class with free seats = capacity minus confirmed bookings, not clamped at 0."""
    return _availability(t).orderBy("starts_at", "class_id")


def _upcoming(t: Tables, as_of: dt.datetime) -> DataFrame:
    # The time test sits on the scan so it reaches Parquet as a pushed filter.
    return _availability(t, t.class_session.where(F.col("starts_at") >= as_of_ts(as_of)))


def upcoming_classes(t: Tables, as_of: dt.datetime = AS_OF, limit: int | None = None) -> DataFrame:
    """Classes starting at or after as_of, soonest first; a limit of None or 0 means all."""
    out = _upcoming(t, as_of).orderBy("starts_at", "class_id")
    return out.limit(limit) if limit else out


def bookable_classes(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Upcoming classes with at least one free seat."""
    return _upcoming(t, as_of).where(F.col("free_seats") > 0).orderBy("starts_at", "class_id")


def past_classes(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Classes that started before as_of, most recent first; a class in progress is past."""
    past = t.class_session.where(F.col("starts_at") < as_of_ts(as_of))
    return _availability(t, past).orderBy(F.desc("starts_at"), F.desc("class_id"))


def _alerts(t: Tables, as_of: dt.datetime) -> DataFrame:
    upcoming = t.class_session.where(F.col("starts_at") >= as_of_ts(as_of))
    return _with_free_seats(upcoming, t.booking).where(F.col("free_seats") <= 3)


def low_capacity_alerts(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Upcoming classes with three or fewer free seats, full and overbooked ones included.
    Type and trainer need not exist."""
    return (_alerts(t, as_of).orderBy("starts_at", "class_id")
            .select("class_id", "class_name", "capacity", "free_seats"))


def alert_tiers(t: Tables, as_of: dt.datetime = AS_OF, per_tier: int = 5) -> DataFrame:
    """Alerts split into 'full' (no free seat) and 'low' (1 to 3), each tier's size and its
    first classes by start time.

    `row_number() <= n` per tier is planned as a map-side WindowGroupLimit, so each
    partition ships at most n rows per tier to the final window.
    """
    alerts = _alerts(t, as_of).withColumn(
        "tier", F.when(F.col("free_seats") <= 0, F.lit("full")).otherwise(F.lit("low")))
    sizes = alerts.groupBy("tier").agg(F.count(F.lit(1)).alias("tier_size"))
    w = Window.partitionBy("tier").orderBy("starts_at", "class_id")
    first = (alerts.withColumn("position", F.row_number().over(w))
             .where(F.col("position") <= per_tier))
    return (first.join(sizes, "tier")
            .select("tier", F.col("position").cast("int"), "class_id", "class_name",
                    "free_seats", "tier_size")
            .orderBy("tier", "position"))


def class_search(t: Tables, term: str = "yoga avanzado", listing: str = "schedule",
                 as_of: dt.datetime = AS_OF) -> DataFrame:
    """Classes whose name, trainer or type contains the term, or whose name or trainer is
    within edit-distance similarity of it. A blank term keeps every class.

    `listing` picks what is searched: the whole "schedule", or the "upcoming",
    "bookable" or "past" classes (these three also carry description and free seats).
    The listing's own order is kept.
    """
    listings = {"schedule": None, "upcoming": upcoming_classes, "bookable": bookable_classes,
                "past": past_classes}
    if listing not in listings:
        raise ValueError(f"unknown listing {listing!r}; use one of {sorted(listings)}")
    needle = term.strip().lower()
    if listing == "schedule":
        rows, order = _named_classes(t), ("starts_at", "class_id")
    else:
        rows = listings[listing](t, as_of)
        order = ((F.desc("starts_at"), F.desc("class_id")) if listing == "past" else ("starts_at", "class_id"))
    if needle:
        n, r, y = F.lower("class_name"), F.lower("trainer_name"), F.lower("type_name")
        rows = rows.where(fuzzy_match(needle, plain=[n, r, y], fuzzy=[n, r]))
    columns = SCHEDULE_COLUMNS if listing == "schedule" else AVAILABILITY_COLUMNS
    return rows.select(*columns).orderBy(*order)


def trainer_directory(t: Tables) -> DataFrame:
    """All trainers by last then first name, folding only ASCII capitals."""
    return t.trainer.orderBy(nocase("last_name"), nocase("first_name"), "trainer_id")


def class_type_catalog(t: Tables) -> DataFrame:
    """All class types by name, folding only ASCII capitals."""
    return t.class_type.orderBy(nocase("type_name"), "type_id")


def class_type_stats(t: Tables) -> DataFrame:
    """Per type over all classes: number of classes, mean minutes and total seats."""
    return (t.class_session.join(t.class_type.select("type_id", "type_name"), "type_id")
            .groupBy("type_name")
            .agg(F.count(F.lit(1)).alias("classes"),
                 F.avg("minutes").cast("double").alias("mean_minutes"),
                 F.sum("capacity").cast("long").alias("total_capacity"))
            .orderBy(F.desc("classes"), "type_name"))


def attendance_by_class(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per past class: confirmed bookings, attended ones and their ratio."""
    per_class = (t.booking.where(F.col("status") == CONFIRMED)
                 .groupBy("class_id")
                 .agg(F.count(F.lit(1)).alias("confirmed"),
                      F.count_if(F.coalesce(F.col("attended"), F.lit(False))).alias("attended")))
    past = t.class_session.where(F.col("starts_at") < as_of_ts(as_of)).select(
        "class_id", "type_id", "starts_at")
    return (past.join(per_class, "class_id", "left")
            .select("class_id", "type_id", "starts_at",
                    F.coalesce("confirmed", F.lit(0)).alias("confirmed"),
                    F.coalesce("attended", F.lit(0)).alias("attended"))
            .withColumn("rate", F.try_divide(F.col("attended").cast("double"), F.col("confirmed")))
            .orderBy("starts_at", "class_id"))


def class_popularity_peak_hours(t: Tables) -> DataFrame:
    """Confirmed bookings per class type and start hour, densely ranked (1 = busiest)."""
    classes = (t.class_session.join(t.class_type.select("type_id", "type_name"), "type_id")
               .select("class_id", "type_name", F.hour("starts_at").alias("hour")))
    per_class = classes.join(confirmed_counts(t.booking), "class_id", "left")
    grid = (per_class.groupBy("type_name", "hour")
            .agg(F.count(F.lit(1)).alias("classes"),
                 F.coalesce(F.sum("confirmed"), F.lit(0)).cast("long").alias("bookings")))
    # At most (class types x 24) rows reach this window, whatever the data size.
    w = Window.orderBy(F.desc("bookings"))
    return (grid.withColumn("rank", F.dense_rank().over(w).cast("int"))
            .orderBy("rank", "type_name", "hour"))


def _one_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _today_window(as_of: dt.datetime):
    day = as_of.date()
    return day_start(day), day_start(day + dt.timedelta(days=1))


def classes_today(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Classes starting on the date of as_of, finished ones included."""
    lo, hi = _today_window(as_of)
    return _one_count(t.class_session.where((F.col("starts_at") >= lo) & (F.col("starts_at") < hi)))


def trainer_count(t: Tables) -> DataFrame:
    """All trainer rows; there is no activity test."""
    return _one_count(t.trainer)


def bookings_today(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Confirmed bookings whose class starts on as_of's date, whenever they were made."""
    lo, hi = _today_window(as_of)
    todays = t.class_session.where((F.col("starts_at") >= lo) & (F.col("starts_at") < hi)).select("class_id")
    return _one_count(t.booking.where(F.col("status") == CONFIRMED).join(todays, "class_id", "left_semi"))


def upcoming_type_share(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Count and percentage of upcoming classes per class type."""
    upcoming = _named_classes(t, t.class_session.where(F.col("starts_at") >= as_of_ts(as_of)))
    per_type = upcoming.groupBy("type_name").agg(F.count(F.lit(1)).alias("classes"))
    # The grand total is taken over the per-type rows, a set bounded by the type catalog.
    total = F.sum("classes").over(Window.partitionBy())
    return (per_type.withColumn("share", F.lit(100.0) * F.col("classes") / total)
            .orderBy(F.desc("classes"), "type_name"))


def occupancy_rate(t: Tables, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Seats taken over seats offered, in percent, across all upcoming classes."""
    up = _upcoming(t, as_of)
    return (up.agg(F.coalesce(F.sum(F.col("capacity") - F.col("free_seats")), F.lit(0)).cast("long").alias("taken"),
                   F.coalesce(F.sum("capacity"), F.lit(0)).cast("long").alias("capacity"))
            .withColumn("rate", F.try_divide(F.lit(100.0) * F.col("taken"), F.col("capacity").cast("double"))))


def upcoming_summary(t: Tables, as_of: dt.datetime = AS_OF, n: int = 8) -> DataFrame:
    """Over the next n classes: count, full, low, occupancy, distinct types and trainers."""
    nxt = _upcoming(t, as_of).orderBy("starts_at", "class_id").limit(n)
    return nxt.agg(
        F.count(F.lit(1)).alias("classes"),
        F.count_if(F.col("free_seats") <= 0).alias("full"),
        F.count_if(F.col("free_seats").between(1, 3)).alias("low"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.sum(F.col("capacity") - F.col("free_seats")),
                                F.sum("capacity").cast("double")), F.lit(0.0)).alias("occupancy"),
        F.count_distinct("type_name").alias("types"),
        F.count_distinct("trainer_name").alias("trainers"))


# DuckDB SQL stating what the reports above return at the default as_of.
_SCHED = """
    SELECT c.class_id, c.class_name, c.description, ct.type_name,
           tr.first_name || ' ' || tr.last_name AS trainer_name,
           c.starts_at, c.minutes, c.capacity,
           c.capacity - (SELECT count(*) FROM booking b
                         WHERE b.class_id = c.class_id AND b.status = 'confirmada') AS free_seats
    FROM class_session c
    JOIN class_type ct ON ct.type_id = c.type_id
    JOIN trainer tr ON tr.trainer_id = c.trainer_id"""

CLASS_SCHEDULE_SQL = """
SELECT c.class_id, c.class_name, ct.type_name, tr.first_name || ' ' || tr.last_name AS trainer_name,
       c.starts_at, c.minutes, c.capacity
FROM class_session c JOIN class_type ct USING (type_id) JOIN trainer tr USING (trainer_id)
ORDER BY c.starts_at, c.class_id"""
CLASS_AVAILABILITY_SQL = f"SELECT * FROM ({_SCHED}) ORDER BY starts_at, class_id"
UPCOMING_CLASSES_SQL = (f"SELECT * FROM ({_SCHED}) WHERE starts_at >= TIMESTAMP '2025-11-15 12:00:00' "
                        "ORDER BY starts_at, class_id")
BOOKABLE_CLASSES_SQL = (f"SELECT * FROM ({_SCHED}) WHERE starts_at >= TIMESTAMP '2025-11-15 12:00:00' "
                        "AND free_seats > 0 ORDER BY starts_at, class_id")
PAST_CLASSES_SQL = (f"SELECT * FROM ({_SCHED}) WHERE starts_at < TIMESTAMP '2025-11-15 12:00:00' "
                    "ORDER BY starts_at DESC, class_id DESC")
LOW_CAPACITY_ALERTS_SQL = """
SELECT c.class_id, c.class_name, c.capacity, c.capacity - count(b.booking_id) AS free_seats
FROM class_session c LEFT JOIN booking b ON b.class_id = c.class_id AND b.status = 'confirmada'
WHERE c.starts_at >= TIMESTAMP '2025-11-15 12:00:00'
GROUP BY c.class_id, c.class_name, c.capacity, c.starts_at
HAVING c.capacity - count(b.booking_id) <= 3
ORDER BY c.starts_at, c.class_id"""
ALERT_TIERS_SQL = """
WITH a AS (
  SELECT c.class_id, c.class_name, c.starts_at, c.capacity - count(b.booking_id) AS free_seats
  FROM class_session c LEFT JOIN booking b ON b.class_id = c.class_id AND b.status = 'confirmada'
  WHERE c.starts_at >= TIMESTAMP '2025-11-15 12:00:00'
  GROUP BY c.class_id, c.class_name, c.capacity, c.starts_at
  HAVING c.capacity - count(b.booking_id) <= 3),
t AS (SELECT *, CASE WHEN free_seats <= 0 THEN 'full' ELSE 'low' END AS tier FROM a),
r AS (SELECT *, row_number() OVER (PARTITION BY tier ORDER BY starts_at, class_id) AS position,
             count(*) OVER (PARTITION BY tier) AS tier_size FROM t)
SELECT tier, CAST(position AS INTEGER) AS position, class_id, class_name, free_seats, tier_size
FROM r WHERE position <= 5 ORDER BY tier, position"""
TRAINER_DIRECTORY_SQL = """
SELECT * FROM trainer
ORDER BY translate(last_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
         translate(first_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), trainer_id"""
CLASS_TYPE_CATALOG_SQL = """
SELECT type_id, type_name, description FROM class_type
ORDER BY translate(type_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), type_id"""
CLASS_TYPE_STATS_SQL = """
SELECT ct.type_name, count(*) AS classes, avg(c.minutes)::DOUBLE AS mean_minutes,
       sum(c.capacity)::BIGINT AS total_capacity
FROM class_session c JOIN class_type ct USING (type_id)
GROUP BY ct.type_name ORDER BY classes DESC, type_name"""
ATTENDANCE_BY_CLASS_SQL = """
SELECT c.class_id, c.type_id, c.starts_at,
       count(b.booking_id) AS confirmed,
       count(b.booking_id) FILTER (WHERE b.attended) AS attended,
       CASE WHEN count(b.booking_id) = 0 THEN NULL
            ELSE (count(b.booking_id) FILTER (WHERE b.attended))::DOUBLE / count(b.booking_id) END AS rate
FROM class_session c LEFT JOIN booking b ON b.class_id = c.class_id AND b.status = 'confirmada'
WHERE c.starts_at < TIMESTAMP '2025-11-15 12:00:00'
GROUP BY c.class_id, c.type_id, c.starts_at"""
CLASS_POPULARITY_PEAK_HOURS_SQL = """
WITH g AS (
  SELECT ct.type_name, CAST(hour(c.starts_at) AS INTEGER) AS hour, count(DISTINCT c.class_id) AS classes,
         count(b.booking_id) AS bookings
  FROM class_session c JOIN class_type ct USING (type_id)
  LEFT JOIN booking b ON b.class_id = c.class_id AND b.status = 'confirmada'
  GROUP BY 1, 2)
SELECT type_name, hour, classes, bookings, CAST(dense_rank() OVER (ORDER BY bookings DESC) AS INTEGER) AS rank
FROM g"""
CLASSES_TODAY_SQL = """
SELECT count(*) AS n FROM class_session
WHERE CAST(starts_at AS DATE) = DATE '2025-11-15'"""
TRAINER_COUNT_SQL = "SELECT count(*) AS n FROM trainer"
BOOKINGS_TODAY_SQL = """
SELECT count(*) AS n FROM booking b
WHERE b.status = 'confirmada'
  AND b.class_id IN (SELECT class_id FROM class_session WHERE CAST(starts_at AS DATE) = DATE '2025-11-15')"""
UPCOMING_TYPE_SHARE_SQL = """
WITH u AS (SELECT ct.type_name FROM class_session c JOIN class_type ct USING (type_id)
           JOIN trainer tr USING (trainer_id) WHERE c.starts_at >= TIMESTAMP '2025-11-15 12:00:00')
SELECT type_name, count(*) AS classes, 100.0 * count(*) / (SELECT count(*) FROM u) AS share
FROM u GROUP BY type_name"""
OCCUPANCY_RATE_SQL = f"""
SELECT coalesce(sum(capacity - free_seats), 0)::BIGINT AS taken, coalesce(sum(capacity), 0)::BIGINT AS capacity,
       CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * sum(capacity - free_seats) / sum(capacity) END AS rate
FROM ({_SCHED}) WHERE starts_at >= TIMESTAMP '2025-11-15 12:00:00'"""
UPCOMING_SUMMARY_SQL = f"""
WITH n AS (SELECT * FROM ({_SCHED}) WHERE starts_at >= TIMESTAMP '2025-11-15 12:00:00'
           ORDER BY starts_at, class_id LIMIT 8)
SELECT count(*) AS classes, count(*) FILTER (WHERE free_seats <= 0) AS "full",
       count(*) FILTER (WHERE free_seats BETWEEN 1 AND 3) AS low,
       coalesce(100.0 * sum(capacity - free_seats) / sum(capacity), 0.0) AS occupancy,
       count(DISTINCT type_name) AS types, count(DISTINCT trainer_name) AS trainers
FROM n"""


def trainer_workload(t: Tables) -> DataFrame:
    """Per trainer and calendar month of class start: classes, minutes taught, seats offered,
    confirmed bookings and the share of seats filled. Classes are counted per class first,
    so a busy trainer's bookings are pre-aggregated before the trainer grouping."""
    trainers = t.trainer.select("trainer_id", full_name().alias("trainer_name"))
    per_class = (t.class_session.select("class_id", "trainer_id", "minutes", "capacity",
                                        F.trunc(F.to_date("starts_at"), "MM").alias("month"))
                 .join(confirmed_counts(t.booking), "class_id", "left"))
    return (per_class.join(trainers, "trainer_id")
            .groupBy("trainer_id", "trainer_name", "month")
            .agg(F.count(F.lit(1)).alias("classes"), F.sum("minutes").cast("long").alias("minutes"),
                 F.sum("capacity").cast("long").alias("seats"),
                 F.coalesce(F.sum("confirmed"), F.lit(0)).cast("long").alias("confirmed"))
            .withColumn("fill_rate", F.try_divide(F.col("confirmed").cast("double"), F.col("seats")))
            .orderBy("trainer_id", "month"))


TRAINER_WORKLOAD_SQL = """
SELECT tr.trainer_id, tr.first_name || ' ' || tr.last_name AS trainer_name,
       date_trunc('month', c.starts_at)::DATE AS month, count(*) AS classes, sum(c.minutes)::BIGINT AS minutes,
       sum(c.capacity)::BIGINT AS seats,
       sum((SELECT count(*) FROM booking b WHERE b.class_id = c.class_id AND b.status = 'confirmada'))::BIGINT
         AS confirmed,
       CASE WHEN sum(c.capacity) = 0 THEN NULL ELSE
         sum((SELECT count(*) FROM booking b WHERE b.class_id = c.class_id AND b.status = 'confirmada'))::DOUBLE
         / sum(c.capacity) END AS fill_rate
FROM class_session c JOIN trainer tr ON tr.trainer_id = c.trainer_id
GROUP BY tr.trainer_id, tr.first_name, tr.last_name, 3"""
CLASS_LABELS_SQL = """
SELECT c.class_id, coalesce(c.class_name, '\u2014') AS class_label, coalesce(ty.type_name, '\u2014') AS type_label,
       coalesce(t.first_name || ' ' || t.last_name, '\u2014') AS trainer_label,
       coalesce(strftime(c.starts_at, '%d/%m/%Y %H:%M'), '\u2014') AS time_label,
       coalesce((c.capacity - (SELECT count(*) FROM booking b WHERE b.class_id = c.class_id AND b.status = 'confirmada'))
                || '/' || c.capacity, '\u2014') AS seats_label
FROM class_session c JOIN class_type ty ON ty.type_id = c.type_id JOIN trainer t ON t.trainer_id = c.trainer_id"""
