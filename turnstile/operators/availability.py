"""When trainers are free."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import as_of_ts, minutes_between
from turnstile.model import AS_OF, Tables


def trainer_availability(t: Tables, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """Each stored trainer's unbroken stretches without a class, from as_of on for `days` days.

    Of classes that start together only the longest matters, so a trainer has at most as many rows as the window has
    different starts, however many classes are stored. A stretch lies between the latest end so far and the next start.
    """
    begin, end = map(as_of_ts, (as_of, as_of + dt.timedelta(days=days)))
    ends = F.timestamp_add("MINUTE", F.col("minutes"), F.col("starts_at"))
    busy = (t.class_session.where((F.col("minutes") > 0) & (F.col("starts_at") < end) & (ends > begin))
            .groupBy("trainer_id", F.greatest("starts_at", begin).alias("free_until"))
            .agg(F.max(ends).alias("busy_until")))
    trainers = t.trainer.select("trainer_id", F.concat_ws(" ", "first_name", "last_name").alias("trainer_name"))
    # The end of the window closes the last stretch, as a class would.
    stops = busy.unionByName(trainers.select("trainer_id", end.alias("free_until"), end.alias("busy_until")))
    earlier = Window.partitionBy("trainer_id").orderBy("free_until").rowsBetween(Window.unboundedPreceding, -1)
    gaps = stops.withColumn("free_from", F.coalesce(F.max("busy_until").over(earlier), begin)).where("free_from < free_until")
    return gaps.join(trainers, "trainer_id").select(
        "trainer_id", "trainer_name", "free_from", "free_until",
        minutes_between("free_from", "free_until").alias("free_minutes"))


TRAINER_AVAILABILITY_SQL = """
WITH w AS (SELECT TIMESTAMP '2025-11-15 12:00:00' AS a, TIMESTAMP '2025-11-22 12:00:00' AS b),
busy AS (SELECT trainer_id, starts_at AS s, starts_at + minutes * INTERVAL 1 MINUTE AS e FROM class_session WHERE minutes > 0),
-- A stretch begins at the window's start or at the end of a class, if no other class covers that moment.
froms AS (SELECT t.trainer_id, first_name || ' ' || last_name AS trainer_name, a AS free_from FROM trainer t, w
          UNION SELECT t.trainer_id, first_name || ' ' || last_name, e FROM trainer t JOIN busy USING (trainer_id), w
          WHERE e > a AND e < b),
free AS (SELECT f.*, least((SELECT b FROM w), coalesce((SELECT min(s) FROM busy x WHERE x.trainer_id = f.trainer_id
                AND s > free_from), (SELECT b FROM w))) AS free_until
         FROM froms f WHERE NOT EXISTS (SELECT 1 FROM busy x WHERE x.trainer_id = f.trainer_id AND s <= free_from AND e > free_from))
SELECT *, date_diff('second', free_from, free_until) // 60 AS free_minutes FROM free"""
