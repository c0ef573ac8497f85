"""Small tables built in the tests, with the stored schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from turnstile.model import INTAKE_SCHEMAS, SCHEMAS, Tables

D = dt.date
TS = dt.datetime


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS.get(name) or INTAKE_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    return Tables(**{name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})


def member(i: int, first: str = "Ana", last: str = "Rojas", active: bool = True, **kw) -> dict:
    row = dict(member_id=i, national_id=f"{10000000 + i}-{i % 10}", first_name=first, last_name=last,
               second_last_name=None, birth_date=D(1990, 1, 1), phone=f"9{i:08d}", address=f"Calle {i}",
               active=active)
    row.update(kw)
    return row


def plan(i: int, price: int, months: int, limit: int | None = None, name: str | None = None) -> dict:
    return dict(plan_id=i, plan_name=name or f"Plan {i}", price=Decimal(price), months=months, class_limit=limit,
                benefits=None, description=None)


def sub(i: int, member_id: int, plan_id: int, start: dt.date, end: dt.date, status: str = "activa") -> dict:
    return dict(subscription_id=i, member_id=member_id, plan_id=plan_id, start_date=start, end_date=end,
                status=status)


def pay(i: int, sub_id: int, on: dt.date, amount, method: str, status: str = "completado", receipt=None) -> dict:
    return dict(payment_id=i, subscription_id=sub_id, paid_on=on, amount=Decimal(str(amount)), method=method,
                status=status, receipt=receipt)


def trainer(i: int, first: str, last: str, birth: dt.date = D(1985, 5, 5)) -> dict:
    return dict(trainer_id=i, national_id=f"{20000000 + i}-{i}", first_name=first, last_name=last, phone=None,
                birth_date=birth, specialty="Yoga")


def ctype(i: int, name: str) -> dict:
    return dict(type_id=i, type_name=name, description=None)


def klass(i: int, trainer_id: int, type_id: int, start: dt.datetime, minutes: int, capacity: int,
          name: str | None = None) -> dict:
    return dict(class_id=i, trainer_id=trainer_id, type_id=type_id, class_name=name or f"Clase {i}",
                description=None, starts_at=start, minutes=minutes, capacity=capacity)


def booking(i: int, member_id: int, class_id: int, at: dt.datetime, status: str = "confirmada",
            attended: bool | None = False) -> dict:
    return dict(booking_id=i, member_id=member_id, class_id=class_id, booked_at=at, status=status,
                attended=attended)


def request(seq: int, member_id: int, class_id: int, at: dt.datetime = TS(2025, 11, 15, 12, 30),
            channel: str = "app") -> dict:
    return dict(seq=seq, member_id=member_id, class_id=class_id, requested_at=at, channel=channel)
