"""Table schemas, enumerations and the containers passed between jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Reports run at this instant unless a caller passes another one.
AS_OF = dt.datetime(2025, 11, 15, 12, 0, 0)

# Stored enumerations, kept in the language they are stored in.
SUBSCRIPTION_STATUSES = ("activa", "vencida", "cancelada")
PAYMENT_METHODS = ("transferencia", "webpay", "tarjeta", "efectivo")
PAYMENT_STATUSES = ("pendiente", "completado", "rechazado")
BOOKING_STATUSES = ("pendiente", "confirmada", "cancelada")

ACTIVE = "activa"
EXPIRED = "vencida"
CANCELLED = "cancelada"
COMPLETED = "completado"
PENDING = "pendiente"
DECLINED = "rechazado"
CONFIRMED = "confirmada"

MONEY = T.DecimalType(10, 2)
SUM_MONEY = T.DecimalType(20, 2)


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


L, I, S, D, B, TS = (T.LongType(), T.IntegerType(), T.StringType(), T.DateType(),
                     T.BooleanType(), T.TimestampNTZType())

SCHEMAS: dict[str, T.StructType] = {
    "membership_plan": T.StructType([
        _f("plan_id", L), _f("plan_name", S), _f("price", MONEY), _f("months", I),
        _f("class_limit", I), _f("benefits", S), _f("description", S)]),
    "class_type": T.StructType([_f("type_id", L), _f("type_name", S), _f("description", S)]),
    "gym_member": T.StructType([
        _f("member_id", L), _f("national_id", S), _f("first_name", S), _f("last_name", S),
        _f("second_last_name", S), _f("birth_date", D), _f("phone", S), _f("address", S),
        _f("active", B)]),
    "trainer": T.StructType([
        _f("trainer_id", L), _f("national_id", S), _f("first_name", S), _f("last_name", S),
        _f("phone", S), _f("birth_date", D), _f("specialty", S)]),
    "subscription": T.StructType([
        _f("subscription_id", L), _f("member_id", L), _f("plan_id", L), _f("start_date", D),
        _f("end_date", D), _f("status", S)]),
    "payment": T.StructType([
        _f("payment_id", L), _f("subscription_id", L), _f("paid_on", D), _f("amount", MONEY),
        _f("method", S), _f("status", S), _f("receipt", S)]),
    "class_session": T.StructType([
        _f("class_id", L), _f("trainer_id", L), _f("type_id", L), _f("class_name", S),
        _f("description", S), _f("starts_at", TS), _f("minutes", I), _f("capacity", I)]),
    "booking": T.StructType([
        _f("booking_id", L), _f("member_id", L), _f("class_id", L), _f("booked_at", TS),
        _f("status", S), _f("attended", B)]),
}

INTAKE_SCHEMAS: dict[str, T.StructType] = {
    "member_form": T.StructType([
        _f("seq", L), _f("action", S), _f("member_id", L), _f("national_id", S),
        _f("first_name", S), _f("last_name", S), _f("second_last_name", S),
        _f("birth_date", S), _f("phone", S), _f("address", S), _f("submitted_at", TS)]),
    "subscription_request": T.StructType([
        _f("seq", L), _f("member_id", L), _f("plan_id", L), _f("start_date", D),
        _f("status", S), _f("submitted_at", TS)]),
    "payment_intake": T.StructType([
        _f("seq", L), _f("member_id", L), _f("subscription_id", L), _f("amount", MONEY),
        _f("method", S), _f("receipt", S), _f("submitted_at", TS)]),
    "booking_request": T.StructType([
        _f("seq", L), _f("member_id", L), _f("class_id", L), _f("requested_at", TS),
        _f("channel", S)]),
}

# The log of members entering classes.
LOG_SCHEMAS: dict[str, T.StructType] = {
    "check_in": T.StructType([_f("seq", L), _f("member_id", L), _f("class_id", L), _f("checked_in_at", TS)]),
    "booking_cancellation": T.StructType([_f("seq", L), _f("booking_id", L), _f("requested_at", TS)]),
    "class_edit": T.StructType([
        _f("seq", L), _f("class_id", L), _f("starts_at", TS), _f("trainer_id", L), _f("capacity", I),
        _f("submitted_at", TS)]),
}

# Parents before children: the order a bulk load must follow.
LOAD_ORDER = ("membership_plan", "class_type", "trainer", "gym_member", "subscription",
              "payment", "class_session", "booking")

PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Columns the schema declares NOT NULL, besides each table's primary key.
REQUIRED: dict[str, tuple[str, ...]] = {
    "gym_member": ("national_id", "first_name", "last_name", "birth_date", "active"),
    "membership_plan": ("plan_name", "price", "months"),
    "subscription": ("member_id", "plan_id", "start_date", "end_date", "status"),
    "payment": ("subscription_id", "paid_on", "amount", "method", "status"),
    "class_type": ("type_name",),
    "trainer": ("national_id", "first_name", "last_name", "birth_date", "specialty"),
    "class_session": ("trainer_id", "type_id", "class_name", "starts_at", "minutes", "capacity"),
    "booking": ("member_id", "class_id", "booked_at", "status"),
}

# (child table, child column, parent table); the parent key is its first column.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("subscription", "member_id", "gym_member"),
    ("subscription", "plan_id", "membership_plan"),
    ("payment", "subscription_id", "subscription"),
    ("class_session", "trainer_id", "trainer"),
    ("class_session", "type_id", "class_type"),
    ("booking", "member_id", "gym_member"),
    ("booking", "class_id", "class_session"),
)

# Unique keys besides the primary keys.
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("gym_member", ("national_id",)),
    ("trainer", ("national_id",)),
    ("membership_plan", ("plan_name",)),
    ("class_type", ("type_name",)),
    ("booking", ("member_id", "class_id")),
)


class Tables:
    """The eight stored tables of one snapshot, as DataFrames.

    Built from DataFrames, or from a folder with `Tables.read`, which opens a table only
    when a job first asks for it, so a report touching two tables lists two folders.
    """

    def __init__(self, **frames: DataFrame):
        unknown = set(frames) - set(SCHEMAS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._frames: dict[str, DataFrame] = dict(frames)
        self._loader: Callable[[str], DataFrame] | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Tables:
        from turnstile.sources.tables import read_table

        tables = cls()
        tables._loader = lambda name: read_table(spark, folder, name)
        return tables

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def replace(self, **changes: DataFrame) -> Tables:
        new = Tables(**{**self._frames, **changes})
        new._loader = self._loader
        return new

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.get(name)) for name in SCHEMAS]


def _table_property(name: str) -> property:
    return property(lambda self: self.get(name), doc=f"The {name} table.")


for _name in SCHEMAS:
    setattr(Tables, _name, _table_property(_name))


@dataclass
class WriteResult:
    """Outcome of a bulk write: the new table and the rows set aside."""

    table: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)
