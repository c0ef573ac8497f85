"""Physical plans: built-in expressions only, filters at the scan, bounded top-n per group."""

import pytest

from turnstile.model import Tables
from turnstile.operators import admission, classes, payments, subscriptions
from turnstile.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables.read(spark, f"{data_root}/sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python(spark, t, data_root):
    reqs = read_table(spark, f"{data_root}/sf0.001", "booking_request")
    for df in (classes.class_availability(t), subscriptions.active_members(t), payments.payment_history(t),
               admission.admit_bookings(t, reqs)):
        text = plan_of(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_time_filter_reaches_the_scan(t):
    text = plan_of(classes.upcoming_classes(t))
    assert "PushedFilters: [IsNotNull(starts_at), GreaterThanOrEqual(starts_at" in text


def test_tier_top_n_is_limited_before_the_shuffle(t):
    assert "WindowGroupLimit" in plan_of(classes.alert_tiers(t))


def test_payment_report_filters_after_the_limit(t):
    text = plan_of(payments.payment_filter(t))
    assert "TakeOrderedAndProject" in text
    assert text.index("Filter") < text.index("TakeOrderedAndProject")


def test_scan_reads_only_needed_columns(t):
    text = plan_of(classes.classes_today(t))
    assert "ReadSchema: struct<starts_at:timestamp_ntz>" in text


def test_running_count_windows_split_hot_keys(spark):
    from turnstile.operators.ids import running_count

    df = spark.createDataFrame([(s, 1) for s in range(1, 200)], "seq long, class_id long")
    text = plan_of(running_count(df, ["class_id"], "seq", bucket_bits=4))
    windows = [line for line in text.splitlines() if "windowspecdefinition" in line]
    assert windows and all("_bucket" in line or "_group" in line for line in windows)


def test_tables_open_only_what_a_job_uses(spark, t, tmp_path):
    from turnstile.sources.tables import table_path

    t.class_type.write.parquet(table_path(str(tmp_path), "class_type"))
    only_types = Tables.read(spark, str(tmp_path))
    assert classes.class_type_catalog(only_types).count() == t.class_type.count()


def test_running_count_deals_rows_once(spark):
    import re

    from turnstile.operators.ids import running_count

    df = spark.createDataFrame([(s, s % 9, "x") for s in range(99)], "seq long, class_id long, note string")
    text = running_count(df, ["class_id"], "seq")._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    dealt = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text)
    assert len([columns for columns in dealt if "note" in columns]) == 1
