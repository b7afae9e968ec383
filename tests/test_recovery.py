"""What must hold when jobs stop part-way, files are malformed or batches are tiny."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from claimlens.plans.bundle import load_extracts
from claimlens.session import new_database
from claimlens.sources import declared as D

UTC = dt.timezone.utc


def test_replacement_goes_on_after_a_stop(spark):
    db = new_database(spark, "recover")
    first, second = spark.range(3), spark.range(5)
    # a first write that was stopped: files in the table's folder, no table
    home = spark.sql(f"DESCRIBE DATABASE {db}").where("info_name = 'Location'").first()[1]
    first.write.parquet(f"{home}/t")
    D.replace_table(spark, first, f"{db}.t")
    assert spark.table(f"{db}.t").count() == 3
    # stopped between the two renames: the earlier table comes back
    spark.sql(f"ALTER TABLE {db}.t RENAME TO {db}.t__old_1234")
    D.restore_table(spark, f"{db}.t")
    assert spark.table(f"{db}.t").count() == 3
    spark.sql(f"ALTER TABLE {db}.t RENAME TO {db}.t__old_1234")
    D.replace_table(spark, second, f"{db}.t")
    assert spark.table(f"{db}.t").count() == 5
    # a write that fails leaves the table as it was
    with pytest.raises(Exception):
        D.replace_table(spark, second.select(F.raise_error(F.lit("stop")).cast("long").alias("id")), f"{db}.t")
    assert spark.table(f"{db}.t").count() == 5


def test_rejected_extract_keeps_the_earlier_table(spark):
    db = new_database(spark, "rejects")
    specs = spark.createDataFrame([("t", '{"schema": {"a": "STRING", "b": "INTEGER"}, "csv": {"sep": ","}}')],
                                  "spec_name string, spec_json string")

    def load(*lines):
        rows = [("f", "t", n, line) for n, line in enumerate(lines, 1)]
        return load_extracts(spark, spark.createDataFrame(
            rows, "file_name string, table_name string, line_no bigint, line string"), specs, db).first()["status"]

    assert load("a,b", "x,1") == "loaded"
    assert load("a,b", "x,1", "", "y,2") == "rejected"
    assert [tuple(r) for r in spark.table(f"{db}.t").collect()] == [("x", 1)]


@pytest.mark.parametrize("unit, start, end", [
    ("HOUR", dt.datetime(2026, 12, 31, 23), dt.datetime(2027, 1, 1)), ("DAY", dt.date(2026, 2, 28), dt.datetime(2026, 3, 1)),
    ("MONTH", dt.date(2026, 12, 1), dt.datetime(2027, 1, 1)), ("YEAR", dt.date(2026, 1, 1), dt.datetime(2027, 1, 1))])
def test_partitions_expire_when_their_unit_is_over(unit, start, end):
    end = end.replace(tzinfo=UTC)
    late = end + dt.timedelta(days=1)
    assert D.expired_days([start], late, 86_400_000, unit) == [start]
    assert D.expired_days([start], late - dt.timedelta(seconds=1), 86_400_000, unit) == []
    kept = D.first_retained_day(late - dt.timedelta(seconds=1), 86_400_000, unit)
    assert (kept.replace(tzinfo=None) if unit == "HOUR" else kept) == start


def test_hour_partitions_are_dropped(spark):
    db = new_database(spark, "hours")
    spec = {"schema": [{"name": "at", "type": "TIMESTAMP"}], "partition": {"type": "time", "definition": {"type": "HOUR", "field": "at"}}}
    rows = spark.sql("SELECT explode(array(timestamp'2026-01-01 05:30:00', timestamp'2026-01-01 07:30:00')) at")
    rows, parts = D.with_partition_columns(rows, spec)
    D.replace_table(spark, rows, f"{db}.h", parts)
    gone = D.expire_partitions(spark, f"{db}.h", dt.datetime(2026, 1, 1, 7, tzinfo=UTC), 0, "HOUR")
    assert gone == [dt.datetime(2026, 1, 1, 5)]
    assert spark.table(f"{db}.h").count() == 1
