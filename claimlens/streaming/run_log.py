"""Daily audit-run statistics from the run log read as a stream.

Runs can be reported very late (a run that started over a year before rows
that arrived earlier), so no row is ever dropped for lateness.  Each batch is
added to a store of received rows by start month, whose older batches are
merged (``batch_store``); then only the months the batch touched are recomputed
from the store (distinct rows, distinct run ids, non-negative durations) and
replace those months in the result table.  Months, not days, keep the number of
folders small: a batch with late rows touches hundreds of days.
State is the store itself, so it needs no watermark and no in-memory state,
and a replayed batch overwrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.columns import utc_day
from claimlens.streaming.batch_store import BatchStore
from claimlens.streaming.common import drain

RUN_COLUMNS = ("Uuid", "ID", "StartTimeUTC", "EndTimeUTC", "Source")


def daily_runs(rows: DataFrame) -> DataFrame:
    """``(day, runs, seconds)`` over received rows: distinct run ids per UTC start
    day and the summed non-negative duration of the day's distinct rows."""
    distinct = rows.select(*RUN_COLUMNS).distinct()
    seconds = (F.unix_micros("EndTimeUTC") - F.unix_micros("StartTimeUTC")) / 1_000_000
    return (distinct.groupBy(utc_day("StartTimeUTC").alias("day"))
            .agg(F.countDistinct("Uuid").alias("runs"),
                 F.coalesce(F.sum(F.when(seconds >= 0, seconds)), F.lit(0.0))
                 .cast("double").alias("seconds")))


def month_number(day: Column) -> Column:
    """The month of a day as yyyymm."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def run_log_daily_stream(spark: SparkSession, stream: DataFrame, store: str, result: str,
                         checkpoint: str) -> None:
    """Keep ``result`` (month-partitioned Parquet) equal to :func:`daily_runs` over
    everything received so far, batch by batch."""
    stream = stream.select(*RUN_COLUMNS)
    schema = T.StructType([*stream.schema.fields, T.StructField("month", T.IntegerType())])
    received = BatchStore(spark, store, schema, "month", ["StartTimeUTC"])

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("month", month_number(utc_day("StartTimeUTC")))
        received.add(rows, batch_id)
        months = [r[0] for r in rows.select("month").distinct().collect()]
        if not months:
            return
        days = daily_runs(received.rows(batch_id).where(F.col("month").isin(months)))
        (days.withColumn("month", month_number(F.col("day"))).repartition("month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(result))

    drain(stream, process, checkpoint, None)


def read_daily(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.parquet(result).select("day", "runs", "seconds")
