"""Streaming versions of the fact load and of the running reports.

Sources and sinks:

* The source is a folder of Parquet files of raw sales lines
  (``readStream.parquet``); files are picked up once, in arrival order, and
  the processed files are recorded in the checkpoint.
* The fact and the quarantine are appended through the Parquet file sink,
  which commits each micro-batch in its own metadata log: a batch that is
  replayed after a failure is never committed twice, and rows already
  written are never rewritten.
* Running totals are stateful aggregations in ``complete`` mode; the state
  store lives in the checkpoint, and every micro-batch publishes the whole
  updated result by overwriting a table, so a replayed batch publishes the
  same table again.
* The watermarked report finalises a day once the event-time watermark has
  passed it and drops lines that arrive later (``append`` mode).

Costs and the product dimension are static lookups joined to the stream
(stream-static left joins), exactly as in the batch fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from greenmarket.functions.calendar import WEEKDAY_NAMES, weekday_num
from greenmarket.functions.numeric import exact_sum, rounded
from greenmarket.operators.facts import fact_sales, sales_only
from greenmarket.sources.raw import load_sales, sales_quarantine, sales_reject_reason
from greenmarket.sources.schemas import RAW_SALES


def sales_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sales lines arriving as Parquet files in ``landing``."""
    reader = spark.readStream.schema(RAW_SALES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_fact_load(spark: SparkSession, landing: str, costs: DataFrame, products: DataFrame, fact_path: str,
                    quarantine_path: str, checkpoint: str, available_now: bool = True,
                    files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Continuously validate arriving lines, append fact rows and quarantine rejects.

    Two queries share the source folder: one appends the fact rows of the
    accepted lines to ``fact_path``, the other appends rejected lines with
    their reason to ``quarantine_path``.  Each has its own checkpoint.
    """
    raw_lines = sales_stream(spark, landing, files_per_batch)
    fact = fact_sales(load_sales(raw_lines), costs, products)
    rejected = sales_quarantine(raw_lines)
    queries = []
    for name, df, path in (("fact", fact, fact_path), ("quarantine", rejected, quarantine_path)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        queries.append(_trigger(writer, available_now).start(path))
    return queries


def _publish(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _start_running_table(result: DataFrame, table_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (result.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_publish(table_path)))
    return _trigger(writer, available_now).start()


def _stream_sales(spark: SparkSession, landing: str, costs: DataFrame, products: DataFrame,
                  files_per_batch: int | None) -> DataFrame:
    return sales_only(fact_sales(load_sales(sales_stream(spark, landing, files_per_batch)), costs, products))


def start_daily_revenue(spark: SparkSession, landing: str, costs: DataFrame, products: DataFrame,
                        table_path: str, checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Running daily sales revenue, volume and lines (late lines included)."""
    sales = _stream_sales(spark, landing, costs, products, files_per_batch)
    totals = sales.groupBy("sale_date").agg(exact_sum("gross_revenue_rmb", 4).alias("s_gross"),
                                            exact_sum("quantity_sold_kg").alias("s_qty"),
                                            F.count(F.lit(1)).alias("lines"))
    result = totals.select("sale_date", rounded("s_gross", 2).alias("revenue"),
                           rounded("s_qty", 2).alias("volume_kg"), "lines")
    return _start_running_table(result, table_path, checkpoint, available_now)


def start_weekday_hour_counts(spark: SparkSession, landing: str, costs: DataFrame, products: DataFrame,
                              table_path: str, checkpoint: str, available_now: bool = True,
                              files_per_batch: int | None = None) -> StreamingQuery:
    """Running weekday by hour counts of sales lines, for a live heat map."""
    sales = _stream_sales(spark, landing, costs, products, files_per_batch)
    counts = (sales.groupBy(weekday_num("sale_date").alias("day_num"), "sale_hour")
              .agg(F.count(F.lit(1)).alias("transactions")))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    result = counts.select(F.element_at(names, F.col("day_num") + 1).alias("day_name"), "day_num", "sale_hour",
                           "transactions")
    return _start_running_table(result, table_path, checkpoint, available_now)


def start_quarantine_counts(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                            available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Running count of rejected lines by reason, to alert on bad landing files."""
    lines = sales_stream(spark, landing, files_per_batch)
    counts = (lines.select(sales_reject_reason().alias("reason"))
              .where(F.col("reason").isNotNull())
              .groupBy("reason").agg(F.count(F.lit(1)).alias("rejected")))
    return _start_running_table(counts, table_path, checkpoint, available_now)


def start_watermarked_daily_revenue(spark: SparkSession, landing: str, costs: DataFrame, products: DataFrame,
                                    output_path: str, checkpoint: str, delay: str = "2 days",
                                    available_now: bool = True, files_per_batch: int | None = None
                                    ) -> StreamingQuery:
    """Daily sales revenue, emitted once the watermark passes the day.

    Event time is the line's date and time of day, taken as UTC like the day
    windows (midnight when the time is missing).  A line whose day is already behind the watermark when it
    arrives is dropped, so each day is written exactly once and never
    revised.
    """
    sales = _stream_sales(spark, landing, costs, products, files_per_batch)
    event_time = F.to_timestamp(F.concat_ws(" ", F.col("sale_date").cast("string"),
                                            F.coalesce(F.substring("sale_time", 1, 8), F.lit("00:00:00")), F.lit("UTC")))
    days = (sales.withColumn("event_time", event_time)
            .withWatermark("event_time", delay)
            .groupBy(F.window("event_time", "1 day").alias("day"))
            .agg(exact_sum("gross_revenue_rmb", 4).alias("s_gross"),
                 exact_sum("quantity_sold_kg").alias("s_qty"),
                 F.count(F.lit(1)).alias("lines")))
    result = days.select(F.to_date(F.to_utc_timestamp("day.start", F.current_timezone())).alias("sale_date"), rounded("s_gross", 2).alias("revenue"),
                         rounded("s_qty", 2).alias("volume_kg"), "lines")
    writer = (result.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start(output_path)


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to process everything that has arrived."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
