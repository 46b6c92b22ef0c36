"""Keeping reports and the line fact current while sales arrive as a stream.

Sources are Parquet tables read with Structured Streaming's file source, so
each new file is picked up once, in arrival order, and the progress (which
files were read, and the aggregation state) lives in a checkpoint folder on
shared storage: a stopped job resumes where it left off.

* Running reports (weekday activity, monthly revenue, revenue per country)
  are streaming aggregations with no watermark: their group count is bounded
  (weekdays, calendar months, countries), so state stays small, and a row
  that arrives late simply updates the group of its own date.  After each
  micro-batch the complete, current report replaces the stored table, which
  makes a replayed batch harmless.
* The incremental line fact joins each micro-batch of lines to the invoice
  table and stores the rows in a partition of that batch, which a replayed
  batch replaces.

Each source has its own namespace and its own checkpoint, so streams over
different sources never share a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import calendar_date, weekday_name, weekday_number
from starmart.plans.publish import ensure_namespace, publish, qualified, source_namespace, stored, table_location
from starmart.plans.star import line_fact
from starmart.session import job_folder

STREAM_NAMESPACE = "live"
BATCH = "stream_batch"


def stream_path(path: str) -> str:
    """A path the file source accepts for a table stored as one file or as a folder.

    The file source wants a folder or a glob; a one-character class around the
    last character turns a plain path into a glob that matches only itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of a stored source table, oldest files first."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _run(query_builder, checkpoint: str, on_batch, trigger_once: bool = True):
    writer = query_builder.writeStream.outputMode("complete").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def _publisher(namespace: str, table: str, finish):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        publish(finish(batch), namespace, table)

    return on_batch


def weekday_activity_stream(
    spark: SparkSession, invoice_path: str, checkpoint: str | None = None, max_files_per_trigger: int | None = None,
    table: str = "weekday_activity",
) -> DataFrame:
    """Weekday activity kept current from a stream of invoices; returns the stored report."""
    invoices = read_stream(spark, invoice_path, max_files_per_trigger)
    agg = invoices.groupBy(weekday_number(calendar_date("InvoiceDate")).alias("dow")).agg(
        F.count("InvoiceId").alias("TotalInvoices"), F.sum("Total").alias("TotalRevenue")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "dow",
            weekday_name(F.col("dow")).alias("DayOfWeek"),
            F.col("TotalInvoices").cast("bigint"),
            F.col("TotalRevenue").cast("decimal(20,2)"),
        )

    namespace = source_namespace(STREAM_NAMESPACE, invoice_path)
    ck = checkpoint or job_folder(spark, "weekday_activity_stream", invoice_path, table_location(spark, namespace, table))
    _run(agg, ck, _publisher(namespace, table, finish))
    return stored(spark, namespace, table).orderBy(F.col("dow").asc_nulls_last()).drop("dow")


def monthly_revenue_stream(
    spark: SparkSession, invoice_path: str, checkpoint: str | None = None, max_files_per_trigger: int | None = None,
    table: str = "monthly_revenue",
) -> DataFrame:
    """Monthly invoice counts and revenue kept current from a stream; late rows update their own month."""
    invoices = read_stream(spark, invoice_path, max_files_per_trigger).where(F.col("InvoiceDate").isNotNull())
    d = calendar_date("InvoiceDate")
    agg = invoices.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("Total").alias("revenue")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("year", "month", F.col("invoices").cast("bigint"), F.col("revenue").cast("decimal(20,2)"))

    namespace = source_namespace(STREAM_NAMESPACE, invoice_path)
    ck = checkpoint or job_folder(spark, "monthly_revenue_stream", invoice_path, table_location(spark, namespace, table))
    _run(agg, ck, _publisher(namespace, table, finish))
    return stored(spark, namespace, table).orderBy("year", "month")


def country_revenue_stream(
    spark: SparkSession, invoice_path: str, customer_path: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, table: str = "revenue_by_country",
) -> DataFrame:
    """Revenue per customer country kept current from a stream of invoices joined to the customer table."""
    invoices = read_stream(spark, invoice_path, max_files_per_trigger).select("CustomerId", "Total")
    customers = spark.read.parquet(customer_path).select("CustomerId", "Country")
    agg = invoices.join(customers, "CustomerId").groupBy("Country").agg(F.sum("Total").alias("Revenue"))

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("Country", F.col("Revenue").cast("decimal(20,2)"))

    namespace = source_namespace(STREAM_NAMESPACE, invoice_path)
    ck = checkpoint or job_folder(spark, "country_revenue_stream", invoice_path, customer_path, table_location(spark, namespace, table))
    _run(agg, ck, _publisher(namespace, table, finish))
    return stored(spark, namespace, table).orderBy(F.col("Revenue").desc_nulls_first(), F.col("Country").asc_nulls_last())


def fact_invoice_line_incremental(
    spark: SparkSession, line_path: str, invoice_path: str, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, table: str = "fact_invoice_line",
) -> DataFrame:
    """Append the line fact batch by batch as invoice lines stream in; returns the stored fact.

    Every batch is written to a partition of its own, so a batch that is
    replayed after a stop replaces its rows.  If the checkpoint was lost while
    the table was kept, the run fails rather than repeat lines.
    """
    invoices = spark.read.parquet(invoice_path)
    namespace = source_namespace(STREAM_NAMESPACE, line_path)
    out = table_location(spark, namespace, table)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and _last_batch(spark, out) > 0:
            raise RuntimeError(f"{out} holds batches of an earlier stream whose checkpoint is gone; move the table away to start anew")
        line_fact(batch, invoices).write.mode("overwrite").parquet(f"{out}/{BATCH}={batch_id}")

    ck = checkpoint or job_folder(spark, "fact_invoice_line_incremental", line_path, invoice_path, out)
    lines = read_stream(spark, line_path, max_files_per_trigger)
    lines.writeStream.foreachBatch(on_batch).option("checkpointLocation", ck).trigger(availableNow=True).start().awaitTermination()
    ensure_namespace(spark, namespace)
    name = f"{namespace}.{table}"
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=out, source="parquet")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(qualified(namespace, table)).drop(BATCH)


def _last_batch(spark: SparkSession, path: str) -> int:
    """Highest batch number stored under ``path``; -1 if there is none."""
    try:
        last = spark.read.parquet(path).agg(F.max(BATCH)).first()[0]
    except AnalysisException:
        return -1
    return -1 if last is None else int(last)


__all__ = [
    "weekday_activity_stream",
    "monthly_revenue_stream",
    "country_revenue_stream",
    "fact_invoice_line_incremental",
]
