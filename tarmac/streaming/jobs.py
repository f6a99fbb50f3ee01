"""Streaming jobs: landed files in, exactly-once datasets out.

Every micro-batch joins static sides again. Those that grow with the data (clean flights,
customers) are best stored once as tables bucketed on the join key
(:func:`tarmac.sources.tables.bucketed_overwrite`): each batch then shuffles only its own
rows into the buckets, and the static side is read in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tarmac import schemas
from tarmac.operators.aggregates import booking_metrics
from tarmac.plans import cleaning, facts


# Files per micro-batch unless a job asks otherwise: a backlog of landed files is worked
# off in bounded batches instead of one batch holding everything.
MAX_FILES_PER_TRIGGER = 1000


def read_landed(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream the Parquet files of a landing folder (or glob), oldest first.

    ``max_files_per_trigger`` bounds each micro-batch (``None`` takes every file that has
    arrived).
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run(writer: DataStreamWriter, until_done: bool = True, once: bool = False):
    """Start a stream. With ``until_done`` it processes everything available, in as many
    batches as the source limits allow, and stops; ``once`` processes a single batch."""
    if once:
        query = writer.trigger(once=True).start()
    else:
        query = writer.trigger(availableNow=True).start() if until_done else writer.start()
    if until_done or once:
        query.awaitTermination()
    return query


def append_files(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append a stream to a Parquet dataset; the sink's log makes each batch land once."""
    return df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", path)


def flight_clean_stream(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, once: bool = False,
) -> DataFrame:
    """Stream raw flights through the cleaning rules into the clean flight dataset."""
    clean = cleaning.clean_flights(read_landed(spark, source, schemas.RAW_FLIGHT, max_files_per_trigger))
    run(append_files(clean, out_path, checkpoint), once=once)
    return spark.read.parquet(out_path)


def fact_stream(spark: SparkSession, source: str, flights: DataFrame, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Typed bookings from the landing folder joined to static clean flights."""
    bookings = cleaning.clean_bookings(read_landed(spark, source, schemas.RAW_BOOKING, max_files_per_trigger))
    return facts.booking_with_flight(bookings, flights)


def booking_fact_stream(
    spark: SparkSession, source: str, flights: DataFrame, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, once: bool = False,
) -> DataFrame:
    """Stream bookings onto their valid flights and append those booked before departure.

    No watermark is set: a booking arriving late still finds its flight in the static
    clean flights, so the final rows do not depend on batch boundaries or arrival order.
    """
    run(append_files(fact_stream(spark, source, flights, max_files_per_trigger), out_path, checkpoint), once=once)
    return spark.read.parquet(out_path)


def booking_mart_stream(
    spark: SparkSession, source: str, flights: DataFrame, airports: DataFrame, countries: DataFrame,
    customers: DataFrame, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, once: bool = False, customer_side: DataFrame | None = None,
) -> DataFrame:
    """Stream bookings through the fact rules and every dimension lookup into the mart.

    ``customer_side`` may carry the customers already joined to their countries
    (:func:`tarmac.plans.facts.customers_with_country`), stored once as a table bucketed by
    ``customer_id`` so that micro-batches do not rebuild or reshuffle it.
    """
    sides = facts.mart_sides(fact_stream(spark, source, flights, max_files_per_trigger), airports, countries, customers)
    if customer_side is not None:
        sides = facts.MartSides(sides.routed, customer_side)
    run(append_files(sides.rows(), out_path, checkpoint), once=once)
    return spark.read.parquet(out_path)


def latest_batch(spark: SparkSession, out_path: str) -> str:
    """The folder with the totals of the last batch that :func:`revenue_by_route_stream` wrote."""
    return f"{out_path}/batch={spark.read.parquet(out_path).agg(F.max('batch')).first()[0]}"


def revenue_by_route_stream(
    spark: SparkSession, mart_path: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER, once: bool = False,
) -> DataFrame:
    """Keep bookings, seats and revenue per airport pair as mart rows stream in.

    The mart dataset written by :func:`booking_mart_stream` is read as a stream (only
    committed files are seen). The running totals live in the checkpointed state store;
    each batch writes the complete table, one row per pair, to a folder of its own under
    ``out_path``. Readers of an earlier batch are not disturbed, and a batch replayed after a
    restart writes the same totals again instead of adding twice. Returns the latest totals.
    """
    mart = read_landed(spark, mart_path, schemas.MART, max_files_per_trigger)
    totals = mart.groupBy("departure_airport", "destination_airport").agg(*booking_metrics())

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_totals)
    run(writer, once=once)
    return spark.read.parquet(latest_batch(spark, out_path))
