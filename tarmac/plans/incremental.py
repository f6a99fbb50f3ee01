"""Incremental refresh: bring the published tables up to date with newly delivered rows.

Deliveries land as folders ``delivery=<name>/table=<raw table>`` of Parquet files. Each published
table is a view over a partitioned table with one partition per delivery. A partition is added
only once its rows are written, and a delivery that has one is not loaded again. So a run that
stops leaves readable tables, and the next one goes on where it stopped.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas
from tarmac.operators.joins import BROADCAST_ROWS, bounded_broadcast
from tarmac.plans import cleaning, facts
from tarmac.plans.refresh import mart_from_tables
from tarmac.sources.tables import ensure_database, quote_ident

FACT = "booking_with_flight"
# Cleaned inputs that later deliveries are joined with, then the dimensions.
KEPT = {
    "clean_flight": ("raw_flight", schemas.RAW_FLIGHT, cleaning.clean_flights),
    "clean_booking": ("raw_booking", schemas.RAW_BOOKING, cleaning.clean_bookings),
}
DIMENSIONS = {
    "airport": ("raw_airport", schemas.RAW_AIRPORT, cleaning.clean_airports),
    "country": ("raw_country", schemas.RAW_COUNTRY, cleaning.clean_countries),
    "customer": ("raw_customer", schemas.CUSTOMER, cleaning.clean_customers),
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _delivered(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Rows of all deliveries read under ``schema``, with ``delivery`` and ``table`` from their folders."""
    places = [T.StructField("delivery", T.StringType()), T.StructField("table", T.StringType())]
    return spark.read.schema(T.StructType([*schema.fields, *places])).parquet(folder)


class _Parts:
    """The partitions of one published table."""

    def __init__(self, spark: SparkSession, database: str, table: str, table_dir: str):
        self.spark, self.root = spark, f"{table_dir.rstrip('/')}/{table}"
        self.view = f"{quote_ident(database)}.{quote_ident(table)}"
        self.name = f"{quote_ident(database)}.{quote_ident(table + '_by_delivery')}"

    def loaded(self) -> set[str]:
        if not self.spark.catalog.tableExists(self.name):
            return set()
        return {unquote(r.partition.split("=", 1)[1]) for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}

    def rows(self, deliveries: set[str]) -> DataFrame:
        return self.spark.read.table(self.name).where(F.col("delivery").isin(*deliveries)).drop("delivery")

    def add(self, delivery: str, rows: DataFrame) -> None:
        """Write ``rows`` to a new folder, then make it the partition of ``delivery``."""
        if not self.spark.catalog.tableExists(self.name):
            empty = rows.limit(0).withColumn("delivery", F.lit(""))
            empty.write.partitionBy("delivery").option("path", f"{self.root}/{uuid.uuid4().hex}").saveAsTable(self.name)
        # Fails if a plain table has this name, rather than leaving that table as it is.
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} AS SELECT {', '.join(map(quote_ident, rows.columns))} FROM {self.name}")
        folder = f"{self.root}/{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.name} ADD PARTITION (delivery = {_quote(delivery)}) LOCATION {_quote(folder)}")


def _perhaps_on(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """The ``bookings`` on one of ``flights``, and few others, found without a shuffle of bookings.

    Each flight id sets one of about 16 bits per flight, fewer for very many flights. The bits
    are broadcast, 64 in a row, and a booking stays if the bit of its flight id is set.
    """
    words = min(flights.count() // 4 + 1, BROADCAST_ROWS)

    def place(df: DataFrame) -> DataFrame:
        bit = F.pmod(F.xxhash64("flight_id"), F.lit(64 * words))
        return df.withColumn("_word", F.floor(bit / 64)).withColumn("_bit", (bit % 64).cast("int"))

    seen = place(flights).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_seen"))
    return place(bookings).join(F.broadcast(seen), "_word").where("getbit(_seen, _bit) = 1").select(*bookings.columns)


def refresh_incremental(spark: SparkSession, deliveries: str, database: str, table_dir: str) -> DataFrame:
    """Load every delivery not loaded before, and return the mart read from the published tables.

    Bookings, flights and dimension rows may arrive in any order. A delivery's share of the fact
    table is its bookings on all flights so far, and all earlier bookings on its flights; rows
    joined before are not joined again. Repeated rows are further rows. The database must not be
    one that a full refresh publishes to, and only one run may load into it at a time.
    """
    ensure_database(spark, database)
    parts = {table: _Parts(spark, database, table, table_dir) for table in (*KEPT, FACT, *DIMENSIONS)}
    loaded = {table: part.loaded() for table, part in parts.items()}
    found = {r.delivery for r in _delivered(spark, deliveries, T.StructType()).select("delivery").distinct().collect()}

    for delivery in sorted(found - set.intersection(*loaded.values())):

        def load(inputs: dict) -> None:
            for table, (raw, schema, clean) in inputs.items():
                if delivery not in loaded[table]:
                    rows = _delivered(spark, deliveries, schema).where((F.col("delivery") == delivery) & (F.col("table") == raw))
                    parts[table].add(delivery, clean(rows.drop("delivery", "table")))

        load(KEPT)
        if delivery not in loaded[FACT]:
            flights, bookings, earlier = parts["clean_flight"], parts["clean_booking"], loaded[FACT]
            new, so_far = bookings.rows({delivery}), flights.rows(earlier | {delivery})
            few = bounded_broadcast(new)
            share = facts.booking_with_flight(_perhaps_on(new, so_far) if few is new else few, so_far)
            if earlier:
                known, added = bookings.rows(earlier), flights.rows({delivery})
                few = bounded_broadcast(added)
                share = share.unionByName(facts.booking_with_flight(_perhaps_on(known, added) if few is added else known, few))
            parts[FACT].add(delivery, share)
            loaded[FACT].add(delivery)
        load(DIMENSIONS)
    return mart_from_tables(spark, database)
