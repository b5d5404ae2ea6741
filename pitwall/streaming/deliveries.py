"""Apply deliveries continuously with Structured Streaming.

Deliveries land in a landing zone laid out like the landed feed tables
(``<landing>/<feed>.parquet/file_date=<D>/``). When every file of a delivery
is in place, the sender adds one small notice file under
``<landing>/_deliveries/`` naming the delivery. The streaming query reads
those notices; each micro-batch applies its deliveries in date order, reading
the delivery's rows with partition pruning and running the same load and
refresh steps as the batch jobs.

This makes the delivery the unit of work: files that arrive in any order
only count once the notice says the delivery is complete. Progress is kept in
the query's checkpoint folder; a micro-batch interrupted half-way is run again
after a restart, and because every step replaces whole races, seasons or
tables, running it again neither loses nor repeats a delivery. Applied
deliveries are also recorded in a small progress table, so a delivery whose
notice comes after a later delivery's is applied and the later ones re-applied
on top of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall.plans import ingest, refresh
from pitwall.plans.tables import FeedTables
from pitwall.warehouse import Warehouse

DELIVERY_NOTICE_SCHEMA = "file_date STRING"

Step = Callable[[Warehouse, ingest.DeliverySource, str, str], None]


def _load(*feeds: str) -> Step:
    def step(wh: Warehouse, source: ingest.DeliverySource, file_date: str, data_source: str) -> None:
        for name in feeds:
            rows = source.read(name, file_date)
            if ingest.has_rows(rows):
                ingest.load_feed(wh, name, rows, file_date, data_source)
    return step


def _race_results(wh: Warehouse, source: ingest.DeliverySource, file_date: str, data_source: str) -> None:
    refresh.refresh_race_results(wh, file_date)


def _driver_standings(wh: Warehouse, source: ingest.DeliverySource, file_date: str,
                      data_source: str) -> None:
    refresh.refresh_driver_standings(wh, file_date)


_JOIN_FEEDS = ("circuits", "races", "constructors", "drivers", "results")

# What each kind of stream does with one delivery, in order.
STEPS: dict[str, list[Step]] = {
    "results": [_load("results")],
    "lap_times": [_load("lap_times")],
    "race_results": [_load(*_JOIN_FEEDS), _race_results],
    "driver_standings": [_load(*_JOIN_FEEDS), _race_results, _driver_standings],
}


def delivery_notices(spark: SparkSession, landing_root: str, per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of delivery notices (one row per completed delivery)."""
    reader = spark.readStream.schema(DELIVERY_NOTICE_SCHEMA)
    if per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", per_batch)
    return reader.json(f"{landing_root.rstrip('/')}/_deliveries")


def _applied(wh: Warehouse, table: str) -> set[str]:
    if not wh.exists("processed", table):
        return set()
    return {r.file_date for r in wh.read("processed", table).select("file_date").distinct().collect()}


def _apply(wh: Warehouse, landing_root: str, kind: str, steps: Sequence[Step], data_source: str):
    progress = f"stream_progress_{kind}"

    def apply_batch(notices: DataFrame, batch_id: int) -> None:
        # The micro-batch runs in its own session: read and write through it, so that
        # table listings it caches see its own overwrites.
        session = notices.sparkSession
        batch_wh = Warehouse(session, wh.root, wh.prefix)
        new = sorted({r.file_date for r in notices.select("file_date").distinct().collect()
                      if r.file_date is not None})
        if not new:
            return
        # A delivery older than one already applied is applied in its place: every later
        # delivery is applied again after it, so later deliveries still win per race.
        applied = _applied(batch_wh, progress)
        again = {d for d in applied if d > new[0]}
        source = ingest.LandedSource(FeedTables(session, landing_root))
        for file_date in sorted(set(new) | again):
            for step in steps:
                step(batch_wh, source, file_date, data_source)
        (session.createDataFrame([(d, batch_id) for d in new], "file_date string, batch_id bigint")
         .write.mode("append").format("parquet").saveAsTable(batch_wh.table("processed", progress)))
    return apply_batch


def start_delivery_stream(wh: Warehouse, landing_root: str, kind: str, data_source: str,
                          checkpoint: str, available_now: bool = True,
                          per_batch: int | None = 1) -> StreamingQuery:
    """Start the stream that applies deliveries of ``kind`` (see ``STEPS``) to ``wh``.

    ``available_now`` processes every notice present and stops; otherwise the
    query keeps running and picks up deliveries as their notices land.
    """
    writer = (delivery_notices(wh.spark, landing_root, per_batch).writeStream
              .foreachBatch(_apply(wh, landing_root, kind, STEPS[kind], data_source))
              .option("checkpointLocation", checkpoint)
              .queryName(f"pitwall_{kind}_{wh.prefix}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_delivery_stream(wh: Warehouse, landing_root: str, kind: str, data_source: str,
                        checkpoint: str) -> None:
    """Apply every delivery whose notice is present, then stop."""
    query = start_delivery_stream(wh, landing_root, kind, data_source, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"delivery stream failed: {query.exception()}")
    wh.refresh_tables()
