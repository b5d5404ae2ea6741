"""Layers, table sinks and raw tables over files in place.

A warehouse is three databases (raw, processed, presentation) whose tables live
under one root folder. The files are the warehouse: ``create`` registers whatever
tables an earlier process left there, so work goes on in a new session. Sinks are
the only place that writes:

* ``overwrite_table`` replaces a table in full (dimensions, rebuilt marts);
* ``replace_partitions`` creates a partitioned table on first use and later
  replaces only the partitions present in the incoming rows (a delivery, a
  season), binding columns by name so same-typed columns can never swap;
* ``replace_deliveries`` does the same for deliveries whose dates are known, without a shuffle;
* ``recreate_table`` drops (if present) and re-creates a table from a query.

Tables of races are stored by delivery, a few dozen folders a year. A delivery that
sends a race again supersedes its earlier rows when the table is read, so no
stored race is ever rewritten for another's sake. Beside such a table may lie a second
one, ``<name>_merged``, with rows of many deliveries: ``compact`` moves all current rows
there and drops the superseded ones, and ``restate`` corrects single races there. It is
written anew as a further generation before the older files go, so a stop in between
leaves readers with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.conform import align_to_columns, partition_column_last, processed_columns
from pitwall.operators.deliveries import latest_per_key, of_delivery
from pitwall.operators.joins import RACE_RESULTS_COLUMNS, semi_join_null_safe
from pitwall.session import run_folder
from pitwall.sources.feeds import FEED_ORDER, FEEDS, Feed, feed as feed_by_name

LAYERS = ("raw", "processed", "presentation")
PRESENTATION_TABLES = ("race_results", "driver_standings", "constructor_standings",
                       "calculated_race_results")
ALL_TABLES = [("processed", f) for f in FEED_ORDER] + [("presentation", t) for t in PRESENTATION_TABLES]

# Tables stored by delivery, with their columns in the order readers get them.
BY_DELIVERY = {("processed", name): processed_columns(name) for name, f in FEEDS.items() if f.kind == "fact"}
BY_DELIVERY["presentation", "race_results"] = RACE_RESULTS_COLUMNS
# Columns by which files are sorted.
FILE_ORDER = {"race_results": "race_year"}
#: Rows up to which a table is shuffled into even files when it is compacted.
ROWS_TO_SHUFFLE = 2_000_000


class Warehouse:
    """Three layer databases named ``<prefix>_<layer>`` with tables under ``<root>/<layer>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "f1"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """An empty warehouse in a new folder under the session's shared root."""
        root = run_folder(spark, purpose)
        prefix = "f1_" + root.rsplit("-", 1)[-1]
        wh = cls(spark, root, prefix)
        wh.create()
        return wh

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.prefix}_{layer}"

    def location(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def create(self) -> None:
        """Create the layer databases if missing and register tables that are stored but unknown.

        A table whose first write stopped half-way has no readable file and stays
        unregistered; writing it again replaces what is there.
        """
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                           f"LOCATION '{self.location(layer)}'")
        for layer, name in ALL_TABLES:
            if (layer, name) in BY_DELIVERY and self.attach(layer, f"{name}_merged") and not self.attach(layer, name):
                merged = self.spark.table(self.table(layer, f"{name}_merged")).schema.fields[:-1]
                fields = {field.name: field.dataType.simpleString() for field in merged if field.name != "file_date"}
                self._define(layer, name, fields | {"file_date": "string"}, "file_date")
            else:
                self.attach(layer, name)

    def attach(self, layer: str, name: str) -> bool:
        """Register one stored table if the session doesn't know it; whether it exists then."""
        if self.exists(layer, name):
            return True
        path = f"{self.location(layer)}/{name}"
        try:
            stored = self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        # Partition values are typed by their looks; a delivery date is text everywhere.
        types = {field.name: "string" if field.name == "file_date" else field.dataType.simpleString()
                 for field in stored.schema.fields}
        folder = next((c for c in ("file_date", "race_year", "generation") if stored.columns[-1] == c and self._is_folder(stored, c)), None)
        self._define(layer, name, types, folder)
        return True

    def _define(self, layer: str, name: str, types: dict[str, str], folder: str | None) -> None:
        table = self.table(layer, name)
        self.spark.sql(f"CREATE TABLE {table} ({', '.join(f'`{c}` {t}' for c, t in types.items())}) USING parquet "
                       f"OPTIONS (partitionOverwriteMode 'dynamic') "
                       + (f"PARTITIONED BY ({folder}) " if folder else "") + f"LOCATION '{self.location(layer)}/{name}'")
        if folder:
            self.spark.sql(f"MSCK REPAIR TABLE {table}")

    @staticmethod
    def _is_folder(stored: DataFrame, column: str) -> bool:
        """Whether ``column`` comes from the names of the table's folders."""
        return any(f"/{column}=" in path for path in stored.inputFiles()[:1])

    def reset(self, layer: str) -> None:
        """Drop and re-create one layer's database with its tables (its own folder only)."""
        if layer == "raw":
            raise ValueError("the raw layer only holds definitions over delivered files; "
                             "drop its tables individually")
        self.spark.sql(f"DROP DATABASE IF EXISTS {self.database(layer)} CASCADE")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                       f"LOCATION '{self.location(layer)}'")

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """The table's current rows: per race, those of the latest delivery that sent it."""
        if (layer, name) not in BY_DELIVERY:
            return self.spark.table(self.table(layer, name))
        return self._latest(layer, name, lambda rows: rows)

    def read_delivery(self, layer: str, name: str, file_date: str) -> DataFrame:
        """Rows one delivery left in a table stored by delivery; only its folder is read.

        Of a delivery that has been merged with others, only rows that were current then are left.
        """
        of_one = lambda rows: of_delivery(rows, file_date)
        if self._merged(layer, name) is None:
            return of_one(self.spark.table(self.table(layer, name))).select(*BY_DELIVERY[layer, name])
        return self._latest(layer, name, of_one)

    def _latest(self, layer: str, name: str, chosen: Callable[[DataFrame], DataFrame]) -> DataFrame:
        rows, merged, again = chosen(self.spark.table(self.table(layer, name))), self._merged(layer, name), None
        if merged is not None and not self._folders(self.table(layer, name)):
            # Merged rows hold one delivery of each race, so alone they are all current.
            return chosen(merged).select(*BY_DELIVERY[layer, name])
        if merged is not None:
            # A delivery that lies in its own folder was loaded again after it was merged.
            again = "__again"
            rows = rows.withColumn(again, F.lit(1)).unionByName(chosen(merged).withColumn(again, F.lit(0)))
        return latest_per_key(rows, ["race_id"], then=again).select(*BY_DELIVERY[layer, name])

    def _folders(self, table: str) -> list[str]:
        """Deliveries or generations that have a folder in ``table``; no file is read."""
        return [row[0].split("=")[1] for row in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]

    def _drop_folder(self, table: str, column: str, value: object) -> None:
        """Remove a folder's rows and files, and only then its entry among the table's folders."""
        drop_partition(self.spark, table, column, value)
        self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = '{value}')")

    def _generations(self, layer: str, name: str) -> list[int]:
        table = self.table(layer, f"{name}_merged")
        return sorted(map(int, self._folders(table))) if self.spark.catalog.tableExists(table) else []

    def _merged(self, layer: str, name: str) -> DataFrame | None:
        """Rows of many deliveries kept together, or None if there never were any."""
        generations = self._generations(layer, name)
        if not generations:
            return None
        rows = self.spark.table(self.table(layer, f"{name}_merged"))
        return rows.where(F.col("generation") == generations[-1]).drop("generation")

    def _store_merged(self, layer: str, name: str, rows: DataFrame, deliveries: Iterable[str], as_read: bool = False) -> None:
        """Store the next generation, and only then drop the one before and the folders of ``deliveries``."""
        table, generations = self.table(layer, f"{name}_merged"), self._generations(layer, name)
        following = generations[-1] + 1 if generations else 1
        replace_partitions(rows.withColumn("generation", F.lit(following)), table, "generation", FILE_ORDER.get(name), as_read)
        for generation in generations:
            self._drop_folder(table, "generation", generation)
        for file_date in deliveries:
            self._drop_folder(self.table(layer, name), "file_date", file_date)

    def compact(self, layer: str, name: str) -> None:
        """Drop superseded rows and merge the rest into few files; readers see no change.

        In a large table, each task writes the current rows of all small files that it has
        read as one, without a shuffle, unless the files are sorted. Tables that are not stored
        by delivery are written in full each time and have neither. After a stop, running it
        again finishes the work.
        """
        if (layer, name) in BY_DELIVERY and self.exists(layer, name):
            stored = self._folders(self.table(layer, name))
            if stored:
                as_read = name not in FILE_ORDER and self.stored_rows(layer, name) > ROWS_TO_SHUFFLE
                self._store_merged(layer, name, self.read(layer, name), stored, as_read)

    def restate(self, layer: str, name: str, races: DataFrame, rows: DataFrame, deliveries: list[str],
                as_delivered: bool = False) -> None:
        """Give ``races`` the rows in ``rows``, and drop the folders of ``deliveries``.

        ``races`` must hold the ``race_id`` of everything those deliveries brought. With
        ``as_delivered``, ``rows`` are the latest that other stored deliveries brought. Such
        rows stay in their folders until a compaction, so unless rows of ``deliveries`` have
        been merged, dropping their folders uncovers them and nothing is read or written.
        """
        merged = self._merged(layer, name)
        if as_delivered and (merged is None or not merged.where(F.col("file_date").isin(deliveries)).head(1)):
            for file_date in deliveries:
                self._drop_folder(self.table(layer, name), "file_date", file_date)
            return
        if merged is not None:
            rows = rows.unionByName(semi_join_null_safe(merged, races, ["race_id"], keep=False))
        self._store_merged(layer, name, rows, deliveries)

    def stored_rows(self, layer: str, name: str) -> int:
        """Rows in all files of a table, current or not."""
        tables = [self.table(layer, part) for part in (name, f"{name}_merged") if self.exists(layer, part)]
        return sum(self.spark.table(table).count() for table in tables)

    def refresh_tables(self) -> None:
        """Drop cached file listings of every table, after another session rewrote them."""
        for layer in LAYERS:
            for table in self.spark.catalog.listTables(self.database(layer)):
                if not table.isTemporary:  # listed with every database
                    self.spark.catalog.refreshTable(self.table(layer, table.name))

    def count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count() if self.exists(layer, name) else 0


def _path(spark: SparkSession, table: str) -> str:
    """Where a table's files lie: in its database's folder, under its own name."""
    database, name = table.split(".")
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"


def overwrite_table(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Replace a Parquet table in full, optionally one folder per partition value."""
    path = _path(df.sparkSession, table)
    if partition_by is None:
        df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(table)
        return
    (partition_column_last(df, partition_by).hint("rebalance", partition_by)
     .write.mode("overwrite").format("parquet").option("path", path).partitionBy(partition_by).saveAsTable(table))


def replace_partitions(df: DataFrame, table: str, partition_by: str, order_by: str | None = None, as_read: bool = False) -> None:
    """Create ``table`` partitioned by ``partition_by``, or replace just the partitions in ``df``.

    With ``order_by``, files are sorted by that column, so that a filter on it skips most
    of what they hold.

    The table is created with dynamic partition overwrite as a table option, so
    later inserts replace only the partitions they carry without changing the
    session. Rows are rebalanced on the partition column first: each partition
    is written by few tasks, and AQE splits an oversized one. With ``as_read``, for rows
    of a single partition, the tasks that read them write them instead.
    """
    spark = df.sparkSession
    ordered = lambda rows: rows if as_read else rows.hint("rebalance", partition_by).sortWithinPartitions(*filter(None, (partition_by, order_by)))
    if not spark.catalog.tableExists(table):
        (ordered(partition_column_last(df, partition_by))
         .write.mode("overwrite").format("parquet").partitionBy(partition_by).option("path", _path(spark, table))
         .option("partitionOverwriteMode", "dynamic").saveAsTable(table))
        return
    ordered(align_to_columns(df, spark.table(table).columns)).write.insertInto(table, overwrite=True)


def replace_deliveries(df: DataFrame, table: str, deliveries: Iterable[str]) -> None:
    """Like ``replace_partitions`` by ``file_date``, for rows straight from a feed.

    Each delivery is written by the tasks that read it. With its folder known beforehand,
    its rows are neither shuffled nor sorted.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        replace_partitions(df.where("false"), table, "file_date")
    columns = ", ".join(f"`{name}`" for name in spark.table(table).columns if name != "file_date")
    align_to_columns(df, spark.table(table).columns)
    for file_date in deliveries:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (file_date = '{file_date}') SELECT {columns} FROM {{rows}}",
                  rows=of_delivery(df, file_date))


def drop_partition(spark: SparkSession, table: str, partition_by: str, value: object) -> None:
    """Remove one partition's rows and files, by putting nothing in their place."""
    columns = [field for field in spark.table(table).schema.fields if field.name != partition_by]
    nothing = ", ".join(f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`" for field in columns)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition_by} = '{value}') SELECT {nothing} WHERE false")


def recreate_table(df: DataFrame, table: str) -> None:
    """Drop the table if it exists, then store ``df`` as a new Parquet table."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
    df.write.mode("overwrite").format("parquet").option("path", _path(df.sparkSession, table)).saveAsTable(table)


def define_raw_table(spark: SparkSession, table: str, feed: str | Feed, path: str) -> None:
    """(Re)define a table over a feed's delivered files in place, with the feed's declared schema.

    Dropping such a table removes only its definition; the files stay.
    """
    f = feed if isinstance(feed, Feed) else feed_by_name(feed)
    options = {"path": path, **f.options}
    opts = ", ".join(f"'{k}' = '{v}'" for k, v in options.items())
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({f.schema_ddl}) USING {f.file_format} OPTIONS ({opts})")


def table_counts(wh: Warehouse, tables: list[tuple[str, str]]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (0 for a table not created yet)."""
    spark = wh.spark
    parts = []
    for layer, name in tables:
        if wh.exists(layer, name):
            parts.append(wh.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
        else:
            parts.append(spark.createDataFrame([(name, 0)], "table_name string, row_count bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
