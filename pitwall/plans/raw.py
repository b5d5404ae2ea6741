"""Raw tables: queryable definitions over one delivery's feed files, in place.

Each table is declared with the feed's own schema (the one the loads use, so
``points`` is FLOAT and ``stop`` is text) over ``<raw_root>/<file_date>/``.
Dropping or redefining a raw table never touches the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.feeds import FEED_ORDER, feed as feed_by_name
from pitwall.sources.readers import validate_delivery_date
from pitwall.warehouse import Warehouse, define_raw_table


def define_raw_tables(wh: Warehouse, raw_root: str, file_date: str,
                      names: tuple[str, ...] = FEED_ORDER) -> list[str]:
    """(Re)define one raw table per feed over the delivery's files; returns the table names."""
    validate_delivery_date(file_date)
    tables = []
    for name in names:
        spec = feed_by_name(name)
        table = wh.table("raw", name)
        define_raw_table(wh.spark, table, spec, f"{raw_root.rstrip('/')}/{file_date}/{spec.location}")
        tables.append(table)
    return tables


def raw_table_counts(wh: Warehouse, names: tuple[str, ...] = FEED_ORDER) -> DataFrame:
    """Rows per raw table, as ``(feed, row_count)``."""
    parts = [wh.read("raw", name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("feed"), "row_count") for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
