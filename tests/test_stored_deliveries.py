"""Rows of a delivery are stored by the tasks that read them."""

from pitwall.warehouse import Warehouse, replace_deliveries
from tests.fixtures import D1, D2


def test_deliveries_are_stored_by_the_tasks_that_read_them(spark):
    wh = Warehouse.fresh(spark, "stored-deliveries")
    table = wh.table("processed", "laps")
    rows = spark.range(30).repartition(3).selectExpr("id", f"if(id < 20, '{D1}', '{D2}') as file_date")
    replace_deliveries(rows, table, [D1, D2])
    assert len(spark.table(table).where(f"file_date = '{D1}'").inputFiles()) == 3
    replace_deliveries(spark.sql(f"select 50L as id, '{D2}' as file_date"), table, [D2])
    assert sorted(row.id for row in spark.table(table).collect()) == [*range(20), 50]
