"""Test JDBC loads and reads against a database embedded in the Spark JVM."""

from __future__ import annotations

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from stocktide.plans.loading.sql import LOAD_ORDERS_SQL
from stocktide.plans.stock.sql import INVENTORY_PROJECTION_SQL
from stocktide.sources.database import Database
from stocktide.sources.tables import create_literal_df
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return Database.embedded(spark)


def test_reload_preserves_schema_and_rejects_incompatible_rows(spark, database):
    database.reload(
        create_literal_df(spark, [(1, "old", 2)], "id int, note string, units int"),
        "kept",
    )
    database.reload(create_literal_df(spark, [(9, 3)], "units int, id int"), "kept")
    with pytest.raises(AnalysisException):
        database.reload(create_literal_df(spark, [[1]], "colour int"), "kept")
    assert collect_rows(database.read(spark, "kept")) == [(3, None, 9)]


def test_multi_table_reload_is_atomic(spark, database):
    def read_tables() -> list[list[tuple]]:
        return [
            collect_rows(database.read(spark, table)) for table in ("roomy", "narrow")
        ]

    def reload_tables(value: int) -> None:
        database.reload_together(
            spark, dict.fromkeys(("roomy", "narrow"), spark.range(value, value + 1))
        )

    database.insert(create_literal_df(spark, [[0]], "ID int"), "narrow")
    reload_tables(7)
    assert read_tables() == [[(7,)], [(7,)]]
    with pytest.raises(Py4JJavaError, match="outside the range"):
        reload_tables(2**40)
    assert read_tables() == [[(7,)], [(7,)]]


def test_reload_detects_duplicate_inserts_and_retries(spark, database, monkeypatch):
    df = spark.range(5)
    original_query = Database.query
    pending_duplicates = [spark.range(2)]

    def query_after_task_retry(self, *args):
        if pending_duplicates:
            self.insert(pending_duplicates.pop(), "retried")
        return original_query(self, *args)

    monkeypatch.setattr(Database, "query", query_after_task_retry)
    assert (
        database.reload(df, "retried") == database.read(spark, "retried").count() == 5
    )


def test_reads_config_from_session_and_hides_password_in_repr(spark):
    session = spark.newSession()
    with pytest.raises(LookupError):
        Database.from_session(session)
    # The URL and password are dummy values.
    for key, value in {
        "url": "jdbc:derby:example",
        "password": "made-up",
        "connections": "2",
    }.items():
        session.conf.set(f"spark.stocktide.jdbc.{key}", value)
    database = Database.from_session(session)
    assert database == Database("jdbc:derby:example", {"password": "made-up"}, 2)
    assert "made-up" not in repr(database)
