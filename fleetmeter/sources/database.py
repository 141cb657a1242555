"""Reading input tables from a database, and replacing result tables in it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.schema import TABLES


@dataclass(frozen=True)
class Database:
    """A database that every executor can reach, in place of a folder of tables.

    options: Spark's JDBC options, such as ``user``, ``password`` and ``driver``.
    names: what the database calls a table, where it isn't the table's own name.
    rows_per_task, connections: a table is read in ranges of its arrival sequence, of about so
        many rows each, over so many connections at most.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    rows_per_task: int = 1_000_000
    connections: int = 32

    def name(self, table: str) -> str:
        return self.names.get(table, table)

    def read(self, spark: SparkSession, table: str, **more: str) -> DataFrame:
        """A table as stored, read over one connection unless ``more`` says otherwise."""
        defaults = {"preferTimestampNTZ": "true", "fetchsize": "10000"}
        given = {"query": more.pop("query")} if "query" in more else {"dbtable": self.name(table)}
        return spark.read.format("jdbc").options(**{**defaults, **self.options, **given, **more}, url=self.url).load()

    def scan(self, spark: SparkSession, table: str) -> DataFrame:
        """An input table, read by many tasks at a time; the database is asked for the range first.

        Each task reads in a transaction of its own, so a load should be complete before it is read.
        """
        columns = {c.lower(): c for c in self.read(spark, table).columns}
        sequence = columns.get(TABLES[table].fieldNames()[0])
        if sequence is None:
            return self.read(spark, table)  # the schema check names what is missing
        quoted = _dialect(spark, self.url).quoteIdentifier(sequence)
        ask = f"SELECT MIN({quoted}) AS lowest, MAX({quoted}) AS highest, COUNT(*) AS n FROM {self.name(table)}"
        lowest, highest, n = self.read(spark, table, query=ask).first()
        parts = min(self.connections, -(-n // self.rows_per_task))
        if parts < 2 or lowest == highest:
            return self.read(spark, table)
        return self.read(spark, table, partitionColumn=sequence, numPartitions=str(parts),
                         lowerBound=str(lowest), upperBound=str(highest + 1))


def _dialect(spark: SparkSession, url: str):
    return spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator:
    """A JDBC statement whose work is committed as one, or not at all."""
    jvm = spark.sparkContext._jvm
    if "driver" in database.options:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(database.options["driver"])
    properties = jvm.java.util.Properties()
    for key, value in database.options.items():
        properties.setProperty(key, value)
    connection = jvm.java.sql.DriverManager.getConnection(database.url, properties)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        try:
            yield statement
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            statement.close()
    finally:
        connection.close()


def replace_tables(database: Database, results: Mapping[str, DataFrame]) -> None:
    """Replace the rows of one or more tables of the database as one unit.

    Results are loaded in parallel into tables of their own; only when all are complete, one
    transaction moves them to their places, so readers see all old rows or all new ones.
    A failure anywhere leaves the old rows. Tables keep their definitions and grants; those
    that don't exist yet are created.
    """
    spark = next(iter(results.values())).sparkSession
    quote = _dialect(spark, database.url).quoteIdentifier
    load = uuid.uuid4().hex[:12]
    loaded: dict[str, str] = {}
    try:
        for table, df in results.items():
            own = f"{database.name(table)}_load_{load}"
            writer = {**database.options, "url": database.url}
            loaded[table] = own
            df.write.format("jdbc").options(**writer, dbtable=own).save()
            df.limit(0).write.format("jdbc").options(**writer, dbtable=database.name(table)).mode("append").save()
        with _transaction(spark, database) as statement:
            for table, own in loaded.items():
                columns = ", ".join(quote(c) for c in results[table].columns)
                statement.executeUpdate(f"DELETE FROM {database.name(table)}")
                statement.executeUpdate(f"INSERT INTO {database.name(table)} ({columns}) SELECT {columns} FROM {own}")
    finally:
        for own in loaded.values():
            _drop(spark, database, own)


def _drop(spark: SparkSession, database: Database, own: str) -> None:
    """Drop a table that this run loaded, if it got as far as being created."""
    try:
        with _transaction(spark, database) as statement:
            statement.executeUpdate(f"DROP TABLE {own}")
    except Exception as exc:  # nothing to drop; the load's own error is the one to report
        if "java.sql" not in str(exc):
            raise
