"""Typed members and claims tables in Spark's catalog, for the SQL reports."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from wardlens.errors import InvalidSettingError
from wardlens.functions.columns import identifier, literal
from wardlens.schema import MAX_LENGTHS, PRIMARY_KEYS, TABLES
from wardlens.sources import files
from wardlens.sources.workspace import stage


class Warehouse:
    """A catalog database whose tables are stored under `folder`.

    The default database name is derived from a hash of the path, so each folder has its own.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        digest = hashlib.sha256(files.qualify_path(spark, folder).encode()).hexdigest()
        self.spark = spark
        self.folder = unquote(files.qualify_path(spark, folder))
        self.database = identifier(database or f"claims_warehouse_{digest[:12]}")

    def declare(self) -> None:
        """Create the database and both tables if missing. Raise if a table has another location."""
        for table in PRIMARY_KEYS:
            self._require_own(table)
        location = literal(self.folder)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}"
        )
        for table in PRIMARY_KEYS:
            columns = ", ".join(map(_column_ddl, TABLES[table]))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.database}.{table} ({columns}) "
                f"USING parquet LOCATION {literal(f'{self.folder}/{table}.parquet')}"
            )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and register a temporary view under its unqualified name.

        If `df` reads from the target table's files, it is staged first.
        """
        qualified_name = f"{self.database}.{table}"
        self.spark.catalog.refreshTable(qualified_name)
        if _file_names(df) & _file_names(self.spark.table(qualified_name)):
            df = stage(df)
        df.selectExpr(*TABLES[table].names).write.insertInto(
            qualified_name, overwrite=True
        )
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {table} AS SELECT * FROM {qualified_name}"
        )
        return self.spark.table(qualified_name)

    def _require_own(self, table: str) -> None:
        qualified_name = f"{self.database}.{table}"
        if self.spark.catalog.tableExists(qualified_name):
            details_df = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}")
            location_row = details_df.filter("col_name = 'Location'").first()
            location = location_row and files.qualify_path(
                self.spark, unquote(location_row.data_type)
            )
            if location != files.qualify_path(
                self.spark, f"{self.folder}/{table}.parquet"
            ):
                raise InvalidSettingError(
                    f"{qualified_name} exists outside {self.folder}. Name another database"
                )


def _file_names(df: DataFrame) -> set[str]:
    """Return input file names. Spark makes them unique, so they identify files regardless of path."""
    return {path.rpartition("/")[2] for path in df.inputFiles()}


def _column_ddl(column: StructField) -> str:
    max_length = MAX_LENGTHS.get(column.name)
    sql_type = (
        f"VARCHAR({max_length})" if max_length else column.dataType.simpleString()
    )
    return f"{column.name} {sql_type} NOT NULL"
