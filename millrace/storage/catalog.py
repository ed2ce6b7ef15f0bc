"""The warehouse: an output directory with one catalog namespace per layer."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from millrace.functions.text import sql_literal
from millrace.storage.folders import create_folder, output_folder, qualify
from millrace.storage.tables import Audit, Table

NAMESPACE_PREFIX_SETTING = "spark.millrace.namespacePrefix"

_log = logging.getLogger(__name__)


class Warehouse:
    """Stores tables under `<output_dir>/<layer>/<name>` and registers them in the catalog as `<prefix><layer>.<name>`.

    Omitting `output_dir` starts a trial run with a new directory and a unique namespace prefix, so it can never
    repoint the tables that analysts query.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = qualify(spark, output_folder(spark, output_dir))
        self._prefix = (
            spark.conf.get(NAMESPACE_PREFIX_SETTING, "")
            if output_dir
            else f"trial_{uuid.uuid4().hex}_"
        )
        self._created_layers: set[str] = set()

    def name(self, layer: str, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self._prefix}{layer}.{name}"

    def path(self, layer: str, name: str) -> str:
        """Return the directory containing all versions of a table."""
        return f"{self.root}/{layer}/{name}"

    def has(self, layer: str, name: str) -> bool:
        """Return whether a table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.name(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.name(layer, name))

    def read_stored(self, layer: str, name: str) -> DataFrame:
        """Read the current version of a table by path, for later sessions that do not share the metastore."""
        return Table(self.spark, self.path(layer, name)).read()

    def replace_table(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        audit: Audit | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write and register a new table version, regardless of the previous schema, and return its rows."""
        self._require_replaceable(layer, name)
        table = Table(self.spark, self.path(layer, name))
        stored_df = table.replace(df, partition_by, audit)
        self.attach_table(layer, name, table.location(), stored_df.schema, partition_by)
        return stored_df

    def replace_with_quarantine(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        table_columns: Sequence[str],
        quarantine_columns: Sequence[str],
        valid_df: DataFrame | None = None,
    ) -> DataFrame:
        """Replace a table with the rows whose `reason` is null, and `<layer>_quarantine.<name>` with the rest.

        Both tables are written in one pass and published together. `valid_df` holds additional, already validated
        rows that are written directly, bypassing the partition sort. Returns all stored rows.
        """
        valid_dfs = None if valid_df is None else {name: valid_df}
        return self.replace_together(
            layer,
            name,
            df,
            lit(name),
            {name: table_columns},
            quarantine_columns,
            valid_dfs,
        )

    def replace_together(
        self,
        layer: str,
        dir_name: str,
        df: DataFrame,
        target_table_col: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        quarantine_columns: Sequence[str],
        valid_dfs: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Like `replace_with_quarantine`, but for multiple tables in one pass. `df` has the union of their columns."""
        quarantine_layer = f"{layer}_quarantine"
        for output_layer, name in product((layer, quarantine_layer), columns_by_table):
            self._require_replaceable(output_layer, name)
        shared_table = Table(self.spark, self.path(layer, dir_name))
        partition_cols = {
            "stored_in": target_table_col,
            "is_kept": F.col("reason").isNull(),
        }
        partition_dfs = {
            f"stored_in={name}/is_kept=true": valid_df.withColumn(
                "reason", lit(None).cast("string")
            )
            for name, valid_df in (valid_dfs or {}).items()
        }
        stored_df = shared_table.replace(
            df.withColumns(partition_cols),
            partition_by=list(partition_cols),
            placed=partition_dfs,
        )
        version_dir = shared_table.location()
        for name, table_columns in columns_by_table.items():
            for output_layer, is_valid, columns in (layer, "true", table_columns), (
                quarantine_layer,
                "false",
                quarantine_columns,
            ):
                location = f"{version_dir}/stored_in={name}/is_kept={is_valid}"
                create_folder(self.spark, location)
                self.attach_table(
                    output_layer, name, location, stored_df.select(*columns).schema
                )
        return stored_df

    def replace_report(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Write a small DataFrame of run metrics to the `reports` layer and log its rows."""
        stored_df = self.replace_table("reports", name, metrics_df)
        if _log.isEnabledFor(logging.INFO):
            for row in stored_df.collect():
                _log.info("%s: %s", name, row.asDict())
        return stored_df

    def attach_table(
        self,
        layer: str,
        name: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Register existing Parquet files as an external table without copying them. Partition columns come last."""
        self._create_layer(layer)
        self._require_replaceable(layer, name)
        table = self.name(layer, name)
        path_sql = sql_literal(qualify(self.spark, location))

        def create_table(identifier: str) -> None:
            partitioning = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            self.spark.sql(
                f"CREATE TABLE {identifier} ({schema.toDDL()}) USING parquet {partitioning} LOCATION {path_sql}"
            )
            if partition_by:
                self.spark.sql(f"ALTER TABLE {identifier} RECOVER PARTITIONS")

        if not self.has(layer, name):
            create_table(table)
        elif not partition_by and self._is_plain_table_of(table, schema):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {path_sql}")
        else:
            # The catalog cannot change column types or relocate all partitions at once, so swap in a staging table.
            staging_table = f"{table}_{uuid.uuid4().hex}"
            create_table(staging_table)
            self.spark.sql(f"DROP TABLE {table}")
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")

    def _is_plain_table_of(self, table: str, schema: StructType) -> bool:
        catalog_columns = [
            (col.name, col.dataType, col.isPartition)
            for col in self.spark.catalog.listColumns(table)
        ]
        return catalog_columns == [
            (field.name, field.dataType.simpleString(), False) for field in schema
        ]

    def _require_replaceable(self, layer: str, name: str) -> None:
        """Dropping a managed table would delete its files, so only the entries of external tables are replaced."""
        table = self.name(layer, name)
        if (
            self.has(layer, name)
            and self.spark.catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} is a view or a managed table; drop it or set {NAMESPACE_PREFIX_SETTING}"
            )

    def replace_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a catalog view from a SQL query."""
        self._create_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, name)} AS {query}")

    def _create_layer(self, layer: str) -> None:
        if layer not in self._created_layers:
            path_sql = sql_literal(f"{self.root}/{layer}")
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self._prefix}{layer} LOCATION {path_sql}"
            )
            self._created_layers.add(layer)
