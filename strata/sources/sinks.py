"""Warehouse layers on storage, with a catalog view for every table.

A table is a set of Parquet folders below ``<root>/<layer>/<table>``, and the newest commit in
``<root>/_commits`` says which.  Everything written in one ``change`` counts from its
commit on: a refresh of one table as well as appends to several.  Until then readers see
the complete old tables, and a run that stops leaves nothing but folders that no commit names.
Folders of earlier commits stay until the warehouse's owner removes them.

Each table is published as the persistent view ``<layer>.<table>`` over its folders, so
every session of the same catalog can read it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import run_together
from strata.sources.commits import CommitLog

DEFAULT_SUBFOLDER = "strata"


def _default_root(spark: SparkSession) -> str:
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/" + DEFAULT_SUBFOLDER


def publish_view(spark: SparkSession, layer: str, name: str, query: str) -> None:
    """Creates or replaces the persistent view ``<layer>.<name>`` of an SQL query.  Anything else of
    that name is left alone and reported."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")
    if spark.catalog.tableExists(f"{layer}.{name}"):
        kind = spark.catalog.getTable(f"{layer}.{name}").tableType
        if kind != "VIEW":
            raise RuntimeError(f"{layer}.{name} exists as a {kind} table; not replacing it")
    spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")


class Change:
    """What a commit will do: folders written for tables, and notes to be kept."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.schemas: dict[str, str] = {}
        self.replaced: dict[str, list[str]] = {}
        self.appended: dict[str, list[str]] = {}
        self.notes: dict[str, object] = {}

    def replace(self, df: DataFrame, layer: str, table: str) -> None:
        self.put([self._warehouse.write(df, layer, table)], df.schema, layer, table)

    def put(self, folders: list[str], schema: StructType, layer: str, table: str) -> None:
        """Makes written folders the table's only ones."""
        self.replaced[f"{layer}.{table}"], self.schemas[f"{layer}.{table}"] = folders, schema.json()
        self.appended.pop(f"{layer}.{table}", None)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        self.schemas[f"{layer}.{table}"] = df.schema.json()
        self.appended.setdefault(f"{layer}.{table}", []).append(self._warehouse.write(df, layer, table))

    def applied(self, content: dict) -> dict:
        tables = content.get("tables", {}) | self.replaced
        for name, folders in self.appended.items():
            tables[name] = tables.get(name, []) + folders
        return {"tables": tables, "schemas": content.get("schemas", {}) | self.schemas,
                "notes": content.get("notes", {}) | self.notes}


class Warehouse:
    """Storage and catalog names for the bronze, silver and gold layers."""

    def __init__(self, spark: SparkSession, root: str | None = None, register: bool = True):
        self.spark = spark
        self.root = (root or _default_root(spark)).rstrip("/")
        self.register = register
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def ensure_layer(self, layer: str) -> None:
        """Creates the layer's namespace in the catalog if missing."""
        if self.register:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{layer}`")

    def write(self, df: DataFrame, layer: str, table: str, *partition_by: str) -> str:
        """Writes a folder that no commit names yet, and returns its place below the root."""
        folder = f"{layer}/{table}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{folder}", compression="zstd")
        return folder

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Everything written to the yielded change takes effect together, when the block ends well."""
        change = Change(self)
        yield change
        self.log.change(change.applied)
        self.publish(*change.replaced, *change.appended)

    def notes(self) -> dict:
        """What changes have noted so far."""
        return self.log.latest()[1].get("notes", {})

    def tables(self) -> dict[str, list[str]]:
        """The folders of every table, named ``<layer>.<table>``."""
        return self.log.latest()[1].get("tables", {})

    def has(self, layer: str, table: str) -> bool:
        return f"{layer}.{table}" in self.tables()

    def publish(self, *names: str) -> None:
        """Points the catalog views of the named tables (all by default) at their folders."""
        if not self.register:
            return
        _, content = self.log.latest()

        def point(name: str) -> None:
            layer, table = name.split(".")
            columns = ", ".join(f"`{f['name']}`" for f in json.loads(content["schemas"][name])["fields"])
            folders = [f"{self.root}/{f}".replace("`", "``") for f in content["tables"][name]]
            publish_view(self.spark, layer, table, " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{f}`" for f in folders))

        run_together(*[lambda name=name: point(name) for name in names or content.get("tables", {})], workers=8)

    def full_refresh(self, df: DataFrame, layer: str, table: str) -> None:
        """Replaces the table's contents with ``df``."""
        with self.change() as change:
            change.replace(df, layer, table)

    def append_rows(self, df: DataFrame, layer: str, table: str) -> None:
        """Adds ``df``'s rows to the table (creating it when missing)."""
        with self.change() as change:
            change.append(df, layer, table)

    def scan(self, layer: str, table: str) -> DataFrame:
        _, content = self.log.latest()
        folders = content.get("tables", {}).get(f"{layer}.{table}")
        if not folders:
            raise FileNotFoundError(f"{self.root}/{layer}/{table}")
        schema = StructType.fromJson(json.loads(content["schemas"][f"{layer}.{table}"]))
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def row_count(self, layer: str, table: str) -> DataFrame:
        return self.scan(layer, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
            F.col("row_count").cast("long"))


def scan_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """A published table by its qualified name, e.g. ``silver.crm_cust_info``."""
    return spark.table(f"`{layer}`.`{name}`")
