"""Catalog objects: namespaces, the serving table, the warehouse tables.

Table and namespace names are parameters; the defaults are the names the jobs use.
Every folder is given as an absolute path so a table never resolves a location
relative to the namespace directory.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from cirrus.schemas import SERVING_KEY
from cirrus.session import shared_root
from cirrus.sinks.csv import WAREHOUSE_READ_OPTIONS
from cirrus.sinks.serving import ServingTable

WAREHOUSE_NAMESPACE = "weather_db"
SERVING_NAMESPACE = "spark_streams"
WAREHOUSE_TABLE = f"{WAREHOUSE_NAMESPACE}.weather_detail_tbl"
SERVING_TABLE_NAME = f"{SERVING_NAMESPACE}.weather"
SERVING_PATH = "serving_path"

WAREHOUSE_DDL = "city_name STRING, temperature DOUBLE, humidity INT, creation_time TIMESTAMP, creation_date DATE"


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the namespace if missing; an existing one and its tables are left as they are.

    Without a `location`, a new namespace gets a fresh folder under the session's shared
    folder, so its managed tables never land on folders left by another session.
    """
    if spark.catalog.databaseExists(name):
        return
    where = location or posixpath.join(shared_root(spark), "catalog", f"{name}-{uuid.uuid4().hex[:12]}.db")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(name)} LOCATION '{where}'")


def serving_table(spark: SparkSession, name: str, location: str) -> ServingTable:
    """The serving table `name`, made under `location` if missing.

    In the catalog it is a view of the rows that count, columns in declared order, which
    records where the table lies and its key.
    """
    if not spark.catalog.tableExists(name):
        table = ServingTable(spark, location)
        table.create()
        properties = f"'primary_key' = '{','.join(SERVING_KEY)}', '{SERVING_PATH}' = '{location}'"
        spark.sql(f"CREATE VIEW {quote_name(name)} TBLPROPERTIES ({properties}) AS {table.as_sql()}")
        return table
    path = table_properties(spark, name).get(SERVING_PATH)
    if path is None:
        raise ValueError(f"{name} exists and is no serving table")
    return ServingTable(spark, path)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote_name(name)}").collect()}


def table_key(spark: SparkSession, name: str) -> list[str]:
    key = table_properties(spark, name).get("primary_key", "")
    return [k for k in key.split(",") if k]


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Position, name, type name and key membership of each column of a catalog table."""
    key = set(table_key(spark, name))
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.name in key)
        for i, f in enumerate(spark.table(name).schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, in_key boolean")


def table_kind(spark: SparkSession, name: str) -> tuple[str, str] | None:
    """(type, location) of an existing table, or None when it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()}
    return info.get("Type", ""), info.get("Location", "")


def ensure_external_csv_table(spark: SparkSession, name: str, folder: str) -> None:
    """Declare a 5-column external table over a folder of headerless CSV files, if missing.

    An external table of that name over another folder is re-declared over this one
    (dropping an external table keeps its files). A managed table holding the name, such
    as an earlier snapshot, is kept under a new name rather than deleted.
    """
    kind = table_kind(spark, name)
    if kind is not None:
        table_type, location = kind
        if table_type.upper() == "EXTERNAL":
            if _same_folder(location, folder):
                return
            spark.sql(f"DROP TABLE {quote_name(name)}")
        else:
            kept = f"{name}_snapshot_{uuid.uuid4().hex[:8]}"
            spark.sql(f"ALTER TABLE {quote_name(name)} RENAME TO {quote_name(kept)}")
    options = ", ".join(f"{k} '{v}'" for k, v in WAREHOUSE_READ_OPTIONS.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({WAREHOUSE_DDL}) USING csv "
        f"OPTIONS ({options}) LOCATION '{folder}'"
    )


def _same_folder(a: str, b: str) -> bool:
    def strip(p: str) -> str:
        return p.split(":", 1)[-1].lstrip("/").rstrip("/") if p.startswith("file:") else p.rstrip("/").lstrip("/")

    return strip(a) == strip(b)


def overwrite_managed_table(df: DataFrame, name: str) -> None:
    """Replace a managed table's contents with `df` (Parquet)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
