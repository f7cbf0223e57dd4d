"""Register data lake folders in the catalog so they can be queried with SQL."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from reviewmill.operators.joins import union_all
from reviewmill.sources import filesystem

log = logging.getLogger(__name__)

NAMESPACES = ("bronze", "silver", "gold")
PUBLISH_DIR_KEY = "spark.reviewmill.publishDir"


def create_namespaces(
    spark: SparkSession, namespaces: Sequence[str] = NAMESPACES
) -> None:
    for namespace in namespaces:
        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
        )


def new_publish_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for published data, which must persist after the application exits."""
    default_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/reviewmill"
    return f"{spark.conf.get(PUBLISH_DIR_KEY, default_dir)}/{prefix}-{uuid.uuid4().hex}"


def publish_folder(
    spark: SparkSession, table_name: str, folder: str, schema: StructType
) -> None:
    """Register existing Parquet files as the external table ``namespace.table`` without copying.

    If the schema is unchanged, an existing external table stays readable during the update.
    """
    filesystem.make_folder(spark, folder)
    location = filesystem.qualify_path(spark, folder)
    is_external = _get_table_type(spark, table_name) == "EXTERNAL"
    if (
        is_external
        and spark.table(table_name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [table_name, location])
        spark.catalog.refreshTable(table_name)
    else:
        _release_table_name(spark, table_name)
        spark.catalog.createTable(table_name, location, "parquet", schema)


def publish_view(spark: SparkSession, view_name: str, query: str) -> None:
    """Create the view ``namespace.table``, atomically replacing any existing view."""
    if _get_table_type(spark, view_name) != "VIEW":
        _release_table_name(spark, view_name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {'.'.join(map(quoted, view_name.split('.')))} AS {query}"
    )


def quoted(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"


def publish_rows(df: DataFrame, table_name: str, folder: str) -> None:
    """Write ``df`` to a new folder and register it as a table once the write succeeds."""
    df.write.parquet(folder)
    publish_folder(df.sparkSession, table_name, folder, df.schema)


def describe_tables(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return the row and column counts of the given catalog tables."""

    def describe_table(table_name: str) -> DataFrame:
        metadata = spark.catalog.getTable(table_name)
        df = spark.table(table_name)
        return df.agg(
            lit(metadata.database.lower()).alias("table_schema"),
            lit(metadata.name.lower()).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )

    return union_all(describe_table(table_name) for table_name in table_names)


def _get_table_type(spark: SparkSession, table_name: str) -> str | None:
    return (
        spark.catalog.getTable(table_name).tableType
        if spark.catalog.tableExists(table_name)
        else None
    )


def _release_table_name(spark: SparkSession, table_name: str) -> None:
    """Drop any table or view with this name, creating the namespace if needed.

    Managed tables are renamed instead, because dropping them would delete their data files.
    """
    create_namespaces(spark, [table_name.rpartition(".")[0]])
    if (table_type := _get_table_type(spark, table_name)) == "MANAGED":
        backup_name = f"{table_name}_replaced_{uuid.uuid4().hex[:8]}"
        spark.sql(
            "ALTER TABLE IDENTIFIER(?) RENAME TO IDENTIFIER(?)",
            [table_name, backup_name],
        )
        log.warning("The managed table %s is now called %s", table_name, backup_name)
    elif table_type:
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IDENTIFIER(?)",
            [table_name],
        )
