"""Named queries that read, store, publish and export the tables in a folder."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from reviewmill.ml.matrix import find_missing_inputs
from reviewmill.operators.staging import new_scratch_path, create_small_table
from reviewmill.schema import REVIEW_FIELDS
from reviewmill.sources import catalog
from reviewmill.sources.snapshots import (
    EXPORT_SCHEMA,
    MODEL_READY_TABLE,
    SnapshotStore,
    apply_retention,
    split_by_load_date,
    read_latest_features,
)
from reviewmill.sources.tables import read_balanced, read_table

log = logging.getLogger(__name__)

# Load date used for tables that have no load date of their own.
DEFAULT_LOAD_DATE = date(2024, 1, 1)


def snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each feature snapshot in date order, replacing the previous one; summarise each."""
    history_df = read_table(spark, folder, "feature_snapshots")
    store = SnapshotStore(spark, new_scratch_path(spark, "gold"), MODEL_READY_TABLE)
    summaries = [
        store.export(df, load_date) for load_date, df in split_by_load_date(history_df)
    ]
    return create_small_table(spark, summaries, EXPORT_SCHEMA)


def snapshot_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Write feature and embedding snapshots to a gold folder, then retain each table's latest."""
    gold_path = new_scratch_path(spark, "gold")
    history_df = read_table(spark, folder, "feature_snapshots")
    SnapshotStore(spark, gold_path, MODEL_READY_TABLE).restore(history_df)
    SnapshotStore(spark, gold_path, "embeddings").add(
        read_table(spark, folder, "review_vectors"), DEFAULT_LOAD_DATE
    )
    return apply_retention(spark, gold_path).drop("path")


def latest_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest stored feature snapshot and count its rows and labels per split."""
    store = SnapshotStore(spark, new_scratch_path(spark, "gold"), MODEL_READY_TABLE)
    store.restore(read_table(spark, folder, "feature_snapshots"))
    latest_df = store.read_latest()
    if missing_inputs := find_missing_inputs(latest_df):
        log.warning(
            "The latest snapshot lacks model inputs: %s", ", ".join(missing_inputs)
        )
    return latest_df.groupBy("dataset_split", "load_date").agg(
        count("*").alias("row_count"),
        count("label").alias("labelled_rows"),
        count_if("label").alias("true_rows"),
    )


def catalog_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Create the three namespaces, publish each layer's main table and return the table sizes."""
    features = read_latest_features(spark, folder)
    tables = {
        "bronze.reviews_raw": read_table(spark, folder, "bronze_reviews"),
        "silver.cleaned_data": read_table(spark, folder, "silver_reviews"),
        "gold.ml_features": features.drop("load_date"),
    }
    for table_name, df in tables.items():
        catalog.publish_rows(
            df, table_name, catalog.new_publish_path(spark, table_name)
        )
    return catalog.describe_tables(spark, list(tables))
