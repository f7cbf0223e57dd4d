"""Named queries that run end-to-end jobs on a directory of tables, using an isolated data lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from reviewmill.operators.staging import new_scratch_path
from reviewmill.sources.catalog import new_publish_path
from reviewmill.sources.snapshots import read_latest_features
from reviewmill.sources.tables import read_balanced, read_table
