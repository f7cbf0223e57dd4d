"""Named queries that replay a table through a streaming job and return the stored output."""

from pyspark.sql import DataFrame, SparkSession
from reviewmill.operators.staging import new_scratch_path
from reviewmill.sources.catalog import new_publish_path
from reviewmill.sources.snapshots import filter_latest_snapshot
from reviewmill.sources.tables import read_table
from reviewmill.streaming.activity import ProductActivity
from reviewmill.streaming.bronze import start_bronze_stream
from reviewmill.streaming.scoring import LivePredictions
