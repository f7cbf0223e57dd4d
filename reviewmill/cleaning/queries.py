"""Named queries that apply each cleaning rule in isolation to the bronze table in a folder."""

from pyspark.sql import DataFrame, SparkSession
from reviewmill.operators.staging import new_scratch_path
from reviewmill.schema import HELD_OUT_FIELDS, is_train
from reviewmill.sources.lake import VersionedFolder
from reviewmill.sources.tables import read_balanced, read_table
