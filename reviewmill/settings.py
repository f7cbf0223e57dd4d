"""Size thresholds that select between equivalent execution strategies.

Each is a Spark config property, so it can be overridden with ``--conf`` or ``spark.conf.set``.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups above this row count are always split across tasks, never run as one window partition.
HOT_GROUP_ROWS = IntSetting("spark.reviewmill.hotGroupRows", 500_000)
# Lookup tables above this row count use a shuffle join instead of a broadcast join.
BROADCAST_ROWS = IntSetting("spark.reviewmill.broadcastRows", 200_000)
# Target rows per task for windows and joins over all reviews, once every core has a task.
TASK_ROWS = IntSetting("spark.reviewmill.taskRows", 100_000)
SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
