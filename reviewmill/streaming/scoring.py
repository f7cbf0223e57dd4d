"""Score a stream of held-out feature rows with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reviewmill.ml.scorer import Scorer
from reviewmill.schema import is_train
from reviewmill.streaming.runtime import start

COLUMNS = ("review_key", "load_date", "dataset_split", "y_proba", "y_pred")
STORED_SCHEMA = "review_key bigint, load_date date, y_proba double, y_pred int, dataset_split string"


class LivePredictions:
    """Append-only predictions partitioned by split, written exactly once by Spark's file sink."""

    def __init__(self, spark: SparkSession, lake: str):
        self.spark = spark
        self.path = f"{lake}/predictions_live"

    def start(
        self, features: DataFrame, scorer_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        scored_df = Scorer.load(self.spark, scorer_path).score(
            features.filter(~is_train())
        )
        writer = (
            scored_df.select(*COLUMNS)
            .writeStream.format("parquet")
            .partitionBy("dataset_split")
        )
        return start(
            writer.option("path", f"{self.path}/rows"),
            f"{self.path}/_progress",
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(STORED_SCHEMA)
            .parquet(f"{self.path}/rows")
            .select(*COLUMNS)
        )
