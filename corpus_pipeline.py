"""Convert raw documents to training token IDs: filter, deduplicate, redact, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the full
materialised output of the previous stage, so a failure never recomputes more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from reviewmill.llm.documents import drop_rejected
from reviewmill.llm.mixing import mix_documents
from reviewmill.llm.near_duplicates import drop_near_duplicates
from reviewmill.llm.recipes import (
    load_multilingual_codec,
    classify_document_quality,
    select_standard_mixture,
)
from reviewmill.llm.secret_scan import redact_secrets
from reviewmill.operators.staging import stage
from reviewmill.session import get_session
from reviewmill.sources.tables import read_balanced, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and empty documents, and those without an ID."""
    return drop_rejected(
        docs, classify_document_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by domain, language and source weights. Upsampled documents may appear twice."""
    return mix_documents(docs, select_standard_mixture(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and ``n_tokens``. Null text has no token IDs."""
    encoded = load_multilingual_codec(spark).encode(docs)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_balanced(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(get_session(), options.tables).write.parquet(options.output)
