"""Helpers for selecting document ids and text, and for applying filter results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from reviewmill.operators.staging import materialise_lookup


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitized_text())


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Apply ``select_id_and_text`` and drop rows with a null ``doc_id``."""
    return select_id_and_text(documents).filter(col("doc_id").isNotNull())


def drop_rejected(documents: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop documents that have a null id or a result with ``kept`` false, keeping all columns."""
    rejected_df = materialise_lookup(filter_results.filter("NOT kept").select("doc_id"))
    with_id_df = documents.filter(col("doc_id").isNotNull())
    return with_id_df.join(
        rejected_df, with_id_df["doc_id"] == rejected_df["doc_id"], "left_anti"
    )
