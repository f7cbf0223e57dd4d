"""Limit whole-stage codegen on wide tables so that the JVM compiles generated methods quickly."""

from pyspark.sql import SparkSession

CODEGEN_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"
CODEGEN_MAX_FIELDS = 40


def limit_codegen_fields(spark: SparkSession) -> None:
    """Lower the session's codegen field limit from the default of 100, unless it is already set.

    Whole-stage codegen fuses a stage into one method, which the JIT compiler optimises late or
    never with dozens of columns. Operators above the limit run separately, in smaller methods.
    """
    if spark.conf.get(CODEGEN_MAX_FIELDS_KEY, None) is None:
        spark.conf.set(CODEGEN_MAX_FIELDS_KEY, CODEGEN_MAX_FIELDS)
