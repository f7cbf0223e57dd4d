"""Test that operators with dozens of columns are excluded from whole-stage codegen."""

import re

from reviewmill.ml import queries as ml
from reviewmill.operators.codegen import CODEGEN_MAX_FIELDS_KEY


def uses_whole_stage_codegen(spark, capsys, num_columns: int) -> bool:
    spark.range(1).selectExpr(*(f"id + {i}" for i in range(num_columns))).explain()
    return bool(re.search(r"\*\(\d+\) Project", capsys.readouterr().out))


def test_feature_matrix_disables_codegen_only_for_wide_operators(
    spark, tiny_tables, capsys
):
    spark.conf.unset(CODEGEN_MAX_FIELDS_KEY)
    num_columns = len(ml.model_feature_matrix(spark, tiny_tables).columns)
    assert not uses_whole_stage_codegen(spark, capsys, num_columns)
    assert uses_whole_stage_codegen(spark, capsys, 20)


def test_preserves_user_configured_codegen_max_fields(
    spark, tiny_tables, configure, capsys
):
    configure({CODEGEN_MAX_FIELDS_KEY: 100})
    assert uses_whole_stage_codegen(
        spark, capsys, len(ml.model_feature_matrix(spark, tiny_tables).columns)
    )
