"""Test physical plan properties that results on small tables would not reveal."""

import re

import pytest
from reviewmill.features import queries as features
from reviewmill.ml import queries as ml

SHUFFLE_PATTERN = r"(?<!Broadcast)Exchange "


@pytest.fixture
def plan_of(spark, tiny_tables, configure, capsys):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )

    def explain(query) -> str:
        query(spark, tiny_tables).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ml.model_feature_matrix, 0),
        (features.temporal_features, 1),
    ],
)
def test_plan_has_no_unnecessary_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert len(re.findall(SHUFFLE_PATTERN, plan)) == shuffles
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)


def test_temporal_features_prune_review_body_column(plan_of):
    assert "review_body" not in plan_of(features.temporal_features)


def test_snapshot_date_filter_is_pushed_down(plan_of):
    assert "EqualTo(load_date" in plan_of(ml.model_feature_matrix)
