"""Test group operators against a Python reference on skewed data (a third of rows share a key)."""

import random
import statistics
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from reviewmill.operators.groups import SplitGroups, WindowedGroups, apply_by_group_size
from reviewmill.operators.quantiles import exact_quantiles
from reviewmill.operators.staging import (
    materialise_lookup,
    new_scratch_path,
    scratch_scope,
    create_small_table,
    stage,
)
from reviewmill.settings import BROADCAST_ROWS, HOT_GROUP_ROWS
from reviewmill.sources import filesystem
from tests.support.compare import assert_rows_equal, collect_records


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice([0, 0, None, *rng.choices(range(1, 60), k=3)]),
            rng.choice([None, *range(-4, 9)]),
        )
        for row_id in range(300)
    ]
    return create_small_table(spark, rows, "id bigint, key bigint, value int")


def compare_with_group(rows, groups):
    rows = groups.with_row_number(rows, ["key"], ["value", "id"], "place")
    rows = groups.with_totals(rows, ["key"], size=count("*"))
    rows = groups.with_percent_rank(rows, ["key"], "value", "rank")
    rows = groups.with_range_count(rows, ["key"], "value", 2, "near")
    return groups.with_median(rows, ["key"], "value", "median")


def reference_comparison(rows: list[dict]) -> list[dict]:
    groups, null_sentinel = defaultdict(list), 1000
    for row in rows:
        groups[row["key"]].append(
            (null_sentinel if row["value"] is None else row["value"], row["id"], row)
        )
    expected = []
    for members in groups.values():
        values = [value for value, _, _ in members]
        non_null_values = [value for value in values if value != null_sentinel]
        expected += [
            {
                **row,
                "place": row_number,
                "size": len(values),
                "rank": sum(other < value for other in values)
                / max(len(values) - 1, 1),
                "near": sum(abs(other - value) <= 2 for other in values),
                "median": (
                    statistics.median(non_null_values) if non_null_values else None
                ),
            }
            for row_number, (value, _, row) in enumerate(sorted(members), 1)
        ]
    return expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "groups", [WindowedGroups(), SplitGroups()], ids=["windows", "split"]
)
def test_grouping_strategies_match_reference(skewed, groups):
    assert_rows_equal(
        compare_with_group(skewed, groups),
        reference_comparison(collect_records(skewed)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_group_is_split_across_partitions(skewed):
    def add_row_number(rows, groups):
        return groups.with_row_number(rows, ["key"], ["id"], "place")

    numbered_df = apply_by_group_size(skewed, ["key"], add_row_number).withColumn(
        "task", spark_partition_id()
    )
    partitions_by_key = defaultdict(set)
    for row in collect_records(numbered_df):
        partitions_by_key[row["key"]].add(row["task"])
    assert len(partitions_by_key[0]) > 1
    assert all(
        len(partitions) == 1 for key, partitions in partitions_by_key.items() if key
    )


def test_empty_input_returns_empty_result(skewed):
    assert apply_by_group_size(skewed.limit(0), ["key"], compare_with_group).isEmpty()


def test_large_group_is_hot_only_above_average_rows_per_task(spark):
    def add_strategy_name(rows, groups):
        return rows.withColumn("way", lit(type(groups).__name__))

    key_expr = "CASE WHEN id < 25000 THEN 'large' WHEN id < 125000 THEN 'hot' ELSE string(id % 99) END"
    df = apply_by_group_size(
        spark.range(300_000).selectExpr(f"{key_expr} AS key"),
        ["key"],
        add_strategy_name,
    )
    strategy_by_key = dict(df.distinct().collect())
    assert strategy_by_key.pop("hot") == "SplitGroups"
    assert set(strategy_by_key.values()) == {"WindowedGroups"}


@pytest.mark.parametrize("crowded_above", [10, 1000])
def test_quantiles_are_exact_across_value_distributions(
    spark, configure, crowded_above
):
    configure({HOT_GROUP_ROWS.key: crowded_above})
    samples = {
        "adjacent": (1 + np.arange(101) * 2.0**-52).tolist(),
        "extreme": [-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-300, 1e300],
        "tied": [2.0] * 40 + [3.0],
        "lone": [-7.5],
        "spread": np.random.default_rng(0).standard_cauchy(200).tolist(),
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    df = create_small_table(
        spark, [*rows, ("nulls", None)], "name string, value double"
    )
    probabilities = {"least": 0.0, "p25": 0.25, "p50": 0.5, "most": 1.0}
    actual = collect_records(exact_quantiles(df, ["name"], "value", probabilities))
    assert {row["name"] for row in actual} == set(samples)
    for row in actual:
        expected = np.quantile(samples[row["name"]], list(probabilities.values()))
        np.testing.assert_allclose(
            [row[name] for name in probabilities], expected, rtol=4e-16
        )


def test_lookup_is_broadcast_only_within_row_limit(spark, configure, capsys):
    configure({BROADCAST_ROWS.key: 10, "spark.sql.autoBroadcastJoinThreshold": -1})
    for row_count, is_broadcast in ((10, True), (11, False)):
        lookup_df = materialise_lookup(spark.range(row_count))
        spark.range(100).join(lookup_df, "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert lookup_df.count() == row_count and lookup_df.inputFiles()


def test_scratch_path_is_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    outer_scope_df = stage(spark.range(3))
    with scratch_scope(spark):
        path = Path(
            filesystem.get_absolute_path(spark, new_scratch_path(spark, "rows"))
        )
        spark.range(3).write.parquet(str(path))
        assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.exists()
    assert outer_scope_df.count() == 3
