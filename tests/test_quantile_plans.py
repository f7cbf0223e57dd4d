"""Test that computing many quantiles keeps the query plan small and the results exact."""

from pyspark.sql.functions import percentile

from reviewmill.operators.quantiles import exact_quantiles


def test_plan_size_stays_small_with_many_quantiles(spark, configure, capsys):
    configure({"spark.sql.debug.maxToStringFields": 1000})
    input_df = spark.range(0, 500, 1, 2).selectExpr(
        "id % 2 AS side", "(id * id % 97 - 40) / 7 AS size"
    )
    probabilities = {f"edge{edge}": edge / 31 for edge in range(32)}

    def get_plan_size(df) -> int:
        df.explain()
        return len(capsys.readouterr().out)

    median_df, quantiles_df = (
        exact_quantiles(input_df, ["side"], "size", probs)
        for probs in ({"median": 0.5}, probabilities)
    )
    assert get_plan_size(quantiles_df) < 2 * get_plan_size(median_df)
    expected_df = input_df.groupBy("side").agg(
        percentile("size", list(probabilities.values()))
    )
    assert {side: quantiles for side, *quantiles in quantiles_df.collect()} == dict(
        expected_df.collect()
    )
