from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, to_tuples
from tests.rows import INF, JANUARY, NAN
from tripstrata.functions import amounts, labels, months
from tripstrata.sources.literals import create_small_dataframe


def apply_column_function(spark, function, values, data_type="double") -> list:
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"pickup_hour {data_type}"
    )
    return [value for (value,) in to_tuples(df.select(function(F.col("pickup_hour"))))]


def test_scaled_doubles_round_half_away_from_zero(spark):
    values = [2.675, 0.125, 1.005, -0.125, 1e20, -INF, None]
    assert apply_column_function(spark, amounts.two_decimals, values) == [
        2.68,
        0.13,
        1.0,
        -0.13,
        1e20,
        -INF,
        None,
    ]
    values = [2.675, 0.125, 1.005, -0.125, 0.004999999999999999, 0.005, NAN]
    cents = F.expr(amounts.whole_cents_sql("pickup_hour"))
    assert apply_column_function(spark, lambda _: cents, values) == [
        268,
        13,
        100,
        -13,
        0,
        1,
        None,
    ]


def test_money_sum_preserves_cent_precision_with_large_amounts(spark):
    df = spark.range(0, 100_001, numPartitions=1).select(
        F.when(F.col("id") == 0, 1e13).otherwise(0.01).alias("paid")
    )
    exact_sum, float_sum = df.agg(amounts.money_sum("paid"), F.sum("paid")).first()
    assert exact_sum == 1e13 + 1000
    assert abs(float_sum - exact_sum) > 1


def test_money_sum_accumulates_fractional_cents_and_propagates_nan(spark):
    df = create_small_dataframe(
        spark,
        [(1, 0.004)] * 3 + [(2, NAN), (2, 1.0), (3, None), (4, INF)],
        "key int, paid double",
    )
    assert_same_rows(
        df.groupBy("key").agg(amounts.money_sum("paid")),
        [(1, 0.01), (2, NAN), (3, None), (4, INF)],
    )


def test_percent_is_null_for_zero_denominator(spark):
    assert apply_column_function(
        spark,
        lambda denominator: amounts.percent(F.lit(1), denominator),
        [4.0, 0.0, None],
    ) == [25.0, None, None]


def test_maps_every_hour_to_time_period(spark):
    expected = (
        ["Off Peak"] * 7
        + ["Morning Rush"] * 3
        + ["Off Peak"]
        + ["Lunch"] * 4
        + ["Off Peak"] * 2
    )
    expected += ["Evening Rush"] * 3 + ["Late Night"] * 4
    assert (
        apply_column_function(
            spark, lambda _: labels.time_period(), range(24), "bigint"
        )
        == expected
    )


def test_month_range_crosses_year_boundary():
    assert months.month_range("2023-11", "2024-02") == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    ]
    with pytest.raises(ValueError):
        months.month_range("2024-02", "2024-01")


@pytest.mark.parametrize(
    "month", ["2024-13", "2024-00", "2024-1", "2024-01\n", "../2024-01", "２０２４-01"]
)
def test_rejects_malformed_months(month):
    with pytest.raises(ValueError):
        months.file_of_month(month)


def test_parses_file_name_from_path_and_month_from_file_name(spark):
    paths = [
        f"file:/in/{JANUARY}",
        f"s3a://yellow_tripdata_old/{JANUARY}/part-0.parquet",
    ]
    assert apply_column_function(spark, months.file_of_path, paths, "string") == [
        JANUARY,
        JANUARY,
    ]
    assert apply_column_function(
        spark, lambda _: months.file_month("pickup_hour"), [JANUARY], "string"
    ) == [date(2024, 1, 1)]
    assert months.month_of_file(JANUARY) == "2024-01"
