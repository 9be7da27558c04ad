"""The four market hypotheses, each as one summary row.

A test whose input columns are absent, or whose data are too few, is
reported as skipped with zero sizes and NULL numbers; it never stops the
others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.functions.flags import lenient_flag
from staykit.operators.ranktests import TestResult, kruskal_wallis, mann_whitney

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("hypothesis", T.StringType()),
        T.StructField("test_used", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("null_hypothesis", T.StringType()),
        T.StructField("alternative_hypothesis", T.StringType()),
        T.StructField("sample_size_group_1", T.LongType()),
        T.StructField("sample_size_group_2", T.LongType()),
        T.StructField("test_statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("effect_size", T.DoubleType()),
        T.StructField("business_interpretation", T.StringType()),
    ]
)

MANN_WHITNEY = "Mann-Whitney U test"
KRUSKAL_WALLIS = "Kruskal-Wallis test"


def _row(spark: SparkSession, hypothesis: str, test: str, null_h: str, alt_h: str,
         result: TestResult | None, reason: str, meaning) -> DataFrame:
    if result is None:
        values = (hypothesis, "Not run", "Skipped", null_h, alt_h, 0, 0, None, None, None, reason)
    else:
        values = (
            hypothesis, test, "Completed", null_h, alt_h, result.n1, result.n2,
            result.statistic, result.p_value, result.effect, meaning(result),
        )
    return spark.createDataFrame([values], SUMMARY_SCHEMA)


def _significance(result: TestResult, what: str) -> str:
    if result.p_value is None:
        return f"All values tie, so the test cannot tell whether {what}."
    if result.p_value < 0.05:
        return f"The difference is statistically significant (p < 0.05): {what}. Check the effect size for its practical weight."
    return f"No statistically significant difference at the 5% level: the data do not show that {what}."


def room_type_availability_test(spark: SparkSession, master: DataFrame) -> DataFrame:
    """H1: entire homes against private rooms on annual availability."""
    h = "H1: Entire homes and private rooms differ in annual availability"
    null_h = "Entire homes and private rooms have the same distribution of availability_365."
    alt_h = "The distributions of availability_365 differ between entire homes and private rooms."
    if not {"room_type", "availability_365"} <= set(master.columns):
        return _row(spark, h, MANN_WHITNEY, null_h, alt_h, None, "Skipped: room_type or availability_365 is absent.", None)
    rt = F.lower(F.col("room_type"))
    side = F.when(rt.contains("entire home"), 1).when(rt.contains("private room"), 2)
    result = mann_whitney(master, "availability_365", side)
    return _row(spark, h, MANN_WHITNEY, null_h, alt_h, result,
                "Skipped: fewer than two values in a group.",
                lambda r: _significance(r, "entire homes and private rooms are open for booking on different numbers of days"))


def superhost_rating_test(spark: SparkSession, master: DataFrame) -> DataFrame:
    """H2: superhost listings against other listings on review rating."""
    h = "H2: Superhost listings have different review ratings"
    null_h = "Superhost and non-superhost listings have the same distribution of review_scores_rating."
    alt_h = "The distributions of review_scores_rating differ between superhost and non-superhost listings."
    if not {"host_is_superhost", "review_scores_rating"} <= set(master.columns):
        return _row(spark, h, MANN_WHITNEY, null_h, alt_h, None,
                    "Skipped: host_is_superhost or review_scores_rating is absent.", None)
    flag = lenient_flag("host_is_superhost")
    side = F.when(flag, 1).when(~flag, 2)
    result = mann_whitney(master, "review_scores_rating", side)
    return _row(spark, h, MANN_WHITNEY, null_h, alt_h, result,
                "Skipped: fewer than two values in a group.",
                lambda r: _significance(r, "superhost status goes with different guest ratings"))


def neighbourhood_availability_test(spark: SparkSession, master: DataFrame, min_size: int = 30) -> DataFrame:
    """H3: annual availability across neighbourhoods with enough listings."""
    h = "H3: Neighbourhoods differ in how many days a year listings are open"
    null_h = "All neighbourhoods share one distribution of availability_365."
    alt_h = "At least one neighbourhood's distribution of availability_365 differs."
    if not {"neighbourhood_cleansed", "availability_365"} <= set(master.columns):
        return _row(spark, h, KRUSKAL_WALLIS, null_h, alt_h, None,
                    "Skipped: neighbourhood_cleansed or availability_365 is absent.", None)
    result = kruskal_wallis(master, "availability_365", "neighbourhood_cleansed", min_size)
    return _row(spark, h, KRUSKAL_WALLIS, null_h, alt_h, result,
                f"Skipped: fewer than two neighbourhoods with at least {min_size} listings.",
                lambda r: _significance(r, "availability depends on the neighbourhood"))


def weekend_availability_test(spark: SparkSession, clean_calendar: DataFrame) -> DataFrame:
    """H4: weekend nights against weekday nights on the open-for-booking flag."""
    h = "H4: Weekend nights are open for booking at a different rate"
    null_h = "Weekend and weekday nights are equally likely to be open for booking."
    alt_h = "Weekend and weekday nights differ in how often they are open for booking."
    if not {"available_bool", "is_weekend"} <= set(clean_calendar.columns):
        return _row(spark, h, MANN_WHITNEY, null_h, alt_h, None,
                    "Skipped: available_bool or is_weekend is absent.", None)
    value = F.when(F.col("available_bool"), 1).when(~F.col("available_bool"), 0)
    side = F.when(F.col("is_weekend"), 1).otherwise(2)
    result = mann_whitney(clean_calendar, value, side)
    return _row(spark, h, MANN_WHITNEY, null_h, alt_h, result,
                "Skipped: fewer than two nights in a group.",
                lambda r: _significance(r, "weekend nights are booked at a different rate than weekday nights"))


def hypothesis_summary(spark: SparkSession, master: DataFrame, clean_calendar: DataFrame) -> DataFrame:
    parts = [
        room_type_availability_test(spark, master),
        superhost_rating_test(spark, master),
        neighbourhood_availability_test(spark, master),
        weekend_availability_test(spark, clean_calendar),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.coalesce(1)
