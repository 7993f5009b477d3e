"""Data marts, one per business question, and the dashboard metrics derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studbook.functions.numbers import round_to
from studbook.functions.statistics import intercept, pearson, slope
from studbook.operators.joins import join_lookup
from studbook.operators.ranking import filter_max_rows, rank_by
from studbook.operators.rows import drop_null_rows
from studbook.plans.staging import RANGE_COLUMNS, WEIGHT_CLASSES

HEIGHT = "height_avg_cm"
WEIGHT = "weight_avg_kg"
LIFE_SPAN = "life_span_avg_years"

# Staged columns that the marts read.
SOURCE_COLUMNS = ["run_date", "breed_id", "breed_name", "breed_group", "weight_class"]
SOURCE_COLUMNS += [
    HEIGHT,
    WEIGHT,
    LIFE_SPAN,
    *RANGE_COLUMNS["life_span"],
    *RANGE_COLUMNS["weight.metric"],
]

# Breed columns included in the life-span ranking.
RANKED_COLUMNS = ["breed_name", "breed_group", "weight_class"]
RANKED_COLUMNS += [LIFE_SPAN, *RANGE_COLUMNS["life_span"], WEIGHT]


def weight_class_totals(staged: DataFrame) -> DataFrame:
    """Aggregate per day and weight class, including the null class. Supports streaming input."""
    return staged.groupBy("run_date", "weight_class").agg(
        F.count("*").alias("breed_count"),
        round_to(F.avg(WEIGHT), 1).alias("avg_weight_kg"),
        round_to(F.min("weight_min_kg"), 1).alias("min_weight_kg"),
        round_to(F.max("weight_max_kg"), 1).alias("max_weight_kg"),
        F.count(LIFE_SPAN).alias("breeds_with_life_span"),
        round_to(F.avg(LIFE_SPAN), 2).alias("avg_life_span_years"),
        F.min("life_span_min_years").alias("min_life_span_years"),
        F.max("life_span_max_years").alias("max_life_span_years"),
    )


def with_class_shares(totals: DataFrame) -> DataFrame:
    """Drop the null class from ``weight_class_totals`` and add a sort key and daily percentage."""
    leading_columns = ["run_date", "weight_class", "breed_count"]
    daily_total = F.sum("breed_count").over(Window.partitionBy("run_date"))
    return drop_null_rows(totals, "weight_class").select(
        "run_date",
        "weight_class",
        WEIGHT_CLASSES.ordinal_of(F.col("weight_class")).alias("weight_rank"),
        "breed_count",
        round_to(100.0 * F.col("breed_count") / daily_total, 1).alias("pct_of_breeds"),
        *totals.drop(*leading_columns).columns,
    )


def weight_distribution(staged: DataFrame) -> DataFrame:
    """Summarize one day's breeds by weight class: count, percentage, weights and life spans."""
    return with_class_shares(weight_class_totals(staged)).drop("run_date")


def longest_lived_ranking(staged: DataFrame) -> DataFrame:
    """Rank breeds within each day by life-span midpoint, excluding nulls."""
    ranked = rank_by(
        drop_null_rows(staged, LIFE_SPAN), LIFE_SPAN, "life_span_rank", ["run_date"]
    )
    return ranked.select(*RANKED_COLUMNS, "life_span_rank", "run_date")


def joint_longest_lived(staged: DataFrame) -> DataFrame:
    """Return the breeds tied for the longest life span."""
    return filter_max_rows(
        staged.select("breed_name", "breed_group", LIFE_SPAN), LIFE_SPAN
    )


def height_lifespan_pairs(staged: DataFrame) -> DataFrame:
    """Return the scatter plot points: breeds with both a height and a life span."""
    points = staged.select("breed_id", "breed_name", HEIGHT, LIFE_SPAN)
    return drop_null_rows(points, HEIGHT, LIFE_SPAN)


def height_lifespan_correlation(pairs: DataFrame) -> DataFrame:
    """Return one row with the number of points and their Pearson correlation."""
    return pairs.agg(
        F.count("*").alias("n_breeds"),
        round_to(pearson(HEIGHT, LIFE_SPAN), 3).alias("pearson_r"),
    )


def height_lifespan_trend(pairs: DataFrame) -> DataFrame:
    """Return one row with the least-squares trend line and its endpoints."""
    linear_fit = pairs.agg(
        F.count("*").alias("n_breeds"),
        slope(HEIGHT, LIFE_SPAN).alias("slope"),
        intercept(HEIGHT, LIFE_SPAN).alias("intercept"),
        F.min(HEIGHT).alias("min_height_cm"),
        F.max(HEIGHT).alias("max_height_cm"),
    )
    endpoints = {
        f"life_at_{bound}_height": F.col("intercept")
        + F.col("slope") * F.col(f"{bound}_height_cm")
        for bound in ("min", "max")
    }
    return linear_fit.withColumns(endpoints)


def headline(
    distribution: DataFrame, ranking: DataFrame, correlation: DataFrame
) -> DataFrame:
    """Combine three marts into one row: classified breed count, latest run date and correlation."""
    breed_count = distribution.agg(
        F.zeroifnull(F.sum("breed_count")).alias("classified_breeds")
    )
    summary = breed_count.withColumn(
        "run_date", ranking.agg(F.max("run_date")).scalar()
    )
    return join_lookup(summary, correlation, keys=[])
