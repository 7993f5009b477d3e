from pyspark.sql import functions as F

from studbook.llm.sampling import sample_distinct
from tests.comparing import collect_sorted_rows


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = collect_sorted_rows(sample_distinct(spark.range(50_000), 100))
    assert len(sample) == 100
    assert sample == collect_sorted_rows(
        sample_distinct(spark.range(50_000).repartition(3), 100)
    )


def test_sample_includes_strata_of_duplicate_or_mostly_ineligible_rows(spark):
    strata = F.array(*map(F.lit, ["copies", "plenty", "unusable"]))
    df = spark.range(5000).select(F.explode(strata).alias("kind"), "id")
    df = df.withColumn(
        "id", F.when(F.col("kind") == "copies", 0).otherwise(F.col("id"))
    )
    is_eligible = (F.col("kind") != "unusable") | (F.col("id") < 3)
    stratum_sizes = sample_distinct(df, 30, is_eligible, "kind").groupBy("kind").count()
    assert collect_sorted_rows(stratum_sizes) == [
        ("copies", 1),
        ("plenty", 10),
        ("unusable", 3),
    ]
