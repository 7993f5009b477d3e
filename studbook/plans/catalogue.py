"""Reports on a single catalogue snapshot: groups, countries, outliers and duplicate breeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.statistics import pearson
from studbook.operators.components import cluster_by_shared_keys
from studbook.operators.distributions import exact_median, spearman
from studbook.operators.edit_distance import find_one_edit_pairs
from studbook.operators.huber import fit_huber_line
from studbook.operators.joins import join_lookup
from studbook.operators.ranking import rank_by
from studbook.operators.rows import drop_null_rows, create_local_df
from studbook.operators.sampling import stratified_sample
from studbook.plans.marts import HEIGHT, LIFE_SPAN, WEIGHT, height_lifespan_trend
from studbook.plans.staging import WEIGHT_CLASSES
from studbook.session import checkpointed

MEASURE_PAIRS = [(HEIGHT, LIFE_SPAN), (WEIGHT, LIFE_SPAN), (HEIGHT, WEIGHT)]

# An RMSE below this is floating-point noise around a perfect fit.
MIN_SPREAD_YEARS = 1e-9


def group_class_crosstab(staged: DataFrame) -> DataFrame:
    """Cross-tabulate breed groups by weight class.

    ``main_class`` is the most frequent class, with ties going to the lighter one.
    """
    labels_by_column = {f"n_{label.lower()}": label for label in WEIGHT_CLASSES.labels}
    counts = staged.groupBy("breed_group").agg(
        *(
            F.count_if(F.col("weight_class") == label).alias(c)
            for c, label in labels_by_column.items()
        ),
        F.count_if(F.isnull("weight_class")).alias("n_unclassified"),
        F.count("*").alias("n_breeds"),
    )
    max_count = F.nullifzero(F.greatest(*labels_by_column))
    main_class = F.coalesce(
        *(F.when(F.col(c) == max_count, label) for c, label in labels_by_column.items())
    )
    return counts.withColumn("main_class", main_class)


def country_group_rollup(staged: DataFrame) -> DataFrame:
    """Roll up counts, mean weight and exact median life span by country and breed group."""
    group_cols = ["grain", "country_code", "breed_group"]
    null_key = F.lit(None).cast("string")
    grains = F.stack(
        F.lit(3),
        *(F.lit("country_group"), "country_code", "breed_group"),
        *(F.lit("country"), "country_code", null_key),
        *(F.lit("total"), null_key, null_key),
    )
    breeds = checkpointed(staged.select(*group_cols[1:], "breed_id", WEIGHT, LIFE_SPAN))
    expanded = breeds.select(grains.alias(*group_cols), "breed_id", WEIGHT, LIFE_SPAN)
    totals = expanded.groupBy(*group_cols).agg(
        F.count("*").alias("n_records"),
        F.count_distinct("breed_id").alias("n_breeds"),
        F.avg(WEIGHT).alias("avg_weight_kg"),
    )
    medians = exact_median(expanded, group_cols, LIFE_SPAN, "median_life_span_years")
    return join_lookup(totals, medians, group_cols, "left")


def longest_lived_per_country(staged: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each country's breeds up to ``max_rank`` by life span, with years above its mean."""
    columns = ["country_code", "breed_id", "breed_name", LIFE_SPAN]
    breeds = checkpointed(
        drop_null_rows(staged.select(*columns), "country_code", LIFE_SPAN)
    )
    top_breeds = rank_by(breeds, LIFE_SPAN, "country_rank", ["country_code"], max_rank)
    means = breeds.groupBy("country_code").agg(F.avg(LIFE_SPAN).alias("mean"))
    years_above_mean = (F.col(LIFE_SPAN) - F.col("mean")).alias("years_above_mean")
    return join_lookup(top_breeds, means, ["country_code"]).select(
        *columns, "country_rank", years_above_mean
    )


def measure_correlations(staged: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each pair in ``MEASURE_PAIRS``."""
    group_cols = ["measure_a", "measure_b"]
    stack_args = [arg for a, b in MEASURE_PAIRS for arg in (F.lit(a), F.lit(b), a, b)]
    stacked_pairs = F.stack(F.lit(len(MEASURE_PAIRS)), *stack_args).alias(
        *group_cols, "x", "y"
    )
    measures = checkpointed(staged.select(HEIGHT, WEIGHT, LIFE_SPAN))
    pairs = drop_null_rows(measures.select(stacked_pairs), "x", "y")
    pearson_stats = pairs.groupBy(*group_cols).agg(
        F.count("*").alias("n_breeds"), pearson("x", "y").alias("pearson_r")
    )
    return (
        create_local_df(
            staged.sparkSession, MEASURE_PAIRS, "measure_a string, measure_b string"
        )
        .join(pearson_stats, group_cols, "left")
        .join(spearman(pairs, group_cols, "x", "y"), group_cols, "left")
        .fillna(0, ["n_breeds"])
    )


def life_span_outliers(points: DataFrame, max_z_score: float = 3.0) -> DataFrame:
    """Return the points more than ``max_z_score`` times the RMSE from the least-squares line."""
    points = checkpointed(points)
    fit = height_lifespan_trend(points).first()
    predicted = F.lit(fit.intercept) + F.lit(fit.slope) * F.col(HEIGHT)
    residual = F.col(LIFE_SPAN) - predicted
    rmse = F.sqrt(F.avg(residual * residual))
    valid_rmse = points.agg(F.when(rmse >= MIN_SPREAD_YEARS, rmse)).scalar()
    scored = points.withColumns(
        {"expected_years": predicted, "z_score": residual / valid_rmse}
    )
    return scored.filter(F.abs("z_score") > max_z_score)


def fit_robust_trend(points: DataFrame, delta_years: float = 1.5) -> DataFrame:
    """Fit a Huber regression of life span on height and return the result as a single row."""
    fit = fit_huber_line(points, HEIGHT, LIFE_SPAN, delta_years)
    schema = "n_breeds bigint, slope double, intercept double, mean_loss double"
    return create_local_df(points.sparkSession, [fit], schema)


def sample_scatter_points(
    staged: DataFrame, n_per_class: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``n_per_class`` points per weight class, with inverse probability weights."""
    points = staged.select("breed_id", "breed_name", "weight_class", HEIGHT, LIFE_SPAN)
    valid_points = drop_null_rows(points, HEIGHT, LIFE_SPAN)
    return stratified_sample(valid_points, ["weight_class"], n_per_class, seed)


def find_near_duplicate_names(staged: DataFrame) -> DataFrame:
    """Return pairs of lower-cased names at edit distance 1, with each name's record count."""
    named_breeds = drop_null_rows(staged, "breed_name")
    name_counts = checkpointed(
        named_breeds.groupBy(F.lower("breed_name").alias("name")).count()
    )
    return find_one_edit_pairs(name_counts, "name").select(
        F.col("first.name").alias("name_a"),
        F.col("second.name").alias("name_b"),
        F.col("first.count").alias("n_records_a"),
        F.col("second.count").alias("n_records_b"),
    )


def find_alias_clusters(staged: DataFrame) -> DataFrame:
    """Cluster breed IDs into connected components linked by shared names, codes or images."""

    def match_key(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    match_keys = F.array(
        match_key("name", F.lower("breed_name")),
        match_key("name", F.lower("alt_breed_name")),
        match_key("code", F.col("alt_breed_code")),
        match_key("picture", F.col("breed_image_id")),
    )
    with_match_keys = staged.select(
        "breed_id", F.array_distinct(match_keys).alias("links")
    )
    breeds = checkpointed(drop_null_rows(with_match_keys, "breed_id"))
    breed_keys = drop_null_rows(breeds.select("breed_id", F.inline("links")), "value")
    clusters = cluster_by_shared_keys(breed_keys, "breed_id", ["kind", "value"])
    return (
        breeds.select("breed_id")
        .distinct()
        .join(clusters, "breed_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "breed_id"))
        .fillna(1, ["cluster_size"])
    )
