"""Models that impute missing values in one day's catalogue and cluster its breeds by size."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studbook.functions.hashing import fingerprint
from studbook.functions.numbers import finite_or_null
from studbook.functions.statistics import intercept, slope, has_multiple_values
from studbook.functions.text import extract_words
from studbook.operators.convergence import MAX_PASSES, NotConvergedError
from studbook.operators.kmeans import refine_clusters
from studbook.operators.naive_bayes import predict_labels
from studbook.operators.rows import drop_null_rows
from studbook.plans.marts import HEIGHT, LIFE_SPAN, WEIGHT
from studbook.plans.staging import WEIGHT_CLASSES, trait_list
from studbook.session import checkpointed

# Breeds whose id is a multiple of this are held out for testing, so the split is stable across days.
TEST_SPLIT_MODULUS = 5

# Allocate this many hash buckets per distinct token to keep collisions rare. The cap limits task
# memory; once it is reached, collisions become more frequent, but no token is dropped.
FEATURES_PER_TOKEN = 16
MAX_FEATURES = 2**20

# L2 penalty: shrinks each coefficient as much as this many training rows with no effect would.
RIDGE_PENALTY = 30.0

# Lower bound, median and upper bound of a measure. Outliers are treated as data entry errors.
SCALING_QUANTILES = [0.002, 0.5, 0.998]

# K-means converges when every centroid is within this many standard deviations of its cluster mean.
CENTROID_TOLERANCE = 0.01


def labelled_breeds(staged: DataFrame, label: Column, **features: Column) -> DataFrame:
    """Return ``breed_id``, ``actual``, ``features`` and ``split_name`` per non-conflicting id."""
    row_hash = fingerprint(*staged.drop("source_file").columns)
    example = F.struct(
        label.alias("actual"), *(c.alias(name) for name, c in features.items())
    )
    split_name = (
        F.when(F.isnull("actual"), "unlabelled")
        .when(F.col("breed_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return checkpointed(
        drop_null_rows(staged, "breed_id")
        .groupBy("breed_id")
        .agg(
            F.any_value(example).alias("example"),
            has_multiple_values(row_hash).alias("in_conflict"),
        )
        .filter(~F.col("in_conflict"))
        .select("breed_id", "example.*")
        .withColumn("split_name", split_name)
    )


def _filter_split(breeds: DataFrame, split_name: str) -> DataFrame:
    return breeds.filter(F.col("split_name") == split_name)


def _build_hashing_tf(training: DataFrame) -> HashingTF:
    """Build a ``HashingTF`` that maps the ``tokens`` array to ``token_counts``."""
    n_tokens = training.select(F.explode("tokens")).distinct().count()
    n_features = min(MAX_FEATURES, FEATURES_PER_TOKEN * (n_tokens + 1))
    return HashingTF(
        numFeatures=n_features, inputCol="tokens", outputCol="token_counts"
    )


def life_span_predictions(staged: DataFrame) -> DataFrame:
    """Return ``labelled_breeds`` with ``predicted`` and ``baseline`` life spans.

    The model is a ridge regression on size, group and traits. The baseline is a least-squares fit
    on height.
    """
    group_token = F.concat(
        F.lit("group:"), F.array_join(extract_words("breed_group"), " ")
    )
    breeds = labelled_breeds(
        staged,
        F.col(LIFE_SPAN),
        height=finite_or_null(F.col(HEIGHT)),
        bulk=finite_or_null(F.cbrt(WEIGHT)),
        tokens=_union_arrays(F.array(group_token), trait_list()),
    )
    training = _filter_split(breeds, "train")
    label_with_height = F.when(F.isnotnull("height"), F.col("actual"))
    stats = training.agg(
        F.count("*").alias("n"),
        F.avg("actual").alias("mean"),
        slope("height", label_with_height).alias("slope"),
        intercept("height", label_with_height).alias("intercept"),
        *(
            F.percentile_approx(c, SCALING_QUANTILES).alias(c)
            for c in ("height", "bulk", "actual")
        ),
    ).first()
    linear_fit = F.lit(stats.intercept) + F.lit(stats.slope) * F.col("height")
    breeds = breeds.withColumn("baseline", F.coalesce(linear_fit, F.lit(stats.mean)))
    if not stats.n:
        return breeds.withColumn("predicted", F.col("baseline"))

    size_features = _size_features(
        _scale_size("height", stats.height), _scale_size("bulk", stats.bulk)
    )
    hashed = _build_hashing_tf(training).transform(breeds)
    assembler = VectorAssembler(
        inputCols=[*size_features, "token_counts"], outputCol="features"
    )
    examples = assembler.transform(hashed.withColumns(size_features))
    train_examples = _filter_split(examples, "train").withColumn(
        "label", _winsorize("actual", stats.actual)
    )
    ridge = LinearRegression(
        predictionCol="predicted",
        regParam=RIDGE_PENALTY / stats.n,
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_PASSES,
    )
    model = ridge.fit(checkpointed(train_examples.select("features", "label")))
    if model.summary.totalIterations >= MAX_PASSES:
        raise NotConvergedError("life spans")
    return model.transform(examples)


def _winsorize(column: str, quantiles: list[float]) -> Column:
    low, _, high = quantiles
    return F.when(
        F.isnotnull(column), F.greatest(F.least(column, F.lit(high)), F.lit(low))
    )


def _scale_size(column: str, quantiles: list[float] | None) -> Column:
    """Winsorize a size to the training quantiles, centre it and scale it to a range of ten units."""
    if not quantiles or quantiles[0] == quantiles[2]:
        return F.lit(None).cast("double")
    low, median, high = quantiles
    return 10 * (_winsorize(column, quantiles) - median) / (high - low)


def _size_features(height: Column, bulk: Column) -> dict[str, Column]:
    """Impute each size from the other and add their gap, which indicates a unit error if large."""
    return {
        "by_height": F.coalesce(height, bulk, F.lit(0.0)),
        "by_bulk": F.coalesce(bulk, height, F.lit(0.0)),
        "size_gap": F.greatest(bulk - height - 2, F.lit(0.0)),
    }


def breed_group_predictions(staged: DataFrame) -> DataFrame:
    """Return ``labelled_breeds`` with ``predicted`` and ``baseline`` breed groups.

    The model is naive Bayes on traits, name and description words, and log-scale buckets of size
    and life span. The baseline is the majority class.
    """

    def prefix_tokens(prefix: str, tokens: Column) -> Column:
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    def bucketize(measure: str, bins_per_doubling: int) -> Column:
        return prefix_tokens(
            measure,
            F.array(F.floor(F.log2(measure) * bins_per_doubling).cast("string")),
        )

    feature_tokens = _union_arrays(
        trait_list(),
        prefix_tokens("name", extract_words("breed_name")),
        prefix_tokens("text", extract_words("description")),
        bucketize(WEIGHT, 2),
        bucketize(HEIGHT, 4),
        bucketize(LIFE_SPAN, 6),
    )
    breeds = labelled_breeds(staged, F.lower("breed_group"), clues=feature_tokens)
    training = _filter_split(breeds, "train")
    majority_class = (
        training.groupBy("actual").count().orderBy(F.desc("count"), "actual").first()
    )
    baseline = F.lit(majority_class and majority_class.actual).cast("string")
    predictions = predict_labels(
        training.select("actual", "clues").toDF("label", "tokens"),
        breeds.select("breed_id", "clues").toDF("id", "tokens"),
    )
    return breeds.join(
        predictions.toDF("breed_id", "predicted"), "breed_id", "left"
    ).withColumns(
        {"baseline": baseline, "predicted": F.coalesce("predicted", baseline)}
    )


def _union_arrays(*arrays: Column) -> Column:
    """Return the distinct non-null elements of the arrays, ignoring null arrays."""
    return F.array_distinct(
        F.array_compact(F.flatten(F.array_compact(F.array(*arrays))))
    )


def regression_score(predictions: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and its baseline."""
    errors = (
        F.sqrt(F.avg((F.col(c) - F.col("actual")) ** 2))
        for c in ("predicted", "baseline")
    )
    return _aggregate_test_errors(predictions, "root_mean_squared_error", *errors)


def classification_score(predictions: DataFrame) -> DataFrame:
    """Return one row with the test error rate of the model and its baseline."""
    errors = (
        F.avg((F.col(c) != F.col("actual")).cast("int"))
        for c in ("predicted", "baseline")
    )
    return _aggregate_test_errors(predictions, "error_rate", *errors)


def _aggregate_test_errors(
    predictions: DataFrame, metric: str, model_error: Column, baseline_error: Column
) -> DataFrame:
    return _filter_split(predictions, "test").agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("n_test"),
        model_error.alias("model_error"),
        baseline_error.alias("baseline_error"),
    )


def cluster_size_classes(staged: DataFrame) -> DataFrame:
    """Assign a ``size_class`` by k-means to every breed that has a weight and a height.

    The features are log weight and height, each scaled to unit variance. Clusters are initialized
    from the weight classes, so the within-cluster variance is no higher than theirs.
    """
    breeds = staged.select("breed_id", WEIGHT, HEIGHT, "weight_class")
    breeds = checkpointed(drop_null_rows(breeds, WEIGHT, HEIGHT))
    features = {
        "x": finite_or_null(F.log1p(WEIGHT)),
        "y": finite_or_null(F.col(HEIGHT)),
    }
    points = checkpointed(breeds.groupBy(WEIGHT, HEIGHT, "weight_class").count())

    stddev_aggs = (
        F.when(has_multiple_values(c), finite_or_null(F.stddev_pop(c)))
        for c in features.values()
    )
    stddevs = breeds.agg(*stddev_aggs).first()
    scaled = {
        name: features[name] / (stddev or 1.0)
        for name, stddev in zip(features, stddevs)
    }
    size_class = refine_clusters(
        drop_null_rows(points.withColumns(scaled), *scaled),
        start=F.col("weight_class"),
        k=len(WEIGHT_CLASSES.labels),
        tolerance=CENTROID_TOLERANCE,
    )
    return breeds.withColumns(scaled).select(
        *breeds.columns, size_class.alias("size_class")
    )
