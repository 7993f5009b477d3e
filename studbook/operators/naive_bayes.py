"""Multinomial naive Bayes built on joins and aggregations, for any number of labels and tokens."""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studbook.operators.joins import broadcast_if_small, join_lookup
from studbook.session import checkpointed

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Total pseudo-count added to each label, distributed by overall token frequency. Uniform smoothing
# would let tokens that occur in every row bias predictions towards the larger classes.
PRIOR_TOKENS = 100.0

# Maximum number of weights to broadcast for the most common tokens. All others are joined.
MAX_SHARED_WEIGHTS = 2**20

# Approximate number of scores (examples times labels) that a task computes per chunk.
SCORES_AT_A_TIME = 2**16


def predict_labels(training: DataFrame, examples: DataFrame) -> DataFrame:
    """Train on ``(label, tokens)`` rows and predict the ``label`` of each ``(id, tokens)`` example.

    The model is a table of the label and token pairs that co-occur. An example is scored only for
    labels with which it shares a token, and is omitted from the result if there are none. Ties go
    to the first label in sort order.

    Common tokens occur in nearly every example and label. Their weights are therefore broadcast
    and summed locally, which avoids materialising a row per example, common token and label.
    """
    spark = examples.sparkSession
    model, n_labels = _train_model(training)
    # Token shares sum to 1, so this threshold bounds the number of common tokens times labels.
    is_common = F.col("share") >= n_labels / MAX_SHARED_WEIGHTS
    common = model.filter(is_common).select("token", "weights").toArrow()
    token_index = pa.table(
        {"token": common["token"], "token_no": np.arange(len(common))}
    )

    tokens = examples.select("id", F.explode("tokens").alias("token"))
    tokens = join_lookup(
        tokens, F.broadcast(spark.createDataFrame(token_index)), ["token"], "left"
    )
    rare = join_lookup(
        tokens.filter(F.isnull("token_no")), model.filter(~is_common), ["token"]
    )
    features = (
        tokens.filter(F.isnotnull("token_no"))
        .unionByName(rare, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count("*").alias("n"),
            F.collect_list("token_no").alias("common"),
            F.flatten(F.collect_list("weights")).alias("rare"),
        )
    )
    weights_bc = spark.sparkContext.broadcast(common["weights"].combine_chunks())
    predict = partial(
        _predict_batches, weights_bc, max(1, SCORES_AT_A_TIME // max(1, n_labels))
    )
    schema = StructType([examples.schema["id"], training.schema["label"]]).toNullable()
    return features.mapInArrow(predict, schema)


def _train_model(training: DataFrame) -> tuple[DataFrame, int]:
    """Return the model (``token``, ``share``, per-label ``weights``) and the number of labels."""
    label_tokens = training.select("label", F.explode("tokens").alias("token"))
    counts = checkpointed(label_tokens.groupBy("token", "label").count())
    share = F.sum("count") / (counts.agg(F.sum("count")).first()[0] or 1)
    vocabulary = broadcast_if_small(counts.groupBy("token").agg(share.alias("share")))
    gain = F.log1p(F.col("count") / (PRIOR_TOKENS * F.col("share"))).alias("gain")
    unseen_weight = PRIOR_TOKENS / (F.sum(F.size("tokens")) + PRIOR_TOKENS)
    labels = broadcast_if_small(
        training.groupBy("label").agg(
            F.log(F.count("*")).alias("log_prior"),
            F.log(unseen_weight).alias("log_unseen"),
        )
    )
    weights = F.collect_list(F.struct("label", "log_prior", "log_unseen", gain)).alias(
        "weights"
    )
    pairs = join_lookup(join_lookup(counts, vocabulary, ["token"]), labels, ["label"])
    return checkpointed(pairs.groupBy("token", "share").agg(weights)), labels.count()


def _predict_batches(
    shared: Broadcast, step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    weights = shared.value.flatten()
    labels, label_idx = _distinct_labels(weights)
    gains = np.zeros((len(shared.value), len(labels)))
    gains[_list_parent_indices(shared.value), label_idx] = weights.field(
        "gain"
    ).to_numpy()
    for batch in batches:
        for start in range(0, len(batch), step):
            chunk = batch.slice(start, step)
            yield pa.record_batch(
                {"id": chunk["id"], "label": _argmax_labels(chunk, labels, gains)}
            )


def _argmax_labels(
    clues: pa.RecordBatch, common_labels: pa.StructArray, common_gains: np.ndarray
) -> pa.Array:
    rare = clues["rare"].flatten()
    labels, label_idx = _distinct_labels(
        pa.concat_arrays([common_labels.cast(rare.type), rare])
    )
    common_idx, rare_idx = np.split(label_idx, [len(common_labels)])

    gains = np.zeros((len(clues), len(labels)))
    example_idx, offsets = np.unique(
        _list_parent_indices(clues["common"]), return_index=True
    )
    token_gains = common_gains[clues["common"].flatten().to_numpy()]
    gains[np.ix_(example_idx, common_idx)] = np.add.reduceat(token_gains, offsets)
    np.add.at(
        gains,
        (_list_parent_indices(clues["rare"]), rare_idx),
        rare.field("gain").to_numpy(),
    )

    # Score every in-vocabulary token as unseen, then add the gains of those seen with the label.
    baseline = np.outer(clues["n"].to_numpy(), labels.field("log_unseen").to_numpy())
    scores = np.round(labels.field("log_prior").to_numpy() + baseline + gains, 9)
    return labels.field("label").take(
        np.where(gains > 0, scores, -np.inf).argmax(axis=1)
    )


def _distinct_labels(weights: pa.StructArray) -> tuple[pa.StructArray, np.ndarray]:
    """Return one weight struct per label, sorted by label, and each input weight's label index."""
    names = pc.unique(weights.field("label"))
    ordered = pa.concat_arrays(
        [pa.nulls(names.null_count, names.type), names.drop_null().sort()]
    )
    label_idx = pc.index_in(weights.field("label"), ordered).to_numpy()
    return weights.take(np.unique(label_idx, return_index=True)[1]), label_idx


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
