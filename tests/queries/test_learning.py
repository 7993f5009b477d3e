"""Evaluate the models on held-out breeds and on small catalogues with known ground truth."""

import random

import numpy as np
import pytest

from studbook.plans import learning, temperament_types, vocabulary
from studbook.plans.staging import trait_bridge
from studbook.queries import learning as queries
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.samples import breed, make_staged_df

PREDICTORS = [learning.life_span_predictions, learning.breed_group_predictions]


def test_life_span_model_beats_height_regression_baseline(spark, data_root, warehouse):
    result_pdf = queries.predict_life_span(
        spark, str(data_root / "sf0.1"), warehouse
    ).toPandas()
    test_pdf = result_pdf[result_pdf.split_name == "test"]
    rmse = np.sqrt(((test_pdf.predicted_years - test_pdf.actual_years) ** 2).mean())
    score = warehouse.read("life_span_model_score").first()
    assert (score.n_test, score.model_error) == (len(test_pdf), pytest.approx(rmse))
    assert rmse <= 0.9 * score.baseline_error
    assert (
        np.isfinite(result_pdf.predicted_years).all() and result_pdf.breed_id.is_unique
    )


def test_breed_group_model_beats_majority_class_baseline(spark, data_root, warehouse):
    result_pdf = queries.predict_breed_group(
        spark, str(data_root / "sf0.01"), warehouse
    ).toPandas()
    train_pdf, test_pdf = (
        result_pdf[result_pdf.split_name == name] for name in ("train", "test")
    )
    model_error = (test_pdf.predicted_group != test_pdf.actual_group).mean()
    baseline_error = (test_pdf.actual_group != train_pdf.actual_group.mode()[0]).mean()
    score = warehouse.read("breed_group_model_score").first()
    assert (score.model_error, score.baseline_error) == pytest.approx(
        (model_error, baseline_error)
    )
    assert model_error <= 0.25 * baseline_error
    assert set(result_pdf.predicted_group) <= set(train_pdf.actual_group)


def test_breed_group_model_handles_high_cardinality_labels(spark):
    records = [
        breed(i, temperament=f"trait {i // 3}", breed_group=f"group {i // 3}")
        for i in range(1800)
    ]
    result_df = learning.breed_group_predictions(make_staged_df(spark, *records))
    assert collect_sorted_rows(result_df, "predicted") == collect_sorted_rows(
        result_df.where("predicted = actual"), "actual"
    )


@pytest.mark.parametrize("predict", PREDICTORS)
def test_held_out_labels_do_not_leak_into_training(spark, predict):
    label_field = (
        "life_span" if predict is learning.life_span_predictions else "breed_group"
    )

    def collect_predictions(held_out_label: str) -> list[tuple]:
        records = [
            breed(i, cm=str(20 + i), temperament="ab"[i % 2])
            | {label_field: f"{9 + i % 2}-14" if i % 5 else held_out_label}
            for i in range(-10, 30)
        ]
        return collect_sorted_rows(
            predict(make_staged_df(spark, *records)), "breed_id", "predicted"
        )

    assert_same_rows(collect_predictions("1-2"), collect_predictions("80-90"))


@pytest.mark.parametrize(
    ("predict", "only_label"), list(zip(PREDICTORS, [11.0, "spitz"]))
)
def test_trains_on_single_featureless_breed_and_excludes_conflicting_records(
    spark, predict, only_label
):
    minimal_record = {"id": "1", "life_span": "10-12", "breed_group": "Spitz"}
    records = [
        minimal_record,
        minimal_record,
        {"id": "2"},
        breed(3, "Elm"),
        breed(3, "Fir"),
        minimal_record | {"id": "5"},
    ]
    columns = ["breed_id", "split_name", "predicted"]
    assert collect_sorted_rows(predict(make_staged_df(spark, *records)), *columns) == [
        (1, "train", only_label),
        (2, "unlabelled", only_label),
        (5, "test", only_label),
    ]
    assert collect_sorted_rows(
        predict(make_staged_df(spark, records[-1])), *columns
    ) == [(5, "test", None)]


@pytest.mark.parametrize("source", ["catalogue", "odd rows"])
def test_size_clusters_converge_with_lower_inertia_than_weight_classes(
    spark, data_root, odd_data, source
):
    data_dir = data_root / "sf0.01" if source == "catalogue" else odd_data
    result_pdf = queries.learn_size_classes(spark, str(data_dir)).toPandas()
    points = result_pdf.assign(x=np.log1p(result_pdf.weight_avg_kg))[
        ["x", "height_avg_cm"]
    ]
    points /= points.std(ddof=0)
    centroids = points.groupby(result_pdf.size_class).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5] and centroids.x.is_monotonic_increasing
    )

    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(result_pdf)), result_pdf.size_class - 1
    ]
    assert (assigned_distances <= distances.min(axis=1) + 0.05).all()
    weight_class_residuals = points - points.groupby(result_pdf.weight_class).transform(
        "mean"
    )
    assert (assigned_distances**2).sum() <= (weight_class_residuals**2).sum().sum()


def test_recovers_ground_truth_temperament_types(spark):
    rng = random.Random(8)
    true_types = [[f"{kind}{i}" for i in range(5)] for kind in ("bold", "calm", "keen")]
    records = [
        breed(i, temperament=",".join(["loyal", *rng.sample(true_types[i % 3], 3)]))
        for i in range(300)
    ]
    bridge_df = trait_bridge(
        make_staged_df(spark, *records, breed(-1, temperament="one of a kind"))
    )
    result_pdf = temperament_types.type_shares(bridge_df, n_types=3).toPandas()
    assert list(result_pdf.groupby("breed_id").share.sum()) == pytest.approx([1] * 301)
    main_types_pdf = result_pdf[result_pdf.is_main_type & (result_pdf.breed_id >= 0)]
    assert len(main_types_pdf) == 300
    for row in main_types_pdf.itertuples():
        assert set(row.type_label.split(", ")) <= set(true_types[row.breed_id % 3])


def test_canonical_traits_merge_variants_but_not_similar_words_or_negations(spark):
    # The misspellings are synthetic test data.
    variant_mapping = {
        "loyall": "loyal",
        "\tloyal": "loyal",
        "very loyl": "loyal",
        "clevr": "intelligent",
    }
    variant_mapping |= {
        "oddly shy": "shy",
        "oddly sly": "sly",
        "oddly clever": "intelligent",
    }
    distinct_traits = ["not loyal", "not shy", "not sly", "camera shy", "thrifty"]
    distinct_traits += [
        text.replace("not", word)
        for text in distinct_traits[:3]
        for word in ("seldom", "rarely")
    ]
    texts = (
        ["loyal, shy, clever"] * 12
        + ["sly"] * 6
        + [*variant_mapping, *distinct_traits, "loyal, very loyl"]
    )
    bridge_df = trait_bridge(
        make_staged_df(spark, *(breed(i, temperament=t) for i, t in enumerate(texts)))
    )

    mapping = dict(
        collect_sorted_rows(
            vocabulary.canonical_traits(bridge_df), "trait_key", "canonical_trait"
        )
    )
    identity_mapping = {
        trait: trait for trait in [*distinct_traits, "loyal", "shy", "sly"]
    }
    assert mapping == variant_mapping | identity_mapping | {"clever": "intelligent"}
    expected = {
        (i, mapping[trait])
        for i, trait in collect_sorted_rows(bridge_df, "breed_id", "trait_key")
    }
    assert collect_sorted_rows(
        vocabulary.canonical_bridge(bridge_df), "breed_id", "trait_key"
    ) == sorted(expected)
