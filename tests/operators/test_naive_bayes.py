import math
import random
from collections import Counter

import pytest

from studbook.operators import naive_bayes
from studbook.operators.naive_bayes import PRIOR_TOKENS, predict_labels
from studbook.operators.rows import create_local_df
from tests.comparing import collect_sorted_rows, shuffled_rows


def predictions(spark, training: list[tuple], examples: list[tuple]):
    return predict_labels(
        create_local_df(spark, training, "label string, tokens array<string>"),
        create_local_df(spark, examples, "id long, tokens array<string>"),
    )


def reference_predict_label(training: list[tuple], tokens: list[str]) -> str:
    corpus_counts = Counter(token for _, row_tokens in training for token in row_tokens)
    scores = {}
    for label, n_rows in sorted(Counter(label for label, _ in training).items()):
        token_counts = Counter(
            token
            for row_label, row_tokens in training
            if row_label == label
            for token in row_tokens
        )
        if token_counts.keys() & tokens:
            smoothed = [
                token_counts[t]
                + PRIOR_TOKENS * corpus_counts[t] / corpus_counts.total()
                for t in tokens
            ]
            likelihoods = [
                n / (token_counts.total() + PRIOR_TOKENS) for n in smoothed if n
            ]
            scores[label] = round(math.log(n_rows) + sum(map(math.log, likelihoods)), 9)
    return max(scores, key=scores.get)


@pytest.mark.parametrize("n_shared", [1, 250, 10**6])
def test_predictions_are_independent_of_shared_weight_limit(
    spark, monkeypatch, n_shared
):
    monkeypatch.setattr(naive_bayes, "MAX_SHARED_WEIGHTS", n_shared)
    monkeypatch.setattr(naive_bayes, "SCORES_AT_A_TIME", 50)
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(40)]
    sampling_weights = [1 / (n + 1) for n in range(40)]
    training = [
        (rng.choice("abcdé"), rng.choices(vocabulary, sampling_weights, k=5))
        for _ in range(90)
    ]
    training += [("z", ["tie"]), ("y", ["tie"])]
    examples = list(enumerate([*tokens, "new"] for _, tokens in training))
    result_df = predictions(
        spark, training, [*examples, (-1, ["new"]), (-2, []), (-3, None)]
    )
    assert collect_sorted_rows(result_df) == [
        (n, reference_predict_label(training, tokens)) for n, tokens in examples
    ]


def test_common_tokens_do_not_shuffle_a_row_per_example_and_label(spark, large_lookups):
    training = [(f"label {n}", ["a", "dog", f"w{n}"]) for n in range(50)]
    examples = [(n, ["a", "dog", f"w{n % 50}"]) for n in range(1000)]
    assert shuffled_rows(predictions(spark, training, examples)) <= 3 * len(examples)
