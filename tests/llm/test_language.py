"""Language identification tests using synthetic languages, each with its own alphabet."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from studbook.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from studbook.llm.queries import predicted_languages, read_documents
from studbook.operators.rows import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_numbered_documents,
    random_words,
    with_clashing_columns,
)

LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "el": "αβγδεζηθ", "zh": "犬猫山川日月"}
RNG = random.Random(0)


def random_text(lang: str, n_words: int = 30) -> str:
    return " ".join(random_words(RNG, n_words, LETTERS[lang]))


def make_labelled_texts(spark, rows: list[tuple]):
    return create_local_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(lang)) for lang in ["aa"] * 300 + ["bb", "el", "zh"] * 20
    ]
    rows += [(None, "abc"), ("aa", None), ("no letters", "123"), ("no text", None)]
    return train_language_model(
        make_labelled_texts(spark, rows), max_documents=120, n_landmarks=48
    )


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    training_rows = [(lang, random_text(lang, 8)) for lang in ["aa", "bb"] * 6]
    texts = [
        random_text("aa", n) + " " + random_text("bb", 8 - n) for n in (1, 2, 6, 7)
    ]

    def char_ngrams(text: str) -> set[str]:
        padded = f" {text} "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        }

    def kernel_matrix(input_texts: list[str]) -> np.ndarray:
        pairs = [
            [(char_ngrams(a), char_ngrams(b)) for _, b in training_rows]
            for a in input_texts
        ]
        return np.array(
            [[len(a & b) / np.sqrt(len(a) * len(b)) for a, b in row] for row in pairs]
        )

    targets = np.array([[lang == "aa", lang == "bb"] for lang, _ in training_rows])
    dual_coefs = np.linalg.solve(
        kernel_matrix([text for _, text in training_rows]) + 0.1 * np.eye(12), targets
    )
    class_scores = (kernel_matrix(texts) @ dual_coefs).clip(min=0)

    model = train_language_model(make_labelled_texts(spark, training_rows), ridge=0.1)
    predictions = (
        identify_languages(make_numbered_documents(spark, texts), model)
        .orderBy("doc_id")
        .toPandas()
    )
    assert list(predictions.lang_pred) == [
        ("aa", "bb")[best] for best in class_scores.argmax(axis=1)
    ]
    # The scores differ only because of a few n-gram hash collisions.
    assert list(predictions.score) == pytest.approx(
        class_scores.max(axis=1) / class_scores.sum(axis=1), abs=0.03
    )


def test_learns_rare_languages_and_predicts_from_full_text(spark, model):
    cases = {random_text(lang, 12): lang for lang in list(LETTERS) * 10}
    cases |= {
        random_text("el").upper(): "el",
        random_text("el", 5000) + " " + random_text("aa", 200_000): "aa",
    }
    predictions = identify_languages(make_numbered_documents(spark, cases), model)
    assert collect_sorted_rows(predictions, "doc_id", "lang_pred") == list(
        enumerate(cases.values())
    )
    assert model.languages == tuple(LETTERS)


def test_filter_drops_low_confidence_texts_and_unselected_languages(spark, model):
    mixed_text = " ".join(random_text(lang, 2000) for lang in LETTERS)
    predictions = identify_languages(
        make_numbered_documents(
            spark, [random_text("aa"), random_text("el"), mixed_text, "?"]
        ),
        model,
    )
    assert collect_sorted_rows(filter_by_language(predictions), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(filter_by_language(predictions, ["el"]), "doc_id") == [
        (1,)
    ]


def test_filter_drops_texts_in_unseen_script(spark, model):
    cyrillic_text = " ".join(random_words(RNG, 200, "абвгдежз"))
    texts = [
        cyrillic_text,
        f"{cyrillic_text} {random_text('aa', 20)}",
        f"{random_text('aa', 200)} {cyrillic_text[:40]}",
    ]
    predictions = identify_languages(make_numbered_documents(spark, texts), model)
    scores = [score for _, score in collect_sorted_rows(predictions, "doc_id", "score")]
    assert scores[0] == 0 and scores[1] < 0.15 and scores[2] > 0.8
    assert collect_sorted_rows(filter_by_language(predictions), "doc_id") == [(2,)]


def test_handles_edge_case_rows(spark, model):
    rows = [(None, None), (1, ""), (2, " 12 \n😀!"), (3, "α"), (3, "α")]
    predictions = identify_languages(
        with_clashing_columns(make_documents(spark, rows).coalesce(1)), model
    )
    predicted_labels = [
        lang for _, lang in collect_sorted_rows(predictions, "doc_id", "lang_pred")
    ]
    assert predicted_labels == ["und", "und", "el", "el", "und"]
    assert all(
        0 <= row.score <= (row.lang_pred != "und") for row in predictions.collect()
    )
    assert_extra_columns_preserved(predictions, "lang_pred", "score")
    assert identify_languages(make_documents(spark, []), model).isEmpty()
    assert (
        identify_languages(make_numbered_documents(spark, [""]), model)
        .first()
        .lang_pred
        == "und"
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0)), ([("aa", "a")] * 3, ("aa", 1))]
)
def test_trains_on_zero_or_one_language(spark, rows, verdict):
    model = train_language_model(make_labelled_texts(spark, rows))
    predictions = identify_languages(make_numbered_documents(spark, ["abc"]), model)
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [verdict]


def test_held_out_documents_are_identified_without_their_labels(
    spark, corpus_dir, tmp_path
):
    docs = read_documents(spark, corpus_dir)
    true_labels = dict(collect_sorted_rows(docs, "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out_ids), "hidden").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    predictions = predicted_languages(spark, str(tmp_path)).collect()
    held_out_rows = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(true_labels)
        and sorted(row.doc_id for row in held_out_rows) == held_out_ids
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.99
    )
