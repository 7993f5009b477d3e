"""Language identification with a string kernel (Ionescu, Popescu and Cahill, EMNLP 2014).

The blended-spectrum presence kernel counts the character n-grams of several lengths that two
passages share, normalised so that self-similarity is 1. One kernel ridge regression per language
is fitted in the span of a few landmark passages (the Nyström method).

Each passage is a binary row over hashed n-grams, so the kernel is a matrix product. Scores are
``passages @ landmarks.T @ coefficients``; the last two factors are multiplied once, after training.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studbook.llm.batches import (
    Batches,
    sizes_to_offsets,
    broadcast_model,
    map_chunks,
    concat_ranges,
)
from studbook.llm.columns import text_or_empty, unique_column_name
from studbook.llm.sampling import sample_distinct

UNDETERMINED = "und"

SAMPLE_DOCUMENTS = 4000
N_LANDMARKS = 256
RIDGE = 0.05
MIN_SCORE = 0.5

# N-gram presence gets less informative as a text grows, so texts are scored in passages this long.
PASSAGE_CHARS = 4096

# Unicode allocates most scripts in whole blocks of this many code points.
_BLOCK_SIZE = 128

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 15
_PASSAGES_PER_BATCH = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier: labels, per-language n-gram slot weights and known Unicode blocks."""

    languages: tuple[str, ...]
    weights: np.ndarray
    blocks: tuple[int, ...]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict ``lang`` and ``score`` for each text, weighting its passages by length."""
        raw_scores = np.zeros((len(texts), 1 + len(self.languages)))
        for text_idx, sizes, presence, norms in _iter_passage_batches(texts):
            np.add.at(
                raw_scores[:, 1:],
                text_idx,
                (presence @ self.weights) * (sizes / norms)[:, None],
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.zeros(len(texts), int)
        if self.languages:
            best_idx[has_letter] = 1 + raw_scores[has_letter, 1:].argmax(axis=1)
        clipped = raw_scores.clip(min=0)
        scores = clipped[np.arange(len(texts)), best_idx] / clipped.sum(axis=1).clip(
            min=1e-12
        )
        scores *= 1 - self._foreign_shares(texts)
        labels = pa.array([UNDETERMINED, *self.languages]).take(best_idx)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])

    def _foreign_shares(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's letters from Unicode blocks unknown to the model."""
        known_ranges = "".join(
            rf"\x{{{start:x}}}-\x{{{start + _BLOCK_SIZE - 1:x}}}"
            for start in self.blocks
        )
        ratios = (
            pc.count_substring_regex(texts, rf"[^\PL{known_ranges}]")
            .to_numpy()
            .astype(float)
        )
        nonzero_idx = np.flatnonzero(ratios)
        ratios[nonzero_idx] /= pc.count_substring_regex(
            texts.take(nonzero_idx), r"\pL"
        ).to_numpy()
        return ratios


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    n_landmarks: int = N_LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a classifier on ``text`` and ``lang``, ignoring rows with a null or with no letters.

    Training uses at most ``max_documents`` distinct full texts and ``n_landmarks`` landmarks,
    split evenly across languages with at least one per language. Executors sum the normal
    equations, so the driver collects only the landmarks and one landmark-by-landmark matrix.
    """
    examples = labelled_docs.select("lang", "text").filter(F.isnotnull("lang"))
    sample = sample_distinct(
        examples, max_documents, F.col("text").rlike(r"\p{L}"), "lang"
    )
    n_languages = sample.filter(F.col("place") == 1).count()

    # Landmarks are only reference points, so one passage per text is enough.
    landmark_docs = sample.filter(
        F.col("place") <= max(1, n_landmarks // max(1, n_languages))
    )
    landmarks = sorted(
        landmark_docs.select(
            "lang", F.left("text", F.lit(PASSAGE_CHARS // 2))
        ).collect()
    )
    languages = tuple(sorted({lang for lang, _ in landmarks}))
    weights = np.zeros((2**_SLOT_BITS, len(languages)), np.float32)
    if languages:
        basis = _NystromFeatures([text for _, text in landmarks])
        gram, moments = _compute_normal_equations(sample, basis, languages)
        coefficients = np.linalg.solve(gram + ridge * np.eye(len(gram)), moments)
        weights[basis.slots] = basis.fold(coefficients)
    seen_chars = {char for _, text in landmarks for char in text + text.swapcase()}
    blocks = {
        ord(char) // _BLOCK_SIZE * _BLOCK_SIZE for char in seen_chars if char.isalpha()
    }
    return LanguageModel(languages, weights, tuple(sorted(blocks)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its fraction (0 to 1) of all positive language scores.

    The score is scaled down, as far as 0, by the fraction of letters in unknown scripts.

    Predictions depend only on the full ``text``, so duplicate rows get the same result. Ties are
    broken alphabetically by language. The result is ``und`` with score 0 if the text is null or
    has no letters, or if the model had no training data. Other columns are preserved unless they
    share a name with an output column. Empty input produces empty output.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    prediction = map_chunks(
        lambda texts: model_bc.value.predict(texts),
        text_or_empty(),
        "lang string, score double",
    )
    temp_col = unique_column_name(docs, "verdict")
    output_cols = {"lang_pred": F.col(temp_col).lang, "score": F.col(temp_col).score}
    return docs.withColumn(temp_col, prediction).withColumns(output_cols).drop(temp_col)


def filter_by_language(
    predictions: DataFrame,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows in ``languages`` (default: any known one) that score at least ``min_score``."""
    lang_pred = F.col("lang_pred")
    is_allowed = (
        lang_pred != UNDETERMINED if languages is None else lang_pred.isin(*languages)
    )
    return predictions.filter(is_allowed & (F.col("score") >= min_score))


def _iter_passage_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of passages as (source text indices, lengths, presence rows, row norms)."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lengths = np.array([len(text) for text in padded], int)
    n_passages = -(-lengths // PASSAGE_CHARS)
    text_idx = np.repeat(np.arange(len(padded)), n_passages)
    passage_idx = concat_ranges(np.zeros_like(n_passages), n_passages)
    sizes = (lengths[text_idx] + passage_idx) // n_passages[text_idx]
    offsets = sizes_to_offsets(sizes)
    for start in range(0, len(sizes), _PASSAGES_PER_BATCH):
        batch = slice(start, min(start + _PASSAGES_PER_BATCH, len(sizes)))
        presence = _build_ngram_presence(
            code_points[offsets[batch.start] : offsets[batch.stop]], sizes[batch]
        )
        norms = np.sqrt([np.count_nonzero(row) for row in presence])
        yield text_idx[batch], sizes[batch], presence.astype(np.float32), norms


def _build_ngram_presence(code_points: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a boolean matrix of the n-gram hash slots present in each consecutive passage."""
    n_cells = len(sizes) << _SLOT_BITS
    cells = np.zeros(n_cells + 1, bool)
    row_starts = np.repeat(np.arange(0, n_cells, 2**_SLOT_BITS, dtype=np.uint32), sizes)
    passage_ends = np.cumsum(sizes)[:-1]
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        cell_idx = (hashes >> np.uint32(32 - _SLOT_BITS)) + row_starts[: len(hashes)]
        # N-grams that cross a passage boundary go to a sentinel cell, which is discarded.
        crossing_idx = (passage_ends[:, None] - np.arange(1, offset + 1)).ravel()
        cell_idx[crossing_idx[(crossing_idx >= 0) & (crossing_idx < len(cell_idx))]] = (
            n_cells
        )
        cells[cell_idx.astype(np.intp)] = True
    return cells[:-1].reshape(len(sizes), -1)


class _NystromFeatures:
    """Nyström features: kernel values against the landmarks, whitened by their kernel matrix."""

    def __init__(self, texts: list[str]) -> None:
        rows = np.vstack(
            [
                presence > 0
                for _, _, presence, _ in _iter_passage_batches(pa.array(texts))
            ]
        )
        self.slots = np.flatnonzero(rows.any(axis=0))
        self._rows = rows[:, self.slots].astype(np.float32)
        self._rows /= np.sqrt(self._rows.sum(axis=1, keepdims=True))
        eigenvalues, eigenvectors = np.linalg.eigh(
            (self._rows @ self._rows.T).astype(np.float64)
        )
        above_cutoff = eigenvalues > 1e-5 * eigenvalues[-1]
        self._whitening = eigenvectors[:, above_cutoff] / np.sqrt(
            eigenvalues[above_cutoff]
        )
        self.n_features = int(above_cutoff.sum())

    def features(self, presence: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (
            presence[:, self.slots] @ self._rows.T / norms[:, None]
        ) @ self._whitening

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert feature coefficients to weights on ``slots`` that give the same scores."""
        return self._rows.T @ (self._whitening @ coefficients).astype(np.float32)


def _compute_normal_equations(
    sample: DataFrame, basis: _NystromFeatures, languages: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``X.T @ X`` and ``X.T @ Y`` for passage features X and one-vs-rest targets Y."""
    basis_bc = broadcast_model(sample.sparkSession, basis)

    def compute_partial_sums(batches: Batches) -> Batches:
        total = 0
        for batch in batches:
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            for text_idx, _, presence, norms in _iter_passage_batches(batch["text"]):
                features = basis_bc.value.features(presence, norms)
                total += features.T @ np.hstack(
                    [features, np.eye(len(languages))[labels[text_idx]]]
                )
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    n_partitions = min(32, sample.sparkSession.sparkContext.defaultParallelism)
    partials = sample.repartition(n_partitions).mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    cells = (
        partials.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    basis_bc.destroy()
    sums = cells["value"].to_numpy().reshape(basis.n_features, -1)
    return sums[:, : basis.n_features], sums[:, basis.n_features :]
