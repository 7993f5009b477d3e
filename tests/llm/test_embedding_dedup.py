import numpy as np
import pytest

from studbook.llm.cross_polytope import (
    CrossPolytopeHasher,
    hadamard_transform,
    probes_collide,
    normalise_rows,
)
from studbook.llm.embedding_dedup import find_embedding_duplicates
from studbook.llm.queries import duplicate_embeddings
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_embeddings, min_component_ids, with_clashing_columns


def random_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalise_rows(
        noise - unit_vectors * (unit_vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    )
    columns = np.random.default_rng(0).standard_normal((16, 5))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


def test_hasher_meets_target_recall_with_few_false_positives():
    rng = np.random.default_rng(5)
    salts = np.zeros(2000, np.int64)
    hasher = CrossPolytopeHasher.tuned(64, 50_000, min_cosine=0.93, miss_rate=0.01)
    unit_vectors = normalise_rows(rng.standard_normal((2000, 64)))
    base_buckets, near_buckets = (
        hasher.buckets(vectors, salts)
        for vectors in (unit_vectors, random_vectors_at_cosine(rng, unit_vectors, 0.93))
    )

    def collision_rate(other_buckets: np.ndarray) -> float:
        return np.any(
            [
                probes_collide(base_buckets[:, t], other_buckets[:, t])
                for t in range(hasher.n_tables)
            ],
            0,
        ).mean()

    assert (
        collision_rate(near_buckets) >= 0.985
        and collision_rate(near_buckets[::-1]) <= 0.002
    )
    assert (base_buckets[:, :, 0] == near_buckets[:, :, 0]).any(axis=1).mean() < 0.9


def test_neighbour_counts_and_components_match_brute_force(spark, in_small_pieces):
    rng = np.random.default_rng(1)
    base_vectors = normalise_rows(rng.standard_normal((100, 48)))
    borderline = random_vectors_at_cosine(
        rng, base_vectors, rng.uniform(0.92, 0.94, (100, 1))
    )
    cluster = random_vectors_at_cosine(
        rng, base_vectors[[0] * 120], rng.uniform(0.95, 1, (120, 1))
    )
    chain = [base_vectors[1:2]]
    for _ in range(20):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.94))
    vectors = np.vstack(
        [base_vectors, 7 * borderline, cluster, cluster[[0] * 30], *chain]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = min_component_ids(ids, zip(*adjacency.nonzero()))
    expected = [
        (i, n - 1, c, i == c) for i, n, c in zip(ids, adjacency.sum(axis=1), components)
    ]
    embeddings = make_embeddings(spark, zip(ids, vectors.tolist(), labels.tolist()))
    assert collect_sorted_rows(
        find_embedding_duplicates(embeddings, within="label", stripe_rows=40)
    ) == sorted(expected)


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ] * 2
    rows = [(1, [1, 0], 0), (1, [1, 0], 0), (2, [3e38, 1], 0), (None, [1e-40, 0], 0)]
    rows += [(3, [1, 0], None), (4, [1, 0], None), (5, [1, 0], 1), (6, [1, 0, 0], 0)]
    rows += [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 7)]
    embeddings = with_clashing_columns(make_embeddings(spark, rows))
    embeddings.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_sorted_rows(duplicate_embeddings(spark, str(tmp_path))) == [
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        *[(vec_id, 0, vec_id, True) for vec_id in range(3, 19)],
        (None, 3, 1, False),
    ]
    assert find_embedding_duplicates(embeddings.limit(0)).isEmpty()
