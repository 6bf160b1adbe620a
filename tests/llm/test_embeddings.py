import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.texts import collect_multiset, table, with_conflicting_columns
from tourlake.llm.embeddings import embedding_duplicates, build_forest_leaves
from tourlake.llm.frames import saved_stages

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_links_and_components_match_brute_force(many_partitions):
    rng = np.random.default_rng(3)
    base_vectors = list(rng.standard_normal((1200, 32)))
    above_threshold = [
        make_vector_at_cosine(rng, vector, 0.9801) * 7 for vector in base_vectors[:200]
    ]
    below_threshold = [
        make_vector_at_cosine(rng, vector, 0.9799) for vector in base_vectors[200:300]
    ]
    cluster = [
        make_vector_at_cosine(rng, base_vectors[300], rng.uniform(0.985, 0.999))
        for _ in range(700)
    ]
    chain = [base_vectors[301]]
    for _ in range(20):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.985))
    rows = [
        (n, vector.tolist(), 1)
        for n, vector in enumerate(
            [*base_vectors, *above_threshold, *below_threshold, *cluster, *chain]
        )
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows += [(-n, vector, 1) for n, vector in enumerate(edge_cases * 2, 1)]
    rows += [
        (5000, rows[0][1], 2),
        (5001, rows[0][1], None),
        (5002, rows[0][1], None),
        rows[1],
        (None, rows[2][1], 1),
    ]
    vectors_df = with_conflicting_columns(
        table(many_partitions, rows, VECTORS_SCHEMA), "id", "vector", "node", "kept"
    )
    assert collect_multiset(
        embedding_duplicates(vectors_df, within="label", leaf_size=40)
    ) == brute_force.cosine_join(rows)


def test_extreme_magnitudes_do_not_overflow_or_underflow(spark):
    rows = [(1, [1e300, 2e300], 0), (2, [1e-300, 2e-300], 9), (3, [-1.0, -2.0], 0)]
    result_df = embedding_duplicates(table(spark, rows, VECTORS_SCHEMA))
    assert sorted(result_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_forest_leaves_overlap_and_respect_leaf_size(spark):
    vectors = np.random.default_rng(4).standard_normal((1000, 32))
    rows = [(n, 0, vector.tolist()) for n, vector in enumerate(vectors)]
    points_df = table(spark, rows, "node long, root long, vector array<double>")
    with saved_stages(spark) as save:
        leaves_df = build_forest_leaves(
            points_df, trees=2, leaf_size=150, band_width=0.2, seed=0, save=save
        )
        n_assignments, n_nodes, max_leaf_size = leaves_df.agg(
            F.count("*"), F.countDistinct("node"), F.max("size")
        ).first()
    assert n_nodes == 1000 and max_leaf_size <= 150
    assert 2 * 1000 < n_assignments < 3 * 1000


def test_forest_prunes_pairs_and_adds_trees_for_recall_on_anisotropic_vectors(spark):
    rng = np.random.default_rng(5)
    base_vectors = [
        make_vector_at_cosine(rng, np.ones(64), math.sqrt(0.9)) for _ in range(7500)
    ]
    vectors = [
        *base_vectors,
        *(make_vector_at_cosine(rng, vector, 0.9801) for vector in base_vectors[:500]),
    ]
    rows = [(n, 0, vector.tolist()) for n, vector in enumerate(vectors)]
    points_df = table(spark, rows, "node long, root long, vector array<double>")
    with saved_stages(spark) as save:
        leaves = build_forest_leaves(
            points_df,
            trees=3,
            leaf_size=128,
            band_width=0.2,
            seed=0,
            save=save,
            recall=0.93,
        ).collect()
    cells_by_node = defaultdict(set)
    for row in leaves:
        cells_by_node[row.node].add(row.cell)
    assert sum(row.size - 1 for row in leaves) < 8000 * 7999 / 5
    assert (
        np.mean([bool(cells_by_node[n] & cells_by_node[7500 + n]) for n in range(500)])
        >= 0.9
    )


def test_empty_input_returns_no_rows(spark):
    result_df = embedding_duplicates(table(spark, [], VECTORS_SCHEMA), within="label")
    assert (result_df.columns, result_df.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )
