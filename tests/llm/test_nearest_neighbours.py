from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, get_data_dir
from tests.llm import brute_force
from tests.llm.corpora import load_test_rows
from waybill.llm import queries
from waybill.llm.nearest_neighbours import find_nearest_neighbours, compute_recall


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def generate_random_vectors(size, count=600):
    rng = np.random.default_rng(size)
    return list(
        enumerate(
            (rng.normal(size=(count, size)) * rng.uniform(0.5, 2, (count, 1))).tolist()
        )
    )


@pytest.mark.parametrize("size", [1, 3, 32])
def test_approximation_factor_of_one_is_exact(spark, size):
    rows = generate_random_vectors(size)
    result_df = find_nearest_neighbours(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows[::10]),
        5,
        1,
        shard_size=250,
        leaf_size=8,
        block_size=25,
    )
    assert_rows_equal(result_df, brute_force.neighbours(rows, rows[::10], 5))


def test_larger_approximation_factor_reduces_recall(spark):
    rows = [
        (vec_id, (vector / np.linalg.norm(vector)).tolist())
        for vec_id, vector in generate_random_vectors(6)
    ]
    vectors = make_vectors_df(spark, rows)
    exact_df, low_factor_df, high_factor_df = (
        find_nearest_neighbours(vectors, vectors, 5, factor, leaf_size=8).cache()
        for factor in (1, 2, 50)
    )
    assert (
        compute_recall(high_factor_df, exact_df)
        < 0.9
        <= compute_recall(low_factor_df, exact_df)
    )


def test_breaks_ties_by_smallest_id_among_duplicate_vectors(spark):
    rows = [
        (vec_id, vector if vec_id % 3 else [3.1, 2.7, 0.3, 9.9])
        for vec_id, vector in generate_random_vectors(4)
    ]
    vectors = make_vectors_df(spark, rows)
    result_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 20, 1, shard_size=300, leaf_size=16
    )
    assert_rows_equal(result_df, brute_force.neighbours(rows, rows[::20], 20))


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors = make_vectors_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    vectors = vectors.withColumns(
        dict.fromkeys(["shard", "size", "score", "rank"], F.lit("clash"))
    )
    assert_rows_equal(
        find_nearest_neighbours(vectors, vectors), [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    )


def test_handles_empty_inputs(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, single_row_df).isEmpty()
        and find_nearest_neighbours(single_row_df, empty_df).isEmpty()
    )


def test_query_meets_recall_target_with_exact_scores(spark):
    rows = load_test_rows("embeddings", "sf0.1")
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force.neighbours(rows, rows[::20], 20)
    }
    actual = queries.nearest_embeddings(spark, get_data_dir("sf0.1")).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], abs=1e-14)
        for row in hits
    )


@pytest.mark.parametrize(
    "stretched", [{7: 2}, {7: 3, 501: 2, 1203: 5}], ids=["one", "few"]
)
def test_query_has_full_recall_with_large_norm_outliers(spark, tmp_path, stretched):
    rows = [
        (vec_id, [stretched.get(vec_id, 1) * x for x in vector])
        for vec_id, vector in load_test_rows("embeddings", "sf0.1")
    ]
    make_vectors_df(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force.neighbours(rows, rows[::20], 20)
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, str(tmp_path)).collect()
    }
    recall = len(actual & expected) / len(expected)
    assert recall == 1
