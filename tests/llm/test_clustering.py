import hashlib

import numpy as np
import pytest

from mediatally.llm import queries, queries_sql
from mediatally.llm.clustering import (
    CentroidSearch,
    Clustering,
    assign_clusters,
    describe_clusters,
    fit_centroids,
)
from mediatally.llm.vectors import quantise
from mediatally.sources.tables import table_path
from tests.llm.corpora import with_clashing_columns
from tests.llm.lloyd import POINT_SCHEMA, VECTOR_SCHEMA, nearest, reference_kmeans
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)


def test_embedding_clusters_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.embedding_clusters(spark, tables),
        tables,
        queries_sql.EMBEDDING_CLUSTERS,
    )


@pytest.mark.parametrize(
    ("dimensions", "spread", "shift"),
    [(1, 9, 0), (2, 3, 0), (3, 2, 2**28), (64, 99, 0), (4, 2**28, 0)],
)
def test_centroid_search_matches_brute_force(dimensions, spread, shift):
    # Low-dimensional points from a narrow range produce many ties and distances exactly equal to the pruning bounds.
    centroids, points = np.split(
        np.random.default_rng(0).integers(-spread, spread, (3_030, dimensions)) + shift,
        [30],
    )
    result = CentroidSearch(centroids).nearest(points)
    expected = [nearest(point, centroids.tolist()) for point in points.tolist()]
    assert list(zip(result.distance.tolist(), result.cluster.tolist())) == expected


@pytest.mark.parametrize("differing", ["means", "deviations"])
def test_each_bound_prunes_most_distance_computations(differing):
    rng = np.random.default_rng(1)
    direction = np.ones(16, int) if differing == "means" else np.tile([1, -1], 8)
    centroids = np.arange(40)[:, None] * 50 * direction
    points = centroids[rng.integers(40, size=2_000)] + rng.integers(-5, 6, (2_000, 16))
    result = CentroidSearch(rng.permutation(centroids)).nearest(points)
    assert result.compared.mean() < (1.1 if differing == "means" else 6)


def test_kmeans_matches_reference_on_skewed_data(spark, as_if_large):
    points = (
        np.random.default_rng(2).integers(-9, 9, (400, 3)).tolist() + [[-7, 0, 3]] * 200
    )
    sample_order = sorted(
        range(len(points)),
        key=lambda i: hashlib.sha256(f"5:{i - 50}".encode()).hexdigest(),
    )
    expected = reference_kmeans(
        points, [points[i] for i in sample_order[:12]], rounds=4
    )
    points_df = spark.createDataFrame(
        [(i - 50, point) for i, point in enumerate(points)], POINT_SCHEMA
    )
    centroids = fit_centroids(points_df, Clustering(clusters=12, rounds=4, seed=5))
    assert centroids.tolist() == expected
    assigned_df = assign_clusters(points_df, centroids)
    assert_same_rows(
        assigned_df.select("distance", "cluster"),
        [nearest(point, expected) for point in points],
    )
    assert get_executed_plan(assigned_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(assigned_df)


def test_quantise_drops_invalid_vectors_and_rounds_down(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = spark.createDataFrame(
        [
            (i, vector, None)
            for i, vector in enumerate([[-0.001, 0.999], *invalid_vectors])
        ],
        VECTOR_SCHEMA,
    )
    assert collect_rows(quantise(vectors_df, 256, dimensions=2)) == [
        (0, None, [-1, 255])
    ]
    assert quantise(vectors_df, 256).count() == 3
    with pytest.raises(Exception, match="too long for exact distances"):
        quantise(spark.createDataFrame([(0, [1e30], 0)], VECTOR_SCHEMA), 256).collect()


def test_edge_case_rows(spark):
    rows = [
        (None, [9.0, 9.0], None),
        (1, [0.0, 0.0], 0),
        (1, [0.0, 0.0], 0),
        (2, None, 0),
    ]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA),
        "point",
        "cluster",
        "distance",
        "total",
    )
    points_df = quantise(vectors_df, 1)
    centroids = fit_centroids(points_df)
    assert centroids.tolist() == [[0, 0], [0, 0], [9, 9]]
    assigned_df = assign_clusters(points_df, centroids)
    expected = [(None, 2, 0, "extra"), (1, 0, 0, "extra"), (1, 0, 0, "extra")]
    assert_same_rows(
        assigned_df.select("vec_id", "cluster", "distance", "total"), expected
    )
    assert_same_rows(
        describe_clusters(assigned_df, centroids),
        [(0, [0, 0], 2, 0), (1, [0, 0], 0, 0), (2, [9, 9], 1, 0)],
    )


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], VECTOR_SCHEMA).write.parquet(
        table_path(str(tmp_path), "embeddings")
    )
    assert queries.embedding_clusters(spark, str(tmp_path)).count() == 0
