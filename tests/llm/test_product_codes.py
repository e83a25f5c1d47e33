import numpy as np
import pytest
from pyspark.sql import functions as F

from mediatally.llm import queries, queries_sql
from mediatally.llm.product_codes import (
    ProductQuantizerConfig,
    decode_point,
    encode,
    train_codebooks,
)
from mediatally.sources.catalog import CatalogTable
from mediatally.sources.tables import table_path
from tests.llm.corpora import with_clashing_columns
from tests.llm.lloyd import POINT_SCHEMA, VECTOR_SCHEMA, nearest, reference_kmeans
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)

SHAPE = ProductQuantizerConfig(parts=2, entries=5, rounds=4, rows_per_salt=40)
# The first subspace has many ties, the second needs wide integers, and one point makes up a third of the rows (skew).
SAMPLE_POINTS = (
    np.random.default_rng(3).integers(-9, 9, (400, 4)) * [1, 1, 40_000, 15]
).tolist() + [[-7, 0, 128, 3]] * 200


@pytest.fixture
def points(spark):
    return spark.createDataFrame(
        [(i - 9, point) for i, point in enumerate(SAMPLE_POINTS)][::-1], POINT_SCHEMA
    )


def reference_codebooks(num_iterations):
    subspaces = [
        [point[start : start + 2] for point in SAMPLE_POINTS] for start in (0, 2)
    ]
    return [
        reference_kmeans(subvectors, subvectors[: SHAPE.entries], num_iterations)
        for subvectors in subspaces
    ]


def reference_codes(codebooks):
    return [
        [
            nearest(point[2 * i : 2 * i + 2], codebook)
            for i, codebook in enumerate(codebooks)
        ]
        for point in SAMPLE_POINTS
    ]


def test_query_matches_sql(spark, tables):
    assert_matches_sql(
        queries.embedding_codes(spark, tables), tables, queries_sql.EMBEDDING_CODES
    )


def test_codes_errors_and_decoded_points_match_reference(points, as_if_large):
    codebooks = train_codebooks(points, SHAPE)
    expected = reference_codebooks(SHAPE.rounds)
    assert codebooks.entries.tolist() == expected
    rows = (
        encode(points, codebooks)
        .withColumn("restored", decode_point("code", codebooks))
        .orderBy("vec_id")
        .collect()
    )
    for row, ((first_error, first_code), (second_error, second_code)) in zip(
        rows, reference_codes(expected), strict=True
    ):
        assert (list(row.code), row.error) == (
            [first_code, second_code],
            first_error + second_error,
        )
        assert row.restored == expected[0][first_code] + expected[1][second_code]
    codes_df = points.sparkSession.createDataFrame(
        [(None,), (b"\1\0",), (None,)], "code binary"
    ).coalesce(1)
    assert collect_rows(codes_df.select(decode_point("code", codebooks))) == [
        (None,),
        (expected[0][1] + expected[1][0],),
        (None,),
    ]


def test_only_reassigned_subvectors_are_shuffled(spark, points, monkeypatch):
    reassigned_counts = []
    max_group_sizes = []
    original_append = CatalogTable.append

    def append_spy(self, updates_df):
        assert "Exchange" not in get_executed_plan(updates_df)
        reassigned_counts.append(
            updates_df.agg(F.sum(F.length("arrived")) / 2).first()[0]
        )
        max_group_sizes.append(
            max(
                row[-1]
                for row in updates_df.groupBy("position", "entry", "salt")
                .sum("members")
                .collect()
            )
        )
        original_append(self, updates_df)

    monkeypatch.setattr(CatalogTable, "append", append_spy)
    train_codebooks(points, SHAPE)
    assignments = np.array(
        [
            reference_codes(reference_codebooks(iteration))
            for iteration in range(SHAPE.rounds)
        ]
    )[..., 1]
    assert (
        reassigned_counts
        == np.count_nonzero(np.diff(assignments, axis=0), axis=(1, 2)).tolist()
    )
    assert 0 < min(reassigned_counts) and max(max_group_sizes) <= SHAPE.rows_per_salt
    assert not spark.catalog.listTables(pattern="code_owners*")


def test_edge_case_rows(spark, tmp_path):
    rows = [
        (None, [1.0] * 8, None),
        (5, [0.0] * 8, None),
        (5, [0.0] * 8, 1),
        (3, [-0.5] * 8, 1),
    ]
    rows += [
        (0, None, 1),
        (1, [float("nan")] * 8, 1),
        (2, [None] * 8, 1),
        (4, [], 1),
        (6, [1.0] * 9, 1),
    ]
    vectors_df = with_clashing_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA),
        "point",
        "code",
        "error",
        "row",
        "salt",
    )
    vectors_df.write.parquet(table_path(str(tmp_path), "embeddings"))
    encoded_df = queries.embedding_codes(spark, str(tmp_path)).drop("codebooks_sha256")
    assert_same_rows(
        encoded_df,
        [
            (3, "00" * 8, 0, 0),
            (5, "01" * 8, 0, 0),
            (5, "01" * 8, 0, 0),
            (None, "03" * 8, 0, 0),
        ],
    )


def test_column_name_collisions_and_indivisible_dimensions(points):
    clashing_df = with_clashing_columns(points, "row", "code", "error")
    encoded_df = encode(
        clashing_df,
        train_codebooks(
            clashing_df, ProductQuantizerConfig(parts=2, entries=5, rounds=0)
        ),
    )
    assert_same_rows(
        encoded_df.filter("vec_id = -8").select("row", "code", "error"),
        [("extra", b"\1\1", 0)],
    )
    with pytest.raises(ValueError, match="equal parts"):
        train_codebooks(points, ProductQuantizerConfig(parts=3))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], VECTOR_SCHEMA).write.parquet(
        table_path(str(tmp_path), "embeddings")
    )
    assert queries.embedding_codes(spark, str(tmp_path)).count() == 0
