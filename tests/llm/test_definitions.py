"""Tests that corpus reports expressible in SQL match their reference SQL definitions."""

from fleetgauge.definitions import load_definition
from fleetgauge.llm import queries
from fleetgauge.llm.corpus import read_embeddings
from tests.comparison import assert_same_rows, run_sql


def test_near_duplicate_documents_match_sql_definition(spark, sample_dir):
    expected = run_sql(load_definition("near_copy_groups"), sample_dir, ["documents"])
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicate_documents(spark, sample_dir), expected)


def test_near_duplicate_embeddings_match_sql_definition(spark, sample_dir, tmp_path):
    # The sample vectors are all far apart, so create near-duplicates by zeroing each one's leading dimensions.
    augmented = (
        read_embeddings(spark, sample_dir)
        .selectExpr("*", "explode(array(0, 8, 16)) AS gone")
        .selectExpr(
            "vec_id * 100 + gone AS vec_id",
            "transform(embedding, (part, place) -> if(place < gone, 0f, part)) embedding",
        )
    )
    augmented.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = run_sql(
        load_definition("similar_vector_groups"), tmp_path, ["embeddings"]
    )
    assert {0, 1, 2} <= set(expected["n_links"].to_pylist())
    assert_same_rows(queries.near_duplicate_embeddings(spark, str(tmp_path)), expected)
