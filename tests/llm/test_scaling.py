"""Scalability tests for the corpus operators: total work, data skew and shuffles."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetgauge.llm import near_duplicates, repeated_passages, similar_vectors
from fleetgauge.llm.fingerprints import with_fingerprints
from fleetgauge.llm.language import LanguageModels, with_language
from fleetgauge.llm.pii import fit_detector, mask_personal_data
from fleetgauge.llm.tasks import map_groups
from fleetgauge.llm.toxicity import drop_toxic
from tests.llm.corpora import make_dataframe, generate_text
from tests.test_scaling import get_plan_operators


@pytest.fixture
def group_sizes(monkeypatch):
    """Spy on a module's `map_groups` calls, recording each call's group sizes as measured by a SQL aggregate."""

    def install_spy(
        module, size_expr: str = "count(*)", column: str | None = None
    ) -> list[list[int]]:
        sizes_per_call = []

        def map_groups_spy(df: DataFrame, key: str, *args) -> DataFrame:
            if (column or key) in df.columns:
                sizes_per_call.append(
                    df.groupBy(key).agg(expr(size_expr)).toArrow()[1].to_pylist()
                )
            return map_groups(df, key, *args)

        monkeypatch.setattr(module, "map_groups", map_groups_spy)
        return sizes_per_call

    return install_spy


def test_large_near_duplicate_group_takes_linear_work_in_small_tiles(
    spark, group_sizes
):
    sizes_per_call = group_sizes(near_duplicates)
    duplicates_df = make_dataframe(
        spark,
        [(doc_id, f"{generate_text(100, 0)} copy{doc_id}") for doc_id in range(2000)],
    )
    assert (
        near_duplicates.find_near_duplicate_groups(duplicates_df, block_documents=20)
        .filter("kept")
        .count()
        == 1
    )
    assert sum(map(sum, sizes_per_call)) <= 2 * 2000 and max(sizes_per_call[0]) < 80


def test_shared_boilerplate_causes_few_comparisons(spark, group_sizes):
    sizes_per_call = group_sizes(near_duplicates)
    pages_df = make_dataframe(
        spark,
        [
            (n, f"{generate_text(100, 0)} {generate_text(30 + n % 200, n)}")
            for n in range(1, 1001)
        ],
    )
    assert (
        near_duplicates.find_near_duplicate_groups(pages_df, block_documents=20)
        .filter("kept")
        .count()
        == 1000
    )
    assert sum(map(sum, sizes_per_call)) < 200


def test_near_duplicate_vectors_are_counted_without_pairwise_comparison(
    spark, group_sizes
):
    sizes_per_call = group_sizes(similar_vectors)
    vectors_df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(6d, sin(id), cos(id)) AS embedding"
    )
    groups_df = similar_vectors.similar_vector_groups(vectors_df, block_vectors=50)
    assert groups_df.select("n_links", "component_id").distinct().collect() == [
        (2999, 0)
    ] and sizes_per_call == [[]]


def test_uniform_vectors_are_shuffled_per_district_instead_of_per_cell(
    spark, group_sizes, monkeypatch
):
    sizes_per_call = group_sizes(similar_vectors)
    embedding_expr = (
        "transform(sequence(1, 32), place -> double(xxhash64(id div 2, place)))"
    )
    vectors_df = spark.range(3000).selectExpr(
        "id AS vec_id", f"{embedding_expr} AS embedding"
    )
    for num_cells in (1, 16):
        monkeypatch.setattr(
            similar_vectors,
            "_cells_per_district",
            lambda *_, num_cells=num_cells: num_cells,
        )
        groups_df = similar_vectors.similar_vector_groups(vectors_df, block_vectors=25)
        assert (
            groups_df.filter("n_links = 1 AND component_id = vec_id div 2 * 2").count()
            == 3000
        )
    cell_sizes, district_sizes = sizes_per_call
    assert (
        sum(district_sizes) < sum(cell_sizes) / 8 and max(district_sizes) < 4 * 16 * 25
    )


def test_hot_passage_does_not_skew_shards(spark, group_sizes):
    sizes_per_call = group_sizes(
        repeated_passages, "sum(octet_length(text))", column="lengths"
    )
    pages_df = make_dataframe(
        spark,
        [
            (
                n,
                f"{generate_text(10, n)} {generate_text(7, 0)} {generate_text(10, n + 5000)}",
            )
            for n in range(1, 2000)
        ],
    )
    for hot_key_threshold in (10**9, 1000):
        repeated_passages.remove_repeated_passages(
            pages_df, sizes=repeated_passages.TaskSizes(16_000, 1000, hot_key_threshold)
        )
    unsplit_max_share, split_max_share = (
        max(sizes) / sum(sizes) for sizes in sizes_per_call
    )
    assert unsplit_max_share > 0.3 and split_max_share < 0.08


def test_per_document_operators_avoid_shuffles_and_evaluate_udf_once(spark):
    documents_df = make_dataframe(spark, [(1, "text")])
    for result_df in (
        drop_toxic(documents_df),
        mask_personal_data(documents_df, fit_detector([])),
        with_language(documents_df, LanguageModels({}, 4)),
        with_fingerprints(documents_df),
    ):
        assert (
            "Exchange" not in get_plan_operators(result_df)
            and get_plan_operators(result_df).count("ArrowEvalPython") == 1
        )
