"""End-to-end tests for the corpus CLI commands. The toxic text and email address are synthetic."""

import pytest

from fleetgauge.llm import cli
from fleetgauge.llm.token_files import read_token_files
from tests.llm.corpora import DOCUMENTS_SCHEMA, index_by_id, generate_text

TEXTS = [
    generate_text(200, 0),
    generate_text(200, 0) + " more",
    generate_text(200, 1, "tuvwxyz"),
    "you stupid moron",
    "ask jo@example.com",
]
TOKENIZER_ARGS = ["--tokenizer", "byte_bpe_50k.json", "--end-id", "0"]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus") / "table")
    rows = zip(
        range(5), TEXTS, ["aa", None, "zz", None, None], "aabab", map(len, TEXTS)
    )
    documents = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(1)
    documents.selectExpr(
        "*", "doc_id AS vec_id", "array(cos(doc_id), sin(doc_id)) AS embedding"
    ).write.parquet(path)
    return path


@pytest.fixture
def run(spark, table, tmp_path):
    def run_command(command: str, *options: str, read=spark.read.parquet):
        cli.run(
            spark, cli.parse_args([command, table, str(tmp_path / command), *options])
        )
        return read(str(tmp_path / command))

    return run_command


def test_filter_commands_drop_only_toxic_or_duplicate_documents(run):
    assert set(index_by_id(run("drop-toxic"))) == {0, 1, 2, 4}
    assert set(index_by_id(run("drop-near-duplicates", "--percent", "90"))) == {
        0,
        2,
        3,
        4,
    }


def test_cleaning_commands_remove_repeats_and_mask_pii(run):
    assert index_by_id(run("remove-repeats"))[1].kept == b" more"
    assert index_by_id(run("mask-personal-data"))[4].text == "ask [EMAIL]"


def test_annotation_commands_add_expected_columns(run):
    assert index_by_id(run("identify-languages"))[1].lang_pred == "aa"
    assert {
        row.near_text for row in run("fingerprint", "--versions", "text").collect()
    } == {1}
    assert {
        row.component_id
        for row in run("group-embeddings", "--min-cosine", "0.5").collect()
    } == {0}


def test_mix_samples_only_weighted_sources(run):
    passages = run(
        "mix", "--weights", "b=1", "--max-epochs", "2", "--passages"
    ).collect()
    assert sorted(row.text for row in passages) == sorted([TEXTS[2], TEXTS[4]] * 2)


def test_packed_sequences_and_token_files_have_equal_token_counts(spark, run):
    sequences = run("pack", *TOKENIZER_ARGS, "--length", "128").collect()
    token_rows = run(
        "write-tokens", *TOKENIZER_ARGS, read=lambda path: read_token_files(spark, path)
    ).collect()
    assert max(len(row.ids) for row in sequences) == 4 * 128
    assert sum(len(row.ids) for row in sequences) == sum(
        len(row.ids) for row in token_rows
    )


def test_rejects_existing_output_path(spark, table):
    with pytest.raises(FileExistsError):
        cli.run(spark, cli.parse_args(["write-tokens", table, table, *TOKENIZER_ARGS]))
