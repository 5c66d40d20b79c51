"""Stage-by-stage tests for the corpus pipeline. The insults and email address are synthetic."""

from collections import Counter

import corpus_pipeline
from fleetgauge.llm.corpus import read_documents
from fleetgauge.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
)


def write_corpus(spark, data_dir, texts) -> str:
    rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    make_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_applies_its_transformation(spark, tmp_path):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, generate_text(600, doc_id)) for doc_id in range(10, 100)),
    ]
    dirty_rows = [
        (100, "you stupid worthless moron"),
        (101, generate_text(600, 10) + " more"),
        (103, "ask jo@example.com"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*clean_rows, *dirty_rows, clean_rows[20], (None, "no id")]
    )
    results = [read_documents(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    raw, non_toxic, deduplicated, masked, mixed = (
        Counter(row[:2] for row in df.collect()) for df in results[:-1]
    )
    assert list(raw - non_toxic) == [dirty_rows[0]]
    assert set(non_toxic - deduplicated) == {
        dirty_rows[1],
        clean_rows[20],
        (None, "no id"),
    }
    assert list(deduplicated - masked) == [dirty_rows[2]] and list(
        masked - deduplicated
    ) == [(103, "ask [EMAIL]")]
    assert set(mixed) < set(masked) and max(mixed.values()) == 3
    first_piece_counts = Counter(
        row.doc_id for row in results[-1].filter("piece = 0").collect()
    )
    assert first_piece_counts == {
        doc_id: copies for (doc_id, _), copies in mixed.items()
    }
    assert (
        results[-1]
        .groupBy("sequence_id", "doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
