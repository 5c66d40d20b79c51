"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last return documents and pass extra columns
through unchanged, regardless of their names. Texts are never truncated, and empty input produces empty output.
Run it as `python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm import mixing, near_duplicates, packing, pii, toxicity
from fleetgauge.llm.corpus import in_fold, read_documents, read_labels
from fleetgauge.llm.tokenization import Vocabulary
from fleetgauge.session import build_session
from fleetgauge.sources.scratch import materialize_steps


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon trained on the labels in `sf_dir`, with one third held out.

    Each row is scored on its text alone, even if its id is null or duplicated. Null and empty texts are kept; rows
    scoring exactly at the threshold are dropped. Falls back to the seed lexicon when there are no labels.
    """
    labels = read_labels(spark, sf_dir).filter(~in_fold(1, 3))
    return toxicity.drop_toxic(docs, toxicity.learn_lexicon(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, matching on 80% five-word shingle similarity.

    Null, empty and blank texts never match and are kept. Rows with a null id are dropped, and the rest are
    deduplicated by id. The 80% threshold is inclusive.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders, and recompute `n_chars`.

    Every row is kept, even if its id is null or duplicated. Null and empty texts are unchanged, and overlapping
    spans are merged into one placeholder.
    """
    return pii.mask_personal_data(docs, pii.fit_detector_on_synthetic_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match source weights that cycle through 5, 2 and 1.

    A null source sorts last. Rows with no words or a null id are dropped, and the rest are deduplicated by id.
    Sampling uses a hash of the id, so it is deterministic across runs.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, mixing.cyclic_weights(5, 2, 1)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a packed sequence of at most 2048 tokens.

    Every row is packed, even with a null id; a null or empty text yields only the end token. Duplicate rows are
    numbered in `copy` and go to different sequences. A hash breaks ties between chunks of equal length.
    Only `doc_id` and `text` are read.
    """
    return packing.pack_documents(docs, Vocabulary("byte_bpe_50k.json", end_id=0))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage.

    A stage's temporary files and intermediate input are deleted as soon as its own output is written.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return materialize_steps(read_documents(spark, sf_dir), steps)


def main() -> None:
    """Run the pipeline on a data folder and write the packed chunks to a new folder."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
