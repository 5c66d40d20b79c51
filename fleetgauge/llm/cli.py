"""Run one corpus operator. Each command reads a Parquet table and writes to a folder that does not exist yet."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm import language, mixing, packing, pii, toxicity
from fleetgauge.llm.fingerprints import with_fingerprints
from fleetgauge.llm.near_duplicates import drop_near_duplicates
from fleetgauge.llm.plane_files import Layout
from fleetgauge.llm.repeated_passages import remove_repeated_passages
from fleetgauge.llm.shingles import SimilarityConfig
from fleetgauge.llm.similar_vectors import similar_vector_groups
from fleetgauge.llm.token_files import write_token_files
from fleetgauge.llm.tokenization import Vocabulary
from fleetgauge.session import build_session
from fleetgauge.sources import files

# Takes the input DataFrame and parsed options. Returns a DataFrame to write, or None if it writes its own output.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def _drop_toxic(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep the documents whose toxicity is below a threshold."""
    lexicon = toxicity.Lexicon()
    if options.labels:
        lexicon = toxicity.learn_lexicon(
            documents, documents.sparkSession.read.parquet(options.labels)
        )
    return toxicity.drop_toxic(documents, lexicon, options.threshold)


def _drop_near_duplicates(documents: DataFrame, options: Namespace) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(
        documents, SimilarityConfig(options.percent, options.shingle_words)
    )


def _remove_repeats(documents: DataFrame, options: Namespace) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(documents, options.min_bytes)


def _group_embeddings(embeddings: DataFrame, options: Namespace) -> DataFrame:
    """Find each vector's neighbours and cluster by cosine similarity."""
    return similar_vector_groups(embeddings, options.min_cosine)


def _fingerprint(documents: DataFrame, options: Namespace) -> DataFrame:
    """Add a fuzzy hash of each text, and compare it with other versions of the text."""
    return with_fingerprints(documents, options.versions)


def _mask_personal_data(documents: DataFrame, options: Namespace) -> DataFrame:
    """Replace PII and secrets with placeholders."""
    return pii.mask_personal_data(
        documents, pii.fit_detector_on_synthetic_data(documents)
    )


def _identify_languages(documents: DataFrame, options: Namespace) -> DataFrame:
    """Add the predicted language of each document."""
    examples = (
        documents.sparkSession.read.parquet(options.examples)
        if options.examples
        else documents
    )
    return language.with_language(documents, language.train_language_models(examples))


def _mix(documents: DataFrame, options: Namespace) -> DataFrame:
    """Downsample and upsample documents to match the target source weights."""
    mix_plan = mixing.plan_mix(
        documents,
        dict(options.weights),
        options.share,
        options.max_epochs,
        seed=options.seed,
    )
    if options.passages:
        return mixing.extract_scheduled_passages(documents, mix_plan).orderBy(
            "slot", "position"
        )
    return mixing.apply_mix(documents, mix_plan)


def _pack(documents: DataFrame, options: Namespace) -> DataFrame:
    """Pack the token ids into training sequences."""
    return packing.assemble_sequences(
        packing.pack_documents(documents, _load_vocabulary(options), options.length)
    )


def _write_tokens(documents: DataFrame, options: Namespace) -> None:
    """Store the token ids as compressed binary shards."""
    write_token_files(
        documents,
        options.output,
        _load_vocabulary(options),
        Layout(plane_bits=options.plane_bits),
    )


def _load_vocabulary(options: Namespace) -> Vocabulary:
    return Vocabulary(options.tokenizer, options.end_id)


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, defaulting to `sys.argv[1:]`."""
    parser = ArgumentParser(prog="python -m fleetgauge.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(command=command)
        return subparser

    token_parser = ArgumentParser(add_help=False)
    token_parser.add_argument(
        "--tokenizer",
        required=True,
        help="a file in the folder that TOKENIZER_DIR names",
    )
    token_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )

    toxicity_parser = add_command("drop-toxic", _drop_toxic)
    toxicity_parser.add_argument(
        "--labels", help="a table of doc_id and toxic to learn more terms from"
    )
    toxicity_parser.add_argument(
        "--threshold", type=float, default=toxicity.TOXICITY_THRESHOLD
    )

    dedup_parser = add_command("drop-near-duplicates", _drop_near_duplicates)
    dedup_parser.add_argument(
        "--percent",
        type=int,
        default=SimilarityConfig.percent,
        help="the least Jaccard similarity",
    )
    dedup_parser.add_argument(
        "--shingle-words", type=int, default=SimilarityConfig.shingle_words
    )

    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--weights",
        type=_parse_source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mix_parser.add_argument(
        "--share",
        type=float,
        default=1.0,
        help="the size of the mix, relative to the input",
    )
    mix_parser.add_argument("--max-epochs", type=float, default=mixing.MAX_EPOCHS)
    mix_parser.add_argument("--seed", type=int, default=0)
    mix_parser.add_argument(
        "--passages",
        action="store_true",
        help="write passages in training order, not documents",
    )

    add_command("remove-repeats", _remove_repeats).add_argument(
        "--min-bytes", type=int, default=50
    )
    add_command("group-embeddings", _group_embeddings).add_argument(
        "--min-cosine", type=float, default=0.9
    )
    add_command("fingerprint", _fingerprint).add_argument(
        "--versions", nargs="+", default=(), metavar="COLUMN"
    )
    add_command("mask-personal-data", _mask_personal_data)
    add_command("identify-languages", _identify_languages).add_argument(
        "--examples", help="other documents to learn from"
    )
    add_command("pack", _pack, token_parser).add_argument(
        "--length", type=int, default=packing.SEQUENCE_LENGTH
    )
    add_command("write-tokens", _write_tokens, token_parser).add_argument(
        "--plane-bits", type=int, default=Layout.plane_bits
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command, failing fast if the output path already exists."""
    if files.exists(spark, options.output):
        raise FileExistsError(options.output)
    if (
        result := options.command(spark.read.parquet(options.input), options)
    ) is not None:
        result.write.parquet(options.output)


def main() -> None:
    """Parse the command line and run the selected command."""
    options = parse_args()
    run(build_session(), options)
