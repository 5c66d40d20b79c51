"""Mix data sources to target weights using a low-discrepancy schedule.

Each source's documents are ordered by hash, concatenated and repeated until its target is reached. This stream is
split into blocks with a fixed word count. Slot i of the schedule is assigned to the source whose cumulative weight
interval contains the i-th van der Corput point, and a source's k-th slot gets its k-th block. The full mix therefore
matches the target word counts, and every prefix preserves the target proportions to within a few blocks.

Planning shuffles only word counts, never text, and spreads sources of any size across range partitions.
"""

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    xxhash64,
)

from fleetgauge.llm.corpus import deduplicate_by_id, temp_column_name
from fleetgauge.operators.joins import join_null_safe
from fleetgauge.operators.ranking import with_running_totals
from fleetgauge.sources.scratch import materialize

# A source-to-weight mapping, or a function that builds one from all source names (sorted by code point, nulls last).
Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)

MAX_EPOCHS = 3
BLOCK_WORDS = 2048
# The source table is broadcast, so inputs with more sources than this are rejected.
MAX_SOURCES = 1_000_000

_WHITESPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class MixPlan:
    """The per-document summary and schedule of a data mix.

    `documents` has one row per `doc_id`, with its `size` in words, its source's `source_size` and `target`, and the
    number of words `taken` from it, including repeats. `schedule` defines the mix when sorted by `slot` and
    `position`: each row selects `words` words from `doc_id`, starting at `first_word`, in the given `epoch`.
    """

    documents: DataFrame
    schedule: DataFrame


def cyclic_weights(*pattern: float) -> Weights:
    """Return a function that assigns weights to sources by cycling through `pattern`."""
    return lambda sources: dict(zip(sources, itertools.cycle(pattern)))


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate `total` by weight, capping each target at `max_epochs` times its size and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_budget = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for i in sorted(positive_weights, key=lambda i: sizes[i] / positive_weights[i]):
        targets[i] = min(
            remaining_budget * positive_weights[i] / remaining_weight,
            sizes[i] * Fraction(max_epochs),
        )
        remaining_budget = remaining_budget - targets[i]
        remaining_weight = remaining_weight - positive_weights[i]
    return targets


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count. The result is deterministic for a given input and seed.

    Words are split on ASCII whitespace. Null or empty texts and sources without a weight are never sampled. A null
    source is treated as a regular source. Rows with a null id are dropped, and rows sharing an id are deduplicated
    using a hash of source and text as the tiebreaker. Other columns are ignored. Empty input returns no rows.
    """
    word_count = coalesce(regexp_count("text", lit(f"[^{_WHITESPACE}]+")), lit(0)).cast(
        "bigint"
    )
    doc_sizes = documents.select(
        "doc_id",
        col("source").cast("string"),
        word_count.alias("size"),
        _content_version().alias("version"),
    )
    doc_sizes = materialize(
        deduplicate_by_id(doc_sizes, "doc_id", "version").drop("version")
    )
    sources = _plan_sources(doc_sizes, weights, share, max_epochs, block_words)
    source_table = broadcast(documents.sparkSession.createDataFrame(sources))
    doc_sizes = join_null_safe(doc_sizes, source_table, ["source"]).drop(
        "source", "blocks"
    )

    slots = _rank_slots(documents.sparkSession, sources["blocks"].to_pylist())
    schedule = _build_blocks(doc_sizes, block_words, seed).join(
        slots, ["source_number", "block"]
    )
    schedule = schedule.select(
        "slot", "position", "doc_id", "epoch", "first_word", "words"
    )
    sampled_counts = schedule.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    summary = doc_sizes.join(sampled_counts, "doc_id", "left").fillna(0, ["taken"])
    return MixPlan(
        summary.select("doc_id", "size", "source_size", "target", "taken"), schedule
    )


def apply_mix(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Resample the documents `plan` was built from, returning one row per planned copy with all columns.

    Texts are never truncated. A source's one partial copy is included if at least half of its words are scheduled.
    """
    id_col = temp_column_name()
    num_copies_col = temp_column_name()
    copy_col = temp_column_name()
    copy_counts = plan.documents.filter("size > 0 AND 2 * taken >= size").select(
        col("doc_id").alias(id_col),
        expr("(2 * taken + size) div (2 * size)").alias(num_copies_col),
    )
    joined = deduplicate_by_id(
        documents.join(copy_counts, col("doc_id") == col(id_col)),
        "doc_id",
        _content_version(),
    )
    return joined.withColumn(copy_col, explode(sequence(lit(1), num_copies_col))).drop(
        id_col, num_copies_col, copy_col
    )


def extract_scheduled_passages(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of `plan.schedule` with the exact `text` it selects from the planned documents.

    Reading in `slot` and `position` order preserves the source proportions wherever training stops. Each word keeps
    its trailing whitespace. Null and empty texts produce no rows, and other columns are ignored. Each text is
    shuffled and split once, regardless of how many passages are extracted from it.
    """
    fields = [name for name in plan.schedule.columns if name != "doc_id"]
    spans_by_doc = plan.schedule.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("parts")
    )
    texts = documents.select("doc_id", "text", _content_version().alias("version"))
    joined = deduplicate_by_id(texts, "doc_id", "version").join(spans_by_doc, "doc_id")

    def slice_passages(words: Column) -> Column:
        def with_text(span: Column) -> Column:
            passage_words = F.slice(
                words, span.first_word.cast("int") + 1, span.words.cast("int")
            )
            return span.withField("text", array_join(passage_words, ""))

        return transform("parts", with_text)

    # Pass the word array as a lambda argument so Spark evaluates it once instead of once per passage.
    words = regexp_extract_all("text", lit(f"[^{_WHITESPACE}]+[{_WHITESPACE}]*"), 0)
    passages = joined.select(
        "doc_id", inline(transform(array(words), slice_passages)[0])
    )
    return passages.select(*plan.schedule.columns, "text")


def _content_version() -> Column:
    """Return a content hash that distinguishes documents with the same id."""
    return xxhash64("source", "text")


def _plan_sources(
    doc_sizes: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: float,
    block_words: int,
) -> pa.Table:
    """Compute each source's index, size, target, `quota` (target rounded to whole words) and number of `blocks`."""
    size_by_source = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing."
        )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    weight_by_source = weights(names) if callable(weights) else weights
    source_sizes = [size_by_source[name] for name in names]
    source_weights = [weight_by_source.get(name, 0) for name in names]
    targets = allocate_capped_targets(
        source_sizes, source_weights, Fraction(share) * sum(source_sizes), max_epochs
    )
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "source_number": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(source_sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "quota": pa.array(map(round, targets), pa.int64()),
            "blocks": pa.array(
                (max(1, math.ceil(target / block_words)) for target in targets),
                pa.int64(),
            ),
        }
    )


def _rank_slots(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Assign each `slot` a `source_number` and a `block`, which is its rank among that source's slots.

    The first 2^n van der Corput points are the multiples of 2^-n. Expressing cumulative weights in these units
    gives each source exactly its block count. Points beyond the last source leave gaps in the slot numbering.
    """
    num_bits = max(1, sum(block_counts)).bit_length()
    point = expr(
        " + ".join(
            f"shiftleft(shiftright(id, {bit}) & 1, {num_bits - 1 - bit})"
            for bit in range(num_bits)
        )
    )
    points = spark.range(1 << num_bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    bounds = [-math.inf, 0, *itertools.accumulate(block_counts), math.inf]
    slots = Bucketizer(splits=bounds, inputCol="point", outputCol="bucket").transform(
        points
    )
    slots = slots.filter(col("point") < sum(block_counts)).selectExpr(
        "slot", "bigint(bucket) - 1 AS source_number"
    )
    ranked = with_running_totals(
        slots, ["source_number"], [col("slot")], {"rank": lit(1)}
    )
    return ranked.selectExpr("slot", "source_number", "rank - 1 AS block")


def _build_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the document spans in each `block` of each source's stream, up to the source's quota."""
    sort_keys = [xxhash64(lit(seed), "doc_id"), col("doc_id")]
    cumulative_sizes = with_running_totals(
        doc_sizes.filter("size > 0"),
        ["source_number"],
        sort_keys,
        {"through": col("size")},
    )
    doc_epochs = cumulative_sizes.filter("through - size < quota").selectExpr(
        "*",
        "explode(sequence(0L, (quota - 1 - through + size) div source_size)) AS epoch",
    )
    doc_epochs = doc_epochs.withColumn(
        "start", expr("epoch * source_size + through - size")
    )
    doc_epochs = doc_epochs.withColumn("stop", expr("least(start + size, quota)"))
    spans = doc_epochs.selectExpr(
        "*",
        f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block",
    )
    spans = spans.withColumn("entry", expr(f"greatest(start, block * {block_words})"))
    return spans.withColumns(
        {
            "position": expr(f"entry % {block_words}"),
            "first_word": expr("entry - start"),
            "words": expr(f"least(stop, (block + 1) * {block_words}) - entry"),
        }
    )
