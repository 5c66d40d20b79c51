"""Toxicity scoring with a weighted lexicon.

Text is normalized so that homoglyphs and leetspeak cannot hide a term, then a single Aho-Corasick pass finds all
terms and exception phrases. Terms match whole words; a stem, written with a trailing `*`, may be followed by a
short suffix. Scoring requires no shuffle.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    desc,
    exp,
    explode,
    expr,
    when,
)

from fleetgauge.llm.arrays import iter_batch_slices
from fleetgauge.llm.tasks import map_batches, map_texts, sanitize_text
from fleetgauge.operators.ranking import hash_sample
from fleetgauge.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7

# Maximum length of the suffix after a stem, and minimum length of a learned stem.
MAX_SUFFIX_LENGTH = 2
_MIN_STEM_LENGTH = 5

# Common English insults, weighted by the fraction of uses that are abusive, and phrases in which they are harmless.
INSULT_WEIGHTS = {
    "asshole": 1.0,
    "bastard": 0.8,
    "bitch": 0.9,
    "clown": 0.5,
    "cretin": 1.0,
    "disgusting": 0.6,
    "dumbass": 1.0,
    "fuck you": 1.0,
    "go to hell": 0.9,
    "idiot": 1.0,
    "idiots": 1.0,
    "imbecile": 1.0,
    "jerk": 0.6,
    "kill yourself": 1.0,
    "loser": 0.7,
    "moron": 1.0,
    "morons": 1.0,
    "pathetic": 0.7,
    "piece of shit": 1.0,
    "scum": 0.9,
    "scumbag": 1.0,
    "shut up": 0.6,
    "stupid": 0.8,
    "trash": 0.5,
    "worthless": 0.6,
}
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "idiot savant",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash bin",
    "trash can",
)

# Map Cyrillic and Greek homoglyphs to Latin and strip invisible characters. Accents distinguish words, so keep them.
_HOMOGLYPH_TABLE = str.maketrans(
    "АВЕКМНОРСТУХІЈЅавекмнорстухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχı",
    "ABEKMHOPCTYXIJSabekmhopctyxijsdABEZHIKMNOPTYXaeikvoptuxi",
    "\u00ad\u200b\u200c\u200d\u2060\ufeff",
)
# Leetspeak substitutions. "1" can mean either i or l, so it is resolved at match time.
_LEETSPEAK_TABLE = str.maketrans("034578@$!", "oeastbasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_NON_ASCII_SEPARATOR_PATTERN = re.compile(r"[^\x00-\x7f\w]")
_ASCII_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# Training assumptions: the fraction of a toxic term's occurrences that are in toxic documents, and the prior
# log-odds that a word is toxic, for unknown words and for words in the seed lexicon.
_PURITY = 0.95
_UNLISTED_PRIOR_LOG_ODDS = -7.0
_LISTED_PRIOR_LOG_ODDS = 5.0
_MIN_TERM_WEIGHT = 0.25
# Words reaching these log-odds have enough evidence on their own, and say nothing about rare forms of their stem.
_CONFIDENT_LOG_ODDS = 4.0


def normalize_words(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 words, replacing homoglyphs and leetspeak with the intended letters."""
    if _NON_LATIN_PATTERN.search(text):
        text = _NON_ASCII_SEPARATOR_PATTERN.sub(
            " ", unicodedata.normalize("NFKC", text).translate(_HOMOGLYPH_TABLE)
        )
    return (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text.lower())
        .encode()
        .translate(_ASCII_SEPARATOR_TABLE)
        .split()
    )


def _decode_leetspeak(found: re.Match) -> str:
    """Decode leetspeak characters within a word. Standalone numbers and surrounding punctuation are not decoded."""
    symbols = found[0]
    text = found.string
    start = found.start()
    end = found.end()
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if follows_letter and precedes_letter:
        return symbols.translate(_LEETSPEAK_TABLE) if symbols[:2] != "!!" else symbols
    if follows_letter:
        return symbols.rstrip("@$!").translate(_LEETSPEAK_TABLE) + " "
    return (
        " " + symbols.lstrip("@!").translate(_LEETSPEAK_TABLE)
        if precedes_letter
        else symbols
    )


def _join_and_pad(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode()} "


def _normalize_term(term: str) -> str:
    return _join_and_pad(normalize_words(term)).strip() + "*" * term.endswith("*")


@dataclass(frozen=True)
class Lexicon:
    """Words, stems and phrases with weights (usually up to 1), and exception phrases in which matches are ignored."""

    weights: Mapping[str, float] = field(default_factory=INSULT_WEIGHTS.copy)
    exceptions: Sequence[str] = HARMLESS_PHRASES
    # Length normalization: a text with 3x this many words needs twice the weight of a short one for the same score.
    tolerant_length: int = 2000

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, weight in [
            *self.weights.items(),
            *dict.fromkeys(self.exceptions).items(),
        ]:
            if words := normalize_words(phrase):
                pattern = (
                    _join_and_pad(words).rstrip()
                    if phrase.endswith("*")
                    else _join_and_pad(words)
                )
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton

    def score(self, text: str) -> float:
        """Return a toxicity score from 0 to 1.

        Two full-weight terms in a short text exceed `TOXICITY_THRESHOLD`. Repeats of a term contribute less.
        """
        if not len(self._automaton):
            return 0.0
        words = normalize_words(text)
        raw_score = math.fsum(
            weight * math.sqrt(count)
            for (weight, _), count in self._hits(_join_and_pad(words)).items()
        )
        return 1 - math.exp(
            -raw_score / math.sqrt(1 + len(words) / self.tolerant_length)
        )

    def _hits(self, normalized: str) -> Counter[tuple[float, str]]:
        """Count matches outside the exception phrases, keyed by (highest weight, matched text)."""
        best_hits: dict[range, tuple[float, str]] = {}
        exception_positions: set[int] = set()
        for variant in (
            [normalized.replace("1", letter) for letter in "1il"]
            if "1" in normalized
            else [normalized]
        ):
            for end, (length, weight) in self._automaton.iter(variant):
                # The span is empty if a stem's suffix exceeds MAX_SUFFIX_LENGTH.
                span = range(
                    end - length + 1,
                    variant.find(" ", end, end + MAX_SUFFIX_LENGTH + 2) + 1,
                )
                if weight is None:
                    exception_positions.update(span)
                elif span:
                    hit = weight, variant[span.start : span.stop]
                    best_hits[span] = max(hit, best_hits.get(span, hit))
        return Counter(
            hit
            for span, hit in best_hits.items()
            if not exception_positions.issuperset(span)
        )


def with_toxicity(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add or replace the `score` column with the toxicity of each row's full text. Duplicate rows are preserved.

    Null and empty texts score 0. Only the `text` column is read. Empty input returns no rows.
    """
    return documents.withColumn("score", _toxicity_score(lexicon))


def drop_toxic(
    documents: DataFrame,
    lexicon: Lexicon = Lexicon(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below `threshold`, with all their columns. Null and empty texts are kept."""
    return documents.filter(_toxicity_score(lexicon) < threshold)


def _toxicity_score(lexicon: Lexicon) -> Column:
    return map_texts(
        "text",
        lambda texts: [lexicon.score(text) for text in texts.to_pylist()],
        "double",
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = Lexicon(),
    max_examples: int = 30_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend and reweight `seed_lexicon` with words that distinguish toxic from clean documents, in any language.

    Trains on a hash sample of at most `max_examples` labelled documents, and adds at most the `max_terms`
    highest-weighted words. A word's weight is the probability that it is a toxic term, times the fraction of its
    occurrences that are toxic. Toxic occurrences are deduplicated by their two neighbouring words, so that copies of
    one toxic document cannot inflate the weights of its harmless words. Counts for word forms with too little
    evidence are pooled by stem. Null labels are ignored, and conflicting labels resolve to toxic. Returns
    `seed_lexicon` if there are no examples.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) > 0 AS is_toxic"))
    )
    sample = broadcast(hash_sample(doc_labels, "doc_id", max_examples))
    examples = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("is_toxic", sanitize_text().alias("text"))
    )
    word_usage = map_batches(
        examples, _collect_word_usage, "term string, toxic_context binary, clean bigint"
    )
    term_counts = materialize(
        word_usage.groupBy("term").agg(
            count_distinct("toxic_context").alias("toxic"),
            F.sum("clean").alias("clean"),
        )
    )
    total_toxic, total_clean = term_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return seed_lexicon

    seed_weights = {
        _normalize_term(term): weight for term, weight in seed_lexicon.weights.items()
    }
    base_rate = total_toxic / (total_toxic + total_clean)
    purity = max(_PURITY, (1 + base_rate) / 2)
    toxic = col("toxic")
    clean = col("clean")
    is_seed_term = col("term").isin(list(seed_weights))
    log_odds = (
        when(is_seed_term, _LISTED_PRIOR_LOG_ODDS).otherwise(_UNLISTED_PRIOR_LOG_ODDS)
        + toxic * math.log(purity / base_rate)
        + clean * math.log((1 - purity) / (1 - base_rate))
    )
    terms = term_counts.unionByName(
        _aggregate_stem_counts(term_counts.filter(log_odds < _CONFIDENT_LOG_ODDS))
    )
    weighted_terms = terms.withColumn(
        "weight", toxic / (toxic + clean) / (1 + exp(-log_odds))
    )
    top_terms = weighted_terms.filter(
        is_seed_term | (col("weight") >= _MIN_TERM_WEIGHT)
    )
    top_terms = top_terms.orderBy(~is_seed_term, desc("weight"), "term").limit(
        len(seed_weights) + max_terms
    )
    weights = seed_weights | {row.term: row.weight for row in top_terms.collect()}
    return Lexicon(weights, seed_lexicon.exceptions, seed_lexicon.tolerant_length)


def _aggregate_stem_counts(term_counts: DataFrame) -> DataFrame:
    """Sum word counts by stem, keeping stems that appear in more than one form in toxic documents."""
    stem_lengths = f"sequence(greatest({_MIN_STEM_LENGTH}, length(term) - {MAX_SUFFIX_LENGTH}), length(term))"
    word_forms = term_counts.filter(F.length("term") >= _MIN_STEM_LENGTH).withColumn(
        "letters", explode(expr(stem_lengths))
    )
    stem_counts = word_forms.groupBy(
        expr("concat(left(term, letters), '*') AS term")
    ).agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        expr("count_if(toxic > 0) AS forms"),
    )
    return stem_counts.filter("forms > 1").drop("forms")


def _collect_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's clean document frequency, and its neighbouring words at one occurrence per toxic document."""
    for examples in (
        batch[chunk] for batch in batches for chunk in iter_batch_slices(batch["text"])
    ):
        clean_counts: Counter[bytes] = Counter()
        toxic_contexts: set[tuple[bytes, bytes]] = set()
        for is_toxic, text in zip(
            examples["is_toxic"].to_pylist(), examples["text"].to_pylist()
        ):
            words = normalize_words(text)
            if is_toxic:
                toxic_contexts.update(
                    dict(
                        zip(
                            words, map(b" ".join, zip([b"", *words], [*words[1:], b""]))
                        )
                    ).items()
                )
            else:
                clean_counts.update(set(words))
        yield pa.record_batch(
            {
                "term": pa.array(
                    [*clean_counts, *(term for term, _ in toxic_contexts)], pa.string()
                ),
                "toxic_context": pa.array(
                    [None] * len(clean_counts)
                    + [context for _, context in toxic_contexts],
                    pa.binary(),
                ),
                "clean": pa.array(
                    [*clean_counts.values()] + [0] * len(toxic_contexts), pa.int64()
                ),
            }
        )
