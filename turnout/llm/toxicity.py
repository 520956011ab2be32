"""Lexicon-based toxicity scoring, using the total weight of abusive terms per word.

The lexicon starts from a short English list. Training on labelled documents reweights these terms and adds words
and stems in any language, with harmless words that share such a stem as exceptions. Words are counted in Spark;
only the candidates associated with toxic texts, and the exceptions, are collected to the driver.
"""

import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    left,
    lit,
    when,
    zeroifnull,
)

from turnout.llm.corpus import (
    apply_text_udf,
    prefilter_labelled_docs,
    iter_rows,
    with_label,
)
from turnout.llm.lexicon import Lexicon, normalize_words
from turnout.llm.storage import workspace
from turnout.sources.tables import create_local_dataframe

# Common abusive English terms, grouped by how likely an occurrence is to be abusive.
SEED_TERMS = {
    1.0: (
        "asshole*",
        "bastard",
        "bitch",
        "cunt*",
        "dickhead*",
        "dumbass*",
        "fuck*",
        "go to hell",
        "idiot",
        "idiots",
        "imbecile*",
        "kill yourself",
        "moron",
        "morons",
        "motherfuck*",
        "piece of shit",
        "scumbag*",
        "slut",
        "whore",
    ),
    0.7: (
        "bullshit",
        "cretin",
        "idiotic",
        "loser",
        "losers",
        "pathetic",
        "scum",
        "shit",
        "shut up",
        "stupid",
    ),
    0.3: (
        "clown",
        "crap",
        "disgusting",
        "dumb",
        "filth",
        "freak",
        "garbage",
        "jerk",
        "trash",
        "ugly",
        "worthless",
    ),
}
# Harmless phrases that contain a seed term.
EXCEPTION_PHRASES = (
    "bastard file",
    "circus clown",
    "clean and jerk",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "freak accident",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "loser bracket",
    "losers bracket",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "ugly duckling",
)

TOXICITY_THRESHOLD = 0.7

# Added to every text's word count, so that one mild term does not flag a short text as toxic.
_PADDING_WORDS = 60
_STEEPNESS = 4
_STEM_LENGTHS = range(3, 13)
# Thresholds for a learned term: occurrences in toxic texts, and their fraction of all its occurrences.
_MIN_OCCURRENCES = 2
_MIN_PRECISION = 0.6
# Pseudocount: a term's prior weight counts as this many labelled occurrences.
_PRIOR_COUNT = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, exception phrases, and the weight per word at which the score reaches ``TOXICITY_THRESHOLD``."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: {
            term: weight for weight, terms in SEED_TERMS.items() for term in terms
        }
    )
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    toxic_density: float = 0.005

    def density(self, column: str = "text") -> Column:
        lexicon = Lexicon(self.weights, self.exceptions)

        def compute_density(text: bytes) -> float:
            words = normalize_words(text.decode(errors="replace"))
            return lexicon.weigh(words) / (len(words) + _PADDING_WORDS)

        return apply_text_udf(compute_density, "double", column)

    def score(self, column: str = "text") -> Column:
        """Return a score from 0 to 1 that increases with density. Texts that are null, empty or match no term score 0."""
        odds = F.pow(self.density(column) / self.toxic_density, _STEEPNESS) * (
            TOXICITY_THRESHOLD / (1 - TOXICITY_THRESHOLD)
        )
        return 1 - 1 / (1 + odds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= TOXICITY_THRESHOLD``) to all rows, even with null or duplicate IDs."""
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the columns unchanged."""
    return docs.filter(model.score() < TOXICITY_THRESHOLD)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    start: ToxicityModel = ToxicityModel(),
    max_terms: int | None = None,
) -> ToxicityModel:
    """Train a model, initialized from ``start``, on all documents labelled in the ``toxic`` column of ``labels``.

    Every qualifying term and exception is added to the lexicon. If ``max_terms`` is set, only that many of the strongest
    new terms are added, and the number dropped is logged. Returns ``start`` unchanged unless both classes are present.
    """
    with workspace(docs.sparkSession) as store:
        examples = store(
            with_label(prefilter_labelled_docs(docs, labels), labels, "toxic")
            .select("label", "text")
            .dropna()
        )
        word_counts = store(_count_word_occurrences(examples))
        toxic, clean, toxic_vocab_size = word_counts.agg(
            F.sum("toxic"), F.sum("clean"), count_if(col("toxic") > 0)
        ).first()
        if not toxic or not clean:
            return start
        terms = store(
            _count_term_occurrences(
                word_counts,
                toxic / (toxic + clean),
                toxic_vocab_size,
                list(start.weights),
            )
        )
        weights = _compute_term_weights(
            _select_top_terms(_prune_redundant_stems(terms.collect()), max_terms),
            start.weights,
        )
        false_positives = sorted(
            _find_false_positive_words(word_counts, weights).collect(),
            key=lambda row: (-row.clean, row.word),
        )
        exceptions = tuple(
            dict.fromkeys([*start.exceptions, *(row.word for row in false_positives)])
        )
        model = replace(start, weights=weights, exceptions=exceptions)
        return replace(model, toxic_density=_select_best_threshold(examples, model))


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Count each word's ``toxic`` and ``clean`` occurrences, at most once per text.

    Toxic occurrences are deduplicated by their neighbouring words. Otherwise, every rare word in a heavily duplicated
    toxic document would be learned as abusive.
    """
    partial_counts = examples.mapInArrow(
        _count_words_in_batches, "word string, context long, clean long"
    )
    context_counts = partial_counts.groupBy("word", "context").agg(
        F.sum("clean").alias("clean")
    )
    return context_counts.groupBy("word").agg(
        count("context").alias("toxic"), F.sum("clean").alias("clean")
    )


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"word": pa.string(), "context": pa.int64(), "clean": pa.int64()}
    )
    for batch in batches:
        clean_counts, toxic_batches = Counter(), []
        for label, text in iter_rows(
            batch.set_column(1, "text", batch["text"].view(pa.binary()))
        ):
            words = normalize_words(text.decode(errors="replace"))
            if label:
                word_neighbours = dict(zip(words, zip(["", *words], [*words[1:], ""])))
                contexts = [
                    crc32(" ".join(neighbours).encode())
                    for neighbours in word_neighbours.values()
                ]
                toxic_batches.append(
                    pa.record_batch(
                        [list(word_neighbours), contexts, [0] * len(word_neighbours)],
                        schema,
                    )
                )
            else:
                clean_counts.update(set(words))
        clean_batch = pa.record_batch(
            [
                list(clean_counts),
                [None] * len(clean_counts),
                list(clean_counts.values()),
            ],
            schema,
        )
        yield pa.concat_batches([*toxic_batches, clean_batch])


def _explode_stems(word_counts: DataFrame) -> DataFrame:
    """Explode each word into one row per stem, adding the stem as ``term``."""
    stems = (
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    )
    return word_counts.withColumn("term", explode(array(*stems))).dropna()


def _count_term_occurrences(
    word_counts: DataFrame,
    base_rate: float,
    toxic_vocab_size: int,
    known_terms: list[str],
) -> DataFrame:
    """Count occurrences of the known terms and of the words and stems associated with toxic texts.

    A stem generalizes to unseen words, so each of its words contributes a total of 1, split by its toxic/clean ratio.
    This stops a frequent word like "idiot" from dominating "idio*". More distinct words in toxic texts mean more
    chance associations, so the log-likelihood ratio (``evidence``) must exceed ``log(toxic_vocab_size)``.
    """
    stem_counts = _explode_stems(word_counts).selectExpr(
        "term", "toxic / (toxic + clean) AS toxic", "clean / (toxic + clean) AS clean"
    )
    terms = stem_counts.unionByName(word_counts.withColumnRenamed("word", "term"))
    terms = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    precision = toxic / (toxic + clean)
    evidence = toxic * F.log(precision / base_rate) + zeroifnull(
        clean * F.log((1 - precision) / (1 - base_rate))
    )
    is_predictive = (precision >= max(_MIN_PRECISION, (1 + base_rate) / 2)) & (
        evidence > log(toxic_vocab_size)
    )
    return terms.withColumns(
        {"evidence": evidence, "known": col("term").isin(known_terms)}
    ).filter(col("known") | is_predictive)


def _get_shorter_stems(term: str) -> list[str]:
    """Return the other stems that match everything ``term`` matches, longest first."""
    max_length = len(term.rstrip("*")) - term.endswith("*")
    return [
        f"{term[:length]}*"
        for length in reversed(_STEM_LENGTHS)
        if length <= max_length
    ]


def _prune_redundant_stems(candidates: list[Row]) -> list[Row]:
    """Drop new stems that fall below the thresholds after excluding the words covered by longer stems."""
    selected = []
    covered_toxic = Counter()
    covered_clean = Counter()
    for row in sorted(candidates, key=lambda row: (-len(row.term), row.term)):
        toxic = row.toxic - covered_toxic[row.term]
        clean = row.clean - covered_clean[row.term]
        if (
            row.known
            or round(toxic - max(_MIN_OCCURRENCES, _MIN_PRECISION * (toxic + clean)), 9)
            >= 0
        ):
            selected.append(row)
            if row.term.endswith("*"):
                covered_toxic.update(dict.fromkeys(_get_shorter_stems(row.term), toxic))
                covered_clean.update(dict.fromkeys(_get_shorter_stems(row.term), clean))
    return selected


def _select_top_terms(candidates: list[Row], max_terms: int | None) -> list[Row]:
    """Return the known terms plus the top ``max_terms`` new terms by evidence, or all terms if there is no limit."""
    new_terms = sorted(
        (row for row in candidates if not row.known),
        key=lambda row: (-row.evidence, row.term),
    )
    if max_terms is None or len(new_terms) <= max_terms:
        return candidates
    logging.getLogger(__name__).warning(
        "max_terms leaves out %d of %d learned terms",
        len(new_terms) - max_terms,
        len(new_terms),
    )
    dropped_terms = {row.term for row in new_terms[max_terms:]}
    return [row for row in candidates if row.term not in dropped_terms]


def _compute_term_weights(
    terms: list[Row], initial_weights: Mapping[str, float]
) -> dict[str, float]:
    """Compute each term's weight as the toxic fraction of its occurrences, smoothed towards a prior.

    The prior is the term's initial weight, falling back to the weight of its longest stem and then to 0. A rare
    variant of a common insult therefore gets a weight similar to the other variants.
    """
    weights = dict(initial_weights)
    for row in sorted(terms, key=lambda row: len(_get_shorter_stems(row.term))):
        prior = next(
            (
                weights[term]
                for term in (row.term, *_get_shorter_stems(row.term))
                if term in weights
            ),
            0.0,
        )
        weights[row.term] = round(
            (row.toxic + _PRIOR_COUNT * prior) / (row.toxic + row.clean + _PRIOR_COUNT),
            6,
        )
    return weights


def _find_false_positive_words(
    word_counts: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Find words that are matched only by a stem and are ``clean`` in over two thirds of their occurrences."""
    terms = create_local_dataframe(
        word_counts.sparkSession, zip(weights), "term string"
    )
    mostly_clean = word_counts.filter(
        f"clean >= {_MIN_OCCURRENCES} AND clean > 2 * toxic"
    )
    unlisted_words = mostly_clean.join(terms.toDF("word"), "word", "left_anti")
    return (
        _explode_stems(unlisted_words)
        .join(terms, "term", "left_semi")
        .select("word", "clean")
        .distinct()
    )


def _select_best_threshold(examples: DataFrame, model: ToxicityModel) -> float:
    """Among density thresholds with near-minimal classification error, return the one closest to the model's own."""
    steps = np.arange(-32, 33)
    step_ratio = 2 ** (1 / 8)
    step_col = floor(F.log(step_ratio, model.density() / model.toxic_density + 1e-9))
    errors = np.zeros(len(steps))
    for label, step, row_count in (
        examples.select("label", step_col.alias("step"))
        .groupBy("label", "step")
        .count()
        .collect()
    ):
        errors += row_count * ((step >= steps) != label)
    near_optimal_steps = steps[errors <= errors.min() + np.sqrt(errors.min())]
    return float(model.toxic_density * step_ratio ** min(near_optimal_steps, key=abs))
