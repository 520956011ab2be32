"""Quality filtering with interpretable rules: a fixed base rule, then a decision list learned from labels.

The texts are scanned once to compute statistics. Training and rule evaluation use only those statistics.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when, xxhash64

from turnout.functions.numbers import ratio_or_zero
from turnout.llm.corpus import sample_by_hash, apply_text_udf, with_label
from turnout.llm.decision_lists import DecisionList, learn_decision_list

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 100_000

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_top_word",
    "n_letters",
    "n_upper",
    "n_digits",
)
# Features available to the learned rules in addition to n_words, as (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "upper_share": ("n_upper", "n_letters"),
    "digit_share": ("n_digits", "word_chars"),
}
FEATURES = (*RATIOS, "n_words")

_SYMBOLS = b"#*$%&|<>"
_BASE_FAILED_EXPR = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS`` and ``RATIOS`` per row. All statistics are 0 for null, empty or blank text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts the words in repeated word trigrams, including the first occurrence.
    """
    counts = apply_text_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    counts_df = docs.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
    return counts_df.withColumns(
        {name: ratio_or_zero(*operands) for name, operands in RATIOS.items()}
    )


def learn_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Learn rules that reject low-quality documents (``quality`` 0). Returns no rules unless both classes are present.

    The rules are fitted on at most ``max_rows`` labelled rows that pass the base rule, sampled by a hash of the id.
    """
    labelled = with_label(
        statistics.filter(f"NOT ({_BASE_FAILED_EXPR})").select("doc_id", *FEATURES),
        labels,
        "quality",
    )
    sample = sample_by_hash(
        labelled.withColumn("lot", xxhash64("doc_id")), "lot", max_rows
    ).toArrow()
    return learn_decision_list(
        {name: sample[name].to_numpy() for name in FEATURES},
        sample["label"].to_numpy() == 0,
    )


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the first matching learned rule, if the base rule passes) and ``kept``."""
    flagged = statistics.withColumn("base_failed", expr(_BASE_FAILED_EXPR))
    flagged = flagged.withColumn(
        "rejected_by", when(~col("base_failed"), rules.first_match())
    )
    return flagged.withColumn("kept", expr("NOT base_failed AND rejected_by IS NULL"))


def _compute_text_counts(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_counts = Counter(words)
    code_points = np.frombuffer(
        b"".join(words).decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    histogram = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(histogram)
    char_counts = list(
        zip(
            map(chr, distinct_code_points.tolist()),
            histogram[distinct_code_points].tolist(),
        )
    )
    return {
        "n_words": len(words),
        "word_chars": len(code_points),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_distinct_words": len(word_counts),
        "n_top_word": max(word_counts.values(), default=0),
        "n_letters": sum(count for char, count in char_counts if char.isalpha()),
        "n_upper": sum(count for char, count in char_counts if char.isupper()),
        "n_digits": sum(count for char, count in char_counts if char.isdigit()),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    first_position_by_trigram = {}
    first_positions = np.fromiter(
        map(
            first_position_by_trigram.setdefault,
            zip(words, words[1:], words[2:]),
            range(len(words)),
        ),
        np.int64,
    )
    if len(first_position_by_trigram) == len(first_positions):
        return 0
    is_repeated = np.bincount(first_positions)[first_positions] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
