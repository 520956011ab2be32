"""Detect each file's license from its own notice, falling back to the license file in the nearest ancestor folder.

Passages containing a key term are scored against the templates by cosine similarity of sparse TF-IDF vectors, stored
as (term, weight) rows and joined on term. Passages are deduplicated before scoring. Inherited licenses are resolved by
joining each folder's ancestor paths to the license files' folders. Files are processed with built-in Spark functions only.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
)

from turnout.llm.corpus import text_or_empty
from turnout.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from turnout.llm.storage import keep, workspace
from turnout.operators.dedupe import first_per_key
from turnout.operators.lookups import skew_aware_join
from turnout.operators.sizes import get_parallelism

MIN_SIMILARITY = 0.7
# Template vectors are broadcast, so their size is capped.
MAX_TEMPLATE_CHARS = 5_000_000

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[sc]e|copying)(-[\w.-]*|\.(txt|md|rst|lesser|lib))?$"
)
_MATCH_COLUMNS = ("license", "similarity", "found_in")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``license``, ``similarity``, ``origin`` and ``found_in`` for each (``doc_id``, ``path``, ``text``) row.

    ``origin`` is 'license_file' or 'header' if the license is matched anywhere in the file's own text, and
    'inherited' if it comes from the file at ``found_in``. All four columns are null if there is no match. With multiple
    matches, a license grant takes precedence over "all rights reserved"; ties are broken by similarity, then by license
    name. A license file that matches no template assigns 'NOASSERTION' to its folder, which blocks inheritance from
    parent folders.

    ``templates`` are (license id, text) pairs. A null text matches nothing, and a null path inherits nothing.
    Duplicate rows, ids and paths each produce their own output row.
    """
    spark = files.sparkSession
    with workspace(spark) as materialize:
        template_vectors = materialize(
            _build_template_vectors(
                spark, standard_templates() if templates is None else templates
            )
        )
        scanned = keep(
            _extract_candidate_passages(
                files, _key_terms(template_vectors, min_similarity)
            )
        )
        passages = scanned.select(
            "file_no", "path", explode("passages").alias("passage")
        )
        passages = passages.withColumn("key", unhex(md5("passage")))
        matches = materialize(
            _find_best_matches(
                passages.select("key", "passage").distinct(),
                template_vectors,
                min_similarity,
            )
        )
        matched_passages = skew_aware_join(
            passages, matches, ["key"], spread_by="file_no", how="inner"
        )
        file_matches = keep(
            _select_best_per_key(
                matched_passages.select(
                    "file_no", "license", "similarity", col("path").alias("found_in")
                ),
                "file_no",
            )
        )

        license_files = (
            scanned.filter("is_license_file")
            .join(file_matches, "file_no", "left")
            .fillna({"license": "NOASSERTION"})
        )
        folder_licenses = license_files.selectExpr(
            "folder", "license", "similarity", "path AS found_in"
        )
        inherited = keep(
            _find_nearest_ancestor_license(
                scanned.select("folder").distinct(),
                materialize(_select_best_per_key(folder_licenses, "folder")),
            )
        )

    result = scanned.join(
        file_matches.select("file_no", struct(*_MATCH_COLUMNS).alias("own")),
        "file_no",
        "left",
    )
    result = skew_aware_join(
        result, inherited, ["folder"], spread_by="file_no", sample=scanned
    )
    origin = when(col("is_license_file"), "license_file").when(
        col("own").isNotNull(), "header"
    )
    origin = origin.when(col("above").isNotNull(), "inherited")
    result = result.withColumns({"finding": coalesce("own", "above"), "origin": origin})
    return result.select(
        "doc_id",
        "path",
        "finding.license",
        "finding.similarity",
        "origin",
        "finding.found_in",
    )


def _key_terms(template_vectors: DataFrame, min_similarity: float) -> list[str]:
    """Return prefilter terms: a passage must contain at least one to reach ``min_similarity`` with any template.

    Cosine similarity is bounded by the norm of the template vector restricted to the terms in the passage. For each
    template, select long, high-weight terms, which are rare in ordinary text, until the norm of the remaining terms
    falls below ``min_similarity``.
    """
    squared_weights = defaultdict(dict)
    selected = set()
    for template_no, term, weight in sorted(
        template_vectors.select("template_no", "term", "unit").collect()
    ):
        squared_weights[template_no][term] = weight**2
    # Allow for similarities being rounded to six decimal places before comparison.
    min_squared_norm = max(min_similarity - 1e-6, 0) ** 2 - 1e-9
    for template in sorted(squared_weights.values(), key=len):
        remaining = {
            term: squared_weight
            for term, squared_weight in template.items()
            if selected.isdisjoint(term.split())
        }
        squared_norm = sum(remaining.values())
        for term in sorted(
            remaining, key=lambda term: remaining[term] * len(term) ** 3, reverse=True
        ):
            if squared_norm < min_squared_norm:
                break
            selected.add(term)
            squared_norm -= remaining[term]
    return sorted(selected)


def _extract_candidate_passages(files: DataFrame, key_terms: list[str]) -> DataFrame:
    """Assign each file a surrogate key and extract the passages that may be license notices.

    Passages are sentences, paragraphs (a comment block counts as one) and, for license files, the full text.
    License files bypass the key term filter.
    """

    def is_candidate(text: Column) -> Column:
        return is_license_file | arrays_overlap(
            _extract_terms(text), split(lit(",".join(key_terms)), ",")
        )

    text = text_or_empty()
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    passages = concat(
        split(text, r"\n|\.\s(?=\p{Lu})"),
        split(text, r"\n\s*\n"),
        split(text, r"\n[^\p{L}\p{N}\n]*\n"),
        array(when(is_license_file, text)),
    )
    normalized_path = regexp_replace(concat(lit("/"), "path"), r"(/\.?)+/", "/")
    return files.select(
        monotonically_increasing_id().alias("file_no"),
        "doc_id",
        "path",
        regexp_replace(normalized_path, "/[^/]*$", "").alias("folder"),
        is_license_file.alias("is_license_file"),
        when(
            is_candidate(text), array_distinct(F.filter(passages, is_candidate))
        ).alias("passages"),
    )


def _extract_terms(text: Column) -> Column:
    """Return lowercase unigrams and bigrams with spelling and versions normalized, e.g. "v2.0" becomes "2"."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return concat(
            words,
            transform(
                next_words, lambda word, index: concat(words[index], lit(" "), word)
            ),
        )

    normalized = regexp_replace(lower(text), "licence", "license")
    normalized = regexp_replace(
        normalized, r"(?:\b|(?<=gpl))v\.? ?(?=\d)|(?<=\d)\.0\b", " "
    )
    words = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+(?:\.\d+)?"), 0)
    return transform(array(words), append_bigrams)[0]


def _term_frequencies(rows: DataFrame, text_col: str) -> DataFrame:
    """Return one row per unigram and bigram in ``text_col``, with the sublinear term frequency as ``tf``."""
    terms = rows.withColumn("term", explode(_extract_terms(col(text_col)))).drop(
        text_col
    )
    return terms.groupBy(*terms.columns).agg((1 + log(count("*"))).alias("tf"))


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return rows of ``template_no``, ``license``, ``term``, ``idf`` and ``unit`` (the L2-normalized TF-IDF weight).

    Document frequency counts licenses rather than templates. Single-word templates keep their original ``spelling``.
    """
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"expected templates of 1 to {MAX_TEMPLATE_CHARS} characters in all"
        )
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template_no", "pair")
    )
    templates_df = templates_df.selectExpr(
        "template_no", "pair[0] AS license", "pair[1] AS text"
    )
    spelling = when(
        size(_extract_terms(col("text"))) == 1,
        regexp_extract("text", r"[\p{L}\p{N}]+", 0),
    )
    terms = _term_frequencies(templates_df.withColumn("spelling", spelling), "text")
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    terms = terms.withColumn("idf", 1 + log(len(dict(templates)) / doc_frequency))
    weight = col("tf") * col("idf")
    return terms.withColumn(
        "unit",
        weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("template_no"))),
    )


def _find_best_matches(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``license`` match, if any, for each passage ``key``. Out-of-vocabulary terms get the minimum IDF.

    Passages are repartitioned by key before being exploded, to avoid shuffling terms and their products. Cosine
    similarity is bounded by the ratio of a passage's in-vocabulary norm to its full norm, which prunes most ordinary
    text before the join. Single-word templates are case-sensitive: "MIT" is a license, but "Mit" is a German word.
    """
    partitioned = passages.repartition(get_parallelism(passages.sparkSession), "key")
    idf = broadcast(templates.select("term", "idf").distinct())
    terms = _term_frequencies(partitioned, "passage").join(idf, "term", "left")
    vectors = terms.groupBy("key").agg(
        expr("sqrt(sum(pow(tf * nvl(idf, 1), 2))) AS length"),
        expr("sqrt(sum(pow(tf * idf, 2))) AS known_length"),
        expr(
            "collect_list(struct(term, tf * idf AS weight)) FILTER (WHERE idf IS NOT NULL) AS known"
        ),
    )
    candidates = vectors.filter(col("known_length") >= min_similarity * col("length"))
    shared_terms = candidates.select("key", "length", inline("known")).join(
        broadcast(templates), "term"
    )
    cosine = expr("round(sum(weight * unit / length), 6) AS similarity")
    similarities = shared_terms.groupBy(
        "key", "template_no", "license", "spelling"
    ).agg(cosine)
    matches = similarities.filter(col("similarity") >= min_similarity).join(
        partitioned, "key"
    )
    valid_matches = matches.filter("spelling IS NULL OR contains(passage, spelling)")
    return _select_best_per_key(
        valid_matches.select("key", "license", "similarity"), "key"
    )


def _select_best_per_key(matches: DataFrame, key: str) -> DataFrame:
    similarity = col("similarity")
    sort_key = struct(
        similarity.isNull(),
        col("license") == ALL_RIGHTS_RESERVED,
        -similarity,
        *matches.columns,
    )
    return first_per_key(matches, [key], sort_key)


def _find_nearest_ancestor_license(
    folders: DataFrame, folder_licenses: DataFrame
) -> DataFrame:
    """Return each ``folder`` with the match, as ``above``, from its nearest ancestor-or-self that declares a license."""
    depth = explode(sequence(lit(1), size(split("folder", "/"))))
    ancestors = folders.withColumn("depth", depth).withColumn(
        "ancestor", expr("substring_index(folder, '/', depth)")
    )
    license_lookup = folder_licenses.select(
        col("folder").alias("ancestor"), struct(*_MATCH_COLUMNS).alias("above")
    )
    licensed_ancestors = skew_aware_join(
        ancestors, license_lookup, ["ancestor"], spread_by="folder", how="inner"
    )
    return licensed_ancestors.groupBy("folder").agg(
        max_by("above", "depth").alias("above")
    )
