"""Test text normalization, lexicon matching and toxicity model training. The insults are synthetic test data."""

from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import expr

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    collect_sorted_rows,
    text,
    with_conflicting_columns,
    create_docs_df,
)
from turnout.llm import queries
from turnout.llm.lexicon import Lexicon, normalize_words
from turnout.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    learn_toxicity,
    score_toxicity,
)
from turnout.sources.tables import create_local_dataframe, read_table

LABELS_SCHEMA = "doc_id long, toxic int"
LEXICON = Lexicon(
    {
        "idiot": 1,
        "loser": 2,
        "ass": 4,
        "trash": 8,
        "scum*": 16,
        "scumbag": 32,
        "shut up": 64,
    },
    exceptions=["trash can", "take out the trash", "soap scum*"],
)


@pytest.mark.parametrize(
    ("sample", "weight"),
    [
        *(
            (variant, 1)
            for variant in (
                "IDIOT!!",
                "1d10t",
                "id!ot",
                "іdіоt",
                "ｉｄｉｏｔ",
                "ídíót",
                "id\u200biot$$$",
            )
        ),
        *((variant, 2) for variant in ("l0s3r", "1oser", "lo$er")),
        ("idiot, _idiot_ loser", 4),
        ("idiots in class 455", 0),
        ("a55", 4),
        ("scummy scumbag", 48),
        ("Shut\n up", 64),
        ("take out the trash can, you trash", 8),
        ("soap scum", 0),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(sample, weight):
    assert LEXICON.weigh(normalize_words(sample)) == weight


def test_score_is_length_normalized_and_covers_full_text(spark):
    texts = [
        "you idiot",
        f"{text(1, 2_000)} idiot",
        text(2, 200_000) + " idiot" * 3_000,
        *EDGE_CASE_TEXTS,
    ]
    scored = collect_sorted_rows(
        score_toxicity(documents(spark, texts), ToxicityModel()),
        "doc_id",
        "score",
        "predicted",
    )

    assert [predicted for _, _, predicted in scored[:3]] == [1, 0, 1]
    assert all(0 < score <= 1 for _, score, _ in scored[:3])
    assert {row[1:] for row in scored[3:]} == {(0, 0)}


def test_drop_toxic_preserves_clean_rows(spark):
    docs = with_conflicting_columns(
        create_docs_df(spark, [(1, "fine"), (1, "fine"), (1, "moron"), (None, None)])
    )
    clean_docs = drop_toxic(docs, ToxicityModel())

    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text", "score") == [
        (None, None, "extra"),
        *[(1, "fine", "extra")] * 2,
    ]


def test_training_learns_stems_and_downweights_benign_terms(spark):
    rng, texts, labels = Random(1), [], []
    for doc_id in range(200):
        words = (
            generate_words(doc_id, 80)
            + ["jerk"]
            + [f"zorg{suffix}" for suffix in generate_words(-doc_id, 3)]
            * (doc_id % 8 == 0)
        )
        texts.append(" ".join(rng.sample(words, len(words))))
        labels.append((doc_id, int(doc_id % 8 == 0)))
    texts += [texts[0]] * 100
    labels += [
        *((doc_id, 1) for doc_id in range(200, 300)),
        (None, 1),
        (1, None),
        (8, 0),
    ]
    model = learn_toxicity(
        documents(spark, texts), create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )

    assert model.weights["jerk"] < 0.2
    test_texts = [f"{text(900, 60)} zorgish zorgling", " ".join(generate_words(0, 80))]
    assert collect_sorted_rows(
        score_toxicity(documents(spark, test_texts), model), "doc_id", "predicted"
    ) == [(0, 1), (1, 0)]


def train_model_on_phrases(
    spark, toxic_phrases: list[str], clean_phrases: list[str], **options
) -> ToxicityModel:
    """Train a model on one document per phrase, with each phrase surrounded by filler words."""
    texts = [
        f"{text(n, 30)} {phrase} {text(n + 5_000, 30)}"
        for n, phrase in enumerate(toxic_phrases + clean_phrases)
    ]
    labels = [(n, int(n < len(toxic_phrases))) for n in range(len(texts))]
    return learn_toxicity(
        documents(spark, texts),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        **options,
    )


def test_stem_matches_unseen_variants_but_not_benign_words(spark):
    variants = [f"zorg{suffix}" for suffix in "abcdefghijkl"]
    model = train_model_on_phrases(
        spark, variants * 4, ["zorgonzola"] * 100 + [""] * 400
    )
    lexicon = Lexicon(model.weights, model.exceptions)

    assert lexicon.weigh(["zorgling"]) > 0.7
    assert lexicon.weigh(["zorgonzola"]) == 0


def test_training_ignores_topic_words_from_single_toxic_document(spark):
    model = train_model_on_phrases(
        spark, [" tulip ".join(generate_words(1, 20)), *["zorg"] * 10], [""] * 200
    )
    assert model.weights.keys() - ToxicityModel().weights.keys() == {"zorg"}


def test_training_adds_top_terms_up_to_max_terms(spark):
    model = train_model_on_phrases(
        spark, ["zorg"] * 14 + ["blix"] * 12 + ["quux"] * 10, [""] * 200, max_terms=2
    )
    assert model.weights.keys() - ToxicityModel().weights.keys() == {"zorg", "blix"}


def test_max_terms_logs_truncation_and_does_not_count_unused_stems_or_exceptions(
    spark, caplog
):
    toxic_terms = (
        [f"zorg{suffix}" for suffix in "abcdefghijklmnpq"]
        + ["blix"] * 12
        + ["quux"] * 10
    )
    benign_terms = ["zorgonzola", "zorgotten", "zorgood"]
    model = train_model_on_phrases(
        spark, toxic_terms, benign_terms * 3 + [""] * 400, max_terms=2
    )

    assert model.weights.keys() - ToxicityModel().weights.keys() == {"zorg*", "blix"}
    assert set(benign_terms) <= set(model.exceptions)
    assert "leaves out 1 of 3" in caplog.text


def test_training_scales_to_tens_of_thousands_of_terms_and_exceptions(spark):
    suffixes = ["".join(letters) for letters in product("bcdfghjkmnpq", repeat=4)]
    toxic_terms = [f"x{suffix}" for suffix in suffixes]
    benign_terms = [f"zorg{suffix}" for suffix in suffixes]
    toxic_phrases = [
        " ".join(Random(n).sample(toxic_terms, len(toxic_terms))) for n in range(12)
    ]
    model = train_model_on_phrases(
        spark,
        toxic_phrases,
        [" ".join(benign_terms)] * 30,
        start=ToxicityModel({"zorg*": 1.0}),
    )

    assert not set(toxic_terms) - model.weights.keys()
    assert not set(benign_terms) - set(model.exceptions)


@pytest.mark.parametrize("marks", [[], [(0, 1)]], ids=["no labels", "one label"])
def test_model_is_unchanged_without_both_classes(spark, marks):
    assert (
        learn_toxicity(
            documents(spark, ["a b"]),
            create_local_dataframe(spark, marks, LABELS_SCHEMA),
        )
        == ToxicityModel()
    )
    assert score_toxicity(documents(spark, []), ToxicityModel()).collect() == []


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, small_dir, tmp_path
):
    labels = read_table(spark, small_dir, "labels")
    scores = queries.toxicity_scores(spark, small_dir)
    outcomes = collect_sorted_rows(
        scores.filter("held_out").join(labels, "doc_id"), "toxic", "predicted"
    )
    assert (
        outcomes.count((1, 1))
        >= 0.85 * (outcomes.count((1, 1)) + outcomes.count((1, 0)))
        > 0
    )
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)

    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, small_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores)
