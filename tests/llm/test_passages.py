"""Test anchor chaining against a quadratic search and passage detection against an index of all word windows."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    collect_sorted_rows,
    text,
    with_conflicting_columns,
    create_docs_df,
)
from turnout.llm import chaining, partners, queries, seeds
from turnout.llm.passages import (
    Matching,
    _chain_by_source_range,
    remove_passages,
    find_repeated_passages,
)
from turnout.llm.storage import keep
from turnout.llm.stretches import pack, unpack_segments
from turnout.sources.tables import read_table

COLUMNS = (
    "doc_id",
    "start_word",
    "end_word",
    "source_doc_id",
    "source_start_word",
    "source_end_word",
    "identity",
)


def assert_complete_and_sound(
    texts: dict[int, str], passages: list[tuple], min_words: int
) -> None:
    """Assert that passages cover every window seen in an earlier document and meet the similarity threshold."""
    words = {id: t.encode().lower().split() for id, t in texts.items()}
    covered = defaultdict(set)
    first_doc_by_window = {}
    for doc_id, start, end, source_id, source_start, source_end, identity in passages:
        covered[doc_id].update(range(start, end))
        passage, source = (
            words[doc_id][start:end],
            words[source_id][source_start:source_end],
        )
        assert (
            source_id < doc_id
            and len(passage) == end - start >= min_words
            and identity >= 0.8 - 1e-9
        )
        if identity == 1:
            assert passage == source or all(
                b" ".join(passage[n : n + min_words]) in b" ".join(source)
                for n in range(len(passage))
            )
        elif len(passage) < 300:
            assert chaining.edit_distance(passage, source) <= len(passage) / 4
    for doc_id, doc_words in sorted(words.items()):
        for start in range(len(doc_words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    hash(tuple(doc_words[start : start + min_words])), doc_id
                )
                < doc_id
            ):
                assert covered[doc_id].issuperset(range(start, start + min_words)), (
                    doc_id,
                    start,
                )


@pytest.mark.parametrize("seed", range(5))
def test_best_chain_matches_quadratic_search(seed):
    rng = Random(seed)
    anchors = sorted({(rng.randrange(150), rng.randrange(150)) for _ in range(120)})
    best_scores = []
    for x, y in anchors:
        candidate_scores = (
            score - (x - a) - (y - b)
            for (a, b), score in zip(anchors, best_scores)
            if a < x and b < y
        )
        best_scores.append(30 + max([0, *candidate_scores]))

    chains = chaining.chain_anchors(anchors, max_gap=15)
    assert 30 * len(chains[0]) - (sum(chains[0][-1]) - sum(chains[0][0])) == max(
        best_scores
    )
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        a < x and b < y for chain in chains for (a, b), (x, y) in zip(chain, chain[1:])
    )


def test_finds_and_removes_exact_and_edited_passages(spark):
    shared = generate_words(1, 120)
    edited = [
        *shared[:30],
        "swapped",
        *shared[31:60],
        "two",
        "more",
        *shared[60:90],
        *shared[93:],
    ]
    texts = [
        [*generate_words(2, 10), *shared, *generate_words(3, 10)],
        [*generate_words(4, 200), *shared[:50], *generate_words(5, 5)],
        [*generate_words(6, 7), *edited, *generate_words(7, 80)],
        [*generate_words(8, 60), *shared[:49], *generate_words(9, 60)],
        generate_words(10, 70) * 2,
    ]
    docs = documents(spark, map(" ".join, texts))
    passages = find_repeated_passages(docs)

    assert collect_sorted_rows(passages, *COLUMNS) == [
        (1, 200, 250, 0, 10, 60, 1.0),
        (2, 7, 126, 0, 10, 130, 116 / 122),
    ]
    texts[1][200:250] = texts[2][7:126] = []
    deduplicated = remove_passages(with_conflicting_columns(docs), passages)
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == list(
        enumerate(map(" ".join, texts))
    )


def test_finds_all_exact_repeats_in_spliced_and_periodic_texts(spark, as_if_large):
    rng = Random(5)
    fragments = [text(n, rng.randint(3, 9)) for n in range(5)] + [
        "la " * 9,
        "ti ta " * 5,
    ]
    texts = {
        doc_id: " ".join(rng.choices(fragments, k=rng.randint(1, 12)))
        for doc_id in range(150)
    }
    matching = Matching(min_words=16, seed_words=3, window=4, max_gap=6, reach=3)
    passages = find_repeated_passages(create_docs_df(spark, texts.items()), matching)
    assert_complete_and_sound(texts, collect_sorted_rows(passages, *COLUMNS), 16)


def test_job_covers_every_repeated_window(spark, small_dir):
    texts = dict(
        collect_sorted_rows(read_table(spark, small_dir, "documents"), "doc_id", "text")
    )
    assert_complete_and_sound(
        texts,
        collect_sorted_rows(queries.repeated_passages(spark, small_dir), *COLUMNS),
        50,
    )


def test_returns_one_passage_per_duplicate_and_none_for_edge_cases(spark):
    long_text = text(1, 100_000)
    short_text = text(2, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text),
        (21, long_text),
        (None, long_text),
    ]
    rows += [(n, short_text) for n in range(30, 130)]
    passages = collect_sorted_rows(
        find_repeated_passages(with_conflicting_columns(create_docs_df(spark, rows))),
        *COLUMNS,
    )
    assert passages == [
        (21, 0, 100_000, 20, 0, 100_000, 1.0),
        *((n, 0, 60, 30, 0, 60, 1.0) for n in range(31, 130)),
    ]


def replace_words(words: list[str], positions, prefix: str = "edit") -> list[str]:
    """Return a copy of the words with synthetic substitutions at the given positions."""
    return [
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_finds_edited_passage_when_earlier_documents_contain_fragments(spark):
    passage = generate_words(1, 70)
    partial_copies = [
        [*generate_words(2, 30), *passage[:45], *generate_words(3, 30)],
        [*generate_words(4, 30), *passage[25:], *generate_words(5, 30)],
    ]
    docs = documents(
        spark, map(" ".join, [*partial_copies, passage, replace_words(passage, [35])])
    )
    assert collect_sorted_rows(find_repeated_passages(docs), *COLUMNS) == [
        (3, 0, 70, 2, 0, 70, 69 / 70)
    ]


def test_finds_entire_long_passage_despite_frequent_seeds(spark, monkeypatch):
    monkeypatch.setattr(partners, "CELL_SIDE", 3)
    monkeypatch.setattr(partners, "_PART_BYTES", 1)
    monkeypatch.setattr(partners, "_MAX_PARTS", 2)
    passage = generate_words(1, 400)
    starts = [*range(0, 400, 20)] * 6
    partial_copies = [
        [
            *generate_words(100 + n, 30),
            *passage[start : start + 40],
            *generate_words(900 + n, 30),
        ]
        for n, start in enumerate(starts)
    ]
    docs = documents(
        spark,
        map(
            " ".join,
            [*partial_copies, passage, replace_words(passage, range(15, 400, 40))],
        ),
    )
    assert collect_sorted_rows(find_repeated_passages(docs), *COLUMNS) == [
        (121, 0, 400, 120, 0, 400, 390 / 400)
    ]


def test_finds_all_passages_down_to_min_identity(spark):
    rng, cases = Random(3), []
    for step in (5, 6, 7, 8, 10):
        cases += [(size, range(step - 1, size - 2, step)) for size in range(50, 101, 2)]
    for edit_rate in (0.1, 0.15, 0.2):
        cases += [
            (size, rng.sample(range(2, size - 2, 3), int(edit_rate * size)))
            for size in range(50, 101)
        ]
    texts, expected = [], []
    for n, (size, positions) in enumerate(cases):
        texts += [
            generate_words(n, size),
            replace_words(generate_words(n, size), positions),
        ]
        expected.append(
            (2 * n + 1, 0, size, 2 * n, 0, size, (size - len(positions)) / size)
        )
    assert (
        collect_sorted_rows(
            find_repeated_passages(documents(spark, map(" ".join, texts))), *COLUMNS
        )
        == expected
    )


def test_finds_and_removes_every_occurrence_within_document(spark):
    shared = generate_words(1, 120)
    unique = [generate_words(n, 300) for n in (2, 3, 4)]
    words_with_repeats = [
        *unique[0],
        *shared,
        *unique[1],
        *replace_words(shared, range(15, 120, 30)),
        *unique[2],
    ]
    docs = documents(spark, map(" ".join, [shared, words_with_repeats]))
    passages = find_repeated_passages(docs)

    assert collect_sorted_rows(passages, *COLUMNS) == [
        (1, 300, 420, 0, 0, 120, 1.0),
        (1, 720, 840, 0, 0, 120, 116 / 120),
    ]
    assert collect_sorted_rows(remove_passages(docs, passages), "doc_id", "text")[
        1
    ] == (1, " ".join(unique[0] + unique[1] + unique[2]))


def make_single_cell_table(segments: np.ndarray) -> pa.Table:
    """Build a single-cell table with one document per segment, each with a seed in the OPEN state."""
    common_fields = {
        "cell": 0,
        "place": 66,
        "state": partners.OPEN,
        "low": 0,
        "high": 136,
        "asks": True,
        "offers": True,
    }
    rows = [
        common_fields | {"doc_id": n, "stretch": words.astype("<u4").tobytes()}
        for n, words in enumerate(segments)
    ]
    return pa.Table.from_pylist(rows)


@pytest.mark.parametrize("line_words", [13, 42])
def test_frequent_line_avoids_pairwise_alignment(monkeypatch, line_words):
    segments = np.random.default_rng(1).integers(1, 1 << 32, (300, 136))
    segments[:, 66 : 66 + line_words] = segments[0, 66 : 66 + line_words]
    segments[250, 50:120] = segments[100, 50:120]
    original_extend = chaining.extend
    extend_calls = []
    monkeypatch.setattr(
        chaining,
        "extend",
        lambda *args: extend_calls.append(1) or original_extend(*args),
    )

    matches = pa.Table.from_batches(
        partners._search_cells(
            Matching(), make_single_cell_table(segments).to_batches()
        )
    )
    assert [tuple(row.values()) for row in matches.to_pylist()] == [
        (250, 66, 100, 66, True)
    ]
    assert len(extend_calls) < len(segments)


@pytest.mark.parametrize("line_words", [4, 20, 33, 45])
def test_pair_index_matches_brute_force_alignment(line_words):
    rng = np.random.default_rng(line_words)
    segments = rng.integers(1, 1 << 32, (120, 136))
    for row in range(40, 120):
        start = rng.integers(40, 66)
        size = rng.integers(48, 58)
        copied_offsets = np.setdiff1d(
            np.arange(size),
            rng.choice(np.arange(2, size - 2, 3), rng.integers(7, 13), False),
        )
        segments[row, start + copied_offsets] = segments[
            rng.integers(row), start + copied_offsets
        ]
    segments[:, 66 : 66 + line_words] = segments[0, 66 : 66 + line_words]
    cells = partners._CellBatch(Matching(), make_single_cell_table(segments))

    expected = {
        row: source_row
        for row in range(120)
        for source_row in reversed(range(row))
        if cells.align(row, source_row)[0]
    }
    assert {
        row: source_row
        for row, source_row, is_confirmed in cells.partners()
        if is_confirmed
    } == expected
    assert len(expected) > 20


def test_matches_repeated_word_runs_without_aligning_every_position(monkeypatch):
    lengths, rows = [20, 45, 70, 30, 90, 55], []
    for doc_id, length in enumerate(lengths):
        words = np.random.default_rng(doc_id).integers(2, 1 << 32, 300).astype("<u4")
        words[100 : 100 + length] = 1
        for position in range(100, 100 + length - 3):
            (row,) = make_single_cell_table(
                words[None, position - 66 : position + 70]
            ).to_pylist()
            state = partners.OPEN if position == 100 else partners.STILL_OPEN
            rows.append(row | {"doc_id": doc_id, "place": position, "state": state})
    original_extend = chaining.extend
    extend_calls = []
    monkeypatch.setattr(
        chaining,
        "extend",
        lambda *args: extend_calls.append(1) or original_extend(*args),
    )

    matches = pa.Table.from_batches(
        partners._search_cells(Matching(), pa.Table.from_pylist(rows).to_batches())
    )
    expected = [
        (doc_id, 100 + n, 2, 100, True)
        for doc_id in (4, 5)
        for n in range(lengths[doc_id] - 49)
    ]
    assert sorted(tuple(row.values()) for row in matches.to_pylist()) == expected
    assert len(extend_calls) < len(lengths)


def test_seeds_in_frequent_line_are_not_replicated_across_grid(spark, monkeypatch):
    texts = np.random.default_rng(4).integers(1, 1 << 32, (200, 136)).astype("<u4")
    texts[:, 60:75] = texts[0, 60:75]
    texts[3, 65], texts[150, 66:130] = 1, texts[3, 66:130]
    docs = spark.createDataFrame(
        [(n, words.tobytes()) for n, words in enumerate(texts)],
        "doc_id long, words binary",
    )
    doc_seeds = docs.selectExpr(
        "doc_id",
        f"array(struct(7L AS gram, 66 AS place, {partners.STILL_OPEN} AS state)) seeds",
    )
    original_cells, cell_dfs = partners._cells, []
    monkeypatch.setattr(partners, "CELL_SIDE", 10)
    monkeypatch.setattr(
        partners,
        "_cells",
        lambda *args: cell_dfs.append(keep(original_cells(*args))) or cell_dfs[-1],
    )

    matches = partners.find_candidate_matches(docs, doc_seeds, Matching(), keep)
    assert collect_sorted_rows(matches, *matches.columns) == [(150, 66, 3, 66, True)]
    assert sum(df.count() for df in cell_dfs) < 3 * len(texts)


def test_repeated_line_is_shuffled_once_per_distinct_text(
    spark, monkeypatch, as_if_large
):
    texts = [
        [
            *generate_words(100 + n, 70),
            *generate_words(1, 30),
            *generate_words(900 + n, 70),
        ]
        for n in range(40)
    ]
    original_cells, cell_dfs = partners._cells, []
    monkeypatch.setattr(
        partners,
        "_cells",
        lambda *args: cell_dfs.append(keep(original_cells(*args))) or cell_dfs[-1],
    )

    passages = find_repeated_passages(documents(spark, map(" ".join, texts * 3)))
    assert collect_sorted_rows(passages, *COLUMNS) == [
        (n, 0, 170, n % 40, 0, 170, 1.0) for n in range(40, 120)
    ]
    assert len(texts) <= sum(df.count() for df in cell_dfs) < 2 * len(texts)


def test_shuffle_pass_count_does_not_grow_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(partners, "_PART_BYTES", 1)
    pass_counts = set()
    for size in (20_000, 200_000):
        words = keep(
            spark.range(size, numPartitions=1).selectExpr("xxhash64(id) AS words")
        )
        pass_counts.add(partners.estimate_shuffle_passes(32 * size, words))
    assert pass_counts == {3}


@pytest.mark.parametrize("homes", [1, 5])
def test_packed_and_individual_seeds_find_same_matches(homes):
    rng = np.random.default_rng(homes)
    matching = Matching()
    fragments = [
        *rng.integers(3, 1 << 32, (4, 30)),
        np.ones(30, int),
        np.tile([1, 2], 10),
    ]
    docs, individual_rows = [], []
    for doc_id in range(25):
        words = np.concatenate(
            [fragments[n] for n in rng.integers(len(fragments), size=4)]
        ).astype("<u4")
        words[rng.integers(len(words), size=3)] = rng.integers(3, 1 << 32, 3)
        grams = seeds.Hasher(matching).grams(words, 4).tolist()
        padded = np.pad(words, 66)
        doc_seeds = []
        for position in rng.permutation(len(grams))[:70].tolist():
            gram = grams[position]
            state = int(rng.integers(4))
            doc_seeds.append(
                {
                    "gram": gram,
                    "place": np.int32(position),
                    "state": np.int32(state),
                    "home": gram % homes,
                }
            )
            row = {
                "cell": gram,
                "doc_id": doc_id,
                "place": position,
                "state": state,
                "asks": state >= partners.OPEN,
            }
            row |= {
                "offers": True,
                "low": max(66 - position, 0),
                "high": min(len(words) - position + 66, 136),
            }
            individual_rows.append(
                row | {"stretch": padded[position : position + 136].tobytes()}
            )
        docs.append({"doc_id": doc_id, "words": words.tobytes(), "seeds": doc_seeds})
    packed = pa.Table.from_batches(
        pack(matching, pa.Table.from_pylist(docs).to_batches(7))
    ).to_pylist()
    packed_cell_rows = [
        row
        | {"cell": row["home"], "asks": row["state"] >= partners.OPEN, "offers": True}
        for row in packed
    ]

    def to_sorted_batches(rows: list[dict]) -> list[pa.RecordBatch]:
        rows = sorted(rows, key=lambda row: (row["cell"], row["doc_id"], row["place"]))
        return pa.Table.from_pylist(rows).to_batches(100)

    def find_confirmed_matches(batches) -> list[tuple]:
        matches = pa.Table.from_batches(
            partners._search_cells(matching, batches)
        ).to_pylist()
        return sorted(tuple(row.values()) for row in matches if row["sure"])

    expected = find_confirmed_matches(to_sorted_batches(individual_rows))
    assert (
        find_confirmed_matches(
            unpack_segments(matching, to_sorted_batches(packed_cell_rows))
        )
        == expected
    )
    assert len(expected) > 100 and len(packed_cell_rows) < len(individual_rows) / 2


def test_word_hashes_match_iff_lowercased_words_match():
    # Synthetic words that differ by a single byte, by length or by chunk order.
    words = [
        b"a" * size + suffix
        for size in range(40)
        for suffix in (b"b", b"B", b"\0", b"\x1c", "É".encode())
    ]
    words += [b"12345678abcdefghABCD", b"abcdefgh12345678ABCD", b"\xa0\x85\x08\x0e"]
    texts = [
        b"",
        b" ".join(words),
        b" \t",
        b"\n\x0b\x0c\r".join(words[::-1]) + b" ",
        b"b",
        b"",
    ]
    hashes = [
        np.frombuffer(packed, "<u4").tolist() for packed in seeds.Hasher.words(texts)
    ]

    pairs = {
        pair
        for doc_text, doc_hashes in zip(texts, hashes)
        for pair in zip(doc_text.lower().split(), doc_hashes, strict=True)
    }
    assert len(hashes) == len(texts)
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_chaining_fast_paths_match_full_search():
    rng = np.random.default_rng(2)
    for max_step, source_step_range in [
        (3, (1, 3)),
        (70, (1, 70)),
        (5, (0, 1)),
        (5, (-2, 5)),
    ] * 50:
        positions = rng.integers(1, max_step, 8).cumsum()
        source_positions = rng.integers(*source_step_range, 8).cumsum()
        chains = []
        for chain_positions, chain_source_positions, sizes in _chain_by_source_range(
            positions, source_positions, 40
        ):
            anchors = zip(chain_positions, chain_source_positions)
            chains += ([next(anchors) for _ in range(size)] for size in sizes)
        assert sorted(chains) == chaining.regroup_chains_by_occurrence(
            chaining.chain_anchors(list(zip(positions, source_positions)), 40), 40
        )


def test_filters_out_isolated_shared_seeds():
    words = np.arange(300, dtype="<u4").tobytes()
    docs = pa.table({"doc_id": [1, 2], "word_count": [300] * 2, "words": [words] * 2})
    sparse_match_positions = range(100, 135, 5)
    boundary_positions = range(293, 297)
    positions = np.array(
        [10, *sparse_match_positions, 230, *boundary_positions, 300, 301, 302, 303]
    )
    is_candidate = seeds.may_be_in_passage(
        seeds.Block(docs, seeds.Hasher(Matching())), positions, Matching()
    )
    assert positions[is_candidate].tolist() == list(sparse_match_positions)


def test_empty_input_returns_no_passages(spark):
    assert (
        collect_sorted_rows(find_repeated_passages(documents(spark, [])), *COLUMNS)
        == []
    )
