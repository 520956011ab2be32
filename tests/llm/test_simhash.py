"""Test SimHash fingerprints and near-duplicate clustering against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_rows,
    text,
    with_conflicting_columns,
    create_docs_df,
)
from turnout.llm import queries
from turnout.llm.components import EDGES_SCHEMA, find_component_roots
from turnout.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from turnout.llm.storage import workspace
from turnout.sources.tables import create_local_dataframe, read_table


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> list[tuple[int, int]]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for (a, bits_a), (b, bits_b) in combinations(fingerprints.items(), 2):
        if (bits_a ^ bits_b).bit_count() <= max_distance and b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return sorted((doc_id, min(component)) for doc_id, component in components.items())


def test_job_matches_brute_force_comparison(spark, small_dir):
    expected = {
        row.doc_id: plain_fingerprint(row.text)
        for row in read_table(spark, small_dir, "documents").collect()
    }
    actual = collect_sorted_rows(queries.near_copies(spark, small_dir))
    assert actual == [
        (doc_id, f"{expected[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(expected)
    ]


def test_fingerprints_match_reference_for_edge_cases_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "a b c d e", text(1, 150_000)]
    actual = collect_sorted_rows(documents(spark, texts).select("doc_id", simhash()))
    assert [bits % 2**64 for _, bits in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    ("max_distance", "max_cell_size"), [(4, 512), (4, 24), (0, 512), (7, 512)]
)
def test_clustering_preserves_connectivity_in_chains_and_dense_clusters(
    spark, as_if_large, max_distance, max_cell_size
):
    rng, values = Random(2), [0, 2**64 - 1, 2**63]

    def flip_random_bits(bits: int, count: int, bit_width: int = 64) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    for _ in range(60):
        values.append(rng.getrandbits(64))
        for _ in range(6):
            values.append(
                flip_random_bits(values[-1], max_distance + rng.randint(0, 1))
            )
    values += [
        flip_random_bits(values[5], rng.randint(0, 8), bit_width=24) for _ in range(250)
    ]
    rng.shuffle(values)
    signed_rows = [
        (doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in enumerate(values)
    ]

    fingerprints = create_local_dataframe(
        spark, signed_rows, "doc_id long, fingerprint long"
    )
    components = cluster_fingerprints(fingerprints, max_distance, max_cell_size)
    assert collect_sorted_rows(
        components, "doc_id", "component_id"
    ) == brute_force_components(dict(enumerate(values)), max_distance)


def test_finds_components_spanning_multiple_partitions(spark, configure, as_if_large):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = Random(3).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(100, 140)
    ]
    with workspace(spark) as store:
        roots = collect_sorted_rows(
            find_component_roots(
                create_local_dataframe(spark, edges, EDGES_SCHEMA).repartition(8), store
            )
        )
    assert roots == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in (*range(101, 140), 999)
    ]


def test_keeps_one_document_per_near_duplicate_group(spark):
    long_text = text(4, 3_000)
    rows = [
        (5, long_text),
        (5, long_text),
        (2, f"{long_text.upper()} end"),
        (7, text(5, 99)),
        (8, None),
        (9, " "),
        (None, long_text),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [(None,), (2,), (7,), (8,)]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(
            find_near_duplicate_groups(documents(spark, [])),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == []
    )
