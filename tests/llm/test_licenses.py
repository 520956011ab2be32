"""Tests for license notices, license files and inheritance. All projects and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter

import pytest

from tests.llm.made_up import collect_sorted_rows, text, with_conflicting_columns
from turnout.llm import licenses
from turnout.llm.license_templates import LICENSE_TEXTS, standard_templates
from turnout.llm.licenses import scan_licenses
from turnout.sources.tables import create_local_dataframe

FILES_SCHEMA = "doc_id long, path string, text string"
COPYRIGHT_NOTICE = "Copyright (c) 2021 Example Widgets Ltd. All rights reserved."


def scan(spark, files: list[tuple], *columns: str, **options) -> list[tuple]:
    files_df = create_local_dataframe(
        spark, [(doc_id, *file) for doc_id, file in enumerate(files)], FILES_SCHEMA
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            scan_licenses(files_df, **options), "doc_id", *columns
        )
    ]


def make_license_header(license_text: str) -> str:
    return (
        textwrap.indent(
            f"{COPYRIGHT_NOTICE}\n\n{textwrap.fill(license_text, 70)}",
            "# ",
            lambda _: True,
        )
        + "\n\nprint(1)\n"
    )


def test_detects_notices_at_any_position(spark):
    cases = {
        **{
            make_license_header(license_text): license
            for license, license_text in LICENSE_TEXTS.items()
        },
        "// SPDX-License-Identifier: LGPL-2.1\nint x;": "LGPL-2.1",
        f"{text(1, 200_000)}\nReleased under the MIT licence.": "MIT",
        f"Licensed under CC BY-NC 4.0.\n{text(2, 90)}": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        f"{COPYRIGHT_NOTICE} Distributed under the GNU GPL v2.": "GPL-2.0",
        "The fishing license is under the mat, with permission.": None,
        "Licensed under the Example Widgets Private License.": None,
    }
    assert scan(spark, [("a.txt", sample) for sample in cases], "license") == [
        (name,) for name in cases.values()
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "license to use use freely"),
        ("B", "license to look"),
        ("B", "look only"),
    ]
    passage = "a license to use and use freely"

    def count_terms(doc: str) -> Counter:
        return Counter(
            [*doc.split(), *map(" ".join, zip(doc.split(), doc.split()[1:]))]
        )

    def vectorize(doc: str) -> dict:
        doc_freq = {
            term: len({name for name, body in templates if term in count_terms(body)})
            or 2
            for term in count_terms(doc)
        }
        vector = {
            term: (1 + math.log(tf)) * (1 + math.log(2 / doc_freq[term]))
            for term, tf in count_terms(doc).items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    cosine = sum(
        weight * vectorize(templates[0][1]).get(term, 0)
        for term, weight in vectorize(passage).items()
    )
    actual = scan(
        spark,
        [("a", passage)],
        "license",
        "similarity",
        templates=templates,
        min_similarity=0.1,
    )
    assert actual == [("A", pytest.approx(cosine, abs=1e-6))]


def test_files_inherit_from_nearest_license_file(spark, as_if_large):
    tree = {
        ("COPYING", LICENSE_TEXTS["GPL-3.0"]): ("GPL-3.0", "license_file", "COPYING"),
        ("lib/LICENSE.md", f"{COPYRIGHT_NOTICE}\n\n{LICENSE_TEXTS['MIT']}"): (
            "MIT",
            "license_file",
            "lib/LICENSE.md",
        ),
        ("lib/vendor/LICENSE", "Ask us first."): (
            "NOASSERTION",
            "license_file",
            "lib/vendor/LICENSE",
        ),
        ("dual/LICENSE-MIT", "MIT License"): (
            "MIT",
            "license_file",
            "dual/LICENSE-MIT",
        ),
        ("dual/LICENSE-ISC", "ISC License"): (
            "ISC",
            "license_file",
            "dual/LICENSE-ISC",
        ),
        ("dual/a.py", "x"): ("ISC", "inherited", "dual/LICENSE-ISC"),
        ("main.py", None): ("GPL-3.0", "inherited", "COPYING"),
        ("library/license.py", ""): ("GPL-3.0", "inherited", "COPYING"),
        ("./lib//deep/er/a.py", "x"): ("MIT", "inherited", "lib/LICENSE.md"),
        ("lib/vendor/a.py", "x"): ("NOASSERTION", "inherited", "lib/vendor/LICENSE"),
        ("lib/b.py", make_license_header(LICENSE_TEXTS["MPL-2.0"])): (
            "MPL-2.0",
            "header",
            "lib/b.py",
        ),
        (None, "x"): (None, None, None),
    }
    assert scan(spark, list(tree), "license", "origin", "found_in") == list(
        tree.values()
    )


def test_scans_edge_case_rows_without_python_udfs_or_cross_joins(spark, capsys):
    rows = [
        (None, None, None),
        (1, "a", "MIT License"),
        (1, "a", "MIT License"),
        (1, "a", ""),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(create_local_dataframe(spark, rows, FILES_SCHEMA))
    )
    result_df.explain()

    assert collect_sorted_rows(result_df, "doc_id", "license") == [
        (None, None),
        (1, None),
        (1, "MIT"),
        (1, "MIT"),
    ]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_detects_standard_and_custom_templates(spark):
    files = [("a.txt", template) for _, template in standard_templates()] + [
        ("lib/LICENSE", "Apache-2.0")
    ]
    assert scan(spark, files, "license") == [
        *((license,) for license, _ in standard_templates()),
        ("Apache-2.0",),
    ]
    assert scan(
        spark,
        [("a", "Look only")],
        "license",
        templates=[("A", "look only"), ("B", "share")],
    ) == [("A",)]


def test_ignores_ordinary_words_resembling_license_names(spark):
    files = [
        ("a", "Wir kommen. Mit dem Zug."),
        ("b", "Komm mit."),
        ("c", "Example Widgets\nMIT"),
        ("d", "mit license"),
    ]
    assert scan(spark, files, "license") == [(None,), (None,), ("MIT",), ("MIT",)]


def test_key_term_prefilter_preserves_all_matches(spark, monkeypatch):
    tokenized = [template.split() for _, template in standard_templates()]
    files = [
        ("a", " ".join(words[span]))
        for words in tokenized
        for span in (slice(1, None), slice(-1), slice(2, -1))
    ]
    prefiltered = scan(spark, files, "license", "similarity")
    monkeypatch.setattr(
        licenses,
        "_key_terms",
        lambda vectors, _: list({row.term for row in vectors.collect()}),
    )
    assert prefiltered == scan(spark, files, "license", "similarity")


def test_handles_empty_input(spark):
    assert scan(spark, [], "license") == []
