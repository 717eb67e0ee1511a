"""Tests for license detection in notices and license files, and inheritance from the nearest directory."""

import math
import random
import re
import textwrap
from collections import Counter
from pathlib import PurePosixPath

import pytest

from factorloom.llm.license_templates import (
    GNU_DISCLAIMER,
    GNU_NOTICE,
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    UNKNOWN_LICENSE,
    get_builtin_templates,
)
from factorloom.llm.licenses import scan_licenses
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, random_text

COLUMNS = ("doc_id", "path", "text")


def scan(spark, files, **options):
    rows = [(n, path, text) for n, (path, text) in enumerate(files)]
    return sorted(
        scan_licenses(make_documents_df(spark, rows, COLUMNS), **options).collect()
    )


def make_source_with_header(text):
    """Build a synthetic source file that starts with a license header."""
    lines = [
        "Copyright 2020 Someone. All rights reserved.",
        "",
        *textwrap.wrap(" ".join(text.split()), 70),
    ]
    return "".join(f"# {line}\n" for line in lines) + "\nimport os\nprint(os.name)\n"


def test_each_builtin_template_matches_its_own_license(spark):
    license_ids, texts = zip(*get_builtin_templates())
    assert (
        tuple(row.own_license for row in scan(spark, [(None, text) for text in texts]))
        == license_ids
    )


def test_detects_headers_and_notices_at_any_position_and_ignores_prose(spark):
    lgpl_notice = f"{GNU_NOTICE} {GNU_DISCLAIMER}".format(
        title="GNU Lesser General Public License", version="2.1"
    )
    expected = {
        **{
            make_source_with_header(LICENSE_TEXTS[license_id]): license_id
            for license_id in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MIT")
        },
        make_source_with_header(lgpl_notice): "LGPL-2.1",
        "// SPDX-License-Identifier: GPL-2.0\nint x;": "GPL-2.0",
        f"{random_text(50_000, 1)} Licensed under CC BY-NC 4.0. {random_text(50, 2)}": "CC-BY-NC-4.0",
        f"{random_text(50, 3)}\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        "# Copyright 2020 Foo. All rights reserved.\n# MIT License": "MIT",
        make_source_with_header(
            GNU_NOTICE.format(title="GNU General Public License", version="7")
        ): UNKNOWN_LICENSE,
        "This work is licensed under the Creative Commons Attribution-ShareAlike 3.0 International License.": None,
        "She lost her driving license under the bridge.": None,
        "The MIT campus needs no permission to visit.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    assert [
        row.license for row in scan(spark, [("a/file", text) for text in expected])
    ] == list(expected.values())


def test_files_inherit_from_nearest_license_file(spark):
    files = {
        "r/LICENSE": (
            f"MIT License\n\nCopyright (c) 2020 Someone\n\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            "r/LICENSE",
        ),
        "r/a/b/deep.py": (None, "MIT", "r/LICENSE"),
        "r/a/own.py": (
            make_source_with_header(LICENSE_TEXTS["ISC"]),
            "ISC",
            "r/a/own.py",
        ),
        "r/vendor/COPYING.txt": (
            LICENSE_TEXTS["MPL-2.0"],
            "MPL-2.0",
            "r/vendor/COPYING.txt",
        ),
        "r/vendor/LICENSE-APACHE": (
            LICENSE_TEXTS["Apache-2.0"],
            "Apache-2.0",
            "r/vendor/LICENSE-APACHE",
        ),
        "/r//vendor/x/lib.c": ("int x;", "Apache-2.0", "r/vendor/LICENSE-APACHE"),
        "r/closed/LICENSE": (
            "Proprietary and confidential",
            UNKNOWN_LICENSE,
            "r/closed/LICENSE",
        ),
        "r/closed/x/secret.c": ("int x;", UNKNOWN_LICENSE, "r/closed/LICENSE"),
        "r/tools/license_check.py": ("import os", "MIT", "r/LICENSE"),
        "r2/file": ("", None, None),
        "top": ("", None, None),
        None: ("", None, None),
    }
    results = scan(spark, 2 * [(path, text) for path, (text, _, _) in files.items()])
    assert [(row.license, row.stated_in) for row in results] == 2 * [
        entry[1:] for entry in files.values()
    ]
    assert [row.origin for row in results[:2]] + [results[-1].origin] == [
        "text",
        "directory",
        "none",
    ]
    assert scan(spark, []) == []


def test_distinguishes_versions_of_the_same_license(spark):
    # Synthetic license files: random prose between each license's real heading and notice.
    library_gpl_notice = GNU_NOTICE.format(
        title="GNU Library General Public License", version="2"
    )
    headings_and_notices = {
        "LGPL-2.0": (
            "GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991",
            library_gpl_notice,
        ),
        "GPL-1.0": (
            "GNU GENERAL PUBLIC LICENSE\n Version 1, February 1989",
            GNU_DISCLAIMER.format(title="GNU GPL"),
        ),
        "MPL-1.1": (
            "MOZILLA PUBLIC LICENSE\n Version 1.1",
            "Copyright (C) ___. All Rights Reserved.",
        ),
        "CC0-1.0": ("Creative Commons Legal Code\n\nCC0 1.0 Universal", ""),
    }
    files = [
        (f"{name}/COPYING", f"\n\n{random_text(900, 1)}\n\n".join(sections))
        for name, sections in headings_and_notices.items()
    ]
    assert [row.license for row in scan(spark, files)] == list(headings_and_notices)


def test_inheritance_matches_brute_force_ancestor_lookup(spark):
    rng = random.Random(0)
    texts = {"MIT": "MIT License", "ISC": "ISC License", UNKNOWN_LICENSE: "Ask us."}
    directories = [
        PurePosixPath(*rng.choices("abc", k=rng.randint(1, 6))) for _ in range(300)
    ]
    license_by_dir = {
        directory: rng.choice(list(texts))
        for directory in directories[:15]
        if directory != PurePosixPath("c")
    }
    files = [(str(directory / "file"), "") for directory in directories]
    results = scan(
        spark,
        files
        + [
            (str(directory / "LICENSE"), texts[license_id])
            for directory, license_id in license_by_dir.items()
        ],
    )

    nearest_ancestors = [
        next(
            (
                ancestor
                for ancestor in (directory, *directory.parents)
                if ancestor in license_by_dir
            ),
            None,
        )
        for directory in directories
    ]
    expected = [
        (license_by_dir.get(ancestor), ancestor and str(ancestor / "LICENSE"))
        for ancestor in nearest_ancestors
    ]
    assert [(row.license, row.stated_in) for row in results[:300]] == expected
    assert {license_id for license_id, _ in expected} == {*texts, None}


def test_bare_license_name_is_detected_and_inherited(spark):
    files = [
        ("r/LICENSE", LICENSE_TEXTS["MIT"]),
        ("r/art/LICENSE", "CC BY-SA 4.0"),
        ("r/art/a", ""),
        ("r/b", "CC BY-SA 4.0"),
    ]
    results = scan(spark, files)
    assert [row.license for row in results] == ["MIT", *3 * ["CC-BY-SA-4.0"]]
    assert [row.stated_in for row in results] == [
        "r/LICENSE",
        "r/art/LICENSE",
        "r/art/LICENSE",
        "r/b",
    ]


def test_matches_non_english_and_short_custom_templates(spark):
    # Synthetic notices for fictional licenses.
    templates = {
        "de": "Frei für alle Zwecke.",
        "ru": "Свободно для всех",
        "zh": "青石 共享",
        "short": "X-1.2b",
    }
    files = [
        ("f", f"{random_text(30, 1)}\n{text}\n{random_text(30, 2)}")
        for text in templates.values()
    ]
    assert [
        row.license for row in scan(spark, files, templates=list(templates.items()))
    ] == list(templates)


@pytest.mark.parametrize("min_similarity", [0.3, 0.7, 1.0])
def test_finds_all_passages_that_meet_similarity_threshold(spark, min_similarity):
    def tokenize(text):
        return re.findall(r"\d+(?:\.\d+)*|[a-z]+", text.lower())

    def count_terms(words):
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(words):
        vector = {
            t: (1 + math.log(n))
            * math.log(1 + len(template_words) / (doc_freq[t] or 1))
            for t, n in count_terms(words).items()
        }
        norm = math.hypot(*vector.values())
        return {term: value / norm for term, value in vector.items()}

    template_words = [tokenize(text) for _, text in get_builtin_templates()]
    rng = random.Random(0)
    doc_freq = Counter(term for words in template_words for term in count_terms(words))
    template_vectors = [compute_tf_idf(words) for words in template_words]
    # Synthetic passages: random slices of the templates, joined with assorted word separators.
    passages = [
        words[slice(*sorted(rng.sample(range(len(words) + 1), 2)))]
        for words in 5 * template_words
    ]
    files = [
        ("f", rng.choice([" ", "_", " -- ", "\t"]).join(words)) for words in passages
    ]
    max_similarities = [
        round(
            max(
                sum(
                    value * vector.get(term, 0)
                    for term, value in passage_vector.items()
                )
                for vector in template_vectors
            ),
            6,
        )
        for passage_vector in map(compute_tf_idf, passages)
    ]
    expected = [value if value >= min_similarity else 0 for value in max_similarities]
    actual = [
        row.similarity or 0 for row in scan(spark, files, min_similarity=min_similarity)
    ]
    assert any(expected) and actual == pytest.approx(expected, abs=2e-6)


def test_similarity_is_tf_idf_cosine_similarity(spark):
    templates = {"A": "license to use and use again", "B": "license to copy"}
    passage = "a license to use to use"

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def compute_tf_idf(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        vector = {
            term: (1 + math.log(n)) * math.log(1 + 2 / (doc_freq[term] or 1))
            for term, n in count_terms(text).items()
        }
        return {
            term: value / math.hypot(*vector.values()) for term, value in vector.items()
        }

    expected = sum(
        value * compute_tf_idf(templates["A"]).get(term, 0)
        for term, value in compute_tf_idf(passage).items()
    )
    (result,) = scan(
        spark, [("f", passage)], templates=list(templates.items()), min_similarity=0.1
    )
    assert (result.license, result.similarity) == (
        "A",
        pytest.approx(expected, abs=1e-6),
    )
