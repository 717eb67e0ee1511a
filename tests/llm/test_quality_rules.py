"""Test line rules and base quality metrics against brute-force implementations."""

import random

import pytest

from factorloom.llm.quality_rules import (
    LINE_RULES,
    QualityRules,
    clean_documents,
    evaluate_documents,
)
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, edge_case_rows, random_text

# Synthetic non-prose web page lines, mapped to the rule each one violates.
BAD_LINES = {
    "Home | News | Contact": "navigation",
    "Start > Shop > Shoes": "navigation",
    "  Read more »": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Someone. All Rights Reserved.": "boilerplate",
    "a heading without an end": "punctuation",
    "Yes. and then it just goes on and on": "punctuation",
    "Buy$$$ now### or%%% never.": "punctuation",
}
GOOD_LINES = [
    "",
    'She said "it is done."',
    "It costs $5 & is worth every cent.",
    "这是一个句子。",
    "We went home.",
]


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    noise_texts = [
        "".join(rng.choices("ab  \n\t\r#é", k=rng.randrange(120))) for _ in range(300)
    ]
    boundary_texts = [" ".join(map(str, [*range(n), *range(5)])) for n in (44, 45)]
    rows = [
        *enumerate([*noise_texts, *boundary_texts, random_text(60_000, 1)]),
        *edge_case_rows(),
        (None, "no id"),
    ]
    results = evaluate_documents(make_documents_df(spark, rows)).collect()
    assert len(results) == len(rows)
    for row in results:
        expected = brute_force.quality_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept is not None and not (row.kept and row.base_failed)


def test_line_rules_and_filter_results_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        *BAD_LINES,
        *GOOD_LINES,
        " | ",
        " / ",
        "#",
        *(random_text(n, n) for n in range(3, 40, 4)),
    ]
    texts = [
        "".join(rng.choice(parts) + rng.choice(" \n\n") for _ in range(n % 12))
        for n in range(600)
    ]
    results = evaluate_documents(
        make_documents_df(spark, [*enumerate(texts), *edge_case_rows()])
    ).collect()
    for row in results:
        expected = brute_force.line_filter_result(row.text, QualityRules())
        assert {name: row[name] for name in expected} == expected
    assert {(row.base_failed, row.kept) for row in results} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_bad_lines_fail_expected_rule_and_are_removed(spark):
    rule_by_line = {**BAD_LINES, **dict.fromkeys(GOOD_LINES)}
    rows = [(n, f"{random_text(60, n)}\n{line}") for n, line in enumerate(rule_by_line)]
    for row, rule in zip(
        sorted(evaluate_documents(make_documents_df(spark, rows)).collect()),
        rule_by_line.values(),
        strict=True,
    ):
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == (
            [rule] if rule else []
        )
        assert row.clean_text == (random_text(60, row.doc_id) if rule else row.text)
        assert row.kept


@pytest.mark.parametrize(
    ("max_lost_share", "kept_ids"), [(0.4, [1, 2]), (0.9, [1, 2, 3]), (0, [1])]
)
def test_rejects_documents_exceeding_max_lost_share(spark, max_lost_share, kept_ids):
    text = random_text(30, 2)
    rows = [
        (1, text),
        (2, f"Menu\n{text}"),
        (3, "\n".join([text, *BAD_LINES])),
        (4, "Too short."),
        (5, None),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr("*", "0L AS n_chars")
    cleaned_df = clean_documents(docs_df, QualityRules(max_lost_share=max_lost_share))
    assert cleaned_df.dtypes == docs_df.dtypes
    actual = sorted(cleaned_df.select("doc_id", "text", "n_chars", "kept").collect())
    assert actual == [(doc_id, text, len(text), "extra") for doc_id in kept_ids]


def test_cleaning_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    cleaned_df = clean_documents(
        spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    )
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert evaluate_documents(make_documents_df(spark, [])).isEmpty()
