"""Test manifests against an in-memory Merkle tree, and proofs against modified rows. All rows are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from factorloom.llm import queries
from factorloom.llm.merkle import (
    LEAF_FIELDS,
    Manifest,
    compute_root_from_proof,
    leaf_digest,
)
from tests.llm import brute_force
from tests.llm.made_up import make_documents_df, edge_case_rows, random_text

# The last two values sort in opposite orders in UTF-8 and UTF-16.
SOURCES = [None, "", "top", "B", "a", "é", "￮", "🙂"]
EDGE_CASE_ROWS = [
    *(
        (doc_id, SOURCES[n % len(SOURCES)], [None, "en"][n % 2], n, text)
        for n, (doc_id, text) in enumerate(edge_case_rows())
    ),
    *2 * [(None, None, None, None, None)],
    *((7, "a", "en", -1, text) for text in ("x", "y", "-", random_text(200_000, 1))),
    (8, "alone", "en", 1, "x"),
]


def make_rows(n_rows, source):
    return [(n, source, "en", n, f"Text {n}") for n in range(n_rows)]


@pytest.mark.parametrize(
    ("rows", "fan_out"),
    [
        (
            EDGE_CASE_ROWS
            + make_rows(257, "hot")
            + make_rows(16, "full")
            + make_rows(17, "over"),
            16,
        ),
        (EDGE_CASE_ROWS + make_rows(70, "hot"), 2),
        (make_rows(10, "only"), 3),
        (make_rows(1, None), 16),
        ([], 16),
    ],
    ids=["odd rows", "deep trees", "one source", "one row", "no rows"],
)
def test_proofs_match_brute_force(spark, with_settings, rows, fan_out):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    manifest = Manifest.of(
        make_documents_df(spark, rows, LEAF_FIELDS).selectExpr(
            "*", "1 AS digest", "2 AS tree"
        ),
        fan_out,
    )
    actual = (
        manifest.proofs()
        .withColumn("folded", compute_root_from_proof(F.col("leaf"), F.col("proof")))
        .collect()
    )
    expected = brute_force.merkle_proofs(rows, fan_out)
    assert Counter((*row[:5], tuple(row.proof)) for row in actual) == Counter(
        (*row[:2], *digests, tuple(proof)) for row, *digests, proof in expected
    )
    assert {row.folded for row in actual} == {manifest.root} - {None}


def test_leaf_digest_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        ("", "ab"),
        ("-", None),
        (None, "-"),
        ("1:a", ""),
    ]
    docs_df = make_documents_df(
        spark, [(1, source, lang, 0, "") for source, lang in pairs], LEAF_FIELDS
    )
    assert docs_df.select(leaf_digest()).distinct().count() == len(pairs)


def test_only_modified_rows_fail_proof_verification(spark):
    rows = make_rows(40, "a") + EDGE_CASE_ROWS
    changes = {"Text 3": "text 3", "Text 39": None, "y": "x", None: ""}
    received_df = make_documents_df(
        spark,
        [(*row, changes.get(row[-1], row[-1])) for row in rows],
        (*LEAF_FIELDS, "received_text"),
    )
    expected = [
        (
            row[0],
            *digests,
            brute_force.sha256("".join(map("".join, proof))),
            brute_force.folded(
                brute_force.leaf_of((*row[:-1], changes.get(row[-1], row[-1]))), proof
            ),
            row[-1] not in changes,
        )
        for row, *digests, proof in brute_force.merkle_proofs(rows)
    ]
    assert Counter(queries.manifest_audit(received_df).collect()) == Counter(expected)
