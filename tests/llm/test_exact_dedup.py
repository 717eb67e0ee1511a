"""Check trie-based deduplication against a dict-based reference, including spills and duplicates split across tasks."""

import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factorloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from factorloom.llm.radix_trie import RadixTrie
from tests.llm.made_up import make_documents_df, edge_case_rows, random_text

TEXTS = [
    *(random_text(20, n % 25) for n in range(60)),
    *40 * ["hot"],
    "Hot",
    "hot ",
    "ho",
    random_text(100_000, 0),
]
ROWS = [*enumerate(TEXTS), *edge_case_rows()]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=6).map(str.encode), max_size=40), st.integers(2, 40)
)
def test_trie_stores_or_spills_every_id(strings, max_strings):
    trie, spilled_ids = RadixTrie(), []
    for string_id, string in enumerate(strings):
        if not trie.insert(string, string_id):
            spilled_ids.append(string_id)
        if trie.n_strings > max_strings:
            spilled_ids += [
                member for terminal in trie.spill() for member in terminal.members
            ]

    for terminal in trie:
        assert terminal.members == [
            n for n, string in enumerate(strings) if string == terminal.content
        ]
        assert (terminal.owner, terminal.weight) == (
            terminal.members[0],
            len(terminal.members),
        )
    assert sorted(
        spilled_ids + [n for terminal in trie for n in terminal.members]
    ) == list(range(len(strings)))
    assert trie.n_bytes == sum(terminal.n_bytes for terminal in trie)


@pytest.mark.parametrize(
    ("keep", "limits"),
    [
        ("smallest", {}),
        ("largest", {"copies_per_task": 8}),
        ("largest", {"trie_bytes": 1500}),
    ],
)
def test_assigns_rows_to_duplicate_groups(spark, keep, limits):
    groups = defaultdict(list)
    select_id = min if keep == "smallest" else max
    for doc_id, text in ROWS:
        groups[hashlib.sha256((text or "").encode()).digest()].append(doc_id)
    expected = [
        (n, select_id(ids), len(ids), n == select_id(ids), digest)
        for digest, ids in groups.items()
        for n in ids
    ]
    actual = find_exact_duplicates(
        make_documents_df(spark, [*ROWS, (None, "hot")]), keep, **limits
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_keeps_one_full_row_per_distinct_text(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row.text or "" for row in deduplicated_df.collect()) == sorted(
        {text or "" for _, text in ROWS}
    )
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
