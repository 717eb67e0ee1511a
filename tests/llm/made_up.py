"""Synthetic test data: random text and edge-case rows."""

import random

import pyarrow as pa

WORDS = [
    a + b
    for a in "ba ke li mo nu pé ra sö ti vu".split()
    for b in "l m n r s t ble ng sh ción".split()
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "row size kept score chunk shard content id weight n_words clean_text copies bands passages n _salt a.b".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "青石 é 🙂 x",
    "a" * 300,
    "go on " * 40,
    "\x00 nul\r\nline\x0b\x0cend",
]


def random_text(n_words, seed):
    """Generate sentences of random words with occasional line breaks."""
    rng = random.Random(seed)
    words = rng.choices(
        WORDS, [1 / (rank + 2) for rank in range(len(WORDS))], k=n_words
    )
    return (
        "".join(
            word + rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0] for word in words
        ).rstrip(" .\n")
        + "."
    )


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def edge_case_rows(first_id=1000):
    """Return each edge-case text under two IDs, one exact duplicate row, and rows with the min and max int64 IDs."""
    rows = list(enumerate(2 * EDGE_CASE_TEXTS, first_id))
    return [
        *rows,
        rows[6],
        (-(2**63), random_text(30, -1)),
        (2**63 - 1, random_text(30, -1)),
    ]


def make_documents_df(spark, rows, columns=("doc_id", "text"), n_partitions=3):
    """Build a DataFrame from rows, adding ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    types = {
        name: pa.int64() if name.endswith(("_id", "toxic", "n_chars")) else pa.string()
        for name in columns
    }
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(types)
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(len(rows) * ["extra"], pa.string()))
    return spark.createDataFrame(table).repartition(n_partitions)
