"""Finding benchmark text in training documents and removing it, in built-in functions alone.

The hashes of the benchmark's n-grams are broadcast, and every window of every document is looked up in them as
it is scanned. Only the windows that pass leave the scan, and those are verified word for word. So the corpus is
read once and never shuffled. A hash set too large to broadcast is joined with salt, to the same result.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.llm.corpus import ascii_lower, stored_result, text_or_empty
from factorloom.operators.skew import KeySet, look_up
from factorloom.sources.scratch import materialize

# What separates words: all of ASCII but digits and letters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

# Texts are scanned in blocks of this many windows, so that no window drags a whole long text along.
BLOCK_WINDOWS = 256

# Besides its windows, each document sends one row with this hash through the scan, to report its length.
_SENTINEL_HASH = 0


@dataclass(frozen=True)
class BenchmarkIndex:
    """Each distinct ``gram`` with the ``item_ids`` that have it, the grams' hashes, and their lengths in words."""

    grams: DataFrame
    hashes: KeySet
    lengths: list[int]

    @classmethod
    def of(cls, items: DataFrame, n_words: int = 10) -> "BenchmarkIndex":
        """Index every ``n_words`` consecutive words in rows of ``item_id`` and ``text``.

        Words ignore ASCII case and punctuation. A shorter item is one gram, and a null or wordless one has none.
        Rows with one ``item_id`` are one item. A row without one contaminates, but is not listed.
        """
        if n_words < 1:
            raise ValueError("n_words must be positive")
        split = items.select(
            F.col("item_id").cast("string"), _words().alias("words")
        ).filter("size(words) > 0")
        windows = _explode_ngrams(
            with_columns(split, lengths=f"array(least(size(words), {n_words}))"),
            n_words,
        )
        listed = windows.filter("gram IS NOT NULL").groupBy("gram", "hash", "length")
        grams = materialize(
            listed.agg(*alias_exprs(item_ids="sort_array(collect_set(item_id))"))
        )

        hashes = grams.select("hash").union(
            items.sparkSession.range(_SENTINEL_HASH, _SENTINEL_HASH + 1, 1, 1)
        )
        lengths = sorted(
            row.length for row in grams.select("length").distinct().collect()
        )
        return cls(
            grams.select("gram", "item_ids"),
            KeySet.of(hashes, "hash"),
            lengths or [n_words],
        )


def find_contamination(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Per input row: ``doc_id``, ``text_id``, ``n_words``, ``n_hit``, the hit ``spans`` and the ``item_ids`` found.

    A word is hit if it lies in any occurrence of a gram. Spans are the maximal runs of such words, numbered from
    0 with ``stop`` excluded. Item ids are strings in sorted order, and ``text_id`` is the text's SHA-256. Null and
    empty texts have no words, and long ones are scanned whole. Repeated rows and those without a ``doc_id`` each
    get their result, other columns are ignored, and no rows give no rows.
    """

    def find() -> DataFrame:
        split = docs.select(
            "doc_id",
            _text_id(),
            _words().alias("words"),
            F.lit(index.lengths).alias("lengths"),
        )
        windows = _explode_ngrams(
            with_columns(split, n_words="bigint(size(words))"), max(index.lengths)
        )
        passed = materialize(index.hashes.keep(windows).drop("hash"))

        verified = look_up(
            passed.filter("gram IS NOT NULL"), index.grams, ["gram"], "doc_id, text_id"
        )
        every_row = passed.filter("gram IS NULL").select("doc_id", "text_id", "n_words")
        return look_up(
            every_row, _aggregate_hits_by_text(verified), ["text_id"], "doc_id", "left"
        ).selectExpr(
            *every_row.columns,
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )

    return stored_result(docs.sparkSession, find)


def decontaminate(
    docs: DataFrame,
    index: BenchmarkIndex,
    remove: Literal["spans", "documents"] = "spans",
) -> DataFrame:
    """The rows of ``docs`` with all their columns, without the hit spans or without the documents that have any.

    A span goes from the first character of its first word to the last of its last. All other text stays as it
    was, and so do clean rows, null texts and repeats among them. Hits are judged on the input. An ``n_chars`` is
    counted anew.
    """
    if remove not in ("spans", "documents"):
        raise ValueError("remove must be 'spans' or 'documents'")
    found = (
        find_contamination(docs, index).filter("n_hit > 0").select("text_id", "spans")
    )
    rows = docs.select(_text_id(), F.struct("*").alias("row"))
    contaminated = KeySet.of(found, "text_id")
    clean = contaminated.drop(rows).select("row.*")
    if remove == "documents":
        return clean

    marked = look_up(
        materialize(contaminated.keep(rows)),
        found.distinct(),
        ["text_id"],
        "row.doc_id",
    )
    # With a space in front, separators and words alternate such that word n is part 2n + 1.
    parts = F.regexp_extract_all(
        F.concat(F.lit(" "), "row.text"), F.lit(f"[{SEPARATORS}]+|[^{SEPARATORS}]+"), 0
    )
    gaps = """zip_with(
        array(0) || transform(spans, span -> 2 * span.stop),
        transform(spans, span -> 2 * span.start + 1) || array(size(parts)),
        (start, stop) -> array_join(slice(parts, start + 1, stop - start), ''))"""
    cut = with_columns(
        marked.withColumn("parts", parts),
        remainder=f"substring(array_join({gaps}, ''), 2)",
    )
    row = F.col("row").withField("text", F.col("remainder"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("remainder").cast(docs.schema["n_chars"].dataType)
        )
    return clean.union(cut.select(row.alias("row")).select("row.*"))


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(f"[^{SEPARATORS}]+"), 0
    )


def _text_id() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("text_id")


def _explode_ngrams(texts: DataFrame, longest: int) -> DataFrame:
    """Replace ``words`` and ``lengths`` by a row of ``start``, ``length``, ``gram`` and ``hash`` per window.

    Each text also gets one row without a gram.
    """
    starts = f"sequence(0, greatest(size(words) - 1, 0), {BLOCK_WINDOWS})"
    blocks = f"transform({starts}, first -> struct(first, slice(words, first + 1, {BLOCK_WINDOWS + longest - 1})))"
    in_blocks = texts.selectExpr("*", f"inline({blocks}) AS (first, block)").drop(
        "words"
    )

    places = f"sequence(IF(first = 0, -1, 0), least(size(block), {BLOCK_WINDOWS}) - 1)"
    placed = with_columns(
        with_columns(in_blocks, place=f"explode({places})"), length="explode(lengths)"
    )
    window = "slice(block, place + 1, length)"
    return with_columns(
        placed.filter(
            "IF(place < 0, length = lengths[0], place + length <= size(block))"
        ),
        start="first + place",
        gram=f"IF(place < 0, NULL, concat_ws(' ', {window}))",
        hash=f"IF(place < 0, {_SENTINEL_HASH}, xxhash64({window}))",
    ).drop("first", "block", "place", "lengths")


def _aggregate_hits_by_text(hits: DataFrame) -> DataFrame:
    """Sum up the hits of each distinct text. Copies add nothing to its sets, and merge before the shuffle."""
    sets = hits.groupBy("text_id").agg(
        *alias_exprs(
            windows="collect_set(struct(start, length))", owners="collect_set(item_ids)"
        )
    )
    words = "flatten(transform(windows, own -> sequence(own.start, own.start + own.length - 1)))"
    covered = with_columns(sets, hit=f"sort_array(array_distinct({words}))")
    firsts = "filter(hit, (word, n) -> NOT get(hit, n - 1) <=> word - 1)"
    lasts = "filter(hit, (word, n) -> NOT get(hit, n + 1) <=> word + 1)"
    return covered.selectExpr(
        "text_id",
        "bigint(size(hit)) AS n_hit",
        f"zip_with({firsts}, {lasts}, (first, last) -> named_struct('start', first, 'stop', last + 1)) AS spans",
        "sort_array(array_distinct(flatten(owners))) AS item_ids",
    )
