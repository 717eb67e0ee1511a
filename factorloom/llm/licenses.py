"""License detection: match headers and license files against templates, then propagate licenses down directories.

Passages are represented as sparse TF-IDF vectors of unigrams and bigrams, and cosine similarities are computed
by joining on shared terms. Passages are deduplicated before scoring, and those that provably cannot match are skipped.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.expressions import alias_exprs, with_columns
from factorloom.llm.corpus import stored_result, text_or_empty
from factorloom.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    UNKNOWN_LICENSE,
    get_builtin_templates,
)
from factorloom.operators.skew import look_up
from factorloom.sources.scratch import materialize

# Exclude source files such as license.py, which handle licenses but do not grant one.
_SOURCE_SUFFIXES = "c|cc|cpp|cs|css|go|h|java|js|json|php|py|rb|rs|sh|ts"
LICENSE_FILE_PATTERN = (
    rf"(?i)^(?!.*\.({_SOURCE_SUFFIXES})$)(un)?(licen[cs]e|copying)([-_.].*)?$"
)

# The templates are broadcast, so their total length is capped.
MAX_TEMPLATE_CHARS = 10**7

_SENTENCE_BREAK = r"\n|(?<=[.!?])\s+"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_COMMENT_BLOCK = r"(?m)(?:^[ \t]*+(?:#|//|--|;|%|/?\*).*+\n?)++"
_TERM = r"\p{N}++(?:\.\p{N}++)*+|\p{L}++"
_NOT_INSIDE_WORD = r"(?!(?<=[a-z])[a-z])"
_TERM_TO_REGEX = str.maketrans({".": r"\.", " ": r"[^\p{L}\p{N}]*+"})

# Extracts the trailing version number from a license identifier.
_VERSION_EXPR = r"regexp_extract(license, r'-(\d+(?:\.\d+)+)$')"

# Precedence: named license, then unknown, then "All rights reserved" (last because most notices begin with it).
_RANK_EXPR = f"CASE {{}} WHEN '{UNKNOWN_LICENSE}' THEN 1 WHEN '{ALL_RIGHTS_RESERVED}' THEN 2 ELSE 0 END"

# Similarity scores are rounded to this many decimal places.
_DECIMALS = 6


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Detect the license of each file, given its ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin``, ``stated_in`` and ``own_license``.

    Every sentence, paragraph and comment block, plus the full text of a license file, is compared with
    ``templates``, a sequence of (identifier, text) pairs. Among the passages that reach ``min_similarity``, the
    longest one matching a named license determines ``own_license``, and the origin is ``text``. "All rights reserved"
    is only a fallback. A license file with no match is labeled ``UNKNOWN``. Any other unmatched file inherits from
    the nearest directory containing a license file, even an unknown one (origin ``directory``), or otherwise has no
    license (origin ``none``).

    Ties are broken by highest similarity, then by identifier and path. Null and empty texts match nothing, long texts
    are not truncated, files with a null path never inherit, and duplicate rows are preserved. Other columns are
    ignored, and empty input returns an empty result.
    """
    spark = files.sparkSession
    templates = get_builtin_templates() if templates is None else templates
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may hold at most {MAX_TEMPLATE_CHARS} characters"
        )

    path_parts = F.array_remove(F.split("path", "/"), "")
    parsed_files = files.select(
        "doc_id",
        "path",
        F.lower(text_or_empty()).alias("text"),
        F.slice(
            path_parts, 1, F.greatest(F.array_size(path_parts) - 1, F.lit(0))
        ).alias("directory"),
        F.coalesce(
            F.try_element_at(path_parts, F.lit(-1)).rlike(LICENSE_FILE_PATTERN),
            F.lit(False),
        ).alias("is_license_file"),
    )

    def run_scan() -> DataFrame:
        declared = materialize(
            _detect_declared_licenses(
                parsed_files,
                _compute_template_weights(spark, templates),
                len(templates),
                min_similarity,
            )
        )
        with_folder = with_columns(
            declared, folder="coalesce(array_join(directory, '/'), '/')"
        )
        with_inherited = look_up(
            with_folder,
            _resolve_inherited_licenses(declared),
            ["folder"],
            "doc_id, path",
            "left",
        )
        return with_inherited.selectExpr(
            "doc_id",
            "path",
            "coalesce(own, inherited).license AS license",
            "coalesce(own, inherited).similarity AS similarity",
            "nvl2(own, 'text', nvl2(inherited, 'directory', 'none')) AS origin",
            "nvl2(own, path, license_file) AS stated_in",
            "own.license AS own_license",
        )

    return stored_result(spark, run_scan)


def _compute_term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in the lowercase ``passage`` column."""
    tokenized = df.select(
        *keys, F.regexp_extract_all("passage", F.lit(_TERM), 0).alias("words")
    )
    bigrams_expr = "zip_with(words, slice(words, 2, size(words)), (word, next) -> word || ' ' || next)"
    terms = tokenized.selectExpr(
        *keys, f"explode(words || {bigrams_expr}) AS term"
    ).filter("term IS NOT NULL")
    return terms.groupBy(*keys, "term").agg(*alias_exprs(tf="1 + ln(count(*))"))


def _compute_template_weights(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``idf``, the L2-normalized TF-IDF ``weight`` and the ``is_version`` flag for each template and term."""
    rows = [
        (template_id, license_id, text.lower())
        for template_id, (license_id, text) in enumerate(templates)
    ]
    template_array = F.array(*(F.struct(*map(F.lit, row)) for row in rows)).cast(
        "array<struct<template: int, license: string, passage: string>>"
    )
    terms = _compute_term_frequencies(
        spark.range(0, 1, 1, 1).select(F.inline(template_array)), "template", "license"
    )
    with_idf = with_columns(
        terms, idf=_idf("count(*) OVER (PARTITION BY term)", len(rows))
    )
    weight_expr = "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template))"
    weighted = with_columns(
        with_idf,
        weight=weight_expr,
        is_version=f"{_VERSION_EXPR} IN (term, term || '.0')",
    ).drop("tf")
    return materialize(
        with_columns(
            weighted, has_version="bool_or(is_version) OVER (PARTITION BY template)"
        )
    )


def _idf(doc_freq_expr: str, n_templates: int) -> str:
    return f"ln(1 + {n_templates} / {doc_freq_expr})"


def _select_prefilter_terms(templates: DataFrame, min_similarity: float) -> list[str]:
    """Return the sorted prefilter terms. A passage needs at least one to reach ``min_similarity`` with any template.

    By Cauchy-Schwarz, the cosine similarity is at most the norm of the template's weights over the shared terms, so
    each template can omit terms whose combined norm stays below the threshold. Short, low-weight terms are omitted
    first because they are common in ordinary prose; this choice affects only how many passages are scored.
    """
    order_expr = "ln(weight) + length(term) / 2, term"
    cumulative_norm_expr = (
        f"sqrt(sum(weight * weight) OVER (PARTITION BY template ORDER BY {order_expr}))"
    )
    required_terms = with_columns(templates, norm=cumulative_norm_expr).filter(
        F.col("norm") >= min_similarity - 10**-_DECIMALS
    )
    return sorted(
        row.term for row in required_terms.select("term").distinct().collect()
    )


def _build_trie_regex(terms: Sequence[str], depth: int = 4) -> str:
    """Build a regex matching any of the sorted terms, factoring out common prefixes of up to ``depth`` characters."""
    if depth and len(terms) > 1:
        alternatives = [
            prefix.translate(_TERM_TO_REGEX)
            + _build_trie_regex([term[1:] for term in group], depth - 1)
            for prefix, group in groupby(terms, lambda term: term[:1])
        ]
    else:
        alternatives = [term.translate(_TERM_TO_REGEX) for term in terms] or ["(?!)"]
    return (
        alternatives[0] if len(alternatives) == 1 else f"(?:{'|'.join(alternatives)})"
    )


def _extract_passages(text: Column, terms: Sequence[str]) -> Column:
    """Extract the distinct sentences, paragraphs, comment blocks and full license files containing any of the terms."""
    pattern = _NOT_INSIDE_WORD + _build_trie_regex(terms) + _NOT_INSIDE_WORD
    passages = F.concat(
        F.split(text, _SENTENCE_BREAK),
        F.split(text, _PARAGRAPH_BREAK),
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK), 0),
        F.array(F.when(F.col("is_license_file"), text)),
    )
    return F.when(
        text.rlike(pattern),
        F.array_distinct(F.filter(passages, lambda passage: passage.rlike(pattern))),
    )


def _match_templates(
    passages: DataFrame, templates: DataFrame, n_templates: int, min_similarity: float
) -> DataFrame:
    """Return the best match for each ``passage_id`` as ``found``. Out-of-vocabulary terms get the maximum IDF.

    A passage that matches a template but lacks its version number could be any version, so its license is unknown.
    """
    idf_lookup = F.broadcast(templates.select("term", "idf").distinct())
    terms = _compute_term_frequencies(passages, "passage_id").join(
        idf_lookup, "term", "left"
    )
    tfidf = terms.selectExpr(
        "passage_id", "term", f"tf * coalesce(idf, {_idf('1', n_templates)}) AS value"
    )
    normalized = with_columns(
        tfidf,
        value="try_divide(value, sqrt(sum(value * value) OVER (PARTITION BY passage_id)))",
    )
    shared_terms = normalized.join(F.broadcast(templates), "term").groupBy(
        "passage_id", "template", "license"
    )
    scores = shared_terms.agg(
        *alias_exprs(
            similarity=f"round(sum(value * weight), {_DECIMALS})",
            stated=f"IF(bool_or(has_version) = bool_or(is_version), license, '{UNKNOWN_LICENSE}')",
        )
    )
    best_match_expr = f"min_by(struct(stated AS license, similarity), struct(-similarity, {_RANK_EXPR.format('stated')}, stated))"
    return (
        scores.filter(F.col("similarity") >= min_similarity)
        .groupBy("passage_id")
        .agg(*alias_exprs(found=best_match_expr))
    )


def _detect_declared_licenses(
    files: DataFrame, templates: DataFrame, n_templates: int, min_similarity: float
) -> DataFrame:
    """Add the license each file declares as ``own`` (null if there is none) and drop the ``text`` column."""
    segmented = files.withColumn(
        "passages",
        _extract_passages(
            F.col("text"), _select_prefilter_terms(templates, min_similarity)
        ),
    )
    segmented = materialize(
        with_columns(segmented, text_id="unhex(md5(is_license_file || text))").drop(
            "text"
        )
    )
    passages = segmented.selectExpr(
        "text_id", "explode(passages) AS passage"
    ).distinct()
    passages = with_columns(
        passages, passage_id="unhex(md5(passage))", length="length(passage)"
    )

    unique_passages = passages.groupBy("passage_id").agg(
        *alias_exprs(passage="min(passage)")
    )
    matches = _match_templates(unique_passages, templates, n_templates, min_similarity)
    matched_passages = look_up(
        passages.drop("passage"), matches, ["passage_id"], "text_id"
    )
    order_expr = f"struct({_RANK_EXPR.format('found.license')}, -length, -found.similarity, found.license)"
    best_matches = matched_passages.groupBy("text_id").agg(
        *alias_exprs(own=f"min_by(found, {order_expr})")
    )
    declared = look_up(
        segmented.drop("passages"), best_matches, ["text_id"], "doc_id, path", "left"
    ).drop("text_id")
    fallback_expr = f"IF(is_license_file, named_struct('license', '{UNKNOWN_LICENSE}', 'similarity', double(NULL)), NULL)"
    return with_columns(declared, own=f"coalesce(own, {fallback_expr})")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest ``license_file`` at or above each ``folder``, if any, with its license as ``inherited``."""
    license_files_by_dir = files.filter("is_license_file").groupBy(
        F.array_join("directory", "/").alias("ancestor")
    )
    order_expr = f"struct({_RANK_EXPR.format('own.license')}, -own.similarity, own.license, path)"
    directory_licenses = license_files_by_dir.agg(
        *alias_exprs(source=f"min_by(struct(own, path), {order_expr})")
    )

    directories = files.select("directory").distinct().filter("directory IS NOT NULL")
    ancestors = with_columns(
        directories, depth="explode(sequence(0, size(directory)))"
    ).selectExpr(
        "array_join(directory, '/') AS folder",
        "array_join(slice(directory, 1, depth), '/') AS ancestor",
        "depth",
    )
    licensed_ancestors = look_up(ancestors, directory_licenses, ["ancestor"], "folder")
    nearest = licensed_ancestors.groupBy("folder").agg(
        *alias_exprs(source="max_by(source, depth)")
    )
    return nearest.selectExpr(
        "folder", "source.own AS inherited", "source.path AS license_file"
    )
