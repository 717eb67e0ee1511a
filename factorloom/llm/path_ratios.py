"""Extract the main content of an HTML page using tag path ratios.

An article's blocks share a few tag paths, which contain long, punctuated text. Text length and punctuation are
therefore aggregated per path, fused into one score, smoothed over neighbouring paths and thresholded. Markup hints,
such as whether an element is an article or a sidebar, only scale the score.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import sqrt

from factorloom.llm.html_blocks import (
    HEADING_TAGS,
    BOILERPLATE_HINT_WEIGHT,
    LAYOUT_TAGS,
    BOILERPLATE_MARK_WEIGHT,
    Block,
    TagPath,
    name_weight,
)

PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

# Fraction of a container's score that propagates to its parent path.
SCORE_PROPAGATION_FACTOR = 0.25

# Score multiplier for paths inside a <main> element, applied again inside an <article> element.
SEMANTIC_BOOST = 4.0

# Weight of repeated containers that follow the article text, such as comments and teasers.
RECORD_WEIGHT = 0.1

# Minimum score for content on any page, equal to the score of one character of text with no markup hints.
MIN_SCORE = 1.0

# Containers with these tags are treated as an article's sections, listings or tables, however often they repeat.
_ARTICLE_TAGS = ("h1", "h2", "h3", "figcaption", "pre", "td")

# Boilerplate tags that some pages wrap around all of their content or leave unclosed.
_WRAPPING_TAGS = ("form", "header")

# Matches a short block that is not a sentence, such as the author name or date above a comment.
_LABEL = re.compile(r".{0,50}[^.!?。！？]")

PathScores = Mapping[TagPath, float]


@dataclass
class PathTotals:
    """Aggregated text statistics for the blocks of one tag path."""

    n_blocks: int = 0
    length: int = 0
    link_length: int = 0
    n_marks: int = 0

    @property
    def plain_share(self) -> float:
        """The fraction of text outside links."""
        return 1 - self.link_length / self.length

    def fused(self, n_containers: int) -> float:
        """Return the geometric mean of text length and punctuation count, each taken per container and per block."""
        plain_length = self.length - self.link_length
        n_punctuation = 1 + self.n_marks * self.plain_share
        return sqrt(plain_length * n_punctuation / (n_containers * self.n_blocks))


def select_content_blocks(
    blocks: Sequence[Block], paths: Sequence[TagPath], threshold: float
) -> list[Block]:
    """Return the blocks whose path score meets the threshold, along with the headings that precede them."""
    totals = compute_path_totals(blocks)
    smoothed_scores = smooth_scores(blocks, paths, totals)
    # Inline links are normal in prose, so only penalize paths whose text is mostly links.
    scores = {
        path: smoothed_scores[path] * min(1.0, 2 * total.plain_share)
        for path, total in totals.items()
    }
    cutoff = max(threshold * max(scores.values(), default=0.0), MIN_SCORE)

    content_blocks, is_content = [], False
    for block in reversed(blocks):
        if block.path.tag not in HEADING_TAGS:
            is_content = scores[block.path] >= cutoff
        elif is_content:
            is_content = (
                smoothed_scores[block.path] >= SCORE_PROPAGATION_FACTOR * cutoff
            )
        else:
            is_content = scores[block.path] * name_weight(block.text) >= cutoff
        if is_content:
            content_blocks.append(block)
    return content_blocks[::-1]


def compute_path_totals(blocks: Sequence[Block]) -> dict[TagPath, PathTotals]:
    """Aggregate block statistics for every path that directly contains text."""
    totals: dict[TagPath, PathTotals] = defaultdict(PathTotals)
    for block in blocks:
        total = totals[block.path]
        total.n_blocks += 1
        total.length += len(block.text)
        total.link_length += block.link_length
        total.n_marks += len(PUNCTUATION.findall(block.text))
    return totals


def smooth_scores(
    blocks: Sequence[Block],
    paths: Sequence[TagPath],
    totals: Mapping[TagPath, PathTotals],
) -> PathScores:
    """Propagate fused scores through the path tree, so headings, lists and short lines inherit their article's score.

    In the bottom-up pass, a container contributes only ``SCORE_PROPAGATION_FACTOR`` of its score to its parent,
    unless it is inside an <article> element. Other paths contribute their full score. In the top-down pass, each
    path takes the maximum of its own score and its parent's score times its own weight.
    """
    containers = _find_containers(paths, totals)
    # Comments and teasers spread their text over many containers of one path; an article uses one, or its sections.
    n_containers = {
        path: path.n_elements for path in containers if path.tag != "section"
    }
    fused_scores = {
        path: total.fused(n_containers.get(path.parent, 1))
        * SEMANTIC_BOOST ** (path.in_main + path.in_article)
        for path, total in totals.items()
    }
    weights = _effective_path_weights(paths, totals)
    for path in _find_trailing_records(
        blocks, paths, totals, _apply_path_weights(fused_scores, paths, weights)
    ):
        weights[path] *= RECORD_WEIGHT

    scores = _apply_path_weights(fused_scores, paths, weights)
    for path in reversed(paths[1:]):
        scores[path.parent] += scores[path] * (
            SCORE_PROPAGATION_FACTOR
            if path in containers and not path.parent.in_article
            else 1
        )
    for path in paths[1:]:
        scores[path] = max(scores[path], scores[path.parent] * weights[path])
    return scores


def _sum_subtrees(paths: Sequence[TagPath], values: PathScores) -> Counter:
    sums = Counter(values)
    for path in reversed(paths[1:]):
        sums[path.parent] += sums[path]
    return sums


def _apply_path_weights(
    values: PathScores, paths: Sequence[TagPath], weights: PathScores
) -> dict[TagPath, float]:
    """Multiply each path's value by the product of the weights from the root down to that path."""
    cumulative_weights = {None: 1.0}
    for path in paths:
        cumulative_weights[path] = cumulative_weights[path.parent] * weights[path]
    return {path: values.get(path, 0.0) * cumulative_weights[path] for path in paths}


def _find_containers(
    paths: Sequence[TagPath], totals: Mapping[TagPath, PathTotals]
) -> set[TagPath]:
    """Return the paths that delimit a page region: by tag, as a layout column, or by grouping several blocks."""
    n_direct_blocks = Counter({path: total.n_blocks for path, total in totals.items()})
    n_subtree_blocks = _sum_subtrees(paths, n_direct_blocks)
    body_paths = {path for path in paths if path.tag == "body"}
    body_paths |= {
        path
        for path in paths
        if path.tag in _WRAPPING_TAGS and path.parent in body_paths
    }
    return {
        path
        for path in paths[1:]
        if path.tag in ("article", "main", "td")
        or (path.parent in body_paths and path.tag in LAYOUT_TAGS)
        or n_subtree_blocks[path] - n_direct_blocks[path] > path.n_elements
    }


def _effective_path_weights(
    paths: Sequence[TagPath], totals: Mapping[TagPath, PathTotals]
) -> dict[TagPath, float]:
    """Return path weights, ignoring boilerplate markers on page wrappers such as an outer form or unclosed header.

    A wrapper must contain most of the text, on a page with no <main> or <article> element outside its boilerplate.
    """
    weights = {path: path.weight for path in paths}
    articles = {
        path: 1
        for path in paths
        if (path.in_main or path.tag == "article") and path.n_elements == 1
    }
    if (
        max(_apply_path_weights(articles, paths, weights).values())
        <= BOILERPLATE_MARK_WEIGHT
    ):
        text_lengths = _sum_subtrees(
            paths,
            {path: total.length - total.link_length for path, total in totals.items()},
        )
        n_articles = _sum_subtrees(
            paths, articles | {path: 1 for path in paths if path.tag == "h1"}
        )
        for path in paths:
            if 2 * text_lengths[path] > text_lengths[paths[0]] and (
                n_articles[path] or path.tag in _WRAPPING_TAGS
            ):
                weights[path] = 1.0
    return weights


def _find_trailing_records(
    blocks: Sequence[Block],
    paths: Sequence[TagPath],
    totals: Mapping[TagPath, PathTotals],
    scores: PathScores,
) -> list[TagPath]:
    """Return the paths that start after the top-scoring prose ends and either repeat or have a boilerplate heading."""
    first_index, last_index = dict.fromkeys(paths, len(blocks)), {
        block.path: i for i, block in enumerate(blocks)
    }
    first_index |= {block.path: i for i, block in reversed(list(enumerate(blocks)))}
    for path in reversed(paths[1:]):
        first_index[path.parent] = min(first_index[path.parent], first_index[path])
    n_article_tags = _sum_subtrees(
        paths, {path: path.tag in _ARTICLE_TAGS for path in paths}
    )
    n_labels = _sum_subtrees(
        paths, Counter(block.path for block in blocks if _LABEL.fullmatch(block.text))
    )
    n_blocks = _sum_subtrees(
        paths, Counter(block.path for block in blocks if block.path.tag != "li")
    )

    boilerplate_sections = []
    labeled_records = []
    unlabeled_records = []
    for path in (
        path
        for path in paths
        if path.tag in ("article", "div", "li", "section") and n_blocks[path]
    ):
        first_block = blocks[first_index[path]]
        is_repeated = (
            path.n_elements > path.parent.n_elements and not n_article_tags[path]
        )
        if (
            first_block.path.tag in HEADING_TAGS
            and name_weight(first_block.text) == BOILERPLATE_MARK_WEIGHT
        ):
            boilerplate_sections.append(path)
        elif (
            is_repeated
            and path.tag != "section"
            and min(n_labels[path], n_blocks[path] / 2) >= path.n_elements
        ):
            labeled_records.append(path)
        elif is_repeated and path.tag in ("article", "div"):
            unlabeled_records.append(path)

    # A single block may be only the lead paragraph, and records with no author or date may be article paragraphs.
    record_weights = dict.fromkeys(
        boilerplate_sections
        + [
            path
            for path in labeled_records + unlabeled_records
            if path.tag == "article"
        ],
        RECORD_WEIGHT,
    )
    adjusted_scores = _apply_path_weights(
        scores,
        paths,
        dict.fromkeys(paths, 1.0)
        | dict.fromkeys(labeled_records, BOILERPLATE_HINT_WEIGHT)
        | record_weights,
    )
    prose_scores = {
        path: adjusted_scores[path]
        * (BOILERPLATE_HINT_WEIGHT if total.n_blocks == 1 else 1)
        for path, total in totals.items()
    }
    prose_end = last_index.get(
        max(
            (path for path in prose_scores if path.tag not in HEADING_TAGS),
            key=prose_scores.get,
            default=None,
        ),
        len(blocks),
    )
    likely_records = [
        path
        for path in unlabeled_records
        if path.n_elements > 2 or first_index[path.parent] > prose_end
    ]
    return [
        path
        for path in boilerplate_sections + labeled_records + likely_records
        if first_index[path] > prose_end
    ]
