"""Brute-force reference implementations of the operators, written for clarity rather than performance."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def line_rejection_reason(line, rules):
    n_items = 1 + len(re.findall(r"[|›·•]| [>/»] ", line))
    unterminated_tail = re.split("[.!?…。！？؟।]", line)[-1]
    has_phrase = any(
        re.search(rf"\b{phrase}\b", line.lower())
        for phrase in rules.boilerplate_phrases
    )
    checks = {
        None: not split_words(line),
        "navigation": re.sub(r"^\W+|\W+$", "", line.lower()) in rules.menu_labels
        or (n_items >= 3 and len(line) <= n_items * rules.max_item_chars),
        "boilerplate": has_phrase and len(line) <= rules.max_notice_chars,
        "punctuation": len(unterminated_tail) > rules.max_open_share * len(line)
        or quality_metrics(line)["n_symbols"] > rules.max_symbol_share * len(line),
    }
    return next((reason for reason, applies in checks.items() if applies), None)


def line_filter_result(text, rules):
    lines = [
        (line, line_rejection_reason(line, rules)) for line in (text or "").split("\n")
    ]
    removed_ratio = sum(len(line) for line, reason in lines if reason) / max(
        sum(len(line) for line, _ in lines), 1
    )
    reason_counts = Counter(reason for _, reason in lines)
    return {
        **{
            f"n_{name}_lines": reason_counts[name]
            for name in ("navigation", "boilerplate", "punctuation")
        },
        "lost_share": removed_ratio,
        "clean_text": "\n".join(line for line, reason in lines if not reason),
        "kept": removed_ratio <= rules.max_lost_share
        and not quality_metrics(text)["base_failed"],
    }


def source_targets(sizes, weights, budget=1.0, max_repeats=3):
    """Allocate the budget by weight, capping sources and redistributing the excess until no target exceeds its cap."""
    targets, remaining, uncapped = (
        dict.fromkeys(sizes, 0.0),
        budget * sum(sizes.values()),
        {s for s in sizes if weights[s]},
    )
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped)
        targets |= {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_repeats * sizes[source] for source in over_cap}
        remaining, uncapped = (
            remaining - sum(targets[source] for source in over_cap),
            uncapped - over_cap,
        )
    return targets


def without_repeats(rows, length):
    """Deduplicate substrings across documents. Return sorted (doc_id, size, removed spans, kept bytes) tuples."""
    encoded = sorted((doc_id, (text or "").encode()) for doc_id, text in rows)
    first_seen_in = {}
    results = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen_in.setdefault(data[start : start + length], doc_id) < doc_id:
                mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return sorted(results)


def shingles(text, n_words=5):
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, 1))
    )


def probability_jaccard(x, y):
    pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in pair_counts.items())
        for (xi, yi), n in pair_counts.items()
        if xi and yi
    )


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicate_clusters(rows, threshold=0.8):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    postings = sorted(
        (shingle, index)
        for index, (_, counts) in enumerate(doc_shingles)
        for shingle in counts
    )
    groups = {
        tuple(index for _, index in group)
        for _, group in groupby(postings, lambda entry: entry[0])
    }
    candidate_pairs = {pair for group in groups for pair in combinations(group, 2)}
    edges = [
        (doc_shingles[a][0], doc_shingles[b][0])
        for a, b in candidate_pairs
        if probability_jaccard(doc_shingles[a][1], doc_shingles[b][1])
        >= threshold - 1e-9
    ]
    return components([doc_id for doc_id, _ in rows], edges)


def bigru_logit(weights, embeddings, length):
    """Return the logit of a bidirectional GRU over one window, zero-padded to ``length``. Attention ignores padding."""

    def run_gru(direction, inputs):
        state = np.zeros(weights["state"].shape[2])
        for vector in inputs:
            input_proj = np.split(
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["state"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    padded = embeddings + (length - len(embeddings)) * [0 * embeddings[0]]
    hidden_states = np.hstack(
        [list(run_gru(0, padded)), list(run_gru(1, padded[::-1]))[::-1]]
    )[: len(embeddings)]
    attention = [
        math.exp(weights["query"][0] @ np.tanh(weights["keys"] @ state))
        for state in hidden_states
    ]
    return (
        weights["output"][0] @ np.average(hidden_states, axis=0, weights=attention)
        + weights["bias"][0]
    )


def paragraph_scores(tree, ancestor_score=0):
    """Return (paragraph, smoothed path score) pairs for nested lists. Each list holds either paragraphs or lists."""

    def flatten(node):
        return (
            [node]
            if isinstance(node, str)
            else [text for child in node for text in flatten(child)]
        )

    def score(node):
        if node and isinstance(node[0], str):
            return math.sqrt(
                len("".join(node)) * (1 + "".join(node).count(".")) / len(node)
            )
        return sum(
            score(child) / (4 if len(flatten(child)) > 1 else 1) for child in node
        )

    if isinstance(tree, str):
        return [(tree, ancestor_score)]
    return [
        entry
        for child in tree
        for entry in paragraph_scores(child, max(ancestor_score, score(tree)))
    ]


def contamination(text, items, n_words):
    """Return the word count, contaminated word positions, matched benchmark item IDs and cleaned text."""

    def tokenize(text):
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    words = tuple(match[0] for match in tokens)
    for item_id, item_text in items:
        item_words = tuple(match[0] for match in tokenize(item_text))
        length = min(len(item_words), n_words)
        ngrams = {
            item_words[start : start + length]
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + length] in ngrams:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    cleaned_chars = list(text or "")
    for position in hit_positions:
        start, stop = (
            tokens[position].start(),
            tokens[position + (position + 1 in hit_positions)].end(),
        )
        cleaned_chars[start:stop] = (stop - start) * [""]
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, item_ids - {None})),
        text and "".join(cleaned_chars),
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def folded(digest, proof):
    for left, right in proof:
        digest = sha256(left + digest + right)
    return digest


def merkle_proofs(rows, fan_out=16):
    """Return (row, leaf hash, subroot, root, proof) for each row. Rows must start with doc_id and source."""

    def build_tree(digests):
        if len(digests) == 1:
            return digests[0], [[]]
        groups = [
            digests[start : start + fan_out]
            for start in range(0, len(digests), fan_out)
        ]
        root_hash, parent_proofs = build_tree(
            [sha256("".join(group)) for group in groups]
        )
        group_paths = zip(groups, parent_proofs)
        return root_hash, [
            [("".join(group[:n]), "".join(group[n + 1 :])), *path]
            for group, path in group_paths
            for n in range(len(group))
        ]

    def sort_key(row):
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    rows_by_source = [
        list(source_rows)
        for _, source_rows in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_tree(list(map(leaf_of, source_rows))) for source_rows in rows_by_source
    ]
    root, subroot_proofs = (
        build_tree([subroot for subroot, _ in subtrees]) if rows else (None, [])
    )
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            rows_by_source, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


class KneserNey:
    """In-memory trigram language model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, min_count=2):
        word_counts = Counter(word for text in texts for word in self._words(text))
        self.known = {word for word, n in word_counts.items() if n >= min_count}
        self.n_unknown = max(len(word_counts) - len(self.known), 1)
        ngram_counts = Counter(
            ngram for text in texts for ngram in self._trigrams(text)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            self.discounts[order] = self._discounts(Counter(ngram_counts.values()))
            for ngram, n in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = n
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.known) + 2)
        )
        next_word_counts = self.followers.get(context)
        discounts = self.discounts[len(context) + 1]
        if not next_word_counts:
            return lower_order_prob
        discount_mass = sum(discounts[min(n, 3)] for n in next_word_counts.values())
        n = next_word_counts.get(word, 0)
        return (n - discounts[min(n, 3)] + discount_mass * lower_order_prob) / sum(
            next_word_counts.values()
        )

    def perplexity(self, text):
        trigrams = self._trigrams(text)
        log_probs = [
            math.log(
                self.probability(g[:2], g[2]) / (self.n_unknown if g[2] == "<?>" else 1)
            )
            for g in trigrams
        ]
        return math.exp(-sum(log_probs) / len(log_probs)) if log_probs else None

    @staticmethod
    def _words(text):
        return re.findall(r"[^\x20\x09-\x0D.,;:!?]+", text or "")

    def _trigrams(self, text):
        words = [word if word in self.known else "<?>" for word in self._words(text)]
        padded = ["<.>", "<.>", *words, "<!>"] if words else []
        return list(zip(padded, padded[1:], padded[2:]))

    @staticmethod
    def _discounts(n):
        if all(n[k] for k in (1, 2, 3, 4)):
            discounts = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]
