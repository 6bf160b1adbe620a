"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations
from math import log10

import numpy as np

END_TOKEN = " end"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def build_shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = tokenize(text)
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def connected_components(ids: list, edges: list[tuple[int, int]]) -> list[tuple]:
    """Return (smallest id in the connected component, degree) for each row."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    degrees = Counter(row for edge in edges for row in edge)
    min_ids = (
        min((ids[row] for row in rows if ids[row] is not None), default=None)
        for rows in components
    )
    return [(min_id, degrees[row]) for row, min_id in enumerate(min_ids)]


def jaccard_join(docs: list[tuple], n: int = 5, percent: int = 80) -> Counter:
    sets = [build_shingles(text, n) for _, text in docs]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    ids = [id for id, _ in docs]
    return Counter(
        (id, len(shingles), *component)
        for id, shingles, component in zip(ids, sets, connected_components(ids, edges))
    )


def cosine_join(rows: list[tuple], threshold: float = 0.98) -> Counter:
    blocks = {}
    for row, (_, vector, label) in enumerate(rows):
        values = np.array(vector or [0], float)
        if label is not None and np.isfinite(values).all() and values.any():
            blocks.setdefault((label, len(values)), {})[row] = values / np.linalg.norm(
                values
            )
    edges = []
    for unit_vectors in blocks.values():
        row_indices, matrix = list(unit_vectors), np.array(list(unit_vectors.values()))
        edges += [
            (row_indices[a], row_indices[b])
            for a, b in np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))
        ]
    ids = [id for id, _, _ in rows]
    return Counter(
        (id, degree, min_id, id == min_id)
        for id, (min_id, degree) in zip(ids, connected_components(ids, edges))
    )


class NgramCounts:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.ngrams = Counter(
            ngram for text in texts for ngrams in self.endings(text) for ngram in ngrams
        )
        self.contexts = Counter()
        for ngram, count in self.ngrams.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.ngrams)

    def endings(self, text: str | None) -> list[list[tuple]]:
        """Return the n-grams ending at each token, shortest first."""
        tokens = [None] * self.order + tokenize(text) + [END_TOKEN]
        end_offsets = range(self.order + 1, len(tokens) + 1)
        return [
            [tuple(tokens[end - n : end]) for n in range(1, self.order + 1)]
            for end in end_offsets
        ]

    def probability(self, ngrams: list[tuple], weights) -> float:
        interpolated_prob = 1 / (self.vocabulary + 1)
        for ngram, bucket_weights in zip(ngrams, weights):
            if context_count := self.contexts[ngram[:-1]]:
                weight = bucket_weights[context_count.bit_length()]
                interpolated_prob = (
                    weight * self.ngrams[ngram] / context_count
                    + (1 - weight) * interpolated_prob
                )
        return interpolated_prob

    def scores(self, text: str | None, weights) -> tuple:
        """Return token counts (total, in-vocabulary, training) and the add-0.1 unigram and interpolated scores."""
        ngrams_by_token = self.endings(text)
        total = self.contexts[()]
        counts = [self.ngrams[ngrams[0]] for ngrams in ngrams_by_token]
        unigram_score = sum(
            log10((count + 0.1) / (total + 0.1 * (self.vocabulary + 1)))
            for count in counts
        )
        interpolated_score = sum(
            log10(self.probability(ngrams, weights)) for ngrams in ngrams_by_token
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            total,
            unigram_score,
            interpolated_score,
        )


def max_window_matches(text: str | None, item: str | None, window: int = 13) -> int:
    """Return the maximum number of matching words in any window, over all alignments of ``item`` with ``text``."""
    words, item_words = (
        re.findall(r"[^\W_]+", (string or "").lower()) for string in (text, item)
    )
    max_matches = 0
    for offset in range(-len(item_words), len(words)):
        matches = [
            0 <= offset + i < len(words) and words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        max_matches = max(
            [
                max_matches,
                *(
                    sum(matches[start : start + window])
                    for start in range(len(matches))
                ),
            ]
        )
    return max_matches


def capped_targets(sizes: dict, weights: dict, budget: float, epochs: int = 3) -> dict:
    capped = {}
    while len(capped) < len(weights):
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        rate = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: epochs * sizes[source]
            for source in uncapped
            if rate * uncapped[source] > epochs * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: rate * weight for source, weight in uncapped.items()
            }
        capped |= over_cap
    return capped


def sainte_lague(votes: dict, seats: int) -> list:
    """Return the winner of each seat in Sainte-Lague allocation order. Ties go to the first party listed."""
    seat_counts, winners = Counter(), []
    for _ in range(seats):
        winners.append(
            max(
                votes,
                key=lambda party: Fraction(votes[party]) / (2 * seat_counts[party] + 1),
            )
        )
        seat_counts[winners[-1]] += 1
    return winners


def hex_digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def nulls_first(value) -> tuple:
    return value is not None, value


def leaf_digest(*fields) -> str:
    return hex_digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def merkle_tree(
    nodes: list[str], arity: int = 2
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof: its left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, position in zip(proofs, positions):
            siblings = groups[position // arity]
            proof.append(
                (
                    "".join(siblings[: position % arity]),
                    "".join(siblings[position % arity + 1 :]),
                )
            )
        nodes, positions = [hex_digest(*siblings) for siblings in groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def merkle_manifest(leaves: list[tuple], arity: int = 2) -> list[tuple]:
    """Return (key, part, position, leaf, subroot, root, proof) for each (key, part, leaf) row."""
    parts = sorted({part for _, part, _ in leaves}, key=nulls_first)
    sorted_leaves = sorted(leaves, key=lambda row: (nulls_first(row[0]), row[2]))
    rows_by_part = [[row for row in sorted_leaves if row[1] == part] for part in parts]
    subtrees = [
        merkle_tree([leaf for *_, leaf in rows], arity) for rows in rows_by_part
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (key, part, position, leaf, subroot, root, (*proofs[position], *subroot_proof))
        for rows, (subroot, proofs), subroot_proof in zip(
            rows_by_part, subtrees, subroot_proofs
        )
        for position, (key, part, leaf) in enumerate(rows)
    ]


def fold_proof(digest: str, proof) -> str:
    for left, right in proof:
        digest = hex_digest(left, digest, right)
    return digest


def prefix_trie(conversations: dict) -> Counter:
    """Compute node and subtree statistics for a prefix trie of conversations, given as (role, text) lists by id."""
    members, terminal_ids = {}, {}
    for id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(id)
        terminal_ids.setdefault(tuple(turns), []).extend([] if id is None else [id])
    min_ids = {
        node: min((id for id in ids if id is not None), default=None)
        for node, ids in members.items()
    }
    n_children = Counter(node[:-1] for node in members if node)
    n_leaves = Counter()
    tokens_saved = Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            tokens_saved[node[:depth]] += (
                (len(ids) - 1) * len(tokenize(node[-1][1])) if node else 0
            )
    return Counter(
        (
            min_ids[node],
            len(node),
            min_ids[node[:-1]] if node else None,
            len(ids),
            n_children[node],
            n_leaves[node],
        )
        + (
            tokens_saved[node],
            hex_digest(",".join(map(str, sorted(terminal_ids.get(node, []))))),
        )
        for node, ids in members.items()
    )


def toxicity_scores(texts: list[str], positives: list[int], prior: float) -> np.ndarray:
    """Select cue features, fit and score using sets and dense matrices. ``texts`` must not contain near duplicates."""

    def extract_features(word: str) -> list[str]:
        token = re.sub(r"[\W_]", "", word.lower())
        return (
            [
                f"{token} ",
                *(token[:length] for length in range(3, min(len(token), 7) + 1)),
            ]
            if token
            else []
        )

    word_features = [
        [extract_features(word) for word in text.split()] for text in texts
    ]
    doc_features = [
        {feature for word in text for feature in word} for text in word_features
    ]
    doc_freq, positive_freq = (
        Counter(feature for row in rows for feature in doc_features[row])
        for rows in (range(len(texts)), positives)
    )
    base_rate = len(positives) / len(texts)

    def is_cue(hits: int, total: int) -> bool:
        log_likelihood_ratio = sum(
            n * np.log(n / total / rate)
            for n, rate in ((hits, base_rate), (total - hits, 1 - base_rate))
            if n
        )
        return (
            hits >= 2
            and log_likelihood_ratio >= 5
            and prior * hits / base_rate >= 0.3 * total
            and hits > base_rate * total
        )

    cues = [
        feature
        for feature, hits in positive_freq.items()
        if is_cue(hits, doc_freq[feature])
    ]
    window_counts = [
        [Counter(sum(text[i : i + 150], [])) for i in range(0, len(text) + 1, 75)]
        for text in word_features
    ]
    windows = [
        np.array([[min(counts[cue], 3) for cue in cues] + [1] for counts in text])
        for text in window_counts
    ]

    def select_top_windows(weights: np.ndarray) -> np.ndarray:
        return np.array(
            [
                max(rows, key=lambda row: (row[:-1].any(), row @ weights))
                for rows in windows
            ]
        )

    def sigmoid(margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-margins))

    def fit_weights(loss, loss_grad) -> np.ndarray:
        logit = np.log(prior / (1 - prior))
        weights = np.array([0.5] * len(cues) + [logit - 2])
        momentum = 0
        grad_sq_sum = 0
        for step in range(1, 13):
            unlabelled = select_top_windows(weights)
            toxic = unlabelled[positives]
            negative_risk = (
                loss(unlabelled @ weights).mean() - prior * loss(toxic @ weights).mean()
            )
            negative_grad = loss_grad(unlabelled @ weights) @ unlabelled / len(texts)
            negative_grad -= prior * loss_grad(toxic @ weights) @ toxic / len(toxic)
            gradient = np.sign(negative_risk) * negative_grad - prior * loss_grad(
                -toxic @ weights
            ) @ toxic / len(toxic)
            gradient[:-1] += 0.1 * prior / len(toxic) * weights[:-1]
            momentum = 0.7 * momentum + 0.3 * gradient
            grad_sq_sum = grad_sq_sum + gradient**2
            weights = weights - 0.2 * (13 - step) / 12 * momentum / (
                1 - 0.7**step
            ) / (np.sqrt(grad_sq_sum / step) + 1e-8)
            weights = np.array([*np.maximum(weights[:-1], 0), min(weights[-1], logit)])
        return weights

    sigmoid_weights = fit_weights(
        sigmoid, lambda margins: sigmoid(margins) * sigmoid(-margins)
    )
    averaged_weights = (
        sigmoid_weights + fit_weights(lambda margins: np.logaddexp(0, margins), sigmoid)
    ) / 2
    return sigmoid(select_top_windows(averaged_weights) @ averaged_weights)


def kd_shards(rows: list[tuple], n_shards: int) -> dict:
    """Assign each (id, bytes, point) row a shard using a k-d tree. Points must differ in every dimension."""

    def compute_ranges(subset: list[tuple]) -> np.ndarray:
        return np.ptp([point for *_, point in subset], axis=0)

    def split(node: list[tuple], first_shard: int, leaves: int) -> dict:
        if leaves == 1 or not node:
            return {id: first_shard for id, *_ in node}
        split_axis = np.argmax(compute_ranges(node) / compute_ranges(rows))
        node = sorted(node, key=lambda row: row[2][split_axis])
        sizes = np.array([size for _, size, _ in node])
        pivot = np.sum(
            sizes.cumsum() - sizes / 2 < sizes.sum() * (leaves // 2) / leaves
        )
        return split(node[:pivot], first_shard, leaves // 2) | split(
            node[pivot:], first_shard + leaves // 2, leaves - leaves // 2
        )

    return split(rows, 0, n_shards)


def find_secret_spans(text: str | None) -> list[str]:
    """Return the spans matched by the three secret patterns, formatted as kind:start:end."""
    patterns = {
        "assign": (
            r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    spans = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, (pattern, min_length) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for _, span in sorted(spans, key=lambda pair: pair[0])]


def extract_kept_text(blocks: list, tree) -> str:
    """Classify a page's text blocks with the decision tree and join the content blocks."""
    has_article = any(block.in_article and not block.in_aside for block in blocks)
    content = []
    for prev_block, block, next_block in zip(
        [None, *blocks], blocks, [*blocks[1:], None]
    ):
        features = block._asdict() | {
            "beside_article": has_article and not block.in_article
        }
        node = tree
        for side, neighbor in (("previous", prev_block), ("next", next_block)):
            features |= {
                f"{side}_{name}": getattr(neighbor, name, 0)
                for name in ("words", "link_density")
            }
        while not isinstance(node, bool):
            node = node.low if features[node.feature] <= node.threshold else node.high
        content += [block.text] * node
    return "\n\n".join(content)
