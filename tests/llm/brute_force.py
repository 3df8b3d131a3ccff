"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def ngrams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    repeated_positions = {
        start + n
        for start, trigram in enumerate(ngrams(tokens, 3))
        if counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(ngrams(tokens, min(shingle_size, len(tokens)))) if tokens else set()


def components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def cluster_near_duplicates(
    texts: dict[int, str | None], shingle_size: int = 5, percent: int = 75
) -> list[tuple[int, int, int]]:
    """Return (ID, shingle count, cluster ID), using the Jaccard similarity of every pair that shares a shingle."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    cluster_ids = components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), cluster_ids[doc_id])
        for doc_id in shingle_sets
    )


def deduplicate_substrings(
    texts: dict[int, str | None], window_size: int = 20
) -> dict[int, list[str]]:
    """Return each text's words, excluding those covered by a previously seen n-gram."""
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, duplicate_positions = words(texts[doc_id]), set()
        for start, window in enumerate(ngrams(tokens, window_size)):
            if window in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            word
            for position, word in enumerate(tokens)
            if position not in duplicate_positions
        ]
    return deduplicated


def find_formatted_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """Return (type, start, end) for each regex match that passes validation."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def nearest(
    queries: dict[int, list[float]], candidates: dict[int, list[float]], k: int
) -> list[tuple]:
    """Return (query ID, rank, candidate ID, inner product) for the top ``k`` neighbors of each query."""

    def dot_product(left, right):
        total = 0.0
        for a, b in zip(left, right):
            total += a * b
        return total

    neighbors = []
    for query_id, query in sorted(queries.items()):
        eligible = {
            i: vector
            for i, vector in candidates.items()
            if i != query_id and len(vector) == len(query)
        }
        top_k = sorted(
            (-dot_product(query, vector), i) for i, vector in eligible.items()
        )[:k]
        neighbors += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_k, 1)
        ]
    return neighbors


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_merkle_leaf(doc_id, text, lang, source, n_chars) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def build_merkle_tree(leaves: list[str]) -> tuple[str, list[list[tuple]]]:
    """Build the full tree in memory and return the root and each leaf's proof as (left, right) sibling hashes."""
    level, proofs, height = leaves, [[] for _ in leaves], 0
    while len(level) > 1:
        padded = [*level, None]
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index >> height
            proof.append(
                (padded[node_index - 1], None)
                if node_index % 2
                else (None, padded[node_index + 1])
            )
        level, height = [
            sha256(*level[i : i + 2]) for i in range(0, len(level), 2)
        ], height + 1
    return level[0], proofs


def manifest(docs: list[tuple]) -> list[tuple]:
    """Return (ID, leaf hash, subtree root, root, Merkle proof) per row. ``docs`` must follow the documents schema."""
    leaves_by_lang = defaultdict(list)
    for doc in docs:
        leaves_by_lang[doc[2]].append((doc[0], hash_merkle_leaf(*doc)))
    sorted_groups = [
        sorted(leaves_by_lang[lang], key=lambda entry: (entry[0] is not None, entry))
        for lang in sorted(
            leaves_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
        )
    ]
    subtrees = [
        build_merkle_tree([leaf for _, leaf in group]) for group in sorted_groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (*entry, subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            sorted_groups, subtrees, subroot_proofs
        )
        for entry, leaf_proof in zip(group, leaf_proofs)
    ]


def embedding_classes(rows: list[tuple], min_cosine: float = 0.93) -> list[tuple]:
    """Cluster valid (ID, vector, label) rows by all-pairs cosine. Return (ID, degree, cluster ID, keep flag)."""
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    cluster_ids = components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return sorted(
        (i, degree, cluster_ids[i], cluster_ids[i] == i)
        for i, degree in zip(ids.tolist(), adjacency.sum(1).tolist())
    )


def split_normalized_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def hash_ngram_features(
    text: str | None, min_n: int, max_n: int, num_buckets: int
) -> list[int]:
    all_ngrams = (
        ngram
        for n in range(min_n, max_n + 1)
        for ngram in ngrams(split_normalized_words(text), n)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in all_ngrams]


def importance_resample(
    docs: list[tuple],
    target_texts: list,
    feature_params: tuple,
    percent: int,
    min_words: int,
) -> list[tuple]:
    """Return (ID, feature count, weight, score, rank) for each (ID, text) pair."""
    doc_features = [hash_ngram_features(text, *feature_params) for _, text in docs]
    corpus_counts = Counter(bucket for buckets in doc_features for bucket in buckets)
    target_counts = Counter(
        bucket
        for text in target_texts
        for bucket in hash_ngram_features(text, *feature_params)
    )
    corpus_total = corpus_counts.total() + feature_params[-1]
    target_total = target_counts.total() + feature_params[-1]
    ratios = {
        bucket: (target_counts[bucket] + 1) * corpus_total / ((n + 1) * target_total)
        for bucket, n in corpus_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    scored = []
    for (doc_id, _), buckets in zip(docs, doc_features):
        uniform = (
            int(sha256(f"2024:{'' if doc_id is None else doc_id}")[:8], 16) + 0.5
        ) / 2**32
        weight = sum(map(log_ratios.get, buckets))
        scored.append(
            (
                doc_id,
                len(buckets),
                weight,
                weight + math.floor(-1000 * math.log(-math.log(uniform))),
            )
        )
    eligible = [
        i
        for i, (_, text) in enumerate(docs)
        if len(split_normalized_words(text)) >= min_words
    ]
    eligible.sort(key=lambda i: (-scored[i][3], docs[i][0] is not None, docs[i][0]))
    ranks = {
        i: rank for rank, i in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return [(*row, ranks.get(i)) for i, row in enumerate(scored)]


def bootstrap_patterns(
    lines: list[tuple[str, str]], seeds: list[str], candidates: list[str]
) -> tuple[dict, set[int]]:
    """Return trusted pattern confidences and flagged line indices, given (context, value) lines and one seed type."""

    def extract_patterns(context: str) -> set[str]:
        return {" ".join([*context.split()[-length:], "_"]) for length in (1, 2, 3)}

    def max_confidence(context: str) -> float:
        return max(
            (trusted_patterns.get(pattern, 0) for pattern in extract_patterns(context))
        )

    known_values, trusted_patterns = dict.fromkeys(seeds, 1.0), {}
    while True:
        for value in set(candidates) - set(known_values):
            confidences = [
                max_confidence(context)
                for context, line_value in set(lines)
                if line_value == value
            ]
            if sum(map(bool, confidences)) >= 0.1 * len(confidences):
                known_values[value] = 0.95 * max(confidences)
        qualifying = {}
        for pattern in {
            pattern for context, _ in lines for pattern in extract_patterns(context)
        }:
            matches = [
                (value, max_confidence(context))
                for context, value in lines
                if pattern in extract_patterns(context)
            ]
            negative_count = sum(
                value not in (*seeds, *candidates) for value, _ in matches
            )
            instances = {
                value
                for value, prior_confidence in matches
                if value in (*seeds, *candidates) and not prior_confidence
            }
            confidence = sum(known_values.get(value, 0) for value in instances) / (
                len(instances) + negative_count + 2
            )
            qualifying |= {pattern: confidence} if confidence >= 0.6 else {}
        if not qualifying:
            return trusted_patterns, {
                i
                for i, (context, value) in enumerate(lines)
                if max_confidence(context) or value in known_values
            }
        max_length = max(pattern.count(" ") for pattern in qualifying)
        trusted_patterns |= {
            pattern: qualifying[pattern]
            for pattern in qualifying
            if pattern.count(" ") == max_length
        }
