"""Naive reference implementations used to verify the production operators."""

import re
import string
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_ASSIGNMENT_PATTERN = (
    r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def cluster_near_duplicates(texts: Mapping[int, str | None]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other for shingle in doc_shingles for other in inverted_index[shingle]
        )
        edges += [
            (doc_id, other)
            for other, overlap in overlaps.items()
            if 100 * overlap
            >= 75 * (len(doc_shingles) + len(shingle_sets[other]) - overlap)
        ]
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    cluster_ids = components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), cluster_ids[n], cluster_ids[n] == n)
        for n in shingle_sets
    )


def cluster_embeddings(rows: Sequence[tuple[int, Sequence[float], int]]) -> list[tuple]:
    edges = []
    for label in {label for *_, label in rows}:
        ids, vectors = zip(
            *((n, vector) for n, vector, row_label in rows if row_label == label)
        )
        matrix = np.array(vectors, np.float32).astype(float)
        norms = np.linalg.norm(matrix, axis=1)
        is_similar = np.triu(matrix @ matrix.T / np.outer(norms, norms) >= 0.98, 1)
        edges += [(ids[a], ids[b]) for a, b in zip(*np.nonzero(is_similar))]
    cluster_ids = components((n for n, *_ in rows), edges)
    degree = Counter(node for edge in edges for node in edge)
    return sorted(
        (n, degree[n], cluster_ids[n], cluster_ids[n] == n) for n in cluster_ids
    )


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", _SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text or "").casefold())


def fewest_edits(pattern: Sequence, text: Sequence) -> int:
    row = [0] * (len(text) + 1)
    for symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def without_repeated_spans(texts: Mapping[int, str]) -> dict[int, str]:
    """Remove duplicate sentence spans. Only ASCII sentence-ending punctuation is supported."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        sentences = re.findall(
            r"""\S.*?(?:(?:(?<=[.!?])|(?<=[.!?]["')\]]))\s+|\n\s*|\Z)""", text
        )
        words, duplicate_indices = [
            tuple(sentence.split()) for sentence in sentences
        ], set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(words[start:stop])
                word_count = sum(map(len, span))
                if word_count >= 32 or (word_count >= 20 and len(span) >= 3):
                    duplicate_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
                    break
        retained = [
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        ]
        cleaned[doc_id] = re.match(r"\s*", text)[0] + "".join(retained)
    return cleaned
