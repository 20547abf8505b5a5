"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

from quadrille.llm.patience import find_common_blocks


def find_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """For each text, return the byte spans covered by repeated windows and the remaining bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        covered = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                covered[i : i + length] = b"\x01" * length
        remaining = bytes(
            byte
            for byte, is_covered in zip(data, covered, strict=True)
            if not is_covered
        )
        results.append(
            ([match.span() for match in re.finditer(b"\x01+", covered)], remaining)
        )
    return results


def get_deduplicated_lines(
    texts: list[list[str]], min_bytes: int = 50
) -> list[list[str]]:
    """Return the lines of each text after removing blocks that align with any earlier text."""
    normalized = [[line.strip() for line in text if line.strip()] for text in texts]
    results = []
    for i, text in enumerate(texts):
        line_numbers, removed = [
            n for n, line in enumerate(text) if line.strip()
        ], set()
        for earlier in normalized[:i]:
            for block in find_common_blocks(earlier, normalized[i]):
                if sum(len(normalized[i][j].encode()) for j in block) >= min_bytes:
                    removed.update(
                        range(line_numbers[block[0]], line_numbers[block[-1]] + 1)
                    )
        results.append(
            [line for n, line in enumerate(text) if n not in removed] or [""]
        )
    return results


def shingle_set(text: str | None, n_words: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def compute_similarity_components(
    rows: list[tuple], n_words: int, threshold_pct: int
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id)`` rows by comparing all pairs of documents."""
    doc_shingles = [(doc_id, shingle_set(text, n_words)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [doc for doc in doc_shingles if doc[0] is not None and doc[1]], 2
    ):
        n_common = len(left & right)
        if (
            100 * n_common >= threshold_pct * (len(left) + len(right) - n_common)
            and component[a] != component[b]
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                doc_id: low if group == high else group
                for doc_id, group in component.items()
            }
    return [
        (doc_id, len(shingles), component[doc_id]) for doc_id, shingles in doc_shingles
    ]


def compute_similarity_graph(
    rows: list[tuple], n_words: int, threshold_pct: int
) -> tuple[list[tuple], list[tuple]]:
    """Compare all pairs of documents and return the members and edges of the similarity graph.

    Members are ``(doc_id, n_shingles, class_id, n_links)``; edges are ``(src, dst, n_common, n_union)``.
    """

    def is_similar(left: frozenset, right: frozenset) -> bool:
        return 100 * len(left & right) >= threshold_pct * len(left | right)

    doc_shingles = [
        (doc_id, frozenset(shingle_set(text, n_words))) for doc_id, text in rows
    ]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if doc_id is not None and shingles
    ]
    class_ids = {
        shingles: min(doc_id for doc_id, other in valid_docs if other == shingles)
        for _, shingles in valid_docs
    }
    members = [
        (
            (
                doc_id,
                len(shingles),
                class_ids[shingles],
                sum(is_similar(shingles, other) for _, other in valid_docs) - 1,
            )
            if (doc_id, shingles) in valid_docs
            else (doc_id, len(shingles), doc_id, 0)
        )
        for doc_id, shingles in doc_shingles
    ]
    pairs = [
        (
            *sorted([class_ids[left], class_ids[right]]),
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(class_ids, 2)
        if is_similar(left, right)
    ]
    return members, pairs


def assign_earliest_deadline_slots(
    weights: dict[str, int], n_periods: int
) -> dict[tuple[str, int], int]:
    """Map each ``(source, block index)`` to a slot using earliest-deadline-first scheduling."""
    period = sum(weights.values())
    n_scheduled = Counter()
    slots = {}
    for slot in range(n_periods * period):
        *_, source = min(
            (-(-(n_scheduled[source] + 1) * period // weight), weight, source)
            for source, weight in weights.items()
            if n_scheduled[source] * period // weight <= slot
        )
        slots[source, n_scheduled[source]] = slot
        n_scheduled[source] += 1
    return slots


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    keyword = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment = keyword + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
