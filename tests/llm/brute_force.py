"""Brute-force reference implementations of the corpus operators, over (id, text) rows."""

import re
from collections import Counter
from itertools import combinations


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def contamination(docs, benchmark_items, window_size=13):
    """Yield (doc_id, word count, matched word count, sorted IDs of matching benchmark items)."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_window = {}
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for window in windows(words, min(window_size, len(words))):
                item_ids_by_window.setdefault(window, set()).add(item_id)
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_window)):
            for start, window in enumerate(windows(words, length)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_window[window]
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, item_ids - {None}))
        )


def remove_repeats(docs, window_size=50):
    """Yield (doc_id, word count, removed word count, remaining words) after deduplicating passages."""
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in docs if row[0] is not None), key=lambda row: row[0]
    ):
        for window in windows(split(text), window_size):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in docs:
        words, removed_positions = split(text), set()
        for start, window in enumerate(windows(words, window_size)):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed_positions.update(range(start, start + window_size))
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_words


def shingles(text, size=5):
    words = split(lower(text))
    return frozenset(windows(words, min(size, len(words))) if words else ())


def smallest_reachable(edges):
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def near_duplicates(docs, min_jaccard_pct=75):
    """Yield (doc_id, shingle count, connected component ID, whether the row is kept)."""
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    components = smallest_reachable(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(
            [s for s in shingle_sets if s[0] is not None and s[1]], 2
        )
        if 100 * min(len(a), len(b)) >= min_jaccard_pct * max(len(a), len(b))
        and (100 + min_jaccard_pct) * len(a & b) >= min_jaccard_pct * (len(a) + len(b))
    )
    for doc_id, doc_shingles in shingle_sets:
        component_id = components.get(doc_id, doc_id)
        yield doc_id, len(doc_shingles), component_id, component_id == doc_id


def strong_secrets(text, whole_matches=False):
    """Return (kind, start, end) for each secret, ordered by start offset and then pattern order.

    Spans cover only the secret value, or the full regex match if `whole_matches` is set.
    """
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    secrets = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def base_quality(text):
    """Return the base quality metrics, followed by whether the text fails the base filter.

    The metrics count words, characters in words, symbols, duplicate lines and words in
    repeated 8-grams.
    """
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = windows(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )
