"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall(text or "")


def get_shingles(text, width=5):
    words = words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def jaccard_rows(docs, width=5, min_percent=75):
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)``."""
    shingle_sets = [get_shingles(text, width) for _, text in docs]
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    posting_lists = set(map(tuple, inverted_index.values()))
    candidate_pairs = {pair for rows in posting_lists for pair in combinations(rows, 2)}
    components = [{row} for row in range(len(docs))]
    n_links = Counter()
    for a, b in candidate_pairs:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= min_percent * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            n_links.update((a, b))
            if components[a] is not components[b]:
                components[a] |= components[b]
                for row in components[b]:
                    components[row] = components[a]
    member_ids = [
        [docs[row][0] for row in rows if docs[row][0] is not None]
        for rows in components
    ]
    return [
        (
            doc_id,
            len(shingle_sets[row]),
            min(member_ids[row], default=None),
            n_links[row],
        )
        for row, (doc_id, _) in enumerate(docs)
    ]


def deduplicate_substrings(docs, width=20):
    """Remove repeated word windows from ``(doc_id, text)`` pairs and return the remaining words by ID."""
    seen, words_by_id = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - width + 1):
            window = " ".join(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        words_by_id[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return words_by_id


def text_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` for ``text``."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_nearest_neighbours(vectors, query_id, k=20):
    """Return the top ``k`` neighbour IDs of ``query_id`` by inner product. ``vectors`` is keyed by ID."""
    scores = {
        i: np.dot(vectors[i], vectors[query_id]) for i in vectors if i != query_id
    }
    return sorted(scores, key=lambda i: (-scores[i], i))[:k]
