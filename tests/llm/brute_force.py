"""Brute-force reference implementations of the operators in plain Python."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

from tests.llm.corpora import Docs

_LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").translate(_LOWER_CASE))


def sliding_windows(items: list[str], width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def deduplicate_word_spans(docs: Docs, width: int) -> list[tuple[int, int, list[str]]]:
    """Return each document's id, word count, and the words left after removing windows seen in an earlier document."""
    first_seen = {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        for window in sliding_windows(words(text), width):
            first_seen.setdefault(window, doc_id)
    result = []
    for doc_id, text in docs:
        tokens = words(text)
        duplicate_starts = [
            i
            for i, window in enumerate(sliding_windows(tokens, width))
            if first_seen[window] < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        result.append(
            (
                doc_id,
                len(tokens),
                [word for i, word in enumerate(tokens) if i not in removed],
            )
        )
    return sorted(result)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = tokenize_lowercase(text)
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def near_duplicate_groups(docs: Docs) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(set)
    edges = []
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id in set().union(
            *(inverted_index[shingle] for shingle in doc_shingles)
        ):
            if 100 * len(doc_shingles & shingle_sets[other_id]) >= 75 * len(
                doc_shingles | shingle_sets[other_id]
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].add(doc_id)
    groups = components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id, _ in docs
    )


def deduplicate_byte_spans(
    docs: Docs, width: int
) -> list[tuple[int, bytes, list[tuple[int, int]]]]:
    """Return each document's id, the bytes left after removing repeated substrings, and the merged removed spans."""
    seen, result = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + width,
                    )
                )
            seen.add(data[start : start + width])
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        result.append(
            (
                doc_id,
                b"".join(
                    data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                ),
                spans,
            )
        )
    return result


def tokenize_letters(text: str | None) -> list[str]:
    return re.findall("[A-Za-z\u00c0-\u00ff]+", (text or "").translate(_LOWER_CASE))


def spelling_groups(
    occurrences: Iterable[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) rows. Neighbours are found by masking and deleting each letter."""
    freq = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = defaultdict(set)
    words_by_pattern = defaultdict(set)
    for word in freq:
        for prefix, suffix in ((word[:i], word[i + 1 :]) for i in range(len(word))):
            for other in words_by_pattern[prefix, suffix] | (
                {prefix + suffix} & freq.keys()
            ):
                neighbours[word].add(other)
                neighbours[other].add(word)
            words_by_pattern[prefix, suffix].add(word)
    top_neighbour = {
        word: min(others, key=lambda other: (-freq[other], other))
        for word, others in neighbours.items()
    }
    forms = {
        word: other
        for word, other in top_neighbour.items()
        if freq[other] >= 2 * freq[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (
            w,
            forms.get(w),
            find_root(w),
            freq[w],
            len(neighbours[w]),
            freq.get(forms.get(w)),
        )
        for w in freq
    )


def jaccard_classes(docs: Docs, width: int = 3, percent: int = 90) -> list[tuple]:
    """Return each row's id, shingle count, component id and degree by comparing all pairs of rows."""
    sets = [shingles(text, width) for _, text in docs]
    edges = [
        (i, j)
        for i, current in enumerate(sets)
        for j in range(i)
        if (overlap := len(current & sets[j]))
        and 100 * overlap >= percent * (len(current) + len(sets[j]) - overlap)
    ]
    ids = [doc_id for doc_id, _ in docs]
    degrees = Counter(i for edge in edges for i in edge)
    component_ids = components(ids, ((ids[i], ids[j]) for i, j in edges))
    return sorted(
        (ids[i], len(current), component_ids[ids[i]], degrees[i])
        for i, current in enumerate(sets)
    )
