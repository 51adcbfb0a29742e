"""Brute-force reference implementations for testing the library's distributed algorithms."""

import re
import unicodedata
from collections.abc import Iterable
from fractions import Fraction

from jobsift.settings import PROTECTED_WORDS


def damerau_levenshtein_distance(source: str, target: str, is_prefix: bool) -> int:
    """Return the unrestricted Damerau-Levenshtein distance (Lowrance and Wagner, 1975).

    If ``is_prefix`` is set, return the distance from ``source`` to the closest prefix of ``target``.
    """
    cost = {(i, 0): i for i in range(len(source) + 1)} | {
        (0, j): j for j in range(len(target) + 1)
    }
    for i, a in enumerate(source, 1):
        for j, b in enumerate(target, 1):
            cost[i, j] = min(
                cost[i - 1, j] + 1, cost[i, j - 1] + 1, cost[i - 1, j - 1] + (a != b)
            )
            m = source.rfind(b, 0, i - 1)
            n = target.rfind(a, 0, j - 1)
            if m >= 0 and n >= 0:
                cost[i, j] = min(cost[i, j], cost[m, n] + (i - m - 2) + 1 + (j - n - 2))
    lengths = range(len(target) + 1) if is_prefix else [len(target)]
    return min(cost[len(source), length] for length in lengths)


def budget(word: str) -> int:
    return 0 if word in PROTECTED_WORDS else (len(word) >= 4) + (len(word) >= 8)


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def tokens(text: str) -> list[str]:
    unaccented = (
        unicodedata.normalize("NFD", c)[0] if "\xc0" <= c <= "ſ" else c for c in text
    )
    return [word.replace("ß", "ss") for word in words("".join(unaccented))]


def trigrams(text: str) -> frozenset[str]:
    return frozenset(
        f"  {word} "[i : i + 3] for word in words(text) for i in range(len(word) + 1)
    )


def jaccard(left: frozenset, right: frozenset) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def features(
    query: str, fields: list[list[str]]
) -> tuple[int, int, int, int, int] | None:
    """Compute a document's ranking features from the texts of each field.

    Returns (words, typos, proximity, attribute, exactness), or ``None`` if it does not match.
    """
    occurrences = []
    for attr, texts in enumerate(fields):
        start = 0
        for terms in filter(None, map(tokens, texts)):
            occurrences += [
                (term, attr, start + offset) for offset, term in enumerate(terms)
            ]
            start += len(terms) + 7
    query_words, matched = tokens(query)[:10], []
    for word_no, word in enumerate(query_words, 1):
        is_prefix = word_no == len(query_words) and query[-1].isalnum()
        scored = [
            (damerau_levenshtein_distance(word, term, is_prefix), *position)
            for term, *position in occurrences
        ]
        min_distance = min((distance for distance, _, _ in scored), default=99)
        if min_distance > budget(word):
            break
        matched.append(
            (
                word,
                min_distance,
                [(attr, pos) for d, attr, pos in scored if d == min_distance],
            )
        )
    if query_words and not matched:
        return None

    def proximity_cost(first: tuple[int, int], second: tuple[int, int]) -> int:
        gap = second[1] - first[1]
        return (
            8
            if first[0] != second[0] or gap == 0
            else min(8, gap if gap > 0 else 1 - gap)
        )

    positions = [hits for _, _, hits in matched]
    return (
        len(matched),
        sum(min_distance for _, min_distance, _ in matched),
        sum(
            min(proximity_cost(a, b) for a in left for b in right)
            for left, right in zip(positions, positions[1:])
        ),
        sum(min(hits)[0] for hits in positions),
        sum(any(term == word for term, _, _ in occurrences) for word, _, _ in matched),
    )


def validate_csv(content: str) -> tuple[str, int | None, int]:
    """Return the status, the first error's line and the count of complete data records before it."""
    state = "between records"
    line = 1
    quote_line = None
    record_count = 0
    for char in content + "\n":
        if state == "quoted":
            state = "after quote" if char == '"' else state
        elif char in "\r\n":
            state, record_count = "between records", record_count + (
                state != "between records"
            )
        elif char == ",":
            state = "between fields"
        elif char == '"' and state != "plain":
            state, quote_line = "quoted", quote_line if state == "after quote" else line
        elif char == '"' or state == "after quote":
            return (
                "stray_quote" if char == '"' else "text_after_quote",
                line,
                max(record_count - 1, 0),
            )
        else:
            state = "plain"
        line += char == "\n"
    result = ("unclosed_quote", quote_line) if state == "quoted" else ("ok", None)
    return *result, max(record_count - 1, 0)
