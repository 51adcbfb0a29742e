"""Text normalization and tokenization. Documents and queries use the same expressions."""

import json
import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    from_json,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

from jobsift.settings import SYMBOL_TERMS, TermRules

# Regex character class contents: Unicode whitespace, and the punctuation that may follow a term.
WHITESPACE_CHARS = r"\t-\r\p{Z}\x{FEFF}"
CLOSING_PUNCTUATION = ".,;:!?)"
_WORD_CHARACTERS = r"\p{L}\p{N}"

# Maps accented Latin letters to their base letters under NFD decomposition.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x180))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
}

# Larger rule sets are applied with F.aggregate, since one nested call per rule overflows the stack.
_MAX_NESTED_RULES = 48

# Above this many rules, it is faster to find the few words with symbols and rewrite only those.
_MAX_WHOLE_TEXT_RULES = 12


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def normalize_filter_key(text: Column | str) -> Column:
    """Normalize a value for filter and facet comparisons: lowercase it and map null to ``''``."""
    return null_to_empty(lower(text))


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    whitespace_run = f"[{WHITESPACE_CHARS}]++"
    return regexp_replace(
        text, rf"^{whitespace_run}|(?<![{WHITESPACE_CHARS}]){whitespace_run}\z", ""
    )


def rewrite_terms(text: Column | str, rules: TermRules = SYMBOL_TERMS) -> Column:
    """Replace terms such as ``C#`` and ``C++`` with plain tokens so that they do not collide.

    Rules apply sequentially, longest term first, ignoring ASCII case. A term must be preceded by
    whitespace or the start of the text, and followed by whitespace, closing punctuation or the end.
    Null input returns ``''``.
    """
    text = null_to_empty(text)
    if not rules:
        return text
    replacements = [
        (_build_standalone_term_pattern(term), re.sub(r"[\\$]", r"\\\g<0>", token))
        for term, token in sorted(rules, key=lambda rule: -len(rule[0]))
    ]

    def apply_replacements(segment: Column) -> Column:
        return reduce(
            lambda acc, replacement: regexp_replace(acc, *replacement),
            replacements,
            segment,
        )

    if len(replacements) <= _MAX_NESTED_RULES:
        has_multiword_terms = any(re.search(r"[\s\ufeff]", term) for term, _ in rules)
        if has_multiword_terms or len(replacements) <= _MAX_WHOLE_TEXT_RULES:
            rewritten = apply_replacements(text)
        else:
            rewritten = _transform_matching_words(
                text, _build_symbol_suffix_pattern(rules), apply_replacements
            )
    else:
        rewritten = aggregate(
            from_json(lit(json.dumps(replacements)), "array<array<string>>"),
            text,
            lambda acc, replacement: regexp_replace(
                acc, replacement[0], replacement[1]
            ),
        )
    # Most texts contain none of the terms, so a single pre-check for symbols avoids a scan per rule.
    return when(text.rlike(_build_symbol_suffix_pattern(rules)), rewritten).otherwise(
        text
    )


def contains_any(text: Column, literals: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of ``literals``, ignoring ASCII case."""
    return text.rlike(f"(?i){'|'.join(map(re.escape, literals)) or '(?!)'}")


def normalize_words(text: Column | str) -> Column:
    """Return the lowercase alphanumeric words joined by single spaces, preserving accents."""
    return _collapse_separators(normalize_filter_key(text))


def tokens(text: Column | str) -> Column:
    """Split text into indexable tokens: lowercase alphanumeric runs with Latin accents removed."""
    return array_remove(split(_fold_accents(text), f"[^{_WORD_CHARACTERS}]+"), "")


def spaced_tokens(text: Column | str) -> Column:
    """Return ``tokens`` as a space-delimited string, which is much cheaper than an array."""
    return _collapse_separators(_fold_accents(text))


def tokenize_for_search(text: Column | str, rules: TermRules = SYMBOL_TERMS) -> Column:
    """Apply the term rewrite rules to raw posting or query text, then tokenize it."""
    # Binding the rewritten text to a lambda argument evaluates it once, however often it is used.
    return transform(array(rewrite_terms(text, rules)), tokens)[0]


def ends_with_alphanumeric(text: Column) -> Column:
    """Check whether the last character is alphanumeric, meaning the last word may be incomplete."""
    return substring(text, -1, 1).rlike(f"[{_WORD_CHARACTERS}]")


def pieces(text: Column | str) -> Column:
    """Lowercase the text and split it on whitespace, preserving punctuation."""
    return array_remove(split(normalize_filter_key(text), f"[{WHITESPACE_CHARS}]+"), "")


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of the text's words, each padded as ``'  word '``."""
    space, double_space = lit(" "), lit("  ")
    padded = concat(
        double_space, replace(normalize_words(text), space, double_space), space
    )
    # Skip trigrams that end in two spaces, since they cross a word boundary.
    return array_distinct(regexp_extract_all(padded, lit("(?=(.(?!  )..))."), 1))


def _fold_accents(text: Column | str) -> Column:
    """Lowercase the text, strip Latin accents and replace ``ß`` with ``ss``."""
    unaccented = translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    folded = replace(lower(unaccented), lit("ß"), lit("ss"))
    needs_folding = regexp_like(text, lit(r"[\x{C0}-\x{17F}ẞ]"))
    return when(needs_folding, folded).otherwise(normalize_filter_key(text))


def _collapse_separators(text: Column) -> Column:
    # Single spaces need no replacement, so skipping them leaves few matches in typical text.
    separator = f"[^{_WORD_CHARACTERS}]"
    return trim(regexp_replace(text, f"{separator}(?:{separator}++|(?<! ))", " "))


def _build_standalone_term_pattern(term: str) -> str:
    # Match the literal first and check its left boundary with a lookbehind, which scans faster.
    left_boundary = f"(?<![^{WHITESPACE_CHARS}]{re.escape(term)})"
    return f"(?i){re.escape(term)}{left_boundary}(?![^{WHITESPACE_CHARS}{CLOSING_PUNCTUATION}])"


def _transform_matching_words(
    text: Column, pattern: str, transform_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``transform_fn`` to the first word of ``text`` and each word containing ``pattern``."""
    space = f"[{WHITESPACE_CHARS}]"
    non_space = f"[^{WHITESPACE_CHARS}]"
    # A segment is a word to transform plus all the text up to the next matching word.
    segment_pattern = f"(?s)(?=.){non_space}*+(?:{space}++(?!{non_space}*?(?:{pattern})){non_space}*+)*+{space}*+"

    def transform_segment(segment: Column) -> Column:
        word = regexp_extract(segment, f"^{non_space}*+", 0)
        return concat(transform_fn(word), regexp_extract(segment, f"(?s){space}.*+", 0))

    return array_join(
        transform(regexp_extract_all(text, lit(segment_pattern), 0), transform_segment),
        "",
    )


def _build_symbol_suffix_pattern(rules: TermRules) -> str:
    """Build a regex matching each term from its first symbol on, since symbols are rare in text."""
    suffixes = sorted({re.sub(r"^\w+(?=\W)", "", term) for term, _ in rules})
    first_characters = "".join(sorted({re.escape(suffix[0]) for suffix in suffixes}))
    return f"(?i)(?=[{first_characters}])(?:{'|'.join(map(re.escape, suffixes))})"
