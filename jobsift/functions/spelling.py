"""Typo tolerance and edit distance expressions for fuzzy matching."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, regexp_replace, when

from jobsift.settings import SearchSettings

# Each edit operation is a pair of regexes: one for the query word and one for the term.
_SIMPLE_EDIT = (r"\S?", r"\S?")
_TRANSPOSE = (r"(?<x#>\S)(?<y#>\S)", r"\k<y#>\k<x#>")
_TRANSPOSE_AND_DELETE = (r"(?<x#>\S)\S(?<y#>\S)", r"\k<y#>\k<x#>")
_TRANSPOSE_AND_INSERT = (r"(?<x#>\S)(?<y#>\S)", r"\k<y#>\S\k<x#>")

# All edit scripts (sequences of edit operations) for edit distances 1 and 2.
_ONE_TYPO_SCRIPTS = [(_SIMPLE_EDIT,), (_TRANSPOSE,)]
_TWO_TYPO_SCRIPTS = [
    *product((_SIMPLE_EDIT, _TRANSPOSE), repeat=2),
    (_TRANSPOSE_AND_DELETE,),
    (_TRANSPOSE_AND_INSERT,),
]


def max_allowed_typos(word: Column, settings: SearchSettings) -> Column:
    """Return the number of typos allowed in a query word: 0, 1 or 2."""
    if not settings.tolerate_typos:
        return lit(0)
    length = F.length(word)
    return (
        when(
            word.isin(*settings.protected_words) | (length < settings.one_typo_length),
            0,
        )
        .when(length < settings.two_typos_length, 1)
        .otherwise(2)
    )


def typo_distance(
    word: Column, term: Column, max_distance: Column, half_typed: Column
) -> Column:
    """Return the Damerau-Levenshtein distance from ``word`` to ``term``, null above ``max_distance``.

    If ``half_typed`` is true, the word is compared with the closest prefix of the term. Neither
    string may contain whitespace, and ``max_distance`` must be at most 2.

    Spark's ``levenshtein`` counts a transposition as two edits and has no prefix matching. Instead,
    the strings are concatenated with their common prefix removed, so the first edit must be at the
    start, and matched against a regex of all edit scripts within ``max_distance``.
    """
    pair = regexp_replace(concat(word, lit(" "), term), r"^(\S*)(\S*+) \1", "$2 ")
    # A trailing space enables prefix matching: the term may have extra characters at the end.
    pair = concat(pair, when(half_typed, " ").otherwise(""))
    return (
        when((term == word) | (half_typed & term.startswith(word)), 0)
        .when(
            (max_distance >= 1)
            & pair.rlike(_build_edit_script_pattern(_ONE_TYPO_SCRIPTS)),
            1,
        )
        .when(
            (max_distance >= 2)
            & pair.rlike(_build_edit_script_pattern(_TWO_TYPO_SCRIPTS)),
            2,
        )
    )


def _build_edit_script_pattern(scripts: list[tuple]) -> str:
    """Build a regex matching ``'word term'`` when the two differ only by one of the edit scripts."""
    alternatives = []
    for script_idx, script in enumerate(scripts):
        word_pattern = term_pattern = ""
        for edit_idx, (word_fragment, term_fragment) in enumerate(script):
            group_suffix = f"{script_idx}e{edit_idx}"
            word_pattern += (word_fragment + r"(?<same#>\S*)").replace(
                "#", group_suffix
            )
            term_pattern += (term_fragment + r"\k<same#>").replace("#", group_suffix)
        alternatives.append(f"{word_pattern} {term_pattern}")
    return rf"^(?:{'|'.join(alternatives)})(?:\S*+ )?\z"
