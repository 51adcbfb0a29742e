"""Search settings, stored with the index so that queries and documents are analyzed identically."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

TermRules = tuple[tuple[str, str], ...]

# Terms containing symbols that the tokenizer would strip, and their replacement tokens.
SYMBOL_TERMS: TermRules = (
    ("objective-c", "objectivec"),
    ("asp.net", "aspdotnet"),
    ("node.js", "nodejs"),
    ("next.js", "nextjs"),
    ("vue.js", "vuejs"),
    ("c/c++", "c cpp"),
    (".net", "dotnet"),
    ("c++", "cpp"),
    ("c#", "csharp"),
    ("f#", "fsharp"),
)

# Query words exempt from typo tolerance, which would otherwise conflate the terms above.
PROTECTED_WORDS = (
    "csharp",
    "cpp",
    "dotnet",
    "aspdotnet",
    "nodejs",
    "vuejs",
    "nextjs",
    "fsharp",
    "objectivec",
)

# Searchable fields and ranking rules, in descending order of priority.
TEXT_FIELDS = ("title", "skills", "company_name", "description")
RANKING_RULES = ("words", "typo", "proximity", "attribute", "sort", "exactness")

# Maps each setting to its dotted path in a JSON settings file.
_SETTING_JSON_PATHS = {
    "searchable_fields": "searchableAttributes",
    "filterable_fields": "filterableAttributes",
    "sortable_fields": "sortableAttributes",
    "ranking_rules": "rankingRules",
    "tolerate_typos": "typoTolerance.enabled",
    "one_typo_length": "typoTolerance.minWordSizeForTypos.oneTypo",
    "two_typos_length": "typoTolerance.minWordSizeForTypos.twoTypos",
    "protected_words": "typoTolerance.disableOnWords",
    "max_total_hits": "pagination.maxTotalHits",
    "default_page_size": "pagination.defaultPageSize",
    "max_page_size": "pagination.maxPageSize",
    "max_facet_values": "faceting.maxValuesPerFacet",
    "max_query_words": "maxQueryWords",
    "term_rules": "termDictionary",
    "max_dictionary_terms": "maxDictionaryTerms",
}

# Words at least this many positions apart, or in different skills, are treated as unrelated.
MAX_PROXIMITY_DISTANCE = 8


@dataclass(frozen=True)
class SearchSettings:
    """Field roles, ranking rules, typo tolerance, limits and the dictionary of symbol terms."""

    searchable_fields: tuple[str, ...] = TEXT_FIELDS
    filterable_fields: tuple[str, ...] = (
        "city",
        "state",
        "work_type",
        "remote_allowed",
        "normalized_salary_max_annual",
        "has_salary_data",
        "listed_at_timestamp",
    )
    sortable_fields: tuple[str, ...] = (
        "listed_at_timestamp",
        "normalized_salary_max_annual",
    )
    ranking_rules: tuple[str, ...] = RANKING_RULES
    tolerate_typos: bool = True
    one_typo_length: int = 4
    two_typos_length: int = 8
    protected_words: tuple[str, ...] = PROTECTED_WORDS
    max_total_hits: int = 10_000
    default_page_size: int = 20
    max_page_size: int = 50
    max_facet_values: int = 200
    max_query_words: int = 10
    term_rules: TermRules = SYMBOL_TERMS
    # The dictionary is serialized with every task that rewrites text, so its size is capped.
    max_dictionary_terms: int = 100_000

    def __post_init__(self):
        _validate_allowed_names(self.searchable_fields, TEXT_FIELDS, "a text field")
        _validate_allowed_names(self.ranking_rules, RANKING_RULES, "a ranking rule")
        if not self.searchable_fields:
            raise ValueError("at least one field must be searchable")
        if (
            not 2 <= self.one_typo_length <= self.two_typos_length
            or self.two_typos_length < 3
        ):
            raise ValueError(
                "a word must be longer than the number of typos that it may have"
            )
        if any(not term for term, _ in self.term_rules):
            raise ValueError("a dictionary term cannot be empty")
        if len(self.term_rules) > self.max_dictionary_terms:
            raise ValueError(
                "the dictionary has more terms than maxDictionaryTerms allows"
            )

    def require_filterable(self, *fields: str) -> None:
        """Raise ``ValueError`` unless all ``fields`` can be used in filters and facets."""
        _validate_allowed_names(fields, self.filterable_fields, "filterable")

    def require_sortable(self, field: str) -> None:
        """Raise ``ValueError`` unless ``field`` is sortable."""
        _validate_allowed_names([field], self.sortable_fields, "sortable")

    def with_terms(self, extra_rules: Iterable[tuple[str, str]]) -> "SearchSettings":
        """Return a copy with extra term rules; existing rules apply first on equal term length."""
        added = sorted(
            {(term, token) for term, token in extra_rules if term} - {*self.term_rules}
        )
        return replace(self, term_rules=(*self.term_rules, *added))

    @classmethod
    def from_json(cls, config: Mapping) -> "SearchSettings":
        """Build settings from parsed JSON. Keys starting with an underscore are comments."""
        flat_config = dict(_flatten_config(config))
        _validate_allowed_names(flat_config, _SETTING_JSON_PATHS.values(), "a setting")
        kwargs = {}
        for name, path in _SETTING_JSON_PATHS.items():
            if path in flat_config:
                value = _to_nested_tuples(flat_config[path])
                kwargs[name] = (
                    tuple(map(snake_case, value)) if name.endswith("_fields") else value
                )
        return cls(**kwargs)

    def to_json(self) -> dict:
        """Serialize the settings to the dict format that ``from_json`` accepts."""
        config = {}
        for name, path in _SETTING_JSON_PATHS.items():
            *sections, key = path.split(".")
            section = reduce(
                lambda parent, child: parent.setdefault(child, {}), sections, config
            )
            value = getattr(self, name)
            section[key] = (
                tuple(map(camel_case, value)) if name.endswith("_fields") else value
            )
        return config


def camel_case(name: str) -> str:
    """Convert a column name to camelCase for JSON: ``company_name`` becomes ``companyName``."""
    return re.sub("_([a-z])", lambda match: match[1].upper(), name)


def snake_case(name: str) -> str:
    """Convert a camelCase name to snake_case; the inverse of ``camel_case``."""
    return re.sub("[A-Z]", lambda match: "_" + match[0].lower(), name)


def _validate_allowed_names(
    names: Iterable[str], allowed: Iterable[str], label: str
) -> None:
    allowed = list(allowed)
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"{name!r} is not {label}; choose from: {', '.join(allowed)}"
            )


def _flatten_config(section: Mapping, prefix: str = ""):
    for key, value in section.items():
        if key.startswith("_"):
            continue
        if isinstance(value, Mapping):
            yield from _flatten_config(value, f"{prefix}{key}.")
        else:
            yield prefix + key, value


def _to_nested_tuples(value):
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


DEFAULT_SETTINGS = SearchSettings()
