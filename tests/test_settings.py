"""Tests for search settings and their JSON serialization."""

import json

import pytest

from jobsift.settings import DEFAULT_SETTINGS, SYMBOL_TERMS, SearchSettings


def test_settings_json_round_trip():
    settings = SearchSettings(searchable_fields=("company_name", "title")).with_terms(
        [("r&d", "rnd")]
    )
    assert (
        SearchSettings.from_json(json.loads(json.dumps(settings.to_json()))) == settings
    )


def test_from_json_accepts_partial_settings_and_ignores_comments():
    document = {
        "_comment": "ignored",
        "sortableAttributes": ["listedAtTimestamp"],
        "typoTolerance": {
            "_why": {"also": "ignored"},
            "minWordSizeForTypos": {"oneTypo": 5},
        },
    }
    expected = SearchSettings(
        sortable_fields=("listed_at_timestamp",), one_typo_length=5
    )
    assert SearchSettings.from_json(document) == expected


@pytest.mark.parametrize(
    "document",
    [
        {"rankingRule": ["words"]},
        {"rankingRules": ["luck"]},
        {"searchableAttributes": ["city"]},
        {"searchableAttributes": []},
        {"typoTolerance": {"minWordSizeForTypos": {"oneTypo": 1}}},
        {"termDictionary": [["", "x"]]},
    ],
)
def test_from_json_rejects_invalid_settings(document):
    with pytest.raises(ValueError):
        SearchSettings.from_json(document)


def test_with_terms_is_idempotent():
    extended = DEFAULT_SETTINGS.with_terms([("r&d", "rnd"), ("a+", "aplus")])
    assert extended.term_rules == (*SYMBOL_TERMS, ("a+", "aplus"), ("r&d", "rnd"))
    assert extended.with_terms([("a+", "aplus")]) == extended
