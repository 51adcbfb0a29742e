"""Tests for term rewriting, tokenization and whitespace trimming."""

import random

from pyspark.sql.functions import col, struct

from jobsift.functions import text
from jobsift.settings import DEFAULT_SETTINGS
from tests import brute_force
from tests.builders import evaluate_expression

REWRITE_CASES = {
    None: "",
    "C# developer": "csharp developer",
    "C++ developer": "cpp developer",
    "ASP.NET and .NET": "aspdotnet and dotnet",
    "C/C++ engineer": "c cpp engineer",
    "Node.js, Vue.js; Next.js!": "nodejs, vuejs; nextjs!",
    "Objective-C or F#?": "objectivec or fsharp?",
    "c# c# c#\n": "csharp csharp csharp\n",
    "(uses C#)": "(uses csharp)",
    "C#.NET": "csharp.NET",
    "Sr\u00a0C#\ufeffdev": "Sr\u00a0csharp\ufeffdev",
    **{
        unchanged: unchanged
        for unchanged in (
            "(C#)",
            "C#/.NET",
            "C++11",
            "Java,C#",
            "🙂c#",
            "c#🙂",
            "aſp.net",
        )
    },
}


def test_rewrites_symbol_terms_only_at_term_boundaries(spark):
    assert evaluate_expression(
        spark, text.rewrite_terms("text"), list(REWRITE_CASES)
    ) == list(REWRITE_CASES.values())


def test_rewrite_terms_is_idempotent(spark):
    rewritten = list(REWRITE_CASES.values())
    assert (
        evaluate_expression(spark, text.rewrite_terms("text"), rewritten) == rewritten
    )


def test_custom_terms_match_literally_and_longest_first(spark):
    rules = DEFAULT_SETTINGS.with_terms(
        [("C#/.net", "$1\\x"), ("[a]^", "b"), ("", "c")]
    ).term_rules
    rewritten = evaluate_expression(
        spark, text.rewrite_terms("text", rules), ["c#/.NET c# [A]^ a"]
    )
    assert rewritten == ["$1\\x csharp b a"]


def test_large_term_dictionary_preserves_rewrite_behavior(spark):
    rules = DEFAULT_SETTINGS.with_terms(
        (f"x-{n}", f"x{n}") for n in range(300)
    ).term_rules
    rewritten = evaluate_expression(
        spark, text.rewrite_terms("text", rules), [*REWRITE_CASES, "X-7 x-299, x-300"]
    )
    assert rewritten == [*REWRITE_CASES.values(), "x7 x299, x-300"]


def test_per_word_rewrite_matches_whole_text_rewrite(spark, monkeypatch):
    extra_terms = [
        ("ci/cd", "ci cd"),
        ("(c#)", "c#"),
        ("a+", ""),
        ("r&d", "x .net"),
        ("qa", "tests"),
    ]
    rules = DEFAULT_SETTINGS.with_terms(extra_terms).term_rules
    rng = random.Random(5)
    fragments = [
        *(term for term, _ in rules),
        "QA",
        "é",
        "nurse",
        *" \n\u00a0\ufeff  .,)",
    ]
    texts = [
        *REWRITE_CASES,
        *("".join(rng.choices(fragments, k=n % 12)) for n in range(3_000)),
    ]
    texts.append("plain words " * 50_000 + "CI/CD")
    per_word_expr = text.rewrite_terms("text", rules)
    assert "regexp_extract_all" in str(per_word_expr)
    multiword_expr = text.rewrite_terms("text", (*rules, ("c #", "csharp")))
    assert evaluate_expression(spark, multiword_expr, ["in C # now"]) == [
        "in csharp now"
    ]
    monkeypatch.setattr(text, "_MAX_WHOLE_TEXT_RULES", len(rules))
    whole_text_expr = text.rewrite_terms("text", rules)
    assert evaluate_expression(spark, per_word_expr, texts) == evaluate_expression(
        spark, whole_text_expr, texts
    )


def test_tokens_fold_latin_accents_only(spark):
    folded = evaluate_expression(
        spark, text.tokens("text"), ["Éø_İß ẞ c++3.5", "cafe\u0301s ǘ ΟΔΟΣ", "?!", None]
    )
    assert folded == [
        ["eø", "iss", "ss", "c", "3", "5"],
        ["cafe", "s", "ǘ", "οδος"],
        [],
        [],
    ]


def test_tokens_and_trigrams_match_brute_force_on_random_text(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("aB1É ß  -_\t\nデ𝒜🙂", k=rng.randrange(12)))
        for _ in range(1000)
    ]
    combined_expr = struct(
        text.tokens("text"), text.spaced_tokens("text"), text.trigrams("text")
    )
    for input_text, (tokens, spaced_tokens, trigrams) in zip(
        texts, evaluate_expression(spark, combined_expr, texts)
    ):
        assert tokens == brute_force.tokens(input_text)
        assert spaced_tokens == " ".join(tokens)
        assert sorted(trigrams) == sorted(brute_force.trigrams(input_text))


def test_trims_unicode_whitespace(spark):
    trimmed = evaluate_expression(
        spark, text.trim_whitespace(col("text")), ["\u00a0\ta  b\u2003\n", " ", None]
    )
    assert trimmed == ["a  b", "", None]
