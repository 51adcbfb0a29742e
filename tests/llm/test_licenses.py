"""Tests for license template matching. Copyright holders and all other texts are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql.functions import col

from jobsift.llm.batches import Texts
from jobsift.llm.license_templates import TEMPLATES, LicenseTemplate
from jobsift.llm.licenses import (
    LicenseScanner,
    TemplateAutomaton,
    drop_by_license,
    count_licenses,
    license_report,
    scan_licenses,
)
from tests.llm.builders import (
    documents,
    sort_nulls_first,
    collect_retained_rows,
    random_text,
)

ISC_LICENSE_TEXT = """Copyright (c) 2031, Ada Example

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"""

LICENSE_PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}


def scan_license_matches(texts: list[str], templates=TEMPLATES) -> list[list[dict]]:
    return LicenseScanner(templates).scan(Texts.of(texts)).field("matches").to_pylist()


def random_template(rng: Random, depth: int = 2) -> tuple[str, str]:
    """Generate random template markup over one-letter words and its equivalent regex."""
    regions = []
    for kind in rng.choices(
        ["word", "choice", "any", "optional"], [3, 1, 1, depth], k=3
    ):
        if kind == "word":
            regions.append([rng.choice("abc")] * 2)
        elif kind == "choice":
            regions.append(['<<var;name="n";match="a b|c">>', "(ab|c)"])
        elif kind == "any":
            wildcard = rng.choice([".+", ".*", ".{0,1}", ".{2,3}"])
            regions.append(
                [f'<<var;name="n";original="x";match="{wildcard}">>', wildcard]
            )
        else:
            markup, pattern = random_template(rng, depth - 1)
            regions.append(
                [f"<<beginOptional>>{markup}<<endOptional>>", f"({pattern})?"]
            )
    return " ".join(region[0] for region in regions), "".join(
        region[1] for region in regions
    )


def test_automaton_matches_equivalent_regex():
    rng = Random(5)
    for _ in range(200):
        markup, pattern = random_template(rng)
        template = LicenseTemplate("t", "t", f"a {markup} b")
        regex = re.compile(f"a{pattern}b")
        texts = ["".join(rng.choices("abcx", k=rng.randint(0, 16))) for _ in range(40)]
        for text, matches in zip(
            texts, scan_license_matches(list(map(" ".join, texts)), [template])
        ):
            assert bool(matches) == bool(regex.search(text)), (markup, text)
            for match in matches:
                assert regex.fullmatch(text[match["first_word"] :][: match["n_words"]])


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (ISC_LICENSE_TEXT, {"isc"}),
        (
            ISC_LICENSE_TEXT.replace("THE AUTHOR", "Example Widgets Ltd.").replace(
                "and/or", "and"
            ),
            {"isc"},
        ),
        (ISC_LICENSE_TEXT.lower().replace("\n", "\n * "), {"isc"}),
        (ISC_LICENSE_TEXT.replace("with or without fee", "without fee"), set()),
        (
            ISC_LICENSE_TEXT.replace("for any\npurpose", "for any peaceful purpose"),
            set(),
        ),
        (ISC_LICENSE_TEXT.replace("THE AUTHOR", ""), set()),
        (ISC_LICENSE_TEXT[:-9], set()),
        ("licensed under the GNU General Public License, version 3.", {"gpl-3"}),
        ("GNU Lesser General Public Licence v2.1", {"lgpl-2.1"}),
        (
            "Creative Commons Attribution-ShareAlike 4.0 International License",
            {"cc-by-sa"},
        ),
        ("CC BY-NC-ND 3.0", {"cc-by-nc", "cc-by-nc-nd"}),
        ("// SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
        ("Sent cc by Nancy to submit licenses under the MIT licensee.", set()),
    ],
    ids=range(13),
)
def test_mandatory_wording_must_match_exactly(text, labels):
    assert {match["label"] for match in scan_license_matches([text])[0]} == labels


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.name)
def test_template_fully_matches_its_expanded_text(template):
    resolved_markup = re.sub(
        r'<<var;[^>]*match="([^"|]*)[^>]*>>', r" \1 ", template.markup
    )
    text = re.sub(
        r"\.\{\d+,\d+\}", "someone", re.sub("<<[a-z]+Optional>>", " ", resolved_markup)
    )
    max_match_words = max(
        match["n_words"] for match in scan_license_matches([text], [template])[0]
    )
    assert max_match_words == len(re.findall("[a-zA-Z0-9]+", text))


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>all optional<<endOptional>>",
        "open <<beginOptional>>region",
        "stray<<endOptional>>",
        "unknown <<tag>>",
        'a <<var;name="n";match="(nested)?">> b',
    ],
)
def test_invalid_markup_raises_value_error(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_wildcard_is_unbounded_but_does_not_span_documents():
    template = LicenseTemplate("t", "t", 'from <<var;name="n";match=".+">> on')
    results = scan_license_matches(
        ["from " * 200_000 + "x " * 200_000 + "on", "from x", "x on"], [template]
    )
    assert [[match["n_words"] for match in matches] for matches in results] == [
        [200_002],
        [],
        [],
    ]


def test_match_reports_word_and_code_point_offsets(spark):
    text = f"Größe 漢字 🙂\n{ISC_LICENSE_TEXT}. {random_text(1, 30)}"
    scanned_df = scan_licenses(
        documents(spark, [(0, "é"), (1, text)]).coalesce(1)
    ).orderBy("doc_id")
    unmatched_row, matched_row = scanned_df.collect()
    [match] = matched_row.matches
    assert text[match.start : match.end] == ISC_LICENSE_TEXT and match.first_word == 3
    assert match.n_words - match.n_exact_words == 8
    assert (unmatched_row.labels, unmatched_row.score) == (
        [],
        0,
    ) and 0.95 < matched_row.score < 1


def test_license_with_unicode_punctuation_matches_like_ascii():
    typeset = (
        ISC_LICENSE_TEXT.replace('"AS IS"', "“AS\u00a0IS”")
        .replace("(c)", "©")
        .replace("\n\n", "\n• ")
    )
    text = f"\ufeffEin Größe—«{typeset.replace(', provided', '—provided')}»"
    [[ascii_match], [match], altered_matches] = scan_license_matches(
        [ISC_LICENSE_TEXT, text, text.replace("modify", "modifyé")]
    )
    assert (match["label"], match["is_typeset"], ascii_match["is_typeset"]) == (
        "isc",
        True,
        False,
    )
    assert (
        match["n_exact_words"] == ascii_match["n_exact_words"] and not altered_matches
    )
    assert (match["first_word"], text[match["start"] - 1], text[match["end"]]) == (
        1,
        "«",
        "»",
    )


def test_unicode_separators_affect_word_counts_but_not_match_spans():
    rng = Random(8)
    template = LicenseTemplate("t", "t", "a “b” c")
    for _ in range(300):
        text = "".join(
            rng.choices(["a", "b", "c", "a b", "b c", *"  é漢🙂–\u00a0\u3000"], k=30)
        )
        normalized = re.sub("[–\u00a0\u3000]", " ", text)
        matches, words = scan_license_matches(["–", text], [template])[1], re.findall(
            "[^ ]+", text
        )
        expected_spans = [
            match.span()
            for match in re.finditer("(?<![^ ])a +b +c(?![^ ])", normalized)
        ]
        assert [(match["start"], match["end"]) for match in matches] == expected_spans
        for match in matches:
            matched_words = words[match["first_word"] :][: match["n_words"]]
            assert match["is_typeset"] == (matched_words != ["a", "b", "c"])
            assert re.sub(" +", " ", text[match["start"] : match["end"]]) in " ".join(
                matched_words
            )


def test_report_matches_reference_phrase_search(spark, corpus_texts, tmp_path):
    multi_license_text = "CC-BY-NC cc_by_nc; UNDER\tthe `MIT` license. Apache License (Version 2.0) cc by nc"
    rows = [
        *corpus_texts.items(),
        (None, multi_license_text),
        (7, multi_license_text),
        (7, multi_license_text),
        (8, None),
        (9, "cc by ncé"),
    ]
    rows += [(10, "“CC BY-NC” cc – by nc, cc by\u00a0nc"), (11, "© — cc by nc • “x”")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        matches = [
            (pos, label)
            for phrase, label in LICENSE_PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        ]
        starts = [pos for pos, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (doc_id, len(words), len(matches), min(starts), max(starts), labels)
        )
    report = license_report(spark, str(tmp_path)).collect()
    assert sort_nulls_first(row[:6] for row in report) == sort_nulls_first(expected)
    for row in report:
        assert {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        assert 0 <= row.score < 1 and (row.score > 0) == bool(row.labels)


def test_drops_only_documents_with_denylisted_licenses(spark):
    retained_rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "under the MIT license")] * 2,
    ]
    docs = documents(
        spark, [*retained_rows, (4, "CC BY-NC 4.0"), (5, "© Ada. All rights reserved.")]
    )
    assert (
        collect_retained_rows(
            drop_by_license(docs, ["cc-by-nc", "all-rights-reserved"])
        )
        == retained_rows
    )
    assert drop_by_license(docs, []).count() == 7
    with pytest.raises(ValueError, match="gpl-9"):
        drop_by_license(docs, ["gpl-9"])


def test_documents_are_counted_under_each_of_their_licenses(spark):
    rows = [
        (1, "cc by nc, all rights reserved"),
        (3, "cc by nc cc by nc"),
        (2, "plain"),
        (4, None),
    ]
    docs = documents(spark, rows).withColumn("label", col("doc_id") % 2)
    assert sort_nulls_first(count_licenses(docs, "label").collect()) == [
        (0, None, 2, 1),
        (1, "all-rights-reserved", 1, 6),
        (1, "cc-by-nc", 2, 12),
    ]


def test_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert collect_retained_rows(drop_by_license(documents(spark, []), ["mit"])) == []
