"""Tests for HTML block parsing, the CRF model and text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from jobsift.llm.html_extraction import (
    ChainModel,
    bootstrap_extractor,
    extract_pages,
    fit_extractor,
    build_feature_chain,
    page_texts,
    compute_pairwise_marginals,
    parse_page,
)
from jobsift.llm.training import SampleLimits
from tests.llm.builders import sort_nulls_first, random_text, table

TITLE = "Rivers in spring"
FIRST = random_text(1, 45) + "."
LAST = random_text(2, 30) + "."
BODY = f"<p>{FIRST}</p><p>Yes.</p><p>{LAST}</p>"
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
MAIN_TEXT = f"{TITLE}\n{FIRST}\nYes.\n{LAST}"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>World news</a><li><a href='/a'>About</a></ul>"
NOISE = random_text(3, 25) + "."
LONG_NOISE = random_text(4, 150) + "."

LAYOUTS = {
    "html5": f"<header><h1>Daily</h1><p>{NOISE}</p></header><nav>{MENU}</nav><main><article>"
    f"{ARTICLE}</article></main><aside><h3>More</h3><p>{NOISE}</p></aside><footer>{NOISE}</footer>",
    "named": f"<div id=header>Daily</div><div class=menu>{MENU}</div><div class='cookie-notice'>"
    f"{NOISE}</div><div id=content>{ARTICLE}</div><div class=sidebar><p>{NOISE}</p></div>"
    f"<div class=footer>{NOISE}</div>",
    "anonymous": f"<div class=a1>{MENU}</div><div class=a2>{ARTICLE}</div><div class=a3>{MENU}"
    f"</div><div class=a4>&copy; Daily</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td><a href='/x'>Buy now</a></table>",
    "comments after": f"<article>{ARTICLE}</article><section id=comments><h2>Comments</h2>"
    + f"<article class=comment><b>ann</b><p>{LONG_NOISE}</p></article>" * 5,
    "comments within": f"<article>{ARTICLE}<div class=comments><p>{LONG_NOISE}<p>{NOISE}</div>",
    "insets": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<div class=ad>{NOISE}</div>"
    f"<p>Yes.<aside><p>{NOISE}</aside><p>{LAST}<form><p>{NOISE}<input></form></article>",
    "in a form": f"<form><div class=nav>{MENU}</div><div class=post>{ARTICLE}</div></form>",
    "state classes": f"<div class='page has-sidebar'><nav>{MENU}</nav><main>{ARTICLE}</main></div>",
    "line breaks": f"<nav>{MENU}</nav><div class=story><h2>{TITLE}</h2>{FIRST}<br>Yes.<br>{LAST}",
    "bare": ARTICLE,
    "headline outside": f"<nav>{MENU}</nav><h1>{TITLE}</h1><article class='post category-social'>"
    f"{BODY}</article><footer>{NOISE}</footer>",
    "site builder": f"<nav>{MENU}</nav><article><h1>{TITLE}</h1><div class=text-widget>{BODY}",
    "named section": f"<nav>{MENU}</nav><article><h1>{TITLE}</h1><p>{FIRST}</p>"
    f"<section id=social-impact><p>Yes.</p><p>{LAST}</p></section></article>",
    "blog": f"<nav>{MENU}</nav><article><header class=entry-header><h1 class=entry-title>{TITLE}"
    f"</h1></header><div class=entry-content>{BODY}</div></article>",
    "inline advert": f"<article>{ARTICLE}".replace(
        "<p>Y", f"<span class=ad>{NOISE}</span><p>Y"
    ),
    "advert slot": f"<article>{ARTICLE}".replace(
        "<p>Y", "<ins class=adsbygoogle>Buy it</ins><p>Y"
    ),
    "custom element": f"<article>{ARTICLE}<x-comments class=comments><p>{NOISE}</x-comments>",
    "marked word": f"<article>{ARTICLE}".replace(
        "Yes.", "<span class=social>Yes</span>."
    ),
    "deep": "<div>" * 5_000
    + f"<article>{ARTICLE}<div class=comments><p>{NOISE}</div></article>",
}

# Written after the features and generated layouts were finalized, so they influenced neither.
HELD_OUT_LAYOUTS = {
    "grid": f"<div class='navbar navbar-expand'>{MENU}</div><div class=container><div class=row>"
    f"<div class=col-md-8>{ARTICLE}</div><div class=col-md-4><div class=card><h5>Popular</h5>"
    f"{MENU}</div></div></div></div><footer class=py-5><p>{NOISE}</footer>",
    "utility classes": f"<header class='flex sticky top-0'>{MENU}</header><main class=mx-auto>"
    f"<h1 class='text-3xl font-bold'>{TITLE}</h1><div class='prose mt-4'>{BODY}</div></main>",
    "block and element": f"<div class=topbar__inner>{MENU}</div><div class=story>"
    f"<div class=story__head><h1>{TITLE}</h1></div><div class=story__body>{BODY}</div>"
    f"<div class=story__share>{MENU}</div></div><div class=comments__list><p>{NOISE}</div>",
    "encyclopedia": f"<div id=panel role=navigation>{MENU}</div><div id=content role=main>"
    f"<h1 id=firstHeading>{TITLE}</h1><div id=bodyContent><div class=parser-output>{BODY}</div>"
    f"<div id=catlinks>{MENU}</div></div></div><div id=footer><p>{NOISE}</div>",
    "manual": f"<div class=sphinxsidebar role=navigation>{MENU}</div><div class=document>"
    f"<section id=rivers>{ARTICLE}</section></div><div role=contentinfo>© {NOISE}</div>",
    "comment list": f"<main><article class=hentry>{ARTICLE}<footer class=entry-footer>{NOISE}"
    f"</footer></article><div class=comments-area><ol class=comment-list><li><p>{LONG_NOISE}</ol>",
    "components": f"<app-root><app-header>{MENU}</app-header><app-story>{ARTICLE}</app-story>"
    f"<app-footer><p>{NOISE}</p></app-footer></app-root>",
    "hashed classes": f"<div class=Header_root__x1>{MENU}</div><div class=Post_root__k2>{ARTICLE}"
    f"</div><div class=Newsletter_box__z3><p>{NOISE}</p></div>",
    "teasers": f"<article>{ARTICLE}</article><section class=related-stories><h2>Read next</h2>"
    + f"<article><h3><a href='/r'>Other rivers</a></h3><p>{NOISE}</p></article>" * 3,
    "consent wall": f"<div id=cookieConsent role=dialog><h2>Privacy</h2><p>{LONG_NOISE}</p></div>"
    f"<div id=page><div id=main>{ARTICLE}</div></div>",
    "hero": f"<nav>{MENU}</nav><section class=hero><div><h1>{TITLE}</h1></div></section>"
    f"<section class=richtext>{BODY}</section><footer>{NOISE}</footer>",
    "unnamed replies": f"<div>{MENU}</div><div>{ARTICLE}</div><div><h3>2 replies</h3>"
    + f"<div><b>ann</b><p>{NOISE}</p></div>" * 2,
}


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return bootstrap_extractor(spark.read.parquet(f"{corpus_dir}/pages.parquet"))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#233;&#x20AC;<p>e<br>f",
            ["a bc d &lt; é€", "e", "f"],
        ),
        (
            "<script>var t='</p>x';</script><style>p{}</style><!-- <p>no --><p a='>'>yes",
            ["yes"],
        ),
        (
            "<title>T</title><svg><text>x</text></svg>1 < 2<noscript><p>x</noscript>",
            ["1 < 2"],
        ),
        ("<p hidden>x<p>a<div style='display: none'><div>x</div>x</div>b", ["a", "b"]),
        ("<div><button>x</div>a</p></span>b", ["a", "b"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
        ("<![bogus]><?pi?>a<![if x]>", ["a"]),
    ],
    ids=range(7),
)
def test_parsed_blocks_contain_only_visible_text(page, blocks):
    assert [block.text for block in parse_page(page)[0]] == blocks


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    transitions = rng.normal(size=(2, 2, 2))
    steps = [0, 1, 1, 0, 1, 1]
    paths = list(product((0, 1), repeat=6))
    for scores in rng.normal(size=(20, 6)):
        potentials = transitions[steps] + np.outer(scores, [0, 1])[:, None, :]
        path_scores = np.array(
            [potentials[range(6), (0, *path[:-1]), path].sum() for path in paths]
        )
        best_path = ChainModel({}, transitions.tolist()).viterbi(scores.tolist(), steps)
        assert tuple(best_path) == paths[path_scores.argmax()]
        marginals = compute_pairwise_marginals(
            np.vstack([potentials[:2], potentials]), np.array([0, 2, 8])
        )
        assert marginals[2:, :, 1].sum(axis=1) == pytest.approx(
            np.exp(path_scores) @ paths / np.exp(path_scores).sum()
        )


def test_extracts_article_from_every_layout(spark, model):
    pages_df = table(spark, "layout string, html string", LAYOUTS.items())
    assert dict(extract_pages(pages_df, model).collect()) == dict.fromkeys(
        LAYOUTS, MAIN_TEXT
    )


def test_extracts_article_from_most_held_out_layouts(spark, model):
    pages_df = table(spark, "layout string, html string", HELD_OUT_LAYOUTS.items())
    failed_layouts = [
        layout
        for layout, text in extract_pages(pages_df, model).collect()
        if text != MAIN_TEXT
    ]
    assert len(failed_layouts) <= 2


def test_handles_null_empty_duplicate_and_very_long_pages(spark, model):
    lines = [random_text(seed, 8) for seed in range(20_000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p><b>'.join(lines)}</article>"
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (1, "", "x"),
        (2, f"<nav>{MENU}", "x"),
        (3, long_page, "x"),
    ]
    pages_df = table(spark, "page_id long, html string, text string", rows)
    expected = [(None, ""), (1, ""), (1, ""), (2, ""), (3, "\n".join(lines))]
    assert sort_nulls_first(extract_pages(pages_df, model).collect()) == expected
    assert extract_pages(pages_df.limit(0), model).collect() == []


def test_fit_learns_custom_layouts_from_labelled_pages(spark):
    def make_page(seed: int) -> tuple[str, str]:
        main_text = random_text(seed, 9)
        boilerplate = random_text(~seed, 9)
        parts = [
            f"<footer class=zork>{main_text}</footer>",
            f"<article>{boilerplate}</article>",
        ]
        return "".join(parts[:: (-1) ** seed]), main_text

    train_df = table(
        spark, "html string, text string", [*map(make_page, range(30)), (None, None)]
    )
    test_df = table(spark, "html string, wanted string", map(make_page, (100, 101)))
    assert all(
        r.text == r.wanted
        for r in extract_pages(test_df, fit_extractor(train_df)).collect()
    )
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(train_df.limit(0))


def test_fit_uses_large_labelled_pages_up_to_sample_limits(spark):
    def make_page(seed: int) -> tuple[str, str]:
        main_lines = [random_text(1_000 * seed + n, 9) for n in range(300)]
        body = f"<aside><p>{'<p>'.join(main_lines)}</aside><article>{random_text(~seed, 9)}</article>"
        return f"<script>{'x' * 200_000}</script>{body}", "\n".join(main_lines)

    train_df = table(spark, "html string, text string", map(make_page, range(4)))
    test_df = table(spark, "html string, wanted string", [make_page(9)])
    [row] = extract_pages(
        test_df, fit_extractor(train_df, SampleLimits(9, 600_000))
    ).collect()
    assert row.text == row.wanted


def test_markup_features_stay_bounded_for_deep_nesting_with_unique_classes():
    class_names = ("".join(letters) for letters in product("bcdfg", repeat=6))
    page = "".join(f"<div class={name}>x</b>" for name in class_names)
    blocks, _ = parse_page(page, frozenset(["<div>"]))
    assert len(blocks) == 5**6 and blocks[-1].marks == {"<div>"}
    assert len(build_feature_chain(blocks, "").steps) == 5**6


def test_extracts_article_from_every_crawled_page(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sort_nulls_first(
        page_texts(spark, str(data_root / "sf0.1")).collect()
    ) == sorted(expected)
