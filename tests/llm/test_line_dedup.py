"""Tests for line- and passage-level deduplication."""

import unicodedata
from collections import defaultdict
from os.path import commonprefix
from random import Random

import numpy as np
from pyspark.sql.functions import col

from jobsift.llm.batches import hash_values, splitmix64
from jobsift.llm.line_dedup import (
    DedupUnitConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
    texts_without_repeats,
)
from tests.llm.builders import (
    documents,
    sort_nulls_first,
    collect_retained_rows,
    random_text,
)

LINE = random_text(1, 10)
OTHER = random_text(2, 10)
THIRD = random_text(3, 10)
LINES_ONLY = DedupUnitConfig(passage_words=None)


def collect_deduplicated_texts(spark, rows, **options) -> list[str]:
    deduped_df = find_duplicate_spans(documents(spark, rows), **options).select(
        "doc_id", "text"
    )
    return [text for _, text in sort_nulls_first(deduped_df.collect())]


def normal_words(text: str) -> tuple[str, ...]:
    words = (word.decode() for word in text.encode().split())
    return tuple(unicodedata.normalize("NFKC", word).casefold() for word in words)


def reference_units(text: str) -> list[tuple[int, int]]:
    """Return the word ranges of each line, the first and last 24 words, and winnowed windows."""
    words = normal_words(text)
    line_ends = np.cumsum(
        [len(normal_words(line)) for line in text.split("\n")]
    ).tolist()
    units = {
        *zip([0, *line_ends], line_ends),
        (0, min(24, line_ends[-1])),
        (max(line_ends[-1] - 24, 0), line_ends[-1]),
    }
    hashes = hash_values([word.encode() for word in words])
    trigram_hashes = (
        splitmix64(splitmix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:] >> 48
    ).tolist()
    for window_start in range(len(words) - 34):
        start = min(
            range(window_start, window_start + 12), key=trigram_hashes.__getitem__
        )
        units.add((start, start + 24))
    return sorted((start, end) for start, end in units if start < end)


def reference_dedup(texts: list[str]) -> list[tuple[str, ...]]:
    """Return the words remaining in each text after deduplication with the default config."""
    words, occurrences, removed = (
        list(map(normal_words, texts)),
        defaultdict(list),
        set(),
    )
    for doc_idx, text in enumerate(texts):
        for start, end in reference_units(text):
            before = words[doc_idx][max(start - 12, 0) : start][::-1]
            after = words[doc_idx][end : end + 12]
            occurrences[words[doc_idx][start:end]].append(
                (doc_idx, start, end, before, after)
            )
    for unit, (first, *duplicates) in occurrences.items():
        first_doc_idx, _, first_end, first_before, first_after = first
        is_extended = len(unit) == 24 and any(
            duplicate[3:] != first[3:] for duplicate in duplicates
        )
        overlap_end = first_end
        for doc_idx, start, end, before, after in duplicates:
            if doc_idx == first_doc_idx and start < overlap_end:
                overlap_end = end
                continue
            if is_extended:
                start -= len(commonprefix([before, first_before]))
                end += len(commonprefix([after, first_after]))
            removed |= {
                (doc_idx, pos)
                for pos in range(
                    max(start, first_end * (doc_idx == first_doc_idx)), end
                )
            }
    return [
        tuple(
            word for pos, word in enumerate(doc_words) if (doc_idx, pos) not in removed
        )
        for doc_idx, doc_words in enumerate(words)
    ]


def test_default_config_matches_reference_implementation(spark, corpus_texts):
    rng = Random(1)
    texts = list(corpus_texts.values())
    fragments = [
        random_text(seed, rng.choice([1, 2, 7, 23, 25, 30, 60])) for seed in range(40)
    ]
    for _ in range(60):
        parts = (
            f"{rng.choice(fragments)} " * rng.choice([1, 1, 2, 30]) for _ in range(4)
        )
        texts.append(rng.choice(["", "\n"]).join(parts))
    assert list(
        map(normal_words, collect_deduplicated_texts(spark, enumerate(texts)))
    ) == reference_dedup(texts)


def test_keeps_first_occurrence_of_self_overlapping_text_intact(spark):
    zeros = " ".join("0" * 40)
    periodic_text = "ho " * 200
    rows = [
        (1, f"{LINE}\n{zeros}"),
        (2, f"{zeros}\n{OTHER}"),
        (3, periodic_text),
        (4, periodic_text),
    ]
    assert collect_deduplicated_texts(spark, rows) == [
        rows[0][1],
        OTHER,
        periodic_text,
        "",
    ]


def test_line_dedup_matches_set_based_reference(spark, corpus_texts):
    seen, expected = set(), []
    for text in corpus_texts.values():
        expected.append([])
        for words in map(normal_words, text.split("\n")):
            if words and words not in seen:
                expected[-1].append(words)
            seen.add(words)
    deduped_texts = collect_deduplicated_texts(
        spark, corpus_texts.items(), rule=LINES_ONLY
    )
    assert [
        list(filter(None, map(normal_words, text.split("\n"))))
        for text in deduped_texts
    ] == expected


def test_removed_spans_cover_only_duplicates_and_reproduce_output(
    spark, corpus_dir, corpus_texts
):
    rows_by_id = {
        row.doc_id: row for row in texts_without_repeats(spark, corpus_dir).collect()
    }
    assert rows_by_id.keys() == corpus_texts.keys()
    first_seen, seen_lines = {}, set()
    for doc_id, text in corpus_texts.items():
        row, words = rows_by_id[doc_id], normal_words(text)
        offsets = [
            0,
            *(offset for span in row.removed_spans for offset in span),
            len(text),
        ]
        assert "".join(text[a:b] for a, b in zip(offsets[::2], offsets[1::2])) == (
            row.text or ""
        )
        assert row.n_removed_chars == len(text) - len(row.text or "")
        assert row.n_removed_words == len(words) - len(normal_words(row.text or ""))
        duplicate_positions = set()
        for pos in range(len(words) - 23):
            if first_seen.setdefault(words[pos : pos + 24], (doc_id, pos)) != (
                doc_id,
                pos,
            ):
                duplicate_positions.update(range(pos, pos + 24))
        pos = 0
        for line in map(normal_words, text.split("\n")):
            if line in seen_lines:
                duplicate_positions.update(range(pos, pos + len(line)))
            seen_lines.add(line)
            pos += len(line)
        for start, end in row.removed_spans:
            start_word, end_word = (
                len(normal_words(text[:offset])) for offset in (start, end)
            )
            assert duplicate_positions >= set(range(start_word, end_word))


def test_removes_duplicate_line_and_newline_ignoring_case_and_whitespace(spark):
    rows = [
        (1, f"{LINE}\nShort.\n{LINE}"),
        (2, f"{OTHER}\n  {LINE.upper().replace(' ', '  ')}\r\nBrief."),
        (3, f"{LINE}\n{THIRD}"),
    ]
    assert collect_deduplicated_texts(spark, rows) == [
        f"{LINE}\nShort.",
        f"{OTHER}\n  Brief.",
        THIRD,
    ]


def test_keeps_only_first_occurrence_of_short_lines(spark):
    rows = [
        (1, f"Menu\n{LINE}\nAll rights reserved."),
        (2, f"Menu\n{OTHER}\nAll rights reserved."),
        (3, f"{THIRD}\nALL RIGHTS RESERVED.\nSome rights reserved."),
    ]
    assert collect_deduplicated_texts(spark, rows) == [
        rows[0][1],
        OTHER,
        f"{THIRD}\nSome rights reserved.",
    ]


def test_keeps_only_first_occurrence_of_inline_passage(spark, as_if_large):
    passage = [f"shared{n}" for n in range(51)]
    rows = [
        (n, f"{random_text(n, 30 + n)} {' '.join(passage)} {random_text(-n - 99, 40)}")
        for n in range(40)
    ]
    deduped_texts = collect_deduplicated_texts(spark, rows)
    assert deduped_texts[0] == rows[0][1]
    for (_, before), after in zip(rows[1:], deduped_texts[1:]):
        assert "shared" not in after
        assert [w for w in after.split() if w not in passage] == [
            w for w in before.split() if w not in passage
        ]


def test_removes_excerpts_at_exact_boundaries(spark):
    source_words = [f"word{n}" for n in range(2_000)]
    excerpts = [" ".join(source_words[97 * n : 98 * n + 37]) for n in range(20)]
    rows = [
        (n, f"{f'head{n} ' * n}{excerpt} tail{n}") for n, excerpt in enumerate(excerpts)
    ]
    source_text = " ".join(source_words)
    deduped_df = find_duplicate_spans(
        documents(spark, [(-2, source_text), (-1, source_text), *rows, rows[-1]])
    )
    expected = [(n, f"{f'head{n} ' * n}tail{n}", 37 + n) for n in [*range(20), 19]]
    assert sort_nulls_first(
        deduped_df.select("doc_id", "text", "n_removed_words").collect()
    ) == [
        (-2, source_text, 0),
        (-1, "", 2_000),
        *expected,
    ]


def test_removes_entire_duplicate_passage_within_document(spark):
    passage = random_text(5, 51)
    deduped_texts = collect_deduplicated_texts(
        spark, [(1, f"First {passage} then {passage} last")]
    )
    assert deduped_texts == [f"First {passage} then last"]


def test_deduplicates_paragraphs_with_custom_rank(spark):
    rows = [
        (1, f"{LINE}\n{OTHER}\n\nEnd."),
        (2, f"{LINE} {OTHER}"),
        (3, f"{LINE}\n{THIRD}"),
    ]
    config = DedupUnitConfig(line_breaks=2, passage_words=None)
    deduped_texts = collect_deduplicated_texts(
        spark, rows, rule=config, rank=-col("doc_id")
    )
    assert deduped_texts == ["End.", rows[1][1], rows[2][1]]


def test_drops_duplicate_documents_but_keeps_null_empty_and_same_id_rows(spark):
    text = "Hi.\n" + random_text(4, 100) + "\nBye."
    retained_rows = [(None, OTHER), (1, text), (1, text), (3, None), (4, ""), (5, "")]
    assert (
        collect_retained_rows(
            remove_duplicate_spans(
                documents(spark, [*retained_rows, (2, text), (0, OTHER)])
            )
        )
        == retained_rows
    )


def test_handles_empty_input(spark):
    assert collect_deduplicated_texts(spark, []) == []
