"""Extract the main text of web pages with a conditional random field (CRF) over their blocks.

The CRF combines each block's ancestor and text features with the labels of its neighbours, so a
one-word paragraph is kept with its article and a long reader comment is dropped as boilerplate.
"""

from __future__ import annotations

import re
from argparse import ArgumentParser
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from html import escape
from html.parser import HTMLParser
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, make_valid_utf8, octet_length, xxhash64

from jobsift.llm.batches import (
    Texts,
    lengths_to_bounds,
    limit_arrow_batches,
    map_texts,
    bounds_to_list_indices,
    remembering,
    repartition_if_few_files,
)
from jobsift.llm.training import Parameters, SampleLimits, adam

PAGES_SCHEMA = "page_id long, url string, html string"

# Default training sample limits for labelled and unlabelled pages.
LABELLED_SAMPLE = SampleLimits(1_000)
UNLABELLED_SAMPLE = SampleLimits(200, 8 * 1024 * 1024)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every web page."""
    limit_arrow_batches(spark)
    pages = spark.read.schema(PAGES_SCHEMA).parquet(f"{data_dir}/pages.parquet")
    extracted = extract_pages(
        repartition_if_few_files(pages), bootstrap_extractor(pages)
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def fit_extractor(
    labelled_pages: DataFrame, limits: SampleLimits = LABELLED_SAMPLE
) -> ChainModel:
    """Train an extractor on a uniform sample of rows with a page's ``html`` and main ``text``.

    A block is labelled as main text if it matches a line of ``text``, in order. Rows with a null in
    either column are ignored, and ``ValueError`` is raised if no page remains. Pages of any size
    are sampled up to ``limits``; a page is skipped only if it would exceed the byte budget.
    """
    sample = _sample_pages(labelled_pages.select("html", "text"), limits)
    return _fit_on_examples(zip(sample["html"].to_pylist(), sample["text"].to_pylist()))


def bootstrap_extractor(
    pages: DataFrame,
    limits: SampleLimits = UNLABELLED_SAMPLE,
    num_layouts: int = 2_000,
    seed: int = 0,
) -> ChainModel:
    """Train an extractor on examples generated from a uniform sample of unlabelled ``pages``."""
    sample = _sample_pages(pages.select("html"), limits)
    return _fit_on_examples(
        generate_labelled_pages(sample["html"].to_pylist(), num_layouts, seed)
    )


def extract_main_text(html: Column, model: ChainModel) -> Column:
    """Return the blocks that Viterbi decoding labels as main text, one per line in page order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """
    known_markers = frozenset(feature.rpartition(" ")[2] for feature in model.weights)

    def extract_batch(pages: Texts) -> pa.Array:
        cached_score = remembering(model.score)

        def extract_page(page: bytes) -> str:
            blocks, title = parse_page(page.decode(errors="replace"), known_markers)
            chain = build_feature_chain(blocks, title)
            labels = model.viterbi(list(map(cached_score, chain.features)), chain.steps)
            return "\n".join(
                [block.text for block, is_main in zip(blocks, labels) if is_main]
            )

        return pa.array(map(extract_page, pages.to_list()), pa.string())

    return map_texts(extract_batch, "string", html)


def extract_pages(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, without a shuffle.

    Null or empty pages produce empty text, and long or deeply nested pages are not truncated.
    Rows are processed independently and not deduplicated; empty input produces empty output. Other
    columns are preserved, except that an existing ``text`` column is overwritten.
    """
    return pages.withColumn("text", extract_main_text(col("html"), model)).drop("html")


def _sample_pages(pages: DataFrame, limits: SampleLimits) -> pa.Table:
    row_hash = xxhash64(*pages.columns).alias("lot")
    size = sum(map(octet_length, pages.columns))
    page_sizes = pages.dropna().select(row_hash, size.alias("size")).distinct()
    sampled_hashes = []
    remaining_bytes = limits.text_bytes
    for page in page_sizes.orderBy("lot").take(limits.texts):
        if page.size <= remaining_bytes:
            sampled_hashes.append(page.lot)
            remaining_bytes -= page.size
    utf8_columns = (make_valid_utf8(name).alias(name) for name in pages.columns)
    sample = (
        pages.dropna()
        .where(row_hash.isin(sampled_hashes))
        .select(row_hash, *utf8_columns)
    )
    return sample.distinct().toArrow().sort_by("lot")


def _fit_on_examples(examples: Iterable[tuple[str, str]]) -> ChainModel:
    chains, labels = [], []
    for html, text in examples:
        blocks, title = parse_page(html)
        lines = [" ".join(line.split()) for line in text.split("\n")]
        matcher = SequenceMatcher(
            None, [block.text for block in blocks], lines, autojunk=False
        )
        is_main = [False] * len(blocks)
        for start, _, size in matcher.get_matching_blocks():
            is_main[start : start + size] = [True] * size
        chains.append(build_feature_chain(blocks, title))
        labels.append(is_main)
    if not any(labels):
        raise ValueError("there is no labelled page with any text to train on")
    return fit_chain_model(chains, labels, NUM_TRANSITION_TYPES)


# Parsing a page into leaf blocks, and the features that separate article text from boilerplate.

# HTML elements that have no end tag, that render no text, and that start a new line, respectively.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
_BLOCK = set(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt"
    " fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main"
    " menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*_HEADING_TAGS, "p"], _HEADING_TAGS),
}
# Elements that structure text. Any other block element with multiple blocks is a container.
_TEXT_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt li ol p pre tbody thead tr ul".split()
)

# Boilerplate section type -> (typical tags, typical class, id or role names).
BOILERPLATE_SECTIONS = {
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs topnav pagination pager",
    ),
    "header": (
        "header",
        "header masthead site-header topbar top banner logo brand hdr",
    ),
    "footer": (
        "footer",
        "footer site-footer bottom copyright legal contentinfo colophon foot ftr",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget related popular recommended complementary aside",
    ),
    "notice": (
        "dialog aside",
        "cookie cookies cookie-banner consent notice gdpr popup modal",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement adsbygoogle sponsor sponsored promo ad-slot",
    ),
    "form": ("form", "newsletter subscribe signup login search form"),
    "comments": (
        "",
        "comments comment discussion responses reply replies disqus thread feedback",
    ),
    "sharing": ("", "share sharing social tags byline toolbar links"),
}
# Common names for article elements, and generic wrapper and layout names that imply no content type.
_ARTICLE_NAMES = (
    "article content main post entry-content post-body story text main-content".split()
)
_WRAPPER_NAMES = (
    "container wrapper page site row col layout inner wrap grid box".split()
)
_LAYOUT_WORDS = (
    "area bar block buttons item left list panel posts primary right section".split()
)

_BOILERPLATE_WORDS = {
    name for _, names in BOILERPLATE_SECTIONS.values() for name in names.split()
}
_ARTICLE_WORDS = {word for name in _ARTICLE_NAMES for word in name.split("-")}
_NEUTRAL_WORDS = {*_WRAPPER_NAMES, *_LAYOUT_WORDS, "slot", "unit"}

# A boilerplate word's marker prefix encodes what else the name contains: only boilerplate or
# neutral words (comments-area), article words (post-comments), or other words (social-impact).
_WHOLE, _MIXED, _PARTIAL = ".", "+", "~"

BOILERPLATE_MARKERS = {
    *(f"<{tag}>" for tags, _ in BOILERPLATE_SECTIONS.values() for tag in tags.split()),
    *(
        prefix + word
        for prefix in (_WHOLE, _MIXED, _PARTIAL)
        for word in _BOILERPLATE_WORDS
    ),
}

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")
# Names such as has-sidebar describe the surrounding layout rather than the element itself.
_LAYOUT_MODIFIER_PATTERN = re.compile(r"(?:^|[\s_-])(?:has|with|no|without)[_-]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Transition types: first block, same element, same container, different container.
NUM_TRANSITION_TYPES = 4


@dataclass(eq=False, slots=True)
class Element:
    """An open or closed HTML element that spans the block index range ``[first, stop)``.

    ``marks`` holds markers for the tags, classes, ids and roles of the element and its ancestors.
    ``parent`` is the nearest block-level ancestor, while ``depth`` also counts inline ancestors.
    """

    tag: str
    parent: Element | None = field(repr=False)
    marks: frozenset[str]
    depth: int = 0
    first: int = 0
    stop: int = 0


@dataclass(slots=True)
class Block:
    """A run of text between block boundaries, with the markers of the elements enclosing all of it."""

    text: str
    link_share: float
    element: Element
    marks: frozenset[str]


def parse_page(
    html: str, known_markers: frozenset[str] | None = None
) -> tuple[list[Block], str]:
    """Return a page's visible blocks and title, tolerating malformed or deeply nested markup.

    If ``known_markers`` is given, only those and boilerplate markers are propagated to descendants,
    which keeps parsing time linear for any page.
    """
    parser = _BlockParser(known_markers)
    parser.feed(html)
    parser.close()
    return parser.blocks, " ".join("".join(parser.title).split())


def build_feature_chain(blocks: list[Block], title: str) -> Chain:
    """Build each block's features from its ancestors, text and position relative to the headline."""
    containers = _find_containers(blocks)
    headline_idx = _find_headline_index(blocks, title)
    headline_markers = (
        frozenset() if headline_idx is None else blocks[headline_idx].marks
    )
    signals = [
        _detect_boilerplate_signal(block.marks, headline_markers) for block in blocks
    ]
    prose_chars, only_boilerplate = Counter(), True
    for i, (block, container) in enumerate(zip(blocks, containers)):
        prose_chars[container] += len(block.text) * (1 - block.link_share)
        only_boilerplate &= (
            i <= (headline_idx or 0) or block.link_share > 0.5 or bool(signals[i])
        )
    max_prose_chars = max(prose_chars.values(), default=0) or 1

    features, transition_types = [], []
    for i, (block, container) in enumerate(zip(blocks, containers)):
        element, text = block.element, block.text
        if headline_idx is None:
            position = "no headline"
        else:
            side = (
                "headline"
                if i == headline_idx
                else "before" if i < headline_idx else "after"
            )
            position = (
                f"{side}, {_relation_to_headline(container, containers[headline_idx])}"
            )
        block_features = _block_features(
            element.tag,
            position,
            f"{signals[i]}{' and nothing else' * only_boilerplate}",
            min(text.count(" ").bit_length(), 6),
            round(3 * block.link_share),
            int(3 * prose_chars[container] / max_prose_chars),
            text[-1] in ".!?。",
            "©" in text,
        )
        features.append(
            _ancestor_features(block.marks, headline_markers) + block_features
        )
        if i == 0:
            transition_types.append(0)
        elif element is blocks[i - 1].element and block.marks == blocks[i - 1].marks:
            transition_types.append(1)
        else:
            transition_types.append(2 if container is containers[i - 1] else 3)
    return Chain(features, transition_types)


class _BlockParser(HTMLParser):
    def __init__(self, known_markers: frozenset[str] | None):
        super().__init__()
        self.blocks: list[Block] = []
        self.title: list[str] = []
        self._known_marks = known_markers
        self._stack = [Element("body", None, frozenset())]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked_chars, self._in_link = 0, False
        # The element enclosing all of the block's text so far, and the minimum depth since it began.
        self._enclosing: Element | None = None
        self._least_depth = 0
        # The tag whose content is being skipped, and counts of the tags open within it.
        self._unseen: str | None = None
        self._open_unseen = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._unseen:
            if tag not in _BLOCK or self._unseen not in {
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            }:
                self._open_unseen[tag] += 1
                return
            self._unseen = None
        if tag in _BLOCK:
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag in _NON_CONTENT_TAGS or _is_hidden(attributes):
            self._unseen, self._open_unseen = tag, Counter([tag])
            return
        if tag == "a":
            self._in_link = "href" in attributes
        tags_to_close = (
            ("p", *_IMPLICITLY_CLOSED_BY.get(tag, ())) if tag in _BLOCK else ()
        )
        while (parent := self._block_element()).tag in tags_to_close:
            self._close(parent.depth)
        names = " ".join([attributes.get(name, "") for name in ("class", "id", "role")])
        markers = _collect_markers(self._stack[-1].marks, tag, names, self._known_marks)
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            Element(tag, parent, markers, len(self._stack), len(self.blocks))
        )

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen]:
                self._unseen = None
            return
        depths = self._depths[tag]
        block_element = self._block_element()
        self._in_link &= tag != "a"
        if tag in _BLOCK:
            self._end_block()
            if depths:
                self._close(depths[-1])
                self._unseen, self._in_link = None, False
        elif depths and not self._unseen:
            # An inline end tag closes an unclosed paragraph inside it, but no other block element.
            if (
                block_element.tag == "p"
                and block_element.parent.depth < depths[-1] < block_element.depth
            ):
                self._end_block()
                block_element = block_element.parent
            if block_element.depth < depths[-1]:
                self._close(depths[-1])

    def handle_data(self, data: str) -> None:
        if self._unseen == "title":
            self.title.append(data)
        elif not self._unseen:
            self._parts.append(data)
            if visible_chars := len(data.strip()):
                self._linked_chars += visible_chars * self._in_link
                if self._enclosing is None:
                    self._least_depth = len(self._stack) - 1
                self._enclosing = self._stack[self._least_depth]

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise an error."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Flush the remaining input and close all open elements."""
        super().close()
        self._end_block()
        self._close(1)
        self._stack[0].stop = len(self.blocks)

    def _block_element(self) -> Element:
        innermost = self._stack[-1]
        return innermost if innermost.tag in _BLOCK else innermost.parent

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = min(self._linked_chars / len(text), 1)
            element = self._block_element()
            self.blocks.append(
                Block(text, link_density, element, self._enclosing.marks)
            )
        self._parts, self._linked_chars, self._enclosing = [], 0, None

    def _close(self, depth: int) -> None:
        """Close the element at ``depth`` and its open descendants."""
        for element in self._stack[depth:]:
            element.stop = len(self.blocks)
            self._depths[element.tag].pop()
        del self._stack[depth:]
        self._least_depth = min(self._least_depth, depth - 1)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


@remembering
def _collect_markers(
    inherited: frozenset[str], tag: str, names: str, known: frozenset[str] | None
) -> frozenset[str]:
    """The tag of a custom element counts as a name, and that of any other inline one not at all."""
    markers = {f"<{tag}>"} if tag in _BLOCK else set()
    for name in _LAYOUT_MODIFIER_PATTERN.sub(
        " ", f"{names} {tag}" if "-" in tag else names
    ).split():
        words = {part.lower() for part in _NAME_PART_PATTERN.findall(name)}
        other_words = words - _BOILERPLATE_WORDS - _NEUTRAL_WORDS
        prefix = (
            _PARTIAL
            if other_words - _ARTICLE_WORDS
            else _MIXED if other_words else _WHOLE
        )
        markers |= {
            (prefix if word in _BOILERPLATE_WORDS else _WHOLE) + word for word in words
        }
    return inherited | (
        markers if known is None else markers & known | markers & BOILERPLATE_MARKERS
    )


def _find_containers(blocks: list[Block]) -> list[Element]:
    """Return each block's nearest ancestor that spans multiple blocks and is not a text element."""
    container_cache: dict[Element, Element] = {}
    for block in blocks:
        path = [element := block.element]
        while element not in container_cache and element.parent:
            if element.tag not in _TEXT_TAGS and element.stop - element.first > 1:
                break
            path.append(element := element.parent)
        container_cache.update(
            dict.fromkeys(path, container_cache.get(element, element))
        )
    return [container_cache[block.element] for block in blocks]


def _relation_to_headline(container: Element, headline_container: Element) -> str:
    """Classify a container as the headline's container, nested within it, or outside it."""
    is_within = headline_container.first <= container.first < headline_container.stop
    is_within &= container.depth > headline_container.depth
    return (
        "beside"
        if container is headline_container
        else "within" if is_within else "apart"
    )


def _find_headline_index(blocks: list[Block], title: str) -> int | None:
    """Return the index of the ``h1`` most likely to be the article headline, not the site name."""

    def rank_key(index: int) -> tuple:
        block = blocks[index]
        in_article = not block.marks.isdisjoint(("<article>", "<main>"))
        matches_title = title.startswith(block.text)
        not_boilerplate = BOILERPLATE_MARKERS.isdisjoint(block.marks)
        return (
            in_article,
            -round(block.link_share),
            matches_title,
            not_boilerplate,
            len(block.text),
        )

    h1_indices = [i for i, block in enumerate(blocks) if block.element.tag == "h1"]
    return max(h1_indices, key=rank_key, default=None)


@remembering
def _detect_boilerplate_signal(marks: frozenset[str], headline: frozenset[str]) -> str:
    """Return the prefix of the strongest boilerplate marker that the headline lacks, or ``""``."""
    prefixes = {marker[0] for marker in BOILERPLATE_MARKERS & marks - headline}
    return next(
        (prefix for prefix in ("<", _WHOLE, _MIXED, _PARTIAL) if prefix in prefixes), ""
    )


@remembering
def _ancestor_features(
    marks: frozenset[str], headline: frozenset[str]
) -> tuple[str, ...]:
    """Build marker features relative to the headline's, since a form may wrap a whole page."""
    compared = [
        f"{'both' if marker in headline else 'own'} {marker}" for marker in marks
    ]
    missing = [f"lacks {marker}" for marker in headline - marks if marker != "<h1>"]
    article_feature = f"furniture {_detect_boilerplate_signal(marks, headline)}, article {'<article>' in marks}"
    summary = [f"lacks any: {bool(missing)}", article_feature]
    return tuple(
        sorted(
            [*marks - (BOILERPLATE_MARKERS & headline), *compared, *missing, *summary]
        )
    )


@remembering
def _block_features(
    tag: str,
    place: str,
    furniture: str,
    words: int,
    links: int,
    prose: int,
    sentence: bool,
    notice: bool,
) -> tuple[str, ...]:
    return (
        f"parent {tag}",
        f"place {place}",
        f"words {words}",
        f"links {links}",
        f"prose {prose}",
        f"sentence {sentence}",
        f"copyright {notice}",
        f"parent {tag}, links {links}",
        f"parent {tag}, place {place}",
        f"place {place}, prose {prose}",
        f"place {place}, links {links}",
        f"furniture {furniture}",
        f"furniture {furniture}, place {place}",
        f"furniture {furniture}, prose {prose}",
    )


# A linear-chain conditional random field with two labels (Lafferty et al., 2001).
#
# Each item in a chain has named features, whose weights sum to its score for label 1. The transition
# into each item has a *type*, and each type has its own 2 x 2 matrix of label-pair scores.

_MAX_CHUNK_ITEMS = 128


@dataclass(frozen=True)
class Chain:
    """The features and incoming transition type of each item. Chains start from label 0."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]


@dataclass(frozen=True)
class ChainModel:
    """Feature weights, and transition scores indexed by type, previous label and current label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def score(self, features: Iterable[str]) -> float:
        """Return an item's score for label 1. Unknown features have zero weight."""
        return sum([self.weights.get(feature, 0.0) for feature in features])

    def viterbi(
        self, scores: Sequence[float], transition_types: Sequence[int]
    ) -> list[bool]:
        """Return the most probable label sequence for the given item scores."""
        best_0, best_1, backpointers = 0.0, -np.inf, []
        for score, transition_type in zip(scores, transition_types):
            (t00, t01), (t10, t11) = self.transitions[transition_type]
            backpointers.append(
                (best_1 + t10 > best_0 + t00, best_1 + t11 > best_0 + t01)
            )
            best_0, best_1 = (
                max(best_0 + t00, best_1 + t10),
                max(best_0 + t01, best_1 + t11) + score,
            )
        label, labels = best_1 > best_0, []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def fit_chain_model(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    num_transition_types: int,
    l2_penalty: float = 0.3,
    epochs: int = 120,
) -> ChainModel:
    """Fit a CRF by maximizing the conditional log-likelihood minus ``l2_penalty`` * |w|^2 / 2.

    Long chains are split into chunks, each starting from the true label of the preceding item.
    """
    vocabulary: dict[str, int] = {}
    items = [features for chain in chains for features in chain.features]
    columns = np.array(
        [
            vocabulary.setdefault(name, len(vocabulary))
            for item in items
            for name in item
        ]
    )
    rows = bounds_to_list_indices(lengths_to_bounds([len(item) for item in items]))
    bounds = lengths_to_bounds([len(chain.steps) for chain in chains if chain.steps])
    transition_types = np.array([step for chain in chains for step in chain.steps])
    true_labels = np.array([label for chain in labels for label in chain], int)
    prev_labels = np.roll(true_labels, 1)
    prev_labels[bounds[:-1]] = 0
    positions = np.arange(len(items)) - bounds[bounds_to_list_indices(bounds)]
    chunk_bounds = np.append(
        np.flatnonzero(positions % _MAX_CHUNK_ITEMS == 0), len(items)
    )

    def compute_gradient(params: Parameters) -> Parameters:
        scores = np.bincount(rows, params["weights"][columns], len(items))
        potentials = (
            params["transitions"][transition_types]
            + np.outer(scores, [0, 1])[:, None, :]
        )
        residuals = compute_pairwise_marginals(
            potentials, chunk_bounds, prev_labels[chunk_bounds[:-1]]
        )
        residuals[np.arange(len(items)), prev_labels, true_labels] -= 1
        grads = {
            "weights": np.bincount(columns, residuals[:, :, 1].sum(axis=1)[rows]),
            "transitions": np.stack(
                [
                    residuals[transition_types == t].sum(0)
                    for t in range(num_transition_types)
                ]
            ),
        }
        return {name: grad + l2_penalty * params[name] for name, grad in grads.items()}

    initial_params = {
        "weights": np.zeros(len(vocabulary)),
        "transitions": np.zeros((num_transition_types, 2, 2)),
    }
    fitted_params = adam(initial_params, compute_gradient, epochs, rate=0.15)
    weights = dict(zip(vocabulary, fitted_params["weights"].tolist()))
    return ChainModel(weights, fitted_params["transitions"].tolist())


def compute_pairwise_marginals(
    potentials: np.ndarray, bounds: np.ndarray, start_labels: np.ndarray | int = 0
) -> np.ndarray:
    """Compute each item's (previous label, current label) probabilities by forward-backward.

    ``potentials`` holds the score of each label pair. The computation is vectorized across chains,
    which must all be non-empty.
    """
    starts, lengths = bounds[:-1], np.diff(bounds)
    items_by_position = [
        starts[lengths > position] + position for position in range(1, lengths.max())
    ]
    forward, backward = np.zeros((2, len(potentials), 2))
    forward[starts, 1 - start_labels] = -np.inf
    for items in items_by_position:
        path_scores = forward[items - 1, :, None] + potentials[items - 1]
        forward[items] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for items in reversed(items_by_position):
        path_scores = potentials[items] + backward[items, None, :]
        backward[items - 1] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    joint = forward[:, :, None] + potentials + backward[:, None, :]
    joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
    return joint / joint.sum(axis=(1, 2), keepdims=True)


# Training data generation for an unlabelled crawl.
#
# Examples come from two sources: pages whose labels can be inferred from semantic HTML5 elements,
# and synthetic layouts filled with text from the crawl, with and without semantic markup, where the
# article is known by construction.

_COMMENT_NAMES = "comment comment-body reply response user-comment".split()
_TOPICS = "impact policy history science change world market health research".split()
# Probabilities that a page section gets (a semantic HTML5 tag, a descriptive class name).
_STYLES = ((0.9, 0.4), (0.5, 1), (0, 1), (0, 1), (0, 0.1))
_PLACEHOLDER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor."
)


def generate_labelled_pages(
    pages: Sequence[str], num_layouts: int, seed: int
) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) for ``pages`` with semantic markup and ``num_layouts`` synthetic pages."""
    words = _PLACEHOLDER_TEXT.split() * 20
    for html in pages:
        blocks, _ = parse_page(html)
        words += [
            word
            for block in blocks
            if not block.link_share
            for word in block.text.split()
        ]
        if article_lines := _extract_article_blocks(blocks):
            yield html, "\n".join(article_lines)
    rng = Random(seed)
    for _ in range(num_layouts):
        synthetic_page = _SyntheticPage(rng, words)
        yield synthetic_page.page(), "\n".join(synthetic_page.article_lines)


def _extract_article_blocks(blocks: list[Block]) -> list[str]:
    """Return the text of the ``h1`` and non-boilerplate blocks inside ``article`` elements.

    If the article has an ``h1``, boilerplate markers shared by all its blocks are ignored. The result
    is empty if the markup is ambiguous: a name is a partial match, or filtering leaves only one block.
    """
    article_blocks = [block for block in blocks if "<article>" in block.marks]
    boilerplate = BOILERPLATE_MARKERS
    if any(block.element.tag == "h1" for block in article_blocks):
        boilerplate = boilerplate - frozenset.intersection(
            *(block.marks for block in article_blocks)
        )
    prefixes = {
        marker[0] for block in article_blocks for marker in block.marks & boilerplate
    }
    lines = [
        b.text
        for b in article_blocks
        if b.element.tag == "h1" or boilerplate.isdisjoint(b.marks)
    ]
    return [] if _PARTIAL in prefixes or (prefixes and len(lines) == 1) else lines


def _wrap_in_tag(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag}>"


class _SyntheticPage:
    """A random page that uses semantic HTML5 tags, descriptive class names, or mostly neither."""

    def __init__(self, rng: Random, words: list[str]):
        self._random, self._words = rng, words
        self._semantic, self._named = rng.choice(_STYLES)
        self._box = rng.choice(["div", "div", "div", "section", "td"])
        self._title = ""
        self.article_lines: list[str] = []

    def page(self) -> str:
        """Generate the page's HTML and populate ``article_lines`` with its main text."""
        if self._chance(0.06):
            return self._article(enclosed=False)
        content = self._article() if self._chance(0.95) else ""
        before = self._some(
            0.45, "header", "menu", "notice", "advert", "sidebar", "form"
        )
        after = self._some(
            0.45, "sharing", "comments", "sidebar", "advert", "form", "notice"
        )
        if self._chance(0.35):
            above = self._some(0.2, "menu", "notice")
            below = self._some(0.5, "comments", "sidebar")
            content = self._element(
                "main", _ARTICLE_NAMES + _WRAPPER_NAMES, above + content + below
            )
        body = before + content + after
        if self._chance(0.1):
            body = f"<table><tr><td>{before}</td><td>{content}</td><td>{after}</td></tr></table>"
        body += self._some(0.8, "footer")
        if self._chance(0.4):
            body = self._element("", _WRAPPER_NAMES, body)
        if self._title and self._chance(0.04):
            body = f"<form>{body}</form>"
        return (
            f"<html><head><title>{self._title}</title></head><body>{body}</body></html>"
        )

    def _article(self, enclosed: bool = True) -> str:
        choose, parts = self._random.choice, []
        if self._chance(0.85):
            self._title = self._line(1, 12)
            heading = _wrap_in_tag(choose(["h1"] * 6 + ["h2"]), self._title)
            if self._chance(0.3):
                prefix = self._either("entry", "post", "article", "page")
                names = [
                    f"{prefix}-{suffix}"
                    for suffix in ("header", "header", "title", "top")
                ]
                heading = self._element("header", names, heading)
            parts.append(heading)
        span_template = f"<p><span class='{self._either(*_ARTICLE_NAMES, *_TOPICS)}'>{{}}</span></p>"
        paragraph_template = choose(
            ["<p>{}</p>"] * 7 + ["<div>{}</div>", "{}<br>", span_template]
        )
        body = [
            self._article_part(paragraph_template)
            for _ in range(choose([1, 1, 2, 3, 5, 8, 12]))
        ]
        if self._chance(0.2):
            body = [
                self._section("".join(body[n : n + 2])) for n in range(0, len(body), 2)
            ]
        if self._chance(0.35):
            # Site builders may give the text container a boilerplate-like name, such as text-widget.
            mixed_names = [
                f"{word}-{self._furniture_word()}"
                for word in ("text", "content", "body")
            ]
            names = mixed_names if self._chance(0.3) else _ARTICLE_NAMES
            body = [self._element("", names, "".join(body))]
        body.append(self._inset(0.1, "sharing", "comments", "footer", "menu"))
        if not enclosed:
            return "".join(parts + body)
        outer_heading = parts.pop() if parts and self._chance(0.15) else ""
        names = _ARTICLE_NAMES
        if self._chance(0.2):
            names = [
                f"post {self._either('category', 'tag', 'topic')}-{self._furniture_word()}"
            ]
        tag = "article" if self._chance(0.8) else "main"
        return outer_heading + self._element(tag, names, "".join(parts + body))

    def _section(self, content: str) -> str:
        """Optionally wrap ``content`` in a section, whose topic id may resemble a boilerplate name."""
        words = self._random.sample([self._either(*_TOPICS), self._furniture_word()], 2)
        tag = self._either("section", "section", "div")
        named_section = f"<{tag} id='{'-'.join(words)}'>{content}</{tag}>"
        return self._either(content, _wrap_in_tag("section", content), named_section)

    def _furniture_word(self) -> str:
        section_types = ("header", "sidebar", "sharing", "form", "footer")
        words = BOILERPLATE_SECTIONS[self._either(*section_types)][1].split()
        return self._either(*filter(str.isalpha, words))

    def _article_part(self, paragraph_template: str) -> str:
        part_type = self._random.choice(
            ["text"] * 12 + ["heading", "list", "quote", "table", "link"]
        )
        if part_type == "heading":
            part = _wrap_in_tag(self._either("h2", "h3", "h4"), self._line(1, 8))
        elif part_type == "list":
            items = "".join(f"<li>{self._line(1, 20)}</li>" for _ in range(3))
            part = _wrap_in_tag(self._either("ul", "ol"), items)
        elif part_type == "quote":
            tag = self._random.choice(["blockquote", "pre", "figcaption", "dd"])
            part = f"<{tag}>{self._line(2, 40)}</{tag}>"
        elif part_type == "table":
            rows = (
                f"<tr><td>{self._line(1, 3)}<td>{self._line(1, 12)}</tr>"
                for _ in range(2)
            )
            part = f"<table>{''.join(rows)}</table>"
        elif part_type == "link":
            words = self._line(2, 20).split()
            link_start = self._random.randrange(len(words))
            part = f"<p>{' '.join(words[:link_start])} <a href='/'>{' '.join(words[link_start:])}</a></p>"
        else:
            part = paragraph_template.format(
                self._line(1, self._random.choice([4, 20, 60, 120]))
            )
        return part + self._inset(
            0.04, "advert", "advert", "sidebar", "form", "notice", "sharing"
        )

    def _furniture(self, section_type: str, require_marker: bool = False) -> str:
        tags, names = (values.split() for values in BOILERPLATE_SECTIONS[section_type])
        heading = _wrap_in_tag(self._either("h2", "h3", "h4"), self._text(1, 4))
        prose = self._random.choice(["<p>{}</p>", "{}"]).format(self._text(3, 45))
        if section_type in ("menu", "sharing"):
            content = self._links() if self._chance(0.85) else self._text(1, 8)
        elif section_type == "header":
            name = self._random.choice(
                ["<h1><a href='/'>{}</a></h1>", "<h1>{}</h1>", "{}", "{}"]
            )
            content = name.format(self._text(1, 3)) + self._either(
                prose, self._links(), ""
            )
        elif section_type == "footer":
            content = self._either(self._links(), "")
            content += self._either(f"© {self._text(2, 12)}", prose)
        elif section_type == "comments":
            count = self._random.randint(1, 6)
            template = self._comment_shape()
            comments = (
                template.format(self._text(1, 3), self._text(2, 70))
                for _ in range(count)
            )
            content = self._either(heading, "") + "".join(comments)
            if "comment" in template and self._chance(0.2):
                return content.removeprefix(heading)
        elif section_type == "sidebar":
            content = self._either(heading, "") + self._either(
                prose, self._links(), prose * 3
            )
        else:
            link = f"<a href='/'>{self._text(1, 3)}</a>"
            content = self._either(prose, prose, f"{prose} {link}", link)
        tag = self._random.choice(tags or [""])
        if section_type == "form" and self._chance(0.8):
            return f"<form>{content}</form>"
        if self._chance(0.4):
            word = self._either(
                *_WRAPPER_NAMES, *_LAYOUT_WORDS, *["post", "entry", "article"] * 5
            )
            if (
                section_type in ("comments", "advert", "notice", "menu")
                or not require_marker
            ):
                word = self._either(word, word, self._either(*_TOPICS))
            names = [self._either(f"{word}-{name}", f"{name}-{word}") for name in names]
        if self._chance(0.25 if require_marker else 0.1 * self._named):
            inline_tag, name = self._either("span", "ins", "site-part"), self._either(
                *names
            )
            if inline_tag != "site-part":
                content = self._text(2, 30)
            return f"<{inline_tag} class='{name}'>{content}</{inline_tag}><br>"
        return self._element(tag, names, content, require_marker)

    def _comment_shape(self) -> str:
        inner = self._either(
            "<b>{}</b><p>{}</p>", "<p>{}: {}</p>", "{} {}", "<h4>{}</h4><p>{}</p>"
        )
        if self._chance(self._named):
            tag = self._either("div", "div", "li", "article")
            name = self._either(*_COMMENT_NAMES)
            return f"<{tag} class='{name}'>{inner}</{tag}>"
        return f"<div>{inner}</div>"

    def _links(self) -> str:
        max_words = self._random.choice([1, 2, 9])
        count = self._random.randint(2, 7)
        links = [f"<a href='/'>{self._text(1, max_words)}</a>" for _ in range(count)]
        return self._either(
            f"<ul><li>{'<li>'.join(links)}</ul>", f"<div>{' | '.join(links)}</div>"
        )

    def _element(
        self, tag: str, names: list[str], content: str, require_marker: bool = False
    ) -> str:
        is_semantic = tag and self._chance(self._semantic)
        has_class = self._chance(self._named) or (
            not is_semantic and (require_marker or self._semantic)
        )
        tag = tag if is_semantic else self._either(self._box, self._box, "div")
        attribute = f" class='{self._either(*names)}'" if has_class else ""
        element = f"<{tag}{attribute}>{content}</{tag}>"
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _some(self, probability: float, *sections: str) -> str:
        return "".join(
            self._furniture(section)
            for section in sections
            if self._chance(probability)
        )

    def _inset(self, probability: float, *sections: str) -> str:
        """Generate boilerplate inside the article, which is identifiable only by its markup."""
        return "".join(
            self._furniture(section, True)
            for section in sections
            if self._chance(probability)
        )

    def _line(self, min_words: int, max_words: int) -> str:
        self.article_lines.append(self._plain_text(min_words, max_words))
        return escape(self.article_lines[-1])

    def _text(self, min_words: int, max_words: int) -> str:
        return escape(self._plain_text(min_words, max_words))

    def _plain_text(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        start = self._random.randrange(len(self._words) - count)
        ending = "." if max_words > 12 and self._chance(0.8) else ""
        return " ".join(self._words[start : start + count]) + ending

    def _either(self, *choices: str) -> str:
        return self._random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def main() -> None:
    """Write the main text of every page to a new folder."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder with pages.parquet")
    parser.add_argument("output", help="the folder to write")
    args = parser.parse_args()
    builder = SparkSession.builder.appName("html-extraction").config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    page_texts(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
