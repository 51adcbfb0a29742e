"""Deduplicate text segments before tokenization so each distinct word is encoded only once."""

import os
from collections.abc import Callable, Iterable

import numpy as np

from jobsift.llm.batches import WHITESPACE_MASK, Texts, build_byte_mask

_LETTER_MASK = build_byte_mask(
    [*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]
)
_PUNCTUATION_MASK = build_byte_mask(b".,;:!?%&*$#")
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_MASK = build_byte_mask(b"\xc2\xe1\xe2\xe3")


def get_tokenizer_path(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` env variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SegmentEncoder:
    """Encode texts in segments, split where the GPT-2 and CLIP pre-tokenizers always split.

    Splits occur before the last whitespace character preceding a word, and between a letter and a
    punctuation mark. ``encode`` maps distinct segments to their packed token IDs.
    """

    def __init__(self, encode: Callable[[Texts], Texts], special_tokens: Iterable[str]):
        specials = Texts.of(list(special_tokens))
        self._encode = encode
        # Whitespace before a special token ends the preceding text span, so it splits differently.
        special_lead_mask = build_byte_mask(specials.data[specials.bounds[:-1]])
        self._word_leads = ~(
            WHITESPACE_MASK | _UNICODE_SPACE_LEAD_MASK | special_lead_mask
        )
        if WHITESPACE_MASK[specials.data].any() or len(self._cuts(specials)) > len(
            specials.bounds
        ):
            raise ValueError(
                "a special token holds white space or punctuation after a letter"
            )

    def __call__(self, texts: Texts) -> Texts:
        """Return the packed token IDs for each text."""
        segment_bounds = self._cuts(texts)
        unique_segments, inverse_indices = Texts(texts.data, segment_bounds).distinct()
        token_ids = Texts.of(
            self._encode(unique_segments).to_arrow().take(inverse_indices)
        )
        return Texts(
            token_ids.data,
            token_ids.bounds[np.searchsorted(segment_bounds, texts.bounds)],
        )

    def _cuts(self, texts: Texts) -> np.ndarray:
        data = texts.data
        is_boundary = np.zeros(len(data) + 1, bool)
        space_idx = np.flatnonzero(WHITESPACE_MASK[data[:-1]])
        punct_idx = np.flatnonzero(_PUNCTUATION_MASK[data[1:]]) + 1
        is_boundary[texts.bounds] = True
        # Don't treat a text's trailing whitespace as preceding the next text's first word.
        is_boundary[space_idx] |= (
            self._word_leads[data[space_idx + 1]] & ~is_boundary[space_idx + 1]
        )
        is_boundary[punct_idx] |= _LETTER_MASK[data[punct_idx - 1]]
        return np.flatnonzero(is_boundary)
