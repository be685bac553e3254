"""Sets of word shingles of whole texts, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from routestats.llm.hashing import (
    FOLDED_BYTE_VALUES, U64, WHITE_SPACE, RangeHash, mix, separator_table, stream, text_buffer, word_bounds,
)

_SEPARATORS = separator_table(WHITE_SPACE)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of ``width`` consecutive words, with A-Z folded to a-z.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words, or NULL, has none.
    """
    data, offsets = text_buffer(texts)
    starts, ends, first = word_bounds(data, offsets, _SEPARATORS)
    words = RangeHash(data, FOLDED_BYTE_VALUES)(starts, ends)
    factors = stream(width, seed=1) | U64(1)
    runs = words * factors[0]
    for k in range(1, min(width, len(words))):
        runs[:len(words) - k] += words[k:] * factors[k]
    runs = mix(runs)
    out = []
    for begin, end in zip(first[:-1], first[1:]):
        if end - begin >= width:
            out.append(np.unique(runs[begin:end - width + 1]))
        elif end > begin:
            short = (words[begin:end] * factors[:end - begin]).sum(dtype=U64)
            out.append(mix(np.array([short + U64(end - begin)])))
        else:
            out.append(words[:0])
    return out
