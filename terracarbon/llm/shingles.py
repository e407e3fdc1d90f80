"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from terracarbon.llm.byte_text import LOWER, mix, prefix_hashes, slices, span_hashes, text_buffer, words


def shingle_sets(column: pa.Array, size: int = 3) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are runs of bytes other than white space, with A-Z lower-cased.  A
    text with fewer words than ``size`` has its whole word sequence as its one
    shingle; a null or wordless text has none.
    """
    data, offsets = text_buffer(column)
    for a, b in slices(offsets):
        part = LOWER[data[offsets[a] : offsets[b]]]
        found = words(part, offsets[a : b + 1] - offsets[a])
        single = span_hashes(prefix_hashes(part), found.starts, found.ends)
        n = len(single)
        full = np.zeros(n, np.uint64)
        for k in range(size):
            full[: n - k] = mix(full[: n - k] + single[k:] + np.uint64(k + 1))
        for first, last in zip(found.first[:-1], found.first[1:], strict=True):
            if last - first >= size:
                yield np.unique(full[first : last - size + 1])
            elif last > first:
                whole = np.zeros(1, np.uint64)
                for k in range(first, last):
                    whole = mix(whole + single[k] + np.uint64(k - first + 1))
                # Sequences of one and of two words must differ from each other and from full shingles.
                yield mix(whole ^ np.uint64(last - first))
            else:
                yield np.zeros(0, np.uint64)
