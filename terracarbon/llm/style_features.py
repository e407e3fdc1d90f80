"""Dense style features of whole texts: character classes, word shapes and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from terracarbon.llm.byte_text import prefix_hashes, per_text, slices, span_hashes, text_buffer, words

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#$%&*+/<=>@\\^_`{|}~")] = True

NAMES = (
    "log words", "word length", "upper case", "digits", "non-ascii", "symbols", "exclamations", "questions",
    "commas", "full stops", "quotes and brackets", "bars", "line ends", "symbol-ended words", "shouted words",
    "distinct words", "words said twice in a row", "digit words", "long words", "one-letter words",
)


def style_features(column: pa.Array) -> np.ndarray:
    """One row of ``NAMES`` per text, mostly shares between 0 and 1; an empty or null text is all zero."""
    data, offsets = text_buffer(column)
    out = np.zeros((len(column), len(NAMES)), np.float32)
    for a, b in slices(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        if len(part):
            out[a:b] = _features(part, own)
    return out


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(owner * 256 + data, minlength=n * 256).reshape(n, 256).astype(np.float64)
    chars = np.maximum(np.diff(offsets), 1)
    found = words(data, offsets)
    of_text = found.text
    n_words = np.diff(found.first)
    most = np.maximum(n_words, 1)
    length = found.ends - found.starts
    last = data[found.ends - 1]
    upper = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data >= 65) & (data <= 90), out=upper[1:])
    lower = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data >= 97) & (data <= 122), out=lower[1:])
    uppers, lowers = (x[found.ends] - x[found.starts] for x in (upper, lower))
    hashes = span_hashes(prefix_hashes(data), found.starts, found.ends)
    # Owner in the high bits, hash below: one sort puts equal words of a text side by side.
    width = np.uint64(max(int(n).bit_length(), 1))
    keyed = np.sort((of_text.astype(np.uint64) << (np.uint64(64) - width)) | (hashes >> width))
    fresh = np.ones(len(keyed), bool)
    fresh[1:] = keyed[1:] != keyed[:-1]

    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (of_text[1:] == of_text[:-1])

    def share(codes: bytes) -> np.ndarray:
        return counts[:, list(codes)].sum(axis=1) / chars

    def of_words(mark: np.ndarray) -> np.ndarray:
        return per_text(mark, found.first) / most

    return np.stack(
        [
            np.log1p(n_words) / 10,
            np.minimum(of_words(length), 40) / 20,
            counts[:, 65:91].sum(axis=1) / chars,
            counts[:, 48:58].sum(axis=1) / chars,
            counts[:, 128:].sum(axis=1) / chars,
            counts[:, _SYMBOLS].sum(axis=1) / chars,
            share(b"!"),
            share(b"?"),
            share(b",;:"),
            share(b"."),
            share(b"\"'()[]"),
            share(b"|"),
            share(b"\n"),
            of_words(_SYMBOLS[last]),
            of_words((uppers >= 2) & (lowers == 0)),
            per_text(fresh, found.first) / most,
            of_words(again),
            of_words((data[found.starts] >= 48) & (data[found.starts] <= 57)),
            of_words(length > 15),
            of_words(length == 1),
        ],
        axis=1,
    )
