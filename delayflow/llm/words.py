"""Word splitting for deduplication and contamination checks.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. ASCII letters are lowercased.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from delayflow.llm.arrays import sizes_to_offsets

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def texts_to_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


class Words:
    """Word boundaries for a batch of UTF-8 texts.

    ``folded`` holds the texts joined and padded with spaces, lowercased and with each separator replaced by a space,
    preserving byte lengths. ``starts`` and ``ends`` are the word offsets into this buffer and ``text_starts`` the
    text offsets. The words of text ``i`` have indexes in ``[borders[i], borders[i + 1])``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.folded = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        self._in_word = self.folded != _SPACE
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = (
            sizes_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
        )
        self.borders = np.searchsorted(self.starts, self.text_starts)

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and padded with single spaces, and the offset of each space."""
        keep_mask = self._in_word.copy()
        keep_mask[0] = keep_mask[self.ends] = True
        return self.folded[keep_mask].tobytes(), sizes_to_offsets(
            self.ends - self.starts + 1
        )
