"""Turning texts into token ids with a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from delayflow.llm.arrays import flatten_bytes
from delayflow.llm.frames import select_id_and_text
from delayflow.llm.tasks import map_texts

# A worker's memory for the ids of words, about 1.7 million of them. Others are encoded again when they come up.
REMEMBERED_BYTES = 80 * 1024 * 1024
# The larger a slice of text, the fewer of its words are distinct.
TOKENIZER_SLICE_BYTES = 4 * 1024 * 1024

_ID_BYTES = 4
_SPACE = ord(" ")
_TO_SPACES = bytes.maketrans(b"\t\n\r", b"   ")
_IS_PUNCTUATION = bytes(byte in b'!"#$%&)*,.:;?' for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file, which only the submitting machine needs, and the id that ends each document.

    Set ``by_word`` for a tokenizer that ignores case, drops white space, and encodes each run of letters by itself.
    Each distinct word is then encoded once and remembered, which gives the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def word_vocabulary(folder: str | None = None) -> Vocabulary:
    """The 49k byte-pair vocabulary with word ends, from a folder that defaults to ``TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=2,
        by_word=True,
    )


def broadcast_encoder(
    rows: DataFrame, vocabulary: Vocabulary
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function for tasks that gives the ids of some texts end to end, each with its end id, and their borders."""
    shared = rows.sparkSession.sparkContext.broadcast(
        _Encoder(Path(vocabulary.path).read_bytes())
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoder = shared.value
        ids, borders = (
            encoder.by_word(texts) if vocabulary.by_word else encoder.whole(texts)
        )
        return np.insert(ids, borders[1:], vocabulary.end_id), borders + np.arange(
            len(borders)
        )

    return encode


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per row: ``doc_id`` and ``n_tokens``, which includes the end id and so is 1 for null and empty texts."""
    encode = broadcast_encoder(documents, vocabulary)

    def count(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"n_tokens": np.diff(encode(texts)[1])}

    return map_texts(
        select_id_and_text(documents),
        count,
        "n_tokens long",
        slice_bytes=TOKENIZER_SLICE_BYTES,
    )


class _Encoder:
    """A tokenizer and the words it has met. As a broadcast value it stays in a worker only while tasks use it."""

    def __init__(self, definition: bytes):
        self._definition = definition
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _unpack_token_ids(
            pa.array(self._packed(texts.to_pylist()), pa.large_binary())
        )

    def _packed(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit integers."""
        return [
            array("I", encoding.ids).tobytes()
            for some in batched(texts, 200)
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
        ]

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Frequent words come up early, so the older half is the one worth keeping.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        words, text_borders = _pretokenize(texts)
        coded = words.dictionary_encode()
        ids, word_borders = _unpack_token_ids(
            self._recall(coded.dictionary).take(coded.indices)
        )
        return ids, word_borders[text_borders]

    def _recall(self, distinct: pa.Array) -> pa.Array:
        """The packed ids of distinct words, after learning those that are new."""
        places = pc.index_in(self._words, distinct)
        is_new = np.ones(len(distinct), bool)
        is_new[places.drop_null().to_numpy()] = False
        self._learn(distinct.filter(is_new))
        places = pa.concat_arrays(
            [places, pc.index_in(self._words[len(places) :], distinct)]
        )
        return self._ids.filter(places.is_valid()).take(
            np.argsort(places.drop_null().to_numpy())
        )

    def _learn(self, words: pa.Array) -> None:
        """Plain lower-case words need neither normalising nor splitting, and go straight to the tokenizer's model."""
        is_plain = pc.match_substring_regex(words, "^ [a-z]+$")
        plain = words.filter(is_plain)
        others = words.filter(pc.invert(is_plain))
        tokenize = self._tokenizer.model.tokenize
        ids = [
            array("I", [token.id for token in tokenize(word[1:])]).tobytes()
            for word in plain.to_pylist()
        ]
        self._words = pa.concat_arrays([self._words, plain, others])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(ids + self._packed(others.to_pylist()), pa.large_binary()),
            ]
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut before each space and between letters and punctuation, and where each text's words begin.

    Capitals that begin a word are lowered, unless a combining mark may follow, so that fewer words are distinct.
    """
    raw, borders = flatten_bytes(texts)
    spaced = bytearray(raw).translate(_TO_SPACES) + b" "
    content = np.frombuffer(spaced, np.uint8)
    is_cut = content == _SPACE
    content[
        np.flatnonzero(
            is_cut[:-2] & (content[1:-1] - ord("A") < 26) & (content[2:] < 128)
        )
        + 1
    ] |= 0x20
    is_cut[1:] |= np.frombuffer(spaced.translate(_IS_PUNCTUATION), bool)[1:] & (
        (content[:-1] | 0x20) - ord("a") < 26
    )
    is_cut[borders] = True
    cuts = np.flatnonzero(is_cut)
    words = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(spaced)
    )
    return words, np.searchsorted(cuts, borders)


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, borders = flatten_bytes(packed)
    return content.view(np.uint32), borders // _ID_BYTES
