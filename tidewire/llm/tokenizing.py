"""Encode texts as token ids with the ``tokenizers`` library.

Byte-level BPE never merges across the boundaries set by its pre-tokenizer regex. Texts are therefore split
at positions where that regex is guaranteed to split, and only pieces missing from a per-process cache are
sent to the library. This gives the same ids as encoding the whole text and is several times faster. All
other tokenizers receive whole texts.
"""

from __future__ import annotations

import json
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidewire.llm import arrays

# The per-process piece cache is cleared once its estimated size exceeds this limit.
_MEMORY_BYTES = 128 * 2**20
_BYTES_PER_PIECE = 130
_PIECES_PER_CALL = 256

_ALPHANUMERIC = 1
_STOP = 2
_WHITE_SPACE = 4
_NEVER_WHITE_SPACE = 8
_STOPS = ".,;:!?"


def _byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    classes[0x21:] = _NEVER_WHITE_SPACE
    # These UTF-8 lead bytes can start a non-ASCII whitespace character.
    classes[[0xC2, 0xE1, 0xE2, 0xE3]] = 0
    classes[list((string.ascii_letters + string.digits).encode())] |= _ALPHANUMERIC
    classes[list(_STOPS.encode())] |= _STOP
    classes[list(b" \t\r\n")] |= _WHITE_SPACE
    return classes


_CLASSES = _byte_classes().tobytes()


class Encoder:
    """A serializable tokenizer for use in Spark tasks. It adds no special tokens, and never truncates or pads.

    By default, as in the library, a special token's string in the input is encoded as that token. With
    ``specials_as_text`` it is encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._definition = tokenizer_json
        self._specials_as_text = specials_as_text
        self._parts_at_spaces = _parts_at_spaces(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @classmethod
    def from_file(
        cls, name: str, directory: str | None = None, specials_as_text: bool = False
    ) -> Encoder:
        """Load a tokenizer JSON file from a local directory, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            specials_as_text,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Null texts produce no tokens."""
        if not self._parts_at_spaces:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            return _flatten_token_ids(encodings), arrays.lengths_to_offsets(
                np.array([len(encoding) for encoding in encodings])
            )
        data, text_offsets = arrays.text_bytes(texts)
        splits = _find_safe_split_points(data, text_offsets)
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        dict_encoded = pc.dictionary_encode(pieces)
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, offsets = arrays.text_bytes(
            pa.array(self._look_up(unique_pieces), pa.large_binary()).take(
                dict_encoded.indices
            )
        )
        return ids.view(np.uint32), offsets[np.searchsorted(splits, text_offsets)] // 4

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's token ids as packed 32-bit integers, tokenizing only on a cache miss."""
        if self._known_bytes > _MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        results = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(results) if ids is None]
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            indexes = cache_misses[start : start + _PIECES_PER_CALL]
            for index, ids in zip(
                indexes, self._tokenize([pieces[index] for index in indexes])
            ):
                results[index] = self._known[pieces[index]] = ids
        return results

    def _tokenize(self, pieces: list[bytes]) -> list[bytes]:
        words = [piece.decode() for piece in pieces]
        ids = _flatten_token_ids(
            self._tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
        )
        piece_ends = np.cumsum([len(piece) for piece in pieces])
        ends = (
            4 * np.searchsorted(np.cumsum(self._token_bytes[ids]), piece_ends, "right")
        ).tolist()
        self._known_bytes += (
            _BYTES_PER_PIECE * len(pieces) + piece_ends[-1] + ids.nbytes
        )
        id_bytes = ids.tobytes()
        return [id_bytes[start:end] for start, end in zip([0, *ends], ends)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable the library's parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths


def _flatten_token_ids(encodings: list) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )


def _parts_at_spaces(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no added token that could span a split point."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = any(
            token.get(name) for name in ("lstrip", "rstrip", "single_word")
        )
        return not is_context_sensitive and set(token["content"]).isdisjoint(
            string.whitespace + _STOPS
        )

    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(is_split_safe, config.get("added_tokens", ())))
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the byte offsets where the byte-level regex always starts a new match.

    The last character of a whitespace run is split from the run, and attaches to the following text only
    if it is a space. Punctuation in ``_STOPS`` is split from a preceding letter or digit.
    """
    classes = np.frombuffer(data.tobytes().translate(_CLASSES), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    is_run_end = (
        (classes[:-1] & _WHITE_SPACE > 0)
        & (classes[1:] & _NEVER_WHITE_SPACE > 0)
        & ~is_split[1:-1]
    )
    is_split[:-2] |= is_run_end
    is_split[1:-1] |= is_run_end & (data[:-1] != ord(" "))
    is_split[1:-1] |= (classes[:-1] & _ALPHANUMERIC > 0) & (classes[1:] & _STOP > 0)
    return np.flatnonzero(is_split)
