"""Batch tokenization inside a Spark task, using a tokenizer file from the `tokenizers` library.

Token ids are passed between operators as binary values of little-endian unsigned 32-bit integers (`ID_TYPE`).
"""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from procurelens.llm.arrays import counts_to_bounds, to_blobs, to_utf8_bytes
from procurelens.llm.words import LOWER_CASE

ID_TYPE = "<u4"
# Each distinct word is looked up once per batch, so larger batches need fewer lookups overall.
BATCH_BYTES = 4 << 20

# Config of a tokenizer that lowercases, drops whitespace, and encodes each run of letters independently.
_WORD_LEVEL_CONFIG = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Lowercase Latin letters, which the config above neither normalizes nor splits.
_PLAIN_WORD = re.compile(" [a-zß-öø-ÿ]+")
# The UTF-8 lead bytes of U+0300 to U+037F.
_COMBINING_ACCENTS = (b"\xcc", b"\xcd")
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"pass a tokenizer's path, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON definition. It is serialized with the tasks, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


def make_encoder(definition: str, end_id: int) -> Encoder:
    """Return the fastest encoder whose ids exactly match the `tokenizers` library's for this tokenizer."""
    config = json.loads(definition)
    is_word_level = (
        all(config.get(key) == value for key, value in _WORD_LEVEL_CONFIG.items())
        and config["model"].get("end_of_word_suffix")
        and not config["model"].get("dropout")
        and not any(token["normalized"] for token in config["added_tokens"])
    )
    return (WordEncoder if is_word_level else Encoder)(
        Tokenizer.from_str(definition), end_id
    )


class Encoder:
    """Encodes whole texts without adding special tokens, and appends `end_id` to each."""

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self._end = np.array([end_id], ID_TYPE).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's bounds. Null texts are treated as empty."""
        encoded = self._encode_texts(to_utf8_bytes(texts))
        ids = np.frombuffer(self._end.join([*encoded, b""]), ID_TYPE)
        return ids, counts_to_bounds(
            [len(text_ids) // ids.itemsize + 1 for text_ids in encoded]
        )

    def _encode_texts(self, texts: list[bytes]) -> list[bytes]:
        return self._ask_library([text.decode(errors="replace") for text in texts])

    def _ask_library(self, texts: list[str]) -> list[bytes]:
        encodings = (
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


class WordEncoder(Encoder):
    """Encodes each distinct word once and caches the result, which is about ten times faster on natural text.

    Texts are split only at boundaries that no token or normalization can cross: before whitespace, and between an
    ASCII letter and a comma or period. Texts that may contain a special token fall back to whole-text encoding. So do
    texts with combining accents, some of which compose with a lowercase letter but not with its uppercase form.
    """

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        super().__init__(tokenizer, end_id)
        self._known: dict[bytes, bytes] = {}
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._unsafe = [
            *_COMBINING_ACCENTS,
            *(token.content.encode().translate(LOWER_CASE) for token in added_tokens),
        ]
        self._model_only = Tokenizer(tokenizer.model)
        self._model_only.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def _encode_texts(self, texts: list[bytes]) -> list[bytes]:
        lowercased = [text.translate(LOWER_CASE) for text in texts]
        buffer = np.frombuffer(b" ".join([b"", *lowercased]), np.uint8)
        is_boundary = (buffer == ord(",")) | (buffer == ord("."))
        is_boundary[1:] &= (buffer[:-1] >= ord("a")) & (buffer[:-1] <= ord("z"))
        word_bounds = np.append(
            np.flatnonzero(is_boundary | (buffer == ord(" "))), len(buffer)
        )

        words = to_blobs(buffer, word_bounds).dictionary_encode()
        encoded_words = pa.array(
            self._encode_words(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        _, offsets, ids = encoded_words.take(words.indices).buffers()
        text_bounds = np.searchsorted(
            word_bounds, counts_to_bounds([len(text) + 1 for text in texts])
        )
        encoded = [
            ids[start:end]
            for start, end in pairwise(
                np.frombuffer(offsets, np.int64)[text_bounds].tolist()
            )
        ]
        for row, text in enumerate(lowercased):
            if any(substring in text for substring in self._unsafe):
                encoded[row] = super()._encode_texts([texts[row]])[0]
        return encoded

    def _encode_words(self, words: np.ndarray) -> list[bytes]:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        plain_words, other_words = {}, {}
        for word in words:
            if word not in self._known:
                text = word.decode(errors="replace")
                (plain_words if _PLAIN_WORD.fullmatch(text) else other_words)[
                    word
                ] = text
        self._known.update(
            zip(plain_words, self._ask_model(list(plain_words.values())), strict=True)
        )
        self._known.update(
            zip(other_words, self._ask_library(list(other_words.values())))
        )
        return [self._known[word] for word in words]

    def _ask_model(self, plain_words: list[str]) -> list[bytes]:
        """Encode words in batches without normalization, then split the ids at end-of-word tokens."""
        encoded = []
        for start in range(0, len(plain_words), _WORDS_PER_CALL):
            joined = "".join(plain_words[start : start + _WORDS_PER_CALL])
            ids = np.array(
                self._model_only.encode_batch_fast([joined], add_special_tokens=False)[
                    0
                ].ids,
                ID_TYPE,
            )
            bounds = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
            encoded.extend(to_blobs(ids, bounds).to_numpy(zero_copy_only=False))
        return encoded
