"""Helpers for inspecting a `tokenizer.json` and batch-encoding text with the tokenizers library."""

import json
import os
from array import array
from collections.abc import Callable, Iterator
from itertools import chain, compress, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pacelake.llm.words import CachedWordMapper, concat_token_ids

# A word of Latin-1 letters is a single pre-token in every Unicode version.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_ENCODE_BATCH_SIZE = 64


def is_plain_byte_level(config: dict) -> bool:
    """Check for plain byte-level BPE: no normalization, and splitting only on added tokens and `SPLIT_PATTERN`."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def get_merges(config: dict) -> list[list[str]]:
    """Return the BPE merge pairs in rank order. Older files store each pair as a space-separated string."""
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]


def byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 maps to itself, other bytes sequentially from U+0100."""
    code_points = count(256)
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(code_points))
        for byte in range(256)
    ]


def batch_encoder(definition: str) -> Callable[[pa.BinaryArray], pa.ListArray]:
    """Build a function that encodes UTF-8 texts to token ids, without adding special tokens, truncating or padding.

    The library spends most of its time tracking offsets. So, when it does not affect the ids, each distinct word is
    encoded only once, and plain words go directly to the BPE model in NUL-separated batches.
    """
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    byte_to_char = byte_characters()
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not is_plain_byte_level(config) or any(
        byte_to_char[0] in pair for pair in get_merges(config)
    ):
        return lambda texts: pa.array(
            _encode(tokenizer, texts.cast(pa.string()).to_pylist()),
            pa.list_(pa.int32()),
        )
    bpe_tokenizer = Tokenizer(tokenizer.model)
    separator_id = tokenizer.token_to_id(byte_to_char[0])

    def encode_plain_words(words: list[bytes]) -> Iterator[bytes]:
        batches = (
            b"\0".join([*words[i : i + _ENCODE_BATCH_SIZE], b""])
            for i in range(0, len(words), _ENCODE_BATCH_SIZE)
        )
        id_lists = _encode(
            bpe_tokenizer,
            [batch.decode("latin-1").translate(byte_to_char) for batch in batches],
        )
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        packed_ids = ids.tobytes()
        separator_offsets = (4 * np.flatnonzero(ids == separator_id)).tolist()
        return (
            packed_ids[prev_offset + 4 : offset]
            for prev_offset, offset in pairwise([-4, *separator_offsets])
        )

    def encode_words(words: list[bytes]) -> list[bytes]:
        is_plain = pc.match_substring_regex(
            pa.array(words, pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        plain_ids = encode_plain_words(list(compress(words, is_plain)))
        other_ids = _encode(
            tokenizer, [word.decode() for word in compress(words, ~is_plain)]
        )
        return [
            next(plain_ids) if flag else array("i", next(other_ids)).tobytes()
            for flag in is_plain.tolist()
        ]

    mapper = CachedWordMapper(
        encode_words,
        pa.binary(),
        [token["content"] for token in config["added_tokens"]],
    )
    return lambda texts: concat_token_ids(mapper(texts))


def _encode(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    for i in range(0, len(texts), _ENCODE_BATCH_SIZE):
        for encoding in tokenizer.encode_batch_fast(
            texts[i : i + _ENCODE_BATCH_SIZE], add_special_tokens=False
        ):
            yield encoding.ids
