"""Byte-level BPE token counting that matches the tokenizers library without producing token ids.

A pre-token starts with one symbol per byte and each merge removes one, so its token count is bytes minus merges.
"""

import json
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from pacelake.llm.documents import sanitized_text
from pacelake.llm.hashing import prefix_sums
from pacelake.llm.merging import merge_pairs
from pacelake.llm.tasks import with_batch_udf
from pacelake.llm.tokenizer_files import (
    byte_characters,
    is_plain_byte_level,
    get_merges,
)
from pacelake.llm.words import SPLIT_PATTERN, CachedWordMapper

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)


class TokenCounter:
    """Count tokens using the ranked merges and added tokens of a `tokenizer.json`."""

    def __init__(self, tokenizer: dict):
        if not is_plain_byte_level(tokenizer):
            raise ValueError("Only plain byte-level BPE tokenizers can be counted")
        vocab = tokenizer["model"]["vocab"]
        merges = get_merges(tokenizer)
        self._byte_symbols = [vocab[character] for character in byte_characters()]
        self._products = [vocab[left + right] for left, right in merges]
        self._ranks = [{} for _ in range(max(vocab.values()) + 1)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left]][vocab[right]] = rank
        self.specials = sorted(
            (token["content"] for token in tokenizer["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, self.specials)) or "(?!)"
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Load a `tokenizer.json`. Executors don't need access to the file."""
        return cls(json.loads(Path(path).read_bytes()))

    def count(self, text: str) -> int:
        segments = self._special.split(text)
        total = len(segments) - 1
        for segment in segments:
            for pre_token in map(str.encode, _PRE_TOKEN.findall(segment)):
                symbols = [self._byte_symbols[byte] for byte in pre_token]
                total += len(symbols) - merge_pairs(
                    symbols, self._ranks, self._products
                )
        return total


def with_token_counts(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full `text`.

    No BOS or EOS token is added, and each special token counts as one. Null and empty texts have a count of 0.
    Rows are counted independently, regardless of their other columns.
    """

    def init_udf() -> Callable[[pa.Array], pa.Array]:
        mapper = CachedWordMapper(
            lambda words: map(counter.count, map(bytes.decode, words)),
            pa.int64(),
            counter.specials,
        )
        return lambda texts: _sum_lists(mapper(texts))

    return with_batch_udf(
        docs, "n_tokens", "long", init_udf, sanitized_text().cast("binary")
    )


def _sum_lists(lists: pa.ListArray) -> pa.Array:
    return pa.array(
        np.diff(prefix_sums(lists.values.to_numpy())[lists.offsets.to_numpy()])
    )
