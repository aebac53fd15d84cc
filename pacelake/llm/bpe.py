"""Byte-level BPE encoding and decoding from a rank file, producing the same token ids as tiktoken.

Each pre-token is first looked up in a minimal perfect hash table of the vocabulary. Byte-pair merging only runs on a
miss. Encoding and decoding both work row by row, without a shuffle.
"""

import base64
from array import array
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pacelake.llm.documents import sanitized_text
from pacelake.llm.merging import MERGED, merge_pairs
from pacelake.llm.perfect_hash import PerfectHashTable
from pacelake.llm.tasks import with_batch_udf
from pacelake.llm.words import SPLIT_PATTERN, CachedWordMapper, concat_token_ids

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)


class Vocabulary:
    """A BPE vocabulary that uses ranks as token ids. Adjacent tokens can merge if their concatenation is a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._whole = PerfectHashTable(ranks)
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._ids = range(max(ranks.values()) + 1)
        self._tokens: list[bytes | None] = [None] * len(self._ids)
        self._pair_ranks = [{} for _ in self._ids]
        for token, rank in ranks.items():
            self._tokens[rank] = token
            for split_idx in range(1, len(token)):
                if token[:split_idx] in ranks and token[split_idx:] in ranks:
                    self._pair_ranks[ranks[token[:split_idx]]][
                        ranks[token[split_idx:]]
                    ] = rank

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a file with one Base64-encoded token and its rank per line. Executors don't need the file."""
        entries = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def ids_of(self, text: str) -> list[int]:
        ids = []
        for pre_token in map(str.encode, _PRE_TOKEN.findall(text)):
            if (token_id := self._whole.get(pre_token)) is not None:
                ids.append(token_id)
            else:
                symbols = [self._byte_ids[byte] for byte in pre_token]
                merge_pairs(symbols, self._pair_ranks, self._ids)
                ids += [symbol for symbol in symbols if symbol != MERGED]
        return ids

    def encoder(self) -> Callable[[pa.BinaryArray], pa.ListArray]:
        """Return a function that encodes UTF-8 texts to token ids, caching the result for each word."""

        def encode_word(word: bytes) -> bytes:
            return array("i", self.ids_of(word.decode())).tobytes()

        mapper = CachedWordMapper(partial(map, encode_word), pa.binary())
        return lambda texts: concat_token_ids(mapper(texts))

    def decoder(self) -> Callable[[pa.ListArray], pa.BinaryArray]:
        """Return a function that decodes lists of token ids to bytes."""
        tokens = pa.array(self._tokens, pa.binary())

        def decode_batch(id_lists: pa.ListArray) -> pa.BinaryArray:
            ids = id_lists.values
            valid_ids = pc.if_else(
                pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
            )
            token_lists = pa.ListArray.from_arrays(
                id_lists.offsets, tokens.take(valid_ids)
            )
            return pc.if_else(
                id_lists.is_valid(), pc.binary_join(token_lists, b""), None
            )

        return decode_batch


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `token_ids` by tokenizing the full `text`. Special tokens are treated as ordinary text.

    Null or empty text produces an empty array. Each row is encoded independently, regardless of its other columns.
    """
    return with_batch_udf(
        docs_df,
        "token_ids",
        "array<int>",
        vocabulary.encoder,
        sanitized_text().cast("binary"),
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded` with the bytes of `token_ids`. May be invalid UTF-8, as tokens can split characters.

    The result is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    return with_batch_udf(df, "decoded", "binary", vocabulary.decoder, col("token_ids"))


def round_trip(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

    def make_batch_fn() -> Callable[[pa.BinaryArray], pa.StructArray]:
        encoder = vocabulary.encoder()
        decoder = vocabulary.decoder()
        return lambda texts: pa.StructArray.from_arrays(
            [ids := encoder(texts), decoder(ids)], ["ids", "bytes"]
        )

    result_df = with_batch_udf(
        docs_df,
        "decoded",
        "struct<ids: array<int>, bytes: binary>",
        make_batch_fn,
        sanitized_text().cast("binary"),
    )
    return result_df.withColumns(
        {"token_ids": col("decoded.ids"), "decoded": col("decoded.bytes")}
    )
