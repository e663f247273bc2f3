"""Count tokens with a two-tier map-side lookup.

A tokenizer never merges across pre-token boundaries, so a text's token count is the sum over its
pre-tokens. The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses
are encoded by the tokenizer's own library and cached on each worker. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tierload.functions.columns import column
from tierload.llm.pieces import (
    SPACE_BYTE,
    Pieces,
    to_list,
    split_at_mask,
    hash_values,
    to_raw_bytes,
    prefix_sums,
    trim_cache,
)
from tierload.llm.runtime import add_columns, decode_utf8_lossy
from tierload.llm.tokenizer_files import (
    split_byte_level,
    parse_byte_level_config,
    read_file,
)

CACHE_ENTRIES = 400_000
MAX_CACHED_BYTES = 64
MAX_WARMUP_TEXT_BYTES = 16_384

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
    table_entries: int = 1 << 17,
    warmup_rows: int = 4_000,
) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, matching the count from the tokenizer's own library exactly.

    `tokenizer` is the path to a SentencePiece BPE `.model` or a byte-level `tokenizers` `.json`. No
    BOS or EOS token is added and nothing is truncated. Null and empty texts count as 0.

    The lookup table of frequent pre-tokens uses 18 bytes per entry and is built from `warmup_rows`
    texts. It only affects speed: every text is counted in full, with the same result for any table.
    """
    spark = docs.sparkSession
    content = read_file(spark, tokenizer)
    texts = docs.select(column(text).cast("string").cast("binary").alias("text"))
    sample = texts.filter(octet_length("text") <= MAX_WARMUP_TEXT_BYTES).take(
        warmup_rows
    )
    warmup_texts = decode_utf8_lossy(
        pa.array([row.text for row in sample], pa.large_binary())
    )
    model_cls = (
        SentencePiecePreTokenizer
        if tokenizer.endswith(".model")
        else ByteLevelPreTokenizer
    )
    table = TokenCountTable.of_frequent(model_cls(content), warmup_texts, table_entries)
    counter_bc = spark.sparkContext.broadcast(TokenCounter(model_cls, content, table))

    def count_chunk(chunk: pa.Array) -> list:
        return [pc.binary_length(chunk), counter_bc.value.count(chunk)]

    return add_columns(docs, text, "n_bytes long, n_tokens long", count_chunk, keep)


class SentencePiecePreTokenizer:
    """Pre-tokenizer for SentencePiece. A pre-token is a run of spaces and the word after it."""

    def __init__(self, content: bytes) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        vocab = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        probe = " ﬁ  Ａ\t"
        is_verbatim = self._model.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        if not is_verbatim or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocab
        ):
            raise ValueError("the model must not normalise text or merge across words")

    def cut(self, texts: pa.Array) -> Pieces:
        """Split texts into pre-tokens, prepending a space to non-empty texts as the model does."""
        space, empty = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
        prefix = pc.if_else(pc.equal(texts, empty), empty, space)
        prefixed = pc.binary_join_element_wise(prefix, texts, empty)
        data, offsets = to_raw_bytes(pc.replace_substring(prefixed, SPACE_MARK, " "))
        is_start = data == SPACE_BYTE
        is_start[1:] &= data[:-1] != SPACE_BYTE
        return split_at_mask(data, offsets, is_start)

    def lengths(self, pieces: list[bytes]) -> list[int]:
        """Return the token count of each pre-token.

        The first space is stripped because the model adds it back. A lone space is one token.
        """
        words = [piece[1:].decode() for piece in pieces]
        return [max(len(ids), 1) for ids in self._model.encode(words, num_threads=1)]


class ByteLevelPreTokenizer:
    """Pre-tokenizer for byte-level BPE."""

    def __init__(self, content: bytes) -> None:
        from tokenizers import Tokenizer

        self._special = [
            token["content"]
            for token in parse_byte_level_config(content)["added_tokens"]
        ]
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()

    def cut(self, texts: pa.Array) -> Pieces:
        return split_byte_level(texts, self._special)

    def lengths(self, pieces: list[bytes]) -> list[int]:
        encode = self._model.encode
        return [
            len(encode(piece.decode(), add_special_tokens=False)) for piece in pieces
        ]


@dataclass(frozen=True)
class TokenCountTable:
    """Hash table mapping a pre-token's 64-bit hash to its token count; 0 marks an empty slot.

    A lookup probes a single slot. On a collision, the more frequent pre-token is kept.
    """

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_frequent(
        cls,
        model: SentencePiecePreTokenizer | ByteLevelPreTokenizer,
        texts: pa.Array,
        capacity: int,
    ) -> TokenCountTable:
        pieces = model.cut(texts)
        counts = np.bincount(pieces.codes, minlength=len(pieces.distinct))
        counts[pc.binary_length(pieces.distinct).to_numpy() > MAX_CACHED_BYTES] = 0
        ranked = np.argsort(-counts, kind="stable")[
            : min(capacity, np.count_nonzero(counts))
        ]
        frequent = pieces.distinct.take(ranked)
        hashes = hash_values(frequent)
        table = cls(
            np.zeros(2 * capacity + 1, np.uint64), np.zeros(2 * capacity + 1, np.uint8)
        )
        slots, first_indices = np.unique(hashes % len(table.keys), return_index=True)
        table.keys[slots] = hashes[first_indices]
        table.lengths[slots] = model.lengths(to_list(frequent.take(first_indices)))
        return table

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or 0 on a miss."""
        slots = hashes % len(self.keys)
        return np.where(self.keys[slots] == hashes, self.lengths[slots], 0).astype(
            np.int64
        )


@dataclass
class TokenCounter:
    """Token counter backed by the lookup table and a per-worker cache.

    Workers reuse broadcast values, so the cache persists across tasks.
    """

    kind: type
    content: bytes
    table: TokenCountTable
    cache: dict[bytes, int] = field(default_factory=dict)

    @cached_property
    def model(self) -> SentencePiecePreTokenizer | ByteLevelPreTokenizer:
        return self.kind(self.content)

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces = self.model.cut(texts)
        lengths = self.table.get(hash_values(pieces.distinct))
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._through_cache(to_list(pieces.distinct.take(misses)))
        return np.diff(prefix_sums(lengths[pieces.codes])[pieces.bounds])

    def _through_cache(self, pieces: list[bytes]) -> list[int]:
        self.cache = trim_cache(self.cache, CACHE_ENTRIES)
        cached = list(map(self.cache.get, pieces))
        misses = [piece for piece, length in zip(pieces, cached) if length is None]
        computed = dict(zip(misses, self.model.lengths(misses)))
        self.cache.update(
            item for item in computed.items() if len(item[0]) <= MAX_CACHED_BYTES
        )
        return [length or computed[piece] for piece, length in zip(pieces, cached)]
