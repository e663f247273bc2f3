"""Word-by-word tokenizers whose token ids map to bytes that concatenate back to the input text.

The underlying tokenizer library encodes each distinct word once, and each worker caches the result.
"""

from __future__ import annotations

import itertools
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tierload.llm.bpe import ID_BYTES, PRINTABLE_BYTES, EncodingCache
from tierload.llm.pieces import (
    SPACE_BYTE,
    Pieces,
    to_list,
    split_at_mask,
    from_raw_bytes,
    to_list_array,
    to_raw_bytes,
    prefix_sums,
)
from tierload.llm.token_counts import SPACE_MARK, SentencePiecePreTokenizer
from tierload.llm.tokenizer_files import (
    WHITE_SPACE_STARTS,
    parse_byte_level_config,
    read_file,
)

# Limit the words per call, since the tokenizer libraries use a few hundred bytes per token.
WORDS_PER_CALL = 2_000

PUNCTUATION = b",."
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[A-Za-z][,.]")
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def load_tokenizer(spark: SparkSession, path: str) -> WordTokenizer:
    """Load a tokenizer from a file, rejecting any that normalizes text or merges across words."""
    content = read_file(spark, path)
    if path.endswith(".model"):
        SentencePiecePreTokenizer(content)
        return SentencePieceWordTokenizer(content)
    parse_byte_level_config(content)
    return ByteLevelWordTokenizer(content)


def split_into_words(texts: pa.Array, tokenizers: Sequence[WordTokenizer]) -> Pieces:
    """Prepend a space to each non-empty text and split at boundaries common to all `tokenizers`.

    Texts are split before each single space that precedes a word and, in most cases, before a
    word's trailing comma or period.
    """
    space, empty = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
    prefix = pc.if_else(pc.equal(texts, empty), empty, space)
    data, offsets = to_raw_bytes(pc.binary_join_element_wise(prefix, texts, empty))
    can_start_word = np.ones(256, bool)
    can_start_word[list(WHITE_SPACE_STARTS)] = False
    is_start = data == SPACE_BYTE
    is_start[1:] &= data[:-1] != SPACE_BYTE
    is_start &= np.append(can_start_word[data[1:]], False)
    if all(tokenizer.stop_ids for tokenizer in tokenizers):
        word_ends = np.flatnonzero(is_start[2:]) + 1
        is_start[
            word_ends[
                np.isin(data[word_ends], list(PUNCTUATION))
                & _IS_LETTER[data[word_ends - 1]]
            ]
        ] = True
    return split_at_mask(data, offsets, is_start)


class WordTokenizer(ABC):
    """Lazily initialized tokenizer that holds only the file contents until first use on a worker."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    @cached_property
    def spellings(self) -> pa.Array:
        """The decoded bytes of each token, indexed by token id."""
        return pa.array(self._spell_vocabulary(), pa.large_binary())

    @cached_property
    def sizes(self) -> np.ndarray:
        return pc.binary_length(self.spellings).to_numpy()

    @cached_property
    def stop_ids(self) -> dict[bytes, int]:
        """Token ids of trailing punctuation marks; empty if any token merges one with a letter."""
        if any(map(_PUNCTUATION_AFTER_LETTER.search, to_list(self.spellings))):
            return {}
        probes = pa.array(
            [f" a{punct}" for punct in PUNCTUATION.decode()], pa.large_string()
        )
        ids, bounds = self._encode_words(probes)
        return {
            bytes([punct]): ids[end - 1] for punct, end in zip(PUNCTUATION, bounds[1:])
        }

    @cached_property
    def _cache(self) -> EncodingCache:
        """The encoding cache. Punctuation is added first so that it is never evicted."""
        cache = EncodingCache()
        packed = [token_id.tobytes() for token_id in self.stop_ids.values()]
        cache.add(
            *(
                pa.array(values, pa.large_binary())
                for values in ([*self.stop_ids], packed)
            )
        )
        return cache

    def encode(self, pieces: Pieces) -> tuple[pa.Array, np.ndarray]:
        """Return each text's token ids and whether they decode back to the exact text."""
        packed = self._cache.get(pieces.distinct)
        is_cache_miss = packed.is_null()
        if len(uncached_words := pieces.distinct.filter(is_cache_miss)):
            starts = range(0, len(uncached_words), WORDS_PER_CALL)
            encoded = pa.concat_arrays(
                [self._pack(uncached_words[i : i + WORDS_PER_CALL]) for i in starts]
            )
            self._cache.add(uncached_words, encoded)
            packed = pc.replace_with_mask(packed, is_cache_miss, encoded)
        data, offsets = to_raw_bytes(packed.take(pieces.codes))
        lossy_indices = np.flatnonzero(offsets[1:] == offsets[:-1])
        is_lossless = np.diff(lossy_indices.searchsorted(pieces.bounds)) == 0
        return (
            to_list_array(data.view(np.int32), offsets[pieces.bounds] // ID_BYTES),
            is_lossless,
        )

    def _pack(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as bytes, or empty bytes if it does not round-trip."""
        ids, bounds = self._encode_words(words.view(pa.large_string()))
        data, offsets = to_raw_bytes(self.spellings.take(ids))
        is_lossless = pc.equal(from_raw_bytes(data, offsets[bounds]), words)
        packed = from_raw_bytes(ids.view(np.uint8), bounds * ID_BYTES)
        return pc.if_else(is_lossless, packed, pa.scalar(b"", packed.type))

    @abstractmethod
    def _spell_vocabulary(self) -> list[bytes]: ...

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-word offsets. Words include their leading space."""


class ByteLevelWordTokenizer(WordTokenizer):
    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _spell_vocabulary(self) -> list[bytes]:
        non_printable_bytes = (
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        )
        unicode_to_byte = dict(enumerate(non_printable_bytes, 0x100))
        id_to_bytes = {
            token_id: token.translate(unicode_to_byte).encode(
                "latin-1", errors="replace"
            )
            for token, token_id in self._library.get_vocab(
                with_added_tokens=False
            ).items()
        }
        added_tokens = self._library.get_added_tokens_decoder()
        id_to_bytes |= {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, deriving their offsets from byte lengths since tokens cover every byte."""
        options = {"is_pretokenized": True, "add_special_tokens": False}
        (encoded,) = self._library.encode_batch_fast([to_list(words)], **options)
        ids = np.array(encoded.ids, np.int32)
        return ids, prefix_sums(self.sizes[ids]).searchsorted(to_raw_bytes(words)[1])


class SentencePieceWordTokenizer(WordTokenizer):
    @cached_property
    def _library(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def _spell_vocabulary(self) -> list[bytes]:
        tokens = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        return [
            (
                bytes.fromhex(token[3:-1])
                if self._library.is_byte(token_id)
                else token.replace(SPACE_MARK, " ").encode()
            )
            for token_id, token in enumerate(tokens)
        ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words without their leading space, which the model adds itself."""
        ids_per_word = self._library.encode(
            to_list(pc.utf8_slice_codeunits(words, 1)), num_threads=1
        )
        bounds = prefix_sums(
            np.fromiter(map(len, ids_per_word), np.int64, len(ids_per_word))
        )
        return (
            np.fromiter(
                itertools.chain.from_iterable(ids_per_word), np.int32, bounds[-1]
            ),
            bounds,
        )
