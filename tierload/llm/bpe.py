"""Byte-level BPE encoding using a trie of distinct words.

Removing the last token of a BPE encoding leaves the encoding of the remaining prefix, so an
encoding is determined by the last token of every prefix. That token is the unique suffix of the
prefix that would not merge with the preceding token (Berglund and van der Merwe, "Formalizing BPE
tokenization"). A depth-first traversal passes this state from parent to child, so each prefix is
encoded only once for all words that share it.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tierload.llm.pieces import (
    to_list,
    from_raw_bytes,
    to_list_array,
    to_raw_bytes,
    prefix_sums,
)
from tierload.llm.runtime import add_columns, decode_utf8_lossy
from tierload.llm.tokenizer_files import (
    split_byte_level,
    parse_byte_level_config,
    read_file,
)

# The pre-tokenization pattern for byte-level BPE.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

# All Unicode versions agree on which code points are letters up to U+024F (Latin Extended-B).
NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f]")
SIMPLE_PIECE_PATTERN = re.compile(r" [A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+([,.])?")

# Bytes stored as-is in a vocabulary file. The rest map to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Per-worker limits on cached piece encodings, memoized traversal steps and pieces per trie.
CACHE_ENTRIES = 500_000
MAX_CACHED_BYTES = 64
STEP_ENTRIES = 250_000
PIECES_PER_TRIE = 20_000

ID_BYTES = 4


def encode_texts(
    docs: DataFrame,
    tokenizer: str,
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
    decoded: bool = False,
) -> DataFrame:
    """Add a `token_ids` column matching the `tokenizers` library's output for the `tokenizer` file.

    Special tokens are not inserted, but any that appear literally in the text map to their ids.
    Null and empty texts produce no tokens. If `decoded` is true, the ids are also decoded into a
    `decoded` column in the same pass. No shuffle is required.
    """
    codec = _broadcast_codec(docs, tokenizer)

    def encode_batch(batch: pa.Array) -> list:
        ids = codec.value.encode(batch)
        return [ids, codec.value.decode(ids)] if decoded else [ids]

    fields = "token_ids array<int>" + (", decoded string" if decoded else "")
    return add_columns(docs, text, fields, encode_batch, keep)


def decode_tokens(
    rows: DataFrame,
    tokenizer: str,
    *,
    ids: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` column.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = _broadcast_codec(rows, tokenizer)
    return add_columns(
        rows, ids, "decoded string", lambda batch: [codec.value.decode(batch)], keep
    )


def _broadcast_codec(rows: DataFrame, tokenizer: str):
    settings = parse_byte_level_config(read_file(rows.sparkSession, tokenizer))
    return rows.sparkSession.sparkContext.broadcast(Codec(settings))


class Trie:
    """A path-compressed trie with branches stored in depth-first order.

    Each word adds one branch: the length of its common prefix with the previous word, and its
    remaining bytes.
    """

    def __init__(self, words: Iterable[bytes]) -> None:
        self.words = sorted(words)
        self.branches: list[tuple[int, bytes]] = []
        prev_word = b""
        for word in self.words:
            depth = 0
            for byte, prev_byte in zip(word, prev_word):
                if byte != prev_byte:
                    break
                depth += 1
            self.branches.append((depth, word[depth:]))
            prev_word = word


class Merges:
    """A BPE vocabulary and its merge rules, used to encode the words in a trie."""

    def __init__(
        self, tokens: dict[int, bytes], merges: list[tuple[int, int, int]]
    ) -> None:
        self._sizes = [len(tokens.get(token, b"")) for token in range(max(tokens) + 1)]
        self._width = len(self._sizes)
        self._ranks: dict[int, int] = {}
        self._births = [-1] * self._width
        self._parts: dict[int, tuple[int, int]] = {}
        self._ids = {
            content: token for token, content in tokens.items() if len(content) == 1
        }
        reachable = set(self._ids.values())
        for rank, (left, right, merged) in enumerate(merges):
            if merged in self._parts:
                raise ValueError("a vocabulary must make each token by one merge")
            # A token can only appear in an encoding if its own bytes encode to it.
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(left, right)
            ):
                reachable.add(merged)
                self._ids[tokens[merged]] = merged
            self._ranks[left * self._width + right] = self._births[merged] = rank
            self._parts[merged] = left, right
        self._prefixes = {
            token[:end] for token in self._ids for end in range(len(token) + 1)
        }
        self._steps: dict[tuple[bytes, int], tuple[bytes, list[tuple[int, int]]]] = {}
        self._apart: dict[int, bool] = {}

    def encode(self, trie: Trie) -> Iterator[bytes]:
        """Yield the packed token ids of each word, in trie order."""
        if len(self._steps) + len(self._apart) > STEP_ENTRIES:
            self._steps, self._apart = {}, {}
        step_cache = self._steps
        pair_cache = self._apart
        sizes = self._sizes
        width = self._width
        # Per node on the current path: the last token and the longest suffix that starts a token.
        last_tokens, suffixes = [-1], [b""]
        for depth, tail in trie.branches:
            del last_tokens[depth + 1 :], suffixes[depth + 1 :]
            suffix = suffixes[depth]
            for byte in tail:
                depth += 1
                suffix, candidates = step_cache.get((suffix, byte)) or self._step(
                    suffix, byte
                )
                for token, size in candidates:
                    if size == depth:
                        break
                    prev = last_tokens[depth - size]
                    is_valid = pair_cache.get(prev * width + token)
                    if is_valid is None:
                        is_valid = pair_cache[prev * width + token] = self._stay_apart(
                            prev, token
                        )
                    if is_valid:
                        break
                last_tokens.append(token)
                suffixes.append(suffix)
            ids = array("i")
            while depth:
                ids.append(last_tokens[depth])
                depth -= sizes[last_tokens[depth]]
            ids.reverse()
            yield ids.tobytes()

    def _step(self, suffix: bytes, byte: int) -> tuple[bytes, list[tuple[int, int]]]:
        """Consume a byte; return the longest suffix that starts a token, and tokens ending here."""
        extended = suffix + bytes([byte])
        while extended not in self._prefixes:
            extended = extended[1:]
        tails = (extended[start:] for start in range(len(extended)))
        candidates = [
            (self._ids[tail], len(tail)) for tail in tails if tail in self._ids
        ]
        self._steps[suffix, byte] = extended, candidates
        return extended, candidates

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Merges at the token boundary are undone in reverse order. At each step, the adjacent tokens
        must not have a merge that precedes the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get(left * self._width + right, math.inf) >= rank_limit:
            if self._births[left] > self._births[right]:
                rank_limit = self._births[left]
                left = self._parts[left][1]
            elif self._births[right] >= 0:
                rank_limit = self._births[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False


class EncodingCache:
    """A cache of packed token ids by piece. Its two arrays use a quarter of a dict's memory."""

    def __init__(self) -> None:
        self._pieces = self._ids = _to_binary_array([])

    def get(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the packed token ids of each piece, or null on a cache miss."""
        query_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[query_indices[hits]] = hits
        return self._ids.take(pa.array(cache_indices, mask=cache_indices < 0))

    def add(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache short pieces. On overflow, evict the newest, since frequent pieces appear early."""
        limit = (
            2 * CACHE_ENTRIES // 3
            if len(self._pieces) > CACHE_ENTRIES
            else CACHE_ENTRIES
        )
        is_short = pc.less_equal(pc.binary_length(pieces), MAX_CACHED_BYTES)
        self._pieces = pa.concat_arrays([self._pieces[:limit], pieces.filter(is_short)])
        self._ids = pa.concat_arrays([self._ids[:limit], ids.filter(is_short)])


def _to_binary_array(values: Sequence[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary())


class Codec:
    """A batch text encoder and decoder. Each worker builds its lookup tables and cache lazily."""

    def __init__(self, settings: dict) -> None:
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        code_point_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        vocabulary = settings["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in settings["model"]["merges"]
        )
        self._special = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        self._merge_list = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self._tokens = {
            token: name.translate(code_point_to_byte).encode("latin-1")
            for name, token in vocabulary.items()
            if name not in self._special
        }
        self._cache = EncodingCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = split_byte_level(texts, list(self._special))
        data, offsets = to_raw_bytes(self._look_up(pieces.distinct).take(pieces.codes))
        return to_list_array(data.view(np.int32), offsets[pieces.bounds] // ID_BYTES)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unknown_id = len(self._contents) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = to_raw_bytes(self._contents.take(ids))
        row_offsets = prefix_sums(pc.list_value_length(id_lists).to_numpy())
        return decode_utf8_lossy(from_raw_bytes(data, offsets[row_offsets]))

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return packed ids per piece. Cache misses are sorted so a trie's words share prefixes."""
        cached_ids = self._cache.get(distinct_pieces)
        misses = distinct_pieces.filter(cached_ids.is_null()).sort()
        if len(misses) == 0:
            return cached_ids
        starts = range(0, len(misses), PIECES_PER_TRIE)
        new_ids = pa.concat_arrays(
            [
                self._encode_pieces(misses[start : start + PIECES_PER_TRIE])
                for start in starts
            ]
        )
        self._cache.add(misses, new_ids)
        return pc.coalesce(
            cached_ids, new_ids.take(pc.index_in(distinct_pieces, misses))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        splits = list(map(self._words, to_list(pieces)))
        words = list({word for parts in splits for word in parts})
        encodings = dict(zip(words, to_list(self._cache.get(_to_binary_array(words)))))
        encodings |= self._special_encodings
        trie = Trie(word for word in words if encodings[word] is None)
        encodings.update(zip(trie.words, self._merges.encode(trie)))
        return _to_binary_array(
            [b"".join(map(encodings.get, parts)) for parts in splits]
        )

    def _words(self, piece: bytes) -> tuple[bytes, ...]:
        """Split a piece (usually a space followed by letters) into pre-tokens and special tokens."""
        text = piece.decode()
        if simple_match := SIMPLE_PIECE_PATTERN.fullmatch(text):
            return (piece[:-1], piece[-1:]) if simple_match[1] else (piece,)
        words = []
        for i, part in enumerate(self._special_pattern.split(text)):
            if i % 2:
                words.append(part)
            elif NON_LATIN_PATTERN.search(part):
                spans = self._library_splitter.pre_tokenize_str(part)
                words += [part[start:end] for _, (start, end) in spans]
            else:
                words += PRETOKENIZE_PATTERN.findall(part)
        return tuple(map(str.encode, words))

    @cached_property
    def _merges(self) -> Merges:
        return Merges(self._tokens, self._merge_list)

    @cached_property
    def _contents(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        tokens = self._tokens | {
            token: name.encode() for name, token in self._special.items()
        }
        return _to_binary_array(
            [tokens.get(token, b"") for token in range(max(tokens) + 2)]
        )

    @cached_property
    def _special_encodings(self) -> dict[bytes, bytes]:
        return {
            name.encode(): array("i", [id_]).tobytes()
            for name, id_ in self._special.items()
        }

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        names = sorted(self._special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, names)) or '(?!)'})")

    @cached_property
    def _library_splitter(self):
        """The `tokenizers` pre-tokenizer, used to match that library's exact Unicode version."""
        from tokenizers.pre_tokenizers import ByteLevel

        return ByteLevel(add_prefix_space=False)
