"""Validate token counts and encodings against the reference tokenizer libraries."""

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df,
    generate_text,
)
from tests.support import create_df
from tierload.llm import bpe, token_counts
from tierload.llm.tokenizer_files import tokenizer_path

BYTE_LEVEL = tokenizer_path("byte_bpe_50k.json")
PIECES = tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_LEVEL)
REFERENCE_SENTENCEPIECE = sentencepiece.SentencePieceProcessor(model_file=PIECES)
CODEC = bpe.Codec(json.loads(Path(BYTE_LEVEL).read_text()))

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 5_000)]
FRAGMENTS = [*" \n\t ▁'.,=aeslt0é", "  ", "ing", "the", "<|endoftext|>", "'re"]
TEXT_STRATEGY = st.one_of(
    st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@cache
def counter_warmed_by(text):
    model_bytes = Path(PIECES).read_bytes()
    pre_tokenizer_cls = token_counts.SentencePiecePreTokenizer
    warmup = pa.array([text], pa.large_string())
    table = token_counts.TokenCountTable.of_frequent(
        pre_tokenizer_cls(model_bytes), warmup, 1000
    )
    return token_counts.TokenCounter(pre_tokenizer_cls, model_bytes, table)


@pytest.mark.parametrize("warmup_rows", [0, 100])
def test_counts_match_reference_with_and_without_warmup(spark, warmup_rows):
    df = create_docs_df(spark, TEXTS)
    texts = [text or "" for text in TEXTS]
    for path, encode in (PIECES, REFERENCE_SENTENCEPIECE.encode), (
        BYTE_LEVEL,
        library_ids,
    ):
        counts_df = token_counts.count_tokens(
            df, path, warmup_rows=warmup_rows, table_entries=500
        )
        expected = [(len(text.encode()), len(encode(text))) for text in texts]
        assert collect_ordered_by_id(counts_df, "n_bytes", "n_tokens") == expected


def test_frequent_pre_tokens_bypass_encoder():
    counter = counter_warmed_by("to be or not to be")
    text = "not to be unheard"
    assert counter.count(pa.array([text], pa.large_string())) == len(
        REFERENCE_SENTENCEPIECE.encode(text)
    )
    assert list(counter.cache) == [b" unheard"]


@settings(max_examples=400)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encodings_and_counts_match_reference_for_arbitrary_text(texts):
    chunk = pa.array(texts, pa.large_string())
    encoded = CODEC.encode(chunk)
    assert encoded.to_pylist() == list(map(library_ids, texts))
    assert CODEC.decode(encoded).to_pylist() == texts
    counts = counter_warmed_by("a the").count(chunk).tolist()
    assert counts == [len(REFERENCE_SENTENCEPIECE.encode(text)) for text in texts]


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 10)
    for seed in range(3):
        text = generate_text(seed, 200)
        assert CODEC.encode(pa.array([text], pa.large_string())).to_pylist() == [
            library_ids(text)
        ]


def test_trie_size_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(bpe, "PIECES_PER_TRIE", 7)
    texts = [
        generate_text(9, 300),
        "",
        f"a {'long' * 40} word<|endoftext|>",
        generate_text(9, 300),
    ]
    for _ in "new", "cached":
        encoded = CODEC.encode(pa.array(texts, pa.large_string()))
        assert encoded.to_pylist() == list(map(library_ids, texts))


def test_cache_retains_oldest_entries_and_skips_oversized_pieces(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 3)
    cache = bpe.EncodingCache()
    oversized_piece = b"x" * (bpe.MAX_CACHED_BYTES + 1)
    for pieces in [b"a", oversized_piece, b"b", b"c", b"d"], [b"e"]:
        pieces = pa.array(pieces, pa.large_binary())
        cache.add(pieces, pieces)
    lookup_keys = pa.array([b"e", b"d", oversized_piece, b"b", b"a"], pa.large_binary())
    assert cache.get(lookup_keys).to_pylist() == [b"e", None, None, b"b", b"a"]


def test_trie_stores_shared_prefix_once():
    trie = bpe.Trie([b"tea", b"to", b"team", b"ten"])
    assert trie.branches == [(0, b"tea"), (3, b"m"), (2, b"n"), (1, b"o")]


def test_encode_decode_round_trip(spark):
    encoded_df = bpe.encode_texts(create_docs_df(spark, TEXTS), BYTE_LEVEL)
    expected = [(library_ids(text), text or "") for text in TEXTS]
    assert (
        collect_ordered_by_id(
            bpe.decode_tokens(encoded_df, BYTE_LEVEL), "token_ids", "decoded"
        )
        == expected
    )


def test_decoding_invalid_token_ids_matches_reference(spark):
    partial_char_ids = library_ids("👩")[:1]
    id_sequences = [
        None,
        [],
        [*partial_char_ids, 64],
        [64, 60_000, 50_256],
        [None, -1, 65],
    ]
    df = create_df(spark, "doc_id long, token_ids array<int>", enumerate(id_sequences))
    reference_texts = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)
        for ids in id_sequences[1:4]
    ]
    assert collect_ordered_by_id(bpe.decode_tokens(df, BYTE_LEVEL), "decoded") == [
        "",
        *reference_texts,
        "b",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode_texts(create_docs_df(spark, []), tokenizer_path("word_bpe_49k.json"))
