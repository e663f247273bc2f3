import hashlib
import itertools
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import lit, sequence
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_docs_df,
    generate_text,
)
from tests.support import to_multiset, exports, get_final_plan, run_sql
from tierload.llm import queries, runtime, token_alignment
from tierload.llm.token_alignment import (
    COUNT_COLUMNS,
    align_tokens,
    count_links,
    score_links,
)
from tierload.llm.tokenizer_files import tokenizer_path

TOKENIZER_PATHS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path(
    "piece_bpe_32k.model"
)
REFERENCE_TOKENIZER_A = Tokenizer.from_file(TOKENIZER_PATHS[0])
REFERENCE_TOKENIZER_A.encode_special_tokens = True
REFERENCE_TOKENIZER_B = sentencepiece.SentencePieceProcessor(
    model_file=TOKENIZER_PATHS[1]
)

TEXTS = [*EDGE_CASE_TEXTS, "a ", " a", "a  b \n c", "a", "a", generate_text(0, 50_000)]
TEXTS += [generate_text(seed, 40) for seed in range(9)]


def piece_bytes(token):
    piece = REFERENCE_TOKENIZER_B.id_to_piece(token)
    if REFERENCE_TOKENIZER_B.is_byte(token):
        return bytes([int(piece[1:-1], 16)])
    return piece.replace("▁", " ").encode()


def aligned_byte_by_byte(text):
    """Compute a text's groups and links by mapping each byte to its token in both tokenizers."""
    ids_b = REFERENCE_TOKENIZER_B.encode(text or "")
    if not text or b"".join(map(piece_bytes, ids_b)) != f" {text}".encode():
        return [], []
    encoded = REFERENCE_TOKENIZER_A.encode(f" {text}", add_special_tokens=False)
    ids_a = encoded.ids
    byte_to_token_a = [
        index for index, piece in enumerate(encoded.tokens) for _ in piece
    ]
    byte_to_token_b = [
        index for index, token in enumerate(ids_b) for _ in piece_bytes(token)
    ]
    overlaps = list(dict.fromkeys(zip(byte_to_token_a, byte_to_token_b, strict=True)))
    groups = []
    for (prev_i, prev_j), (i, j) in itertools.pairwise([(-1, -1), *overlaps]):
        if i != prev_i and j != prev_j:
            groups.append(([], []))
        groups[-1][0].extend(ids_a[prev_i + 1 : i + 1])
        groups[-1][1].extend(ids_b[prev_j + 1 : j + 1])
    return groups, [(ids_a[i], ids_b[j]) for i, j in overlaps]


def expected_rows(texts):
    alignments = list(map(aligned_byte_by_byte, texts))
    link_counts = Counter(link for _, links in alignments for link in links)
    max_counts = Counter()
    for (_, id_b), count in link_counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    for groups, links in alignments:
        yield (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(map(link_counts.get, links)),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )


def test_groups_and_links_match_bytewise_alignment(spark):
    aligned_df = align_tokens(
        create_docs_df(spark, TEXTS).coalesce(1), *TOKENIZER_PATHS
    )
    actual = [
        (list(map(tuple, groups)), Counter(divmod(link, 2**32) for link in links))
        for groups, links in collect_ordered_by_id(aligned_df, "groups", "links")
    ]
    assert actual == [
        (groups, Counter(links)) for groups, links in map(aligned_byte_by_byte, TEXTS)
    ]
    assert "Exchange" not in get_final_plan(aligned_df.select("doc_id"))


@pytest.mark.parametrize("broadcast_pairs", [40, 10**6])
def test_links_are_scored_by_global_counts(spark, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(token_alignment, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    conflicting_columns = {
        name: lit("own") for name in ("links", "N_BEST", "row", "rare")
    }
    input_df = create_docs_df(spark, TEXTS).withColumns(conflicting_columns)
    aligned_df = align_tokens(input_df, *TOKENIZER_PATHS, forms=["notation", "links"])
    scored_df = score_links(aligned_df, count_links(aligned_df))
    actual = collect_ordered_by_id(
        scored_df, *COUNT_COLUMNS, "n_best", "count_sum", "notation", "row", "rare"
    )
    assert actual == [(*row, "own", "own") for row in expected_rows(TEXTS)]


def test_link_batches_sent_to_python_stay_within_size_limit(spark, monkeypatch):
    within_limit_bytes, oversized_bytes = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    original_map_batches = runtime.map_batches
    max_bytes = 2 * runtime.CHUNK_BYTES

    def map_batches_spy(df, schema, func):
        def record_batch_size(batch):
            (oversized_bytes if batch.nbytes > max_bytes else within_limit_bytes).add(
                batch.nbytes
            )
            return batch

        return original_map_batches(
            df, schema, lambda batches: func(map(record_batch_size, batches))
        )

    for module in runtime, token_alignment:
        monkeypatch.setattr(module, "map_batches", map_batches_spy)
    original_conf = spark.conf.getAll
    links = sequence(lit(1).cast("long"), lit(1_000)).alias("links")
    aligned_df = runtime.materialize_to_parquet(
        spark.range(0, 2_000, 1, 1).select("id", links), "links"
    )
    scored_df = score_links(aligned_df, count_links(aligned_df))
    assert to_multiset(scored_df, "n_best", "count_sum") == {(1_000, 2_000_000): 2_000}
    assert oversized_bytes.value == 0 and within_limit_bytes.value >= 2 * 16_000_000
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_tokens_produces_no_pairs(spark, texts):
    aligned_df = align_tokens(
        create_docs_df(spark, texts),
        *TOKENIZER_PATHS,
        forms=list(token_alignment.OUTPUT_TYPES),
    )
    assert count_links(aligned_df).isEmpty()
    assert collect_ordered_by_id(
        score_links(aligned_df, count_links(aligned_df)), "count_sum"
    ) == [0] * len(texts)


def test_exported_document_alignment_matches_reference_tokenizers(spark):
    ids, texts = zip(
        *run_sql(exports("sf0.001"), "SELECT doc_id, text FROM documents")[1]
    )
    expected = [
        (doc_id, *counts, notation and hashlib.sha256(notation.encode()).hexdigest())
        for doc_id, (*counts, notation) in zip(ids, expected_rows(texts))
    ]
    assert to_multiset(
        queries.tokenizer_alignment(spark, exports("sf0.001"))
    ) == to_multiset(expected)
