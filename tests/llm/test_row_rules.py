"""Invariants shared by all operators that add columns. Malformed text and tokens are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when

from tests.llm.corpus import create_docs_df, generate_text
from tests.support import to_multiset, get_final_plan, create_df
from tierload.llm import bpe, language, runtime, secret_scan, toxicity
from tierload.llm.html_text import extract_main_text
from tierload.llm.near_duplicates import find_near_duplicates
from tierload.llm.token_counts import count_tokens
from tierload.llm.tokenizer_files import tokenizer_path

ADDED_COLUMNS = ["text", "n_tokens", "lang_pred", "token_ids", "findings", "score"]
SCHEMA_DDL = "doc_id long, text string, lang string, `a.b` map<string, int>, _0 string"


@pytest.fixture(scope="module")
def operators(spark):
    labelled_df = create_docs_df(
        spark, [generate_text(seed, 20) for seed in range(20)]
    ).withColumns({"lang": lit("xx"), "toxic": col("doc_id") % 2})
    language_model = language.train_language_model(labelled_df)
    toxicity_model = toxicity.train_toxicity_model(labelled_df, labelled_df)
    return {
        "text": lambda df: extract_main_text(df, markup="text"),
        "n_tokens": lambda df: count_tokens(df, tokenizer_path("piece_bpe_32k.model")),
        "lang_pred": lambda df: language.identify_language(df, language_model),
        "token_ids": lambda df: bpe.encode_texts(
            df, tokenizer_path("byte_bpe_50k.json")
        ),
        "findings": lambda df: secret_scan.scan_secrets(df, None),
        "score": lambda df: toxicity.score_toxicity(df, toxicity_model),
    }


@pytest.mark.parametrize("added", ADDED_COLUMNS)
def test_operator_preserves_rows_and_columns_without_shuffle(spark, operators, added):
    duplicate_row = (1, "one two", "xx", [("k", 1)], "own")
    long_row = (2, generate_text(0, 400_000), None, None, None)
    df = create_df(
        spark,
        SCHEMA_DDL,
        [duplicate_row, duplicate_row, (None,) * 5, (3, "", "", [], ""), long_row],
    )
    invalid_utf8 = when(col("doc_id") == 3, lit(b"\xff\xfe a").cast("string"))
    df = df.withColumn("text", coalesce(invalid_utf8, "text"))
    if added != "text":
        df = df.withColumn(added.upper(), lit("a clashing column"))

    result = operators[added](df)
    assert [name.lower() for name in result.columns].count(added) == 1
    passthrough_columns = "doc_id", "lang", "_0"
    assert to_multiset(result, *passthrough_columns) == to_multiset(
        df, *passthrough_columns
    )
    first, second = result.filter("doc_id = 1").collect()
    assert first == second and first["a.b"] == {"k": 1}
    assert result.filter(col(added).isNull()).isEmpty()
    assert "Exchange" not in get_final_plan(result.select("doc_id"))

    empty_result = operators[added](df.limit(0))
    assert empty_result.schema == result.schema and empty_result.isEmpty()


@pytest.fixture(scope="module")
def many_chunks(spark):
    """Return the same rows as one multi-chunk partition and as partitions smaller than a chunk."""
    texts = [
        f"É Row {seed}: token = 'made-up-{seed}' {generate_text(seed, 1500)}"
        for seed in range(600)
    ]
    df = create_docs_df(spark, texts)
    assert sum(map(len, texts)) > 2.5 * runtime.CHUNK_BYTES
    return df.coalesce(1), df.repartition(8)


@pytest.mark.parametrize("added", ADDED_COLUMNS)
def test_results_are_independent_of_chunking(operators, many_chunks, added):
    comparison_column = (
        to_json(struct(added)) if added != "score" else F.round("score", 9)
    )
    coalesced_df, repartitioned_df = (
        operators[added](df).select("doc_id", comparison_column) for df in many_chunks
    )
    assert to_multiset(coalesced_df) == to_multiset(repartitioned_df)


def test_shingles_map_to_correct_documents_across_chunks(many_chunks):
    result = find_near_duplicates(many_chunks[0])
    assert to_multiset(result, "n_shingles", "kept") == {(1502, True): 600}
