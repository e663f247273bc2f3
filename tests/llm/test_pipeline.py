"""Tests for the corpus pipeline. The toxic text and the credential are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import generate_text
from tests.support import to_multiset, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(1, 30)
CLEAN_TEXTS = [None, "", generate_text(2, 80), "plain " * 100_000]


def length(text):
    return None if text is None else len(text)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_TEXTS,
        f"{CLEAN_TEXTS[2]} more",
        f"{generate_text(3, 40)} {BENCHMARK_ITEM}",
        "my password = hunter2hunter2 is here",
        *(f"{generate_text(n, 20)}{' blockhead' * (n % 2)}" for n in range(7, 207)),
    ]
    column_names = "score", "id", "kept", "masked", "decoded", "n_tokens"
    conflicting_columns = {name: lit("own") for name in column_names}
    rows = [(n, text, None, None, length(text)) for n, text in enumerate(texts)]
    tables = {
        "documents": create_df(spark, DOCUMENTS_SCHEMA, rows + rows[2:3]).withColumns(
            conflicting_columns
        ),
        "labels": create_df(
            spark, "doc_id long, toxic int", [(n, n % 2) for n in range(7, 150)]
        ),
        "benchmark": create_df(
            spark, "item_id long, text string", [(0, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert to_multiset(result, "doc_id") == to_multiset(
        (n,) for n in [0, 1, 2, 3, 6, *range(8, 207, 2)]
    )
    texts = [*CLEAN_TEXTS, "my password = [SECRET] is here"]
    expected = [(text, length(text), bool(text)) for text in texts]
    actual_df = result.filter("doc_id < 7").select(
        "text", "n_chars", col("n_tokens") > 0
    )
    assert to_multiset(actual_df) == to_multiset(expected)
    assert set(to_multiset(result, "score", "id", "kept", "masked", "decoded")) == {
        ("own",) * 5
    }
    assert result.filter("NOT round_trip").isEmpty()


def test_stages_handle_empty_input_and_preserve_schema(spark, data_dir):
    empty_df = create_df(spark, DOCUMENTS_SCHEMA, []).drop("n_chars")
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, empty_df, data_dir)
        is_last = stage is corpus_pipeline.tokenise
        assert result.isEmpty() and (is_last or result.dtypes == empty_df.dtypes)
