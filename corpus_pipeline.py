"""Five-stage pipeline from raw documents to token ids, with Parquet output between stages.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All stages but the last return the columns of `docs`,
including any extra columns. Null or empty texts pass through every stage unchanged and produce no
tokens. Duplicate rows are reduced to one, and empty input produces empty output. Texts are never
truncated. Extra columns are preserved regardless of name, unless they collide with the three
columns added by the last stage, which overwrite them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tierload.functions.columns import column
from tierload.llm import bpe, secret_scan, toxicity
from tierload.llm.decontamination import drop_contaminated
from tierload.llm.near_duplicates import drop_near_duplicates
from tierload.llm.queries import BYTE_LEVEL_TOKENIZER
from tierload.llm.runtime import materialize_to_parquet
from tierload.llm.tokenizer_files import tokenizer_path
from tierload.operators.skew import repartition_for_parallelism
from tierload.plans.sandbox import export
from tierload.storage import Staging


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows it flags."""
    training_df = export(spark, sf_dir, "documents")
    labels_df = export(spark, sf_dir, "labels")
    return toxicity.drop_toxic(
        repartition_for_parallelism(docs),
        toxicity.train_toxicity_model(training_df, labels_df),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or reparameterised benchmark item."""
    return drop_contaminated(docs, export(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust `n_chars`, if present, by the change in text length."""
    model = secret_scan.train_secret_model(secret_scan.label_by_rules(docs))
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs, model)
    text_length = coalesce(length("text"), lit(0))
    length_offset_df = docs.withColumn("n_chars", col("n_chars") - text_length)
    redacted_df = secret_scan.redact_secrets(length_offset_df, model)
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the input text)."""
    retained_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("token_ids", "n_tokens", "round_trip")
    ]
    temp_names = [
        name if name == "text" else f"_{i}" for i, name in enumerate(retained_cols)
    ]
    renamed_df = docs.select(*map(column, retained_cols)).toDF(*temp_names)
    encoded_df = bpe.encode_texts(
        renamed_df, tokenizer_path(BYTE_LEVEL_TOKENIZER), decoded=True
    )
    return encoded_df.select(
        *(
            col(temp_name).alias(name)
            for temp_name, name in zip(temp_names, retained_cols)
        ),
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("secret_scan", mask_secrets),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and persist the final output in the shared directory."""
    docs = export(spark, sf_dir, "documents")
    *cleaning_stages, (final_stage_name, final_stage) = STAGES
    with Staging(spark) as staging:
        for _, stage in cleaning_stages:
            docs = staging.keep(stage(spark, docs, sf_dir))
        return materialize_to_parquet(
            final_stage(spark, docs, sf_dir), final_stage_name
        )
