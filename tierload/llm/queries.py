"""Queries that run each corpus operator on a directory of Parquet exports, with per-row results."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
    when,
)

from tierload.llm import (
    bpe,
    decontamination,
    language,
    secret_scan,
    top_k,
    toxicity,
    warc,
)
from tierload.llm.html_text import extract_main_text
from tierload.llm.jaccard_join import jaccard_join
from tierload.llm.near_duplicates import find_near_duplicates
from tierload.llm.prefix_trie import Trie
from tierload.llm.runtime import (
    map_batches,
    new_staging_path,
    use_small_batches,
    materialize_to_parquet,
)
from tierload.llm.token_alignment import (
    COUNT_COLUMNS,
    align_tokens,
    count_links,
    score_links,
)
from tierload.llm.token_counts import count_tokens
from tierload.llm.tokenizer_files import tokenizer_path
from tierload.operators.skew import repartition_for_parallelism
from tierload.plans.sandbox import export

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

# Width of the ranges in which a node's ids are serialised, and number of digests per output batch.
IDS_PER_RANGE = 1 << 16
DIGESTS_PER_BATCH = 10_000


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at a similarity threshold of 0.85."""
    return find_near_duplicates(_documents(spark, data_dir), similarity=0.85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_for_parallelism(export(spark, data_dir, "pages"))
    texts = extract_main_text(pages, keep=["page_id", "url"])
    return texts.withColumn("n_chars", length("text").cast("long"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the context window."""
    tokenizer = tokenizer_path(SENTENCEPIECE_TOKENIZER_FILE)
    counts = count_tokens(_documents(spark, data_dir), tokenizer, keep=["doc_id"])
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = _in_fold(2, of=4)
    model = language.train_language_model(
        export(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language.identify_language(
        _documents(spark, data_dir), model, keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    docs = export(spark, data_dir, "documents")
    benchmark = export(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the decoded text."""
    tokenizer = tokenizer_path(BYTE_LEVEL_TOKENIZER)
    encoded = bpe.encode_texts(
        _documents(spark, data_dir), tokenizer, keep=["doc_id"], decoded=True
    )
    ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by rule, a digest of full rule matches, and all spans."""
    docs = _documents(spark, data_dir)
    model = secret_scan.train_secret_model(secret_scan.label_by_rules(docs))
    rule_findings = F.filter(
        "findings", lambda finding: finding["kind"] != secret_scan.MODEL_KIND
    )

    def count_findings(kind: str) -> Column:
        return size(F.filter("findings", lambda finding: finding["kind"] == kind)).cast(
            "long"
        )

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x.kind, x.match_start, x.end)
        )
        return array_join(spans, ",")

    return secret_scan.scan_secrets(docs, model, keep=["doc_id"]).select(
        "doc_id",
        *(count_findings(kind).alias(f"n_{kind}") for kind, _, _ in secret_scan.RULES),
        sha2(format_spans(rule_findings), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    held_out = _in_fold(0, of=5)
    labels = export(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity_model(export(spark, data_dir, "documents"), labels)
    scored = toxicity.score_toxicity(
        _documents(spark, data_dir), model, keep=["doc_id"]
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read them back."""
    archive_dir = new_staging_path(spark, "archives")
    warc.write_warc(
        repartition_for_parallelism(export(spark, data_dir, "pages")), archive_dir
    )
    records = materialize_to_parquet(
        warc.read_records(spark, archive_dir, payloads=False), "records"
    )

    def extract_page_id(metadata_column: str) -> Column:
        return col(f"{metadata_column}.headers")[warc.PAGE_ID_FIELD].cast("long")

    return warc.assemble_captures(records).select(
        extract_page_id("metadata").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("original.metadata").alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding."""
    vector = top_k.quantise(col("embedding"), 1024).alias("vector")
    vectors = export(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.search_top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, 10)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    tokenizers = map(
        tokenizer_path, (BYTE_LEVEL_TOKENIZER, SENTENCEPIECE_TOKENIZER_FILE)
    )
    aligned = align_tokens(
        _documents(spark, data_dir),
        *tokenizers,
        keep=["doc_id"],
        forms=["notation", "links"],
    )
    digest = when(col("n_groups") > 0, sha2("notation", 256)).otherwise("")
    aligned = aligned.select(
        "doc_id", *COUNT_COLUMNS, digest.alias("groups_sha256"), "links"
    )
    with use_small_batches(spark):
        aligned = materialize_to_parquet(aligned, "alignments")
    scored = score_links(aligned, count_links(aligned))
    return scored.select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using the exact Jaccard join at a similarity threshold of 0.8."""
    return jaccard_join(_documents(spark, data_dir))


def trie_report(trie: Trie) -> DataFrame:
    """Return each trie node with a digest of the conversations ending there. Requires integer ids."""
    leaf_digest = when(col("n_children") == 0, sha2(col("conv_id").cast("string"), 256))
    singleton_nodes = trie.nodes.filter("n_convs = 1").withColumn(
        "ends_sha256", leaf_digest
    )
    shared_nodes = trie.nodes.filter("n_convs > 1").join(
        _member_digests(trie.ends), ["conv_id", "depth"], "left"
    )
    nodes = singleton_nodes.unionByName(shared_nodes).withColumnRenamed(
        "saved_chars", "saved_tokens"
    )
    return nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _member_digests(ends: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each node's sorted, comma-separated member ids.

    SHA-256 cannot be parallelised, so the ids are sorted and serialised in parallel by range, and
    only the resulting strings are hashed sequentially.
    """

    def hash_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, ranges in itertools.groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256()
            for index, (*_, ids) in enumerate(ranges):
                digest.update((f",{ids}" if index else ids).encode())
            yield *node, digest.hexdigest()

    def batch_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        digests = hash_nodes(batches)
        while chunk := list(itertools.islice(digests, DIGESTS_PER_BATCH)):
            yield list(zip(*chunk))

    ids = array_join(array_sort(collect_list("member")).cast("array<string>"), ",")
    id_range = expr(f"member div {IDS_PER_RANGE}").alias("range")
    ranges = ends.groupBy("conv_id", "depth", id_range).agg(ids.alias("ids"))
    sorted_ranges = ranges.repartition("conv_id", "depth").sortWithinPartitions(
        *ranges.columns[:3]
    )
    return map_batches(
        sorted_ranges, "conv_id long, depth long, ends_sha256 string", batch_digests
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(export(spark, data_dir, "documents"))


def _in_fold(fold: int, *, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
