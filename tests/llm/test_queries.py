"""Validate queries on the exported tables against SQL, reference libraries or held-out labels."""

import hashlib
import html
import re

import pytest

from tests.llm.corpus import collect_ordered_by_id, create_docs_df
from tests.llm.test_secret_scan import spans_by_plain_rules
from tests.llm.test_tokens import REFERENCE_SENTENCEPIECE, library_ids
from tests.support import assert_matches_sql, to_multiset, exports, run_sql
from tierload.llm import queries, queries_sql

DATA_DIR = exports("sf0.01")


def rows(statement):
    return run_sql(DATA_DIR, statement)[1]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_CLUSTERS),
        (queries.jaccard_classes, queries_sql.JACCARD_CLUSTERS),
        (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, query, statement):
    assert_matches_sql(query(spark, DATA_DIR), DATA_DIR, statement)


def test_page_texts_match_article_content(spark):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = rows("SELECT page_id, url, html FROM pages")
    expected = [
        (id_, url, extract_article(page), len(extract_article(page)))
        for id_, url, page in pages
    ]
    assert to_multiset(queries.page_texts(spark, DATA_DIR)) == to_multiset(expected)


def test_tokens_match_reference_tokenizers(spark):
    texts = rows("SELECT doc_id, text FROM documents")
    counts = [
        (id_, len(text.encode()), len(REFERENCE_SENTENCEPIECE.encode(text)))
        for id_, text in texts
    ]
    assert to_multiset(queries.token_counts(spark, DATA_DIR)) == to_multiset(
        (*row, row[2] > 4096) for row in counts
    )
    encoded = [(id_, library_ids(text), text) for id_, text in texts]
    assert to_multiset(queries.bpe_round_trip(spark, DATA_DIR)) == to_multiset(
        (id_, len(ids), digest(",".join(map(str, ids))), digest(text))
        for id_, ids, text in encoded
    )


def test_secret_findings_match_reference_rules(spark):
    def get_expected_findings(text):
        spans = spans_by_plain_rules(text, whole_matches=True)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return *counts, digest(serialized), serialized

    texts = rows("SELECT doc_id, text FROM documents")
    assert to_multiset(queries.secret_findings(spark, DATA_DIR)) == to_multiset(
        (id_, *get_expected_findings(t)) for id_, t in texts
    )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are synthetic.
    spans_by_text = {
        "é👩 Password: hunter2hunter2": "assign:3:27",
        f'token = "{"f" * 32}"': "assign:0:41,hex:9:41",
        f"token=short apikey=AKIA{'Z' * 12}": "assign:12:35,access:19:35",
        "secret=short": "",
        None: "",
    }
    create_docs_df(spark, list(spans_by_text)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_ordered_by_id(
        queries.secret_findings(spark, str(tmp_path)), "base_sha256", "spans"
    )
    assert actual == [(digest(spans), spans) for spans in spans_by_text.values()]


def test_flags_documents_containing_benchmark_items(spark):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [normalize(text) for (text,) in rows("SELECT text FROM benchmark")]
    texts = [
        (id_, normalize(text))
        for id_, text in rows("SELECT doc_id, text FROM documents")
    ]
    expected = [(id_, any(item in text for item in items)) for id_, text in texts]
    flagged_df = queries.benchmark_contamination(spark, DATA_DIR)
    assert to_multiset(flagged_df, "doc_id", "contaminated") == to_multiset(expected)


def test_language_accuracy_on_holdout_set(spark):
    labels = dict(rows("SELECT doc_id, lang FROM documents"))
    held_out = queries.document_languages(spark, DATA_DIR).filter("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )


def test_toxicity_recall_and_false_positives_on_holdout_set(spark):
    data_dir = exports("sf0.1")
    labels = dict(run_sql(data_dir, "SELECT doc_id, toxic FROM labels")[1])
    held_out = queries.toxicity_scores(spark, data_dir).filter("held_out").collect()
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
