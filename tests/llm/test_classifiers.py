"""Test the language and toxicity classifiers against held-out data and reference implementations."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_ordered_by_id,
    create_docs_df,
    generate_text,
    words,
)
from tests.support import to_multiset, create_df
from tierload.llm import language, toxicity
from tierload.llm.sampling import Sample, sample_labelled

# Synthetic languages, two of which share most of their syllables.
LANGUAGES = {
    "aa": "ba de fi go ku la me ni".split(),
    "bb": "ba de fi go ku lö mö sch".split(),
    "cc": "да же ли но ру та".split(),
}


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (3 * seed + i, generate_text(seed, 5 + seed % 60, syllables), lang)
        for i, (lang, syllables) in enumerate(LANGUAGES.items())
        for seed in range(150)
    ]
    edge_case_rows = [
        (900, None, "aa"),
        (901, "no label", None),
        (None, "no id", "zz"),
        (902, "1 2", "bb"),
    ]
    training_df = create_df(
        spark, f"{DOCS_SCHEMA}, lang string", rows + edge_case_rows + rows[:5]
    )
    return language.train_language_model(training_df)


def test_identifies_language_of_unseen_texts(spark, language_model):
    langs = [*LANGUAGES] * 40
    texts = [
        generate_text(1000 + seed, 20, LANGUAGES[lang])
        for seed, lang in enumerate(langs)
    ]
    result_df = language.identify_language(create_docs_df(spark, texts), language_model)
    assert collect_ordered_by_id(result_df, "lang_pred", "rejected") == [
        (lang, False) for lang in langs
    ]
    assert all(0.9 < score <= 1 for score in collect_ordered_by_id(result_df, "score"))


def test_marks_letterless_texts_undetermined_and_rejects_unknown_languages(
    spark, language_model
):
    texts = [None, "", "12 !? ²", "你好世界"]
    rows = collect_ordered_by_id(
        language.identify_language(create_docs_df(spark, texts), language_model),
        "*",
        "rejected",
    )
    assert [row[2:5] for row in rows[:3]] == [("und", 0.0, True)] * 3
    assert rows[3][2] in LANGUAGES and rows[3][4]


def test_language_prediction_does_not_truncate_long_texts(language_model):
    long_text = f"{generate_text(1, 20_000, LANGUAGES['aa'])} {generate_text(2, 200_000, LANGUAGES['cc'])}"
    short_text = generate_text(3, 9, LANGUAGES["bb"])
    langs, scores, _ = language_model.predict(pa.array([long_text, short_text]))
    assert langs.to_pylist() == ["cc", "bb"]
    assert scores[1] == pytest.approx(
        language_model.predict(pa.array([short_text]))[1][0]
    )


def test_supports_more_languages_than_embedding_dimensions(spark):
    alphabets = {
        f"l{n}": [chr(0x4E00 + 9 * n + offset) for offset in range(9)]
        for n in range(12)
    }
    langs = [*alphabets] * 20
    rows = [
        (n, generate_text(n, 10, alphabets[lang]), lang) for n, lang in enumerate(langs)
    ]
    model = language.train_language_model(
        create_df(spark, f"{DOCS_SCHEMA}, lang string", rows), dimensions=8
    )
    unseen_texts = pa.array(
        [generate_text(-1, 10, alphabet) for alphabet in alphabets.values()]
    )
    assert model.embeddings.shape[1] == 8 and model.predict(unseen_texts)[
        0
    ].to_pylist() == [*alphabets]


def test_ties_resolve_to_first_language(language_model):
    uniform_model = replace(language_model, output=0 * language_model.output)
    langs, scores, _ = uniform_model.predict(pa.array(["да же"]))
    assert langs.to_pylist() == ["aa"] and scores[0] == pytest.approx(1 / 3)


def reference_subword_buckets(text):
    """Yield the hash bucket of each character n-gram, padding words with boundary markers."""
    for word in "".join(
        char if char.isalpha() else " " for char in text.lower()
    ).split():
        code_points = [0, *map(ord, word), 0]
        for size in range(1, language.LONGEST_NGRAM + 1):
            for ngram in filter(
                any, zip(*(code_points[offset:] for offset in range(size)))
            ):
                hash_value = 1
                for code_point in ngram:
                    hash_value = ((hash_value ^ hash_value >> 15) + code_point) * int(
                        language.HASH_MULTIPLIER
                    )
                    hash_value %= 2**32
                yield max(hash_value >> (32 - language.BUCKET_BITS), 1)


def reference_softmax(logits):
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return np.array(exp_logits) / sum(exp_logits)


def test_language_predictions_match_reference_implementation(
    language_model, monkeypatch
):
    monkeypatch.setattr(language, "WINDOW_CHARS", 37)
    all_syllables = [
        syllable for syllables in LANGUAGES.values() for syllable in syllables
    ]
    model = language_model
    texts = [
        generate_text(seed, 1 + seed % 12, all_syllables) for seed in range(40)
    ] + ["A", "BA-de 7fi,GO", "你好"]
    langs, scores, _ = model.predict(pa.array(texts))
    for text, lang, score in zip(texts, langs.to_pylist(), scores):
        vectors = [
            model.embeddings[bucket] for bucket in reference_subword_buckets(text)
        ]
        mean_embedding = (
            sum(vectors) * model.sharpness / (len(vectors) + model.softness)
        )
        probabilities = reference_softmax(mean_embedding @ model.output)
        assert lang == model.languages[probabilities.argmax()]
        assert score == pytest.approx(probabilities.max(), abs=1e-5)


def test_embeddings_match_reference_sgd():
    examples = [
        (generate_text(n, 4, syllables), n % 3)
        for n, syllables in enumerate([*LANGUAGES.values()] * 2)
    ]
    bags = [
        (
            language._build_ngram_bag(language._encode_letters(pa.array([text]))[0]),
            label,
        )
        for text, label in examples
    ]
    embeddings, weights = language._fit_sgd(bags, 3, 3, np.random.default_rng(5))

    rng = np.random.default_rng(5)
    expected_embeddings = defaultdict(lambda: np.zeros(3))
    expected_weights = rng.normal(0, 3**-0.5, (3, 3))
    steps = [examples[i] for _ in range(20) for i in rng.permutation(len(examples))]
    for step, (text, label) in enumerate(steps):
        counts, learning_rate = Counter(
            reference_subword_buckets(text)
        ), 1 - step / len(steps)
        frequencies = {
            bucket: count / counts.total() for bucket, count in counts.items()
        }
        mean_embedding = sum(
            freq * expected_embeddings[bucket] for bucket, freq in frequencies.items()
        )
        error = reference_softmax(mean_embedding @ expected_weights) - np.eye(3)[label]
        update = (
            0.5
            * learning_rate
            * (expected_weights @ error)
            / sum(freq**2 for freq in frequencies.values())
        )
        for bucket, freq in frequencies.items():
            expected_embeddings[bucket] -= freq * update
        expected_weights -= 0.01 * learning_rate * np.outer(mean_embedding, error)
    assert weights == pytest.approx(expected_weights, abs=1e-4)
    assert embeddings[list(expected_embeddings)] == pytest.approx(
        np.array(list(expected_embeddings.values())), abs=1e-4
    )
    assert embeddings.any(axis=1).sum() == len(expected_embeddings)


def test_noisy_labels_do_not_consume_sample_budget(spark):
    label_expr = "IF(id % 4 = 0, string(id % 3), concat('junk', id)) AS label"
    input_df = spark.range(40_000).selectExpr("id", "'text' AS text", label_expr)
    sample = sample_labelled(
        input_df.drop("label"), input_df.drop("text"), max_rows=300, max_bytes=10**6
    )
    assert set(sample.labels) == {"0", "1", "2"} and 250 < len(sample.labels) <= 300


def test_models_train_on_empty_input(spark):
    empty_df = create_df(spark, f"{DOCS_SCHEMA}, lang string, toxic int", [])
    input_df = create_docs_df(spark, ["words"])
    result_df = language.identify_language(
        input_df, language.train_language_model(empty_df)
    )
    assert collect_ordered_by_id(result_df, "lang_pred") == ["und"]
    assert (
        toxicity.drop_toxic(
            input_df, toxicity.train_toxicity_model(empty_df, empty_df)
        ).count()
        == 1
    )


def remark(seed):
    """Return a synthetic (text, label) pair; toxic texts contain an abusive word or skip-gram."""
    rng, tokens = random.Random(seed), words(seed, 30)
    variant = seed % 6
    toxic_phrase = ["get", *tokens[:1] * rng.randrange(3), "lost"]
    inserted_tokens = [
        ["Blockhead!"],
        toxic_phrase,
        ["lost", *tokens[:5], "get"],
        [],
        [],
        [],
    ][variant]
    position = rng.randrange(len(tokens))
    return " ".join(tokens[:position] + inserted_tokens + tokens[position:]), int(
        variant < 2
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [(seed, *remark(seed)) for seed in range(900)] + [
        (900, None, 0),
        (901, "x", None),
    ]
    training_df = create_df(spark, f"{DOCS_SCHEMA}, toxic int", rows)
    return toxicity.train_toxicity_model(
        training_df, training_df.union(training_df.limit(9))
    )


def test_detects_toxic_words_and_skip_grams_in_unseen_texts(spark, toxicity_model):
    texts, labels = zip(*map(remark, range(1000, 1300)))
    scores = collect_ordered_by_id(
        toxicity.score_toxicity(create_docs_df(spark, texts), toxicity_model), "score"
    )
    assert sum((score >= 0.5) == label for score, label in zip(scores, labels)) >= 294
    assert len(toxicity_model.buckets) < 1000


def test_training_and_scoring_use_sublinear_term_frequency():
    texts = ["", "ab AB ab, cd", "cd"]
    examples = list(
        toxicity._iter_training_examples(
            Sample(pa.chunked_array([texts]), [0, 1, 0], {})
        )
    )
    assert sorted(examples[1][1]) == pytest.approx([*[0.25] * 7, 1, 1 + math.log(3)])
    weights = {bucket: 0.1 * i for i, bucket in enumerate(sorted(examples[1][0]))}
    model = toxicity.ToxicityModel(
        np.array([*weights]), np.array([*weights.values()]), -1.0
    )
    for score, (buckets, values, _) in zip(
        model.score(pa.array(texts)), examples, strict=True
    ):
        margin = (
            sum(weights[bucket] * value for bucket, value in zip(buckets, values)) - 1
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_learns_toxicity_from_word_repetition(spark):
    def make_text(seed):
        tokens = words(seed, 30) + ["donkey"] * (6 if seed % 2 else 1)
        return " ".join(random.Random(seed).sample(tokens, len(tokens)))

    training_df = create_df(
        spark,
        f"{DOCS_SCHEMA}, toxic int",
        [(n, make_text(n), n % 2) for n in range(300)],
    )
    model = toxicity.train_toxicity_model(training_df, training_df)
    scores = model.score(pa.array([make_text(seed) for seed in range(1000, 1100)]))
    assert (scores >= 0.5).tolist() == [False, True] * 50


def test_drops_only_toxic_rows_regardless_of_term_position(spark, toxicity_model):
    texts = [None, "", generate_text(5, 30), f"{'plain ' * 500_000} BLOCKHEAD"]
    input_df = create_docs_df(spark, texts).withColumn("score", lit("own"))
    clean_df = toxicity.drop_toxic(input_df, toxicity_model)
    assert to_multiset(clean_df) == to_multiset(
        (doc_id, text, "own") for doc_id, text in enumerate(texts[:3])
    )


def test_toxic_label_wins_conflicts_and_empty_texts_are_kept(spark):
    training_df = create_docs_df(spark, [generate_text(seed, 5) for seed in range(40)])
    label_rows = [(n, 0) for n in range(40)] + [(n, 1) for n in range(36)]
    labels_df = create_df(spark, "doc_id long, toxic int", label_rows)
    model = toxicity.train_toxicity_model(training_df, labels_df)
    assert model.score(pa.array([""]))[0] > 0.8
    assert collect_ordered_by_id(
        toxicity.drop_toxic(create_docs_df(spark, [None, "", "words"]), model), "doc_id"
    ) == [0, 1]


def test_weights_match_reference_ftrl():
    texts, labels = zip(*map(remark, range(24)))
    sample, (learning_rate, l1, l2) = Sample(
        pa.chunked_array([texts]), list(labels), {}
    ), (0.5, 0.05, 0.01)
    linear_acc = defaultdict(float)
    squared_grad_acc = defaultdict(float)

    def compute_weight(feature, reg_scale):
        reg_scale *= feature != "bias"
        thresholded = math.copysign(
            max(abs(linear_acc[feature]) - l1 * reg_scale, 0), linear_acc[feature]
        )
        return -thresholded / (
            (1 + math.sqrt(squared_grad_acc[feature])) / learning_rate + l2 * reg_scale
        )

    for epoch in range(1, 31):
        for *features, label in toxicity._iter_training_examples(sample):
            values = dict(zip(*(array.tolist() for array in features)), bias=1)
            weights = {feature: compute_weight(feature, epoch) for feature in values}
            error = (
                1 / (1 + math.exp(-sum(weights[key] * values[key] for key in values)))
                - label
            )
            for feature, value in values.items():
                prev_grad_norm = math.sqrt(squared_grad_acc[feature])
                squared_grad_acc[feature] += (error * value) ** 2
                sigma = (
                    math.sqrt(squared_grad_acc[feature]) - prev_grad_norm
                ) / learning_rate
                linear_acc[feature] += error * value - sigma * weights[feature]
    buckets, weights, bias = toxicity._fit_ftrl(sample, learning_rate, l1, l2)
    actual = defaultdict(float, zip(buckets, weights), bias=bias)
    assert [actual[key] for key in linear_acc] == pytest.approx(
        [compute_weight(key, 30) for key in linear_acc], abs=1e-3
    )


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [
        (n, "x" * (5000 if n % 50 == 1 else 10) + str(n), n % 100 == 0)
        for n in range(3000)
    ]
    input_df = create_df(spark, "id long, text string, label boolean", rows)

    def draw_sample(num_partitions):
        repartitioned_df = input_df.repartition(num_partitions)
        texts_df = repartitioned_df.select("id", "text")
        labels_df = repartitioned_df.select("id", "label")
        return sample_labelled(texts_df, labels_df, max_rows=100, max_bytes=2000)

    sample = draw_sample(1)
    multi_partition_sample = draw_sample(7)
    assert sample == multi_partition_sample and sample.population == {
        False: 2970,
        True: 30,
    }
    assert sample.labels.count(True) == 30 and sample.labels.count(False) == 50
    assert sum(map(len, sample.texts.to_pylist())) <= 2000
