"""Tests for language identification, language model scoring and URL classification."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, regexp_extract

from playtally.llm.arrays import mix64
from playtally.llm.language_id import LanguageIdentifier
from playtally.llm.language_model import TokenizedCorpus, LanguageModel
from playtally.llm.queries import URL_RULES
from playtally.llm.sampling import balanced_sample
from playtally.llm.subword_model import BUCKET_BITS, Subwords
from playtally.llm.token_blocks import word_shapes
from playtally.llm.url_filter import UrlClassifier
from playtally.llm.url_labels import generate_seed_labels
from playtally.llm.url_model import (
    NUM_BUCKETS,
    L2_PENALTIES,
    SEED,
    NgramFeatures,
    fit_with_cross_validation,
)
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    Document,
    collect_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df


def test_balanced_sample_is_bounded_and_keeps_rare_labels(spark):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id > 99 THEN 'usual' END AS label"
    )
    counts = collect_multiset(balanced_sample(df, 100), "label")
    assert (
        counts.keys() == {("rare",), ("usual",)}
        and counts["rare",] == 5
        and 25 < counts.total() <= 100
    )


def test_balanced_sample_covers_all_labels_and_ignores_duplicates(spark):
    many_labels_df = spark.range(5000).selectExpr("id", "id % 50 AS label")
    assert len(collect_multiset(balanced_sample(many_labels_df, 50), "label")) == 50
    assert (
        balanced_sample(
            spark.range(50_000).selectExpr("least(id, 29) AS id", "0 AS label"), 100
        ).count()
        == 30
    )


def reference_subwords(text: str | None) -> list[int]:
    buckets = []
    for word in (
        word
        for word in re.findall(r"[A-Za-z\x80-\U0010FFFF]+", text or "")
        if any(map(str.isalpha, word))
    ):
        code_points = list(map(ord, f"<{word.lower()}>"))
        for start, first in enumerate(code_points):
            ngram_hash = first * 0x9E3779B1 % 2**32
            for code_point in code_points[start + 1 : start + 4]:
                ngram_hash = (
                    (ngram_hash ^ ngram_hash >> 15 ^ code_point) * 0x9E3779B1 % 2**32
                )
                buckets.append(ngram_hash >> (32 - BUCKET_BITS))
    return buckets


def test_language_predictions_match_reference_implementation(awkward):
    identifier = LanguageIdentifier.fit(awkward)
    model = identifier.model
    for text, actual in awkward.select("text", identifier.prediction()).collect():
        buckets, expected = reference_subwords(text), ("und", 0, True)
        assert dict(
            zip(*Subwords.of(pa.array([text], pa.string())).histogram())
        ) == Counter(buckets)
        if buckets:
            mean_embedding = sum(
                model.embeddings[bucket].astype(float) for bucket in buckets
            ) / len(buckets)
            scale = model.sharpness * len(buckets) / (len(buckets) + model.doubt)
            exp_logits = [
                math.exp(scale * logit)
                for logit in mean_embedding @ model.weights + model.biases
            ]
            score, language = max(
                zip(
                    (value / sum(exp_logits) for value in exp_logits),
                    identifier.languages,
                )
            )
            expected = (language, pytest.approx(score, abs=1e-5), score < 0.5)
        assert tuple(actual) == expected


def test_identifier_learns_language_dominated_by_letterless_and_duplicate_rows(spark):
    languages = ["aa"] * 600 + ["bb"] * 30
    clean_df = documents(
        spark,
        [
            Document(n, generate_text(n, 30, lang), lang)
            for n, lang in enumerate(languages)
        ],
    )
    noise_expr = f"CASE id % 3 WHEN 1 THEN string(id) WHEN 2 THEN '{generate_text(600, 30, 'bb')}' END AS text"
    noise_df = spark.range(200_000).selectExpr(
        "id + 1000 AS doc_id", noise_expr, "'bb' AS lang"
    )
    prediction = LanguageIdentifier.fit(
        clean_df.unionByName(noise_df, allowMissingColumns=True)
    ).prediction()
    actual = collect_multiset(
        clean_df.select("lang", prediction["lang_pred"], prediction["rejected"])
    )
    assert actual == {("aa", "aa", False): 600, ("bb", "bb", False): 30}


def test_identifier_accepts_known_languages_and_rejects_other_text(spark, awkward):
    identifier = LanguageIdentifier.fit(awkward)
    unseen = [
        Document(n, generate_text(5000 + n, 8, lang).title(), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 10)
    ]
    unseen += [
        Document(30, "совсем другой язык и другие буквы"),
        Document(31, "完全不同的语言，别的文字"),
    ]
    unseen += [
        Document(32 + n, text) for n, text in enumerate([None, "", "12 + 3 — ½ 😀"])
    ]
    predictions = [
        row[0]
        for row in documents(spark, unseen)
        .orderBy("doc_id")
        .select(identifier.prediction())
        .collect()
    ]
    assert [(row.lang_pred, row.rejected) for row in predictions[:30]] == [
        (doc.lang, False) for doc in unseen[:30]
    ]
    assert all(
        row.lang_pred in identifier.languages and row.rejected
        for row in predictions[30:32]
    )
    assert list(map(tuple, predictions[32:])) == [("und", 0, True)] * 3
    assert all(0 <= row.score <= 1 for row in predictions)

    accepted_df = identifier.accepted(awkward)
    assert accepted_df.dtypes == awkward.dtypes
    dropped = Counter(EDGE_CASE_DOCS) - collect_multiset(accepted_df, *Document._fields)
    assert {1, 2, 3, 4} <= {row[0] for row in dropped} <= set(range(1, 9))


def test_identifier_accepts_small_corpus_of_short_documents(spark):
    texts_by_lang = {
        "en": [
            "hello world",
            "The cat sat on a mat.",
            "quick brown fox",
            "It rains today",
            "why not",
            "Jump up!",
        ],
        "de": [
            "Guten Morgen",
            "Das ist ein Hund.",
            "zwölf Boxkämpfer",
            "Es regnet",
            "warum nicht",
        ],
        "fr": ["Où est la gare ?"],
    }
    df = documents(
        spark,
        [
            Document(None, text, lang)
            for lang, texts in texts_by_lang.items()
            for text in texts
        ],
    )
    assert LanguageIdentifier.fit(df).accepted(df).count() == 12


def test_untrained_identifier_rejects_only_texts_without_letters(spark, empty):
    identifier = LanguageIdentifier.fit(empty)
    df = documents(spark, [Document(1, "some words"), Document(2, "?")])
    assert collect_multiset(df.select(identifier.prediction())) == Counter(
        [(("und", 0, False),), (("und", 0, True),)]
    )
    assert identifier.accepted(empty).collect() == []


@pytest.mark.parametrize("training", ["awkward", "empty"])
def test_identifier_save_and_load_preserves_predictions(
    spark, awkward, training, request, tmp_path
):
    identifier = replace(
        LanguageIdentifier.fit(request.getfixturevalue(training)), min_score=0.99
    )
    identifier.save(spark, f"{tmp_path}/model")
    loaded = LanguageIdentifier.load(spark, f"{tmp_path}/model")
    assert loaded.min_score == 0.99
    assert collect_multiset(awkward.select(loaded.prediction())) == collect_multiset(
        awkward.select(identifier.prediction())
    )


def test_language_model_scores_match_reference_and_beat_unigram_baseline(
    spark, awkward, tmp_path
):
    held_out_ids = set(range(150, 165)) | {7}
    corpus = TokenizedCorpus.encode(awkward, col("doc_id").isin(held_out_ids))
    model = LanguageModel.fit(corpus)
    counts = Counter(
        token
        for doc in EDGE_CASE_DOCS
        if doc.doc_id not in held_out_ids
        for token in [*words(doc.text), ""]
    )
    vocabulary = sorted(
        {token for doc in EDGE_CASE_DOCS for token in words(doc.text)} | {""}
    )
    token_shapes = dict(zip(vocabulary, word_shapes(pa.array(vocabulary)).to_pylist()))
    shape_totals = Counter({shape: 1 for token, shape in token_shapes.items() if token})
    total = counts.total()
    for token, count in counts.items():
        shape_totals[token_shapes[token]] += count + 1

    def compute_expected_row(document: Document) -> tuple:
        tokens = [*words(document.text), ""]
        state_probs = model.chain.start
        score = 0.0
        for token in tokens:
            state_probs = (
                state_probs
                * model.chain.emission[token_shapes[token]]
                * (counts[token] + 1)
                / shape_totals[token_shapes[token]]
            )
            score = score + math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.chain.transition
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        return (
            document.doc_id,
            document.doc_id in held_out_ids,
            len(tokens),
            num_known,
            total,
            base_score,
            score,
        )

    def sort_key(row: tuple) -> tuple:
        return str(row[0]), row[-1]

    actual = sorted(model.score(corpus).collect(), key=sort_key)
    model.save(str(tmp_path))
    assert (
        sorted(
            LanguageModel.load(spark, str(tmp_path)).score(corpus).collect(),
            key=sort_key,
        )
        == actual
    )
    assert len(model.history) == 6 and (np.diff(model.history) > 0).all()
    expected = sorted(map(compute_expected_row, EDGE_CASE_DOCS), key=sort_key)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.array([row[5:] for row in actual]) == pytest.approx(
        np.array([row[5:] for row in expected])
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_language_model_fitted_on_empty_corpus_can_score(spark, empty):
    empty_corpus = TokenizedCorpus.encode(empty)
    model = LanguageModel.fit(empty_corpus, passes=1)
    assert model.score(empty_corpus).collect() == []
    (row,) = model.score(
        TokenizedCorpus.encode(documents(spark, [Document(1, "two words")]))
    ).collect()
    assert tuple(row)[:6] == (1, False, 3, 0, 0, 0) and -20 < row.score < 0


def test_longest_matching_url_rule_takes_precedence(spark):
    cases = {
        "https://Shop.COM/a?b#c": ("shop.com", "/a", "com/", "allow"),
        "http://example.com/en/x": ("example.com", "/en/x", "example.com/en/", "block"),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "x://É.net/fr/\n://y#z": ("É.net", "/fr/\n://y", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "://net/es/" + "é" * 50_000: ("net", "/es/" + "é" * 50_000, "net/es/", "block"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string", [(None, url) for url in cases] * 2)
    )
    untrained = UrlClassifier.fit(create_df(spark, "url string, verdict string", []))
    actual = collect_multiset(
        untrained.judge(pages_df, URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        "label",
    )
    assert actual == Counter(
        {(url, *expected, "theirs"): 2 for url, expected in cases.items()}
    )


def test_url_classifier_labels_unseen_urls_correctly(spark):
    # These are synthetic sites created for this test.
    templates = {
        "http://{}-casino.example/win/{}": "block",
        "http://{}.example/cheap-pills/{}": "block",
        "http://{}-library.example/read/{}": "allow",
        "http://{}.example/articles/{}": "allow",
    }
    urls = [
        (template.format(*generate_text(n, 2).split()), verdict)
        for n in range(40)
        for template, verdict in templates.items()
    ]
    train_df = create_df(
        spark,
        "url string, verdict string",
        [*urls[:100], (None, "allow"), ("http://a/", None)],
    )
    classifier = UrlClassifier.fit(with_conflicting_columns(train_df))
    held_out_df = with_conflicting_columns(
        create_df(spark, "url string, truth string", [*urls[100:], (None, "allow")])
    )
    assert all(
        truth == verdict
        for truth, verdict in collect_multiset(
            classifier.judge(held_out_df), "truth", "verdict"
        )
    )
    assert classifier.judge(held_out_df.limit(0)).collect() == []


@pytest.fixture(scope="module")
def starter(spark) -> UrlClassifier:
    return UrlClassifier.fit(generate_seed_labels(spark))


def test_seed_classifier_has_high_precision_and_recall_on_held_out_hosts(
    spark, starter
):
    site = regexp_extract("url", r"([^./]+)\.example", 1).alias("site")
    held_out_df = (
        generate_seed_labels(spark, seed=1)
        .withColumnRenamed("verdict", "truth")
        .select("*", site)
    )
    held_out_df = held_out_df.join(
        generate_seed_labels(spark).select(site), "site", "left_anti"
    )
    counts = collect_multiset(starter.judge(held_out_df), "truth", "verdict")
    true_positives = counts["block", "block"]
    assert (
        true_positives > 500
        and true_positives
        / (true_positives + max(counts["allow", "block"], counts["block", "allow"]))
        >= 0.9
    )


def test_seed_classifier_learns_topics_rather_than_sites(spark, starter):
    # These are synthetic sites created for this test.
    blocked = [
        "www.casino-jackpot",
        "cheap-viagra",
        "porn",
        "warez",
        "luckypoker777",
        "m.torrents4u",
    ]
    allowed = [
        "blog.quilting",
        "m.tramways",
        "www.county-library",
        "cheap-flights",
        "beekeepers",
        "kindergarten",
    ]
    rows = [
        (f"https://{site}.example.org/de/2.html", site in blocked)
        for site in [*blocked, *allowed]
    ]
    classified_df = starter.judge(create_df(spark, "url string, is_spam boolean", rows))
    assert collect_multiset(classified_df, "is_spam", "verdict") == {
        (True, "block"): 6,
        (False, "allow"): 6,
    }


def test_block_probabilities_match_reference_implementation(spark, starter):
    def hash_to_bucket(ngram: str) -> int:
        ngram_hash = SEED
        for character in ngram:
            ngram_hash = int(
                mix64(np.array([(ngram_hash + ord(character)) % 2**64], np.uint64))[0]
            )
        return ngram_hash % NUM_BUCKETS

    urls = [
        None,
        "://",
        "http://É.casino.example/😀/aaaaaaa?q",
        "https://www.books.example.org/en/poker-1.html",
    ] * 2
    for row in starter.judge(
        create_df(spark, "url string", [(url,) for url in urls]).coalesce(1)
    ).collect():
        anchored_parts = f"^{row.host}$", f"^{row.path}$"
        ngrams = [
            text[start : start + n]
            for text in anchored_parts
            for n in (3, 4, 5)
            for start in range(len(text) - n + 1)
        ]
        logit = sum(
            float(starter.weights[bucket])
            for bucket in {0, *map(hash_to_bucket, ngrams)}
        )
        assert row.block_probability == pytest.approx(1 / (1 + math.exp(-logit)))


def test_cross_validation_selects_stronger_penalty_for_random_labels(starter):
    hosts = pa.array([generate_text(i, 3) for i in range(300)])
    rng = np.random.default_rng(0)
    _, penalty = fit_with_cross_validation(
        NgramFeatures.of(hosts, hosts), rng.integers(2, size=300), np.arange(300) % 3
    )
    assert penalty == max(L2_PENALTIES) > starter.penalty
