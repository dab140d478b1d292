"""Tests for quality filtering with line rules and the co-trained classifier. All texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_words,
    get_physical_plan,
    generate_prose,
    run_sql,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows
from weekahead.llm import quality_rules, queries, queries_sql
from weekahead.llm.calibration import Calibration
from weekahead.llm.cotraining import CoTrainingConfig, QualityModel, classify_quality
from weekahead.llm.quality_rules import clean_documents, evaluate_documents
from weekahead.llm.quality_views import describe, to_feature_matrix
from weekahead.llm.staging import stage
from weekahead.sources.tables import create_small_dataframe

ARTICLE = generate_prose(random.Random(0), 12)
LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_words(rng, rng.randint(40, 150))
    return rng.choice(
        [
            " | ".join(words),
            " ".join(word + rng.choice("#$%&") * 3 for word in words),
            "!! ".join(words).upper(),
            " ".join(word for word in words[:9] for _ in range(12)),
        ]
    )


def verdict_by_hand(text: str | None) -> tuple:
    def fails_rules(line: str) -> bool:
        n_words = len(words_of(line))
        n_separators = len(re.findall(quality_rules.SEPARATOR, line, re.ASCII))
        n_symbols = len(re.findall(quality_rules.SYMBOL + "|[!?]{2,}", line))
        is_menu_item = (
            re.sub(r"^[\W_]+|[\W_]+$", "", line).lower() in quality_rules.MENU_ITEMS
        )
        is_boilerplate = n_words <= 40 and any(
            phrase in line.lower() for phrase in quality_rules.BOILERPLATE
        )
        is_sentence = n_words >= 3 * n_symbols and re.search(
            quality_rules.SENTENCE_END, line, re.ASCII
        )
        return n_words > 0 and (
            is_menu_item
            or (n_separators >= 2 and n_words < 6 * n_separators)
            or is_boilerplate
            or not is_sentence
        )

    words = words_of(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    nonblank_lines = [line for line in lines if words_of(line)]
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_chars = len("".join(words))
    removed_chars = sum(
        len("".join(words_of(line))) for line in filter(fails_rules, lines)
    )
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    metrics = (
        len(words),
        n_chars,
        sum(map("".join(words).count, "#*$%&|<>")),
        len(nonblank_lines) - len(set(nonblank_lines)),
        n_repeated,
    )
    clean_text = "\n".join(line for line in lines if not fails_rules(line))
    return (
        *metrics,
        base_failed,
        not base_failed and 2 * removed_chars <= n_chars,
        sum(map(fails_rules, lines)),
        removed_chars,
        clean_text,
    )


def test_rule_results_match_reference_implementation(spark):
    rng = random.Random(4)
    russian_text = (
        " ".join(f"слово{letter}" for letter in "абвгдежзиклмнопрстуфхцчш") + " print."
    )
    fixed_lines = ["» Print «", "", " ", "We use cookies.", russian_text]
    lines = [
        *fixed_lines,
        *(generate_prose(rng, 3) for _ in range(25)),
        *(generate_low_quality_text(rng)[:150] for _ in range(12)),
    ]
    texts = [
        russian_text,
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(200)),
    ]
    rows = collect_by_doc_id(
        evaluate_documents(documents(spark, texts)).drop("failed_rules")
    )
    assert [rows[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(verdict_by_hand, texts)
    )
    assert rows[0].kept and 50 < sum(row.kept for row in rows.values()) < 180


def test_text_metrics_match_reference_sql(spark, data_dir):
    rng = random.Random(1)
    repetitive_texts = [
        "a " * 8,
        "a " * 9,
        "x\n\n \n \nx\nx \nx\r\nx",
        f"{ARTICLE}\n{ARTICLE[:150]}",
        generate_prose(rng, 3000),
    ]
    random_repeats = [" ".join(rng.choices("ab", k=40)) for _ in range(30)]
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            *random_repeats,
            *(generate_low_quality_text(rng) for _ in range(20)),
        ],
    )
    expected = run_sql(queries_sql.TEXT_MEASURES, documents=docs)
    result_df = queries.line_quality(
        spark, data_dir(documents=with_conflicting_columns(docs))
    )
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert result_df.where("kept AND base_failed").isEmpty()
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow", "Pandas")
    )


def test_removes_failing_lines_and_rejects_documents_over_removal_threshold(spark):
    rule_by_line = {
        "Home | News | Sport | Weather": "navigation",
        "» Back to top": "navigation",
        "© Example Ltd. All Rights Reserved.": "boilerplate",
        "photo of a harbour": "punctuation",
        "WIN!! BIG!! $$$ now.": "punctuation",
    }
    texts = [f"{line}\n{ARTICLE}" for line in rule_by_line] + [
        ARTICLE + "\n" + " | ".join(map(str, range(300))),
        ARTICLE,
    ]
    rows = collect_by_doc_id(evaluate_documents(documents(spark, texts)))
    for doc_id, (line, rule) in enumerate(rule_by_line.items()):
        assert rows[doc_id][-5:] == (
            True,
            1,
            len(line.replace(" ", "")),
            [rule],
            ARTICLE,
        )
    assert (rows[5].base_failed, rows[5].kept) == (False, False)
    assert rows[6][-5:] == (True, 0, 0, [], ARTICLE)


def test_cleaning_preserves_columns_with_null_and_duplicate_ids(spark):
    docs = with_conflicting_columns(
        documents(spark, [f"Menu\n{ARTICLE}", ARTICLE, ARTICLE, None], [None, 1, 1, 2])
    )
    cleaned_df = clean_documents(docs)
    assert [row.text for row in cleaned_df.collect()] == [ARTICLE] * 3
    assert_columns_preserved(cleaned_df, docs)
    assert clean_documents(docs.limit(0)).collect() == []


@pytest.fixture(scope="module")
def mixed_corpus(spark):
    """Return prose and low-quality documents, mostly from different sources, and their quality labels."""
    rng = random.Random(2)
    quality = [int(rng.random() < 0.7) for _ in range(900)]
    texts = [
        (
            generate_prose(rng, rng.randint(4, 20))
            if label
            else generate_low_quality_text(rng)
        )
        for label in quality
    ]
    sources = [
        f"{label != (rng.random() < 0.01)} {rng.randrange(2)}" for label in quality
    ]
    edge_cases = [*EDGE_CASE_TEXTS, generate_prose(rng, 5000)]
    return (
        documents(
            spark, texts + edge_cases, sources=sources + [None] * len(edge_cases)
        ),
        quality,
    )


def test_classifier_generalizes_from_few_labels(spark, data_dir, mixed_corpus):
    docs, quality = mixed_corpus
    labels = create_small_dataframe(
        spark,
        [*enumerate(quality[:150]), (0, quality[0]), (200, None), (None, 1)],
        LABELS_SCHEMA,
    )
    rows = collect_by_doc_id(
        queries.quality_scores(
            spark, data_dir(documents=with_conflicting_columns(docs), labels=labels)
        )
    )
    assert len(rows) == len(quality) + len(EDGE_CASE_TEXTS) + 1 and all(
        0 <= row.score <= 1 for row in rows.values()
    )
    for score_column in ("score", "content_score", "page_score"):
        assert (
            sum(
                (rows[doc_id][score_column] >= 0.5) == quality[doc_id]
                for doc_id in range(150, 900)
            )
            > 0.95 * 750
        )
    assert [rows[900 + offset].score for offset in range(3)] == [0, 0, 0]


def test_each_view_trains_on_pseudo_labels_from_the_other(spark, mixed_corpus):
    docs, quality = mixed_corpus
    features_df = stage(describe(docs))
    labels = create_small_dataframe(
        spark, list(enumerate(quality[:150])), LABELS_SCHEMA
    )
    baseline, cotrained = (
        QualityModel.fit(features_df, labels, CoTrainingConfig(exchanges=n_rounds))
        for n_rounds in (0, 1)
    )
    for name, view in cotrained.views.items():
        assert baseline.views[name].pseudo_labels == 0 and view.pseudo_labels > 300
        assert (view.weights != baseline.views[name].weights).any()


def test_views_use_disjoint_inputs(spark):
    rows = [
        (text, source, url)
        for text in (ARTICLE, "a|b")
        for source in ("x", "y")
        for url in ("http://a.org", "?:")
    ]
    schema = "doc_id long, text string, source string, url string"
    docs = create_small_dataframe(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    feature_rows = describe(docs).sort("doc_id").collect()
    assert [row.page for row in feature_rows[:4]] == [
        row.page for row in feature_rows[4:]
    ]
    assert (
        len({row.page for row in feature_rows}) == 4
        and len({row.content for row in feature_rows}) == 2
    )


def test_predictive_metadata_improves_content_view_and_matches_numpy_reference(spark):
    rng = random.Random(5)
    quality = np.array([i % 2 for i in range(3000)])
    vocabulary = [f"w{i}" for i in range(100)]
    word_weights = [[1 + (i % 2 == label) for i in range(100)] for label in (0, 1)]
    texts = [
        " ".join(rng.choices(vocabulary, word_weights[label], k=30))
        for label in quality
    ]
    features_df = stage(
        describe(
            documents(
                spark, texts, sources=[f"site {label}" for label in quality]
            ).drop("n_chars")
        )
    )
    config = CoTrainingConfig(exchanges=2, pseudo_weight=30, calibrate_every=2)
    # Conflicting labels for the same id resolve to 0.
    labels = create_small_dataframe(
        spark, [*enumerate(quality[:80].tolist()), (0, 1), (2, 1)], LABELS_SCHEMA
    )
    scores = (
        QualityModel.fit(features_df, labels, config)
        .score(features_df)
        .toArrow()
        .sort_by("doc_id")
    )

    calibration_expr = "doc_id < 80 AND pmod(xxhash64(doc_id), 2) = 0 AS aside"
    table = features_df.selectExpr("*", calibration_expr).toArrow().sort_by("doc_id")
    is_calibration = table["aside"].to_numpy()
    is_unlabelled = np.arange(3000) >= 80
    probs = {view: np.full(3000, 0.5) for view in ("content", "page")}
    accuracies = []
    for _ in range(3):
        teacher_probs, margins = dict(zip(reversed(probs), probs.values())), {}
        for view in probs:
            is_pseudo_labelled = is_unlabelled & (
                np.abs(teacher_probs[view] - 0.5) >= 0.45
            )
            is_train = ~is_unlabelled & ~is_calibration
            sample_weights = is_train + is_pseudo_labelled * min(
                30 * is_train.sum() / max(is_pseudo_labelled.sum(), 1), 1
            )
            features = to_feature_matrix(table, view) / 255
            targets = np.where(
                is_train, 2 * quality - 1, np.sign(teacher_probs[view] - 0.5)
            )
            regularized_gram = (
                features.T * sample_weights @ features
                + config.penalty * np.eye(features.shape[1])
            )
            margins[view] = features @ np.linalg.solve(
                regularized_gram, features.T * sample_weights @ targets
            )
            probs[view] = Calibration((0, 0)).refit(
                [margins[view][is_calibration]], quality[is_calibration]
            )([margins[view]])
        accuracies.append(np.mean((probs["content"] >= 0.5) == quality))
    combined_calibration = Calibration((0, 0, 0)).refit(
        [margin[is_calibration] for margin in margins.values()], quality[is_calibration]
    )
    np.testing.assert_allclose(scores["content_score"], probs["content"], atol=1e-6)
    np.testing.assert_allclose(
        scores["score"], combined_calibration(list(margins.values())), atol=1e-6
    )
    assert 1 - accuracies[-1] < (1 - accuracies[0]) / 2


@pytest.mark.parametrize("texts", [[], [ARTICLE] * 3], ids=["no rows", "no labels"])
def test_classifier_returns_neutral_scores_without_labels(spark, texts):
    docs = documents(spark, texts, [None, 1, 1])
    scores_df = classify_quality(
        docs,
        create_small_dataframe(spark, [], LABELS_SCHEMA),
        CoTrainingConfig(exchanges=1),
    )
    assert [row.score for row in scores_df.collect()] == [0.5] * len(texts)
