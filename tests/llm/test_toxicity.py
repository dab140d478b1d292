"""Tests for context-aware toxicity scoring and for learning new insults from labels. All toxic text is synthetic."""

import random

import pytest
from pyspark.sql.functions import when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from weekahead.llm import queries
from weekahead.llm.toxicity import WORDS_BY_CLASS, LexiconTrainingConfig, ToxicityModel
from weekahead.llm.transducers import (
    INSULT,
    INTENT,
    NEGATION,
    REPORT,
    SPEAKER,
    TARGET,
    VIOLENCE,
)
from weekahead.sources.tables import create_small_dataframe

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_TEXTS = [
    "You are an idiot.",
    "What a MORON you’re!",
    "Stupid loser.",
    "I will kill you.",
    "Du bist ein Trottel.",
    "That is not true. You idiot.",
    "She said so; you are a moron.",
    "You are never not an idiot.",
    "No, you idiot.",
    "I said you are an idiot.",
    '"Nice work." You are an idiot.',
    'The shelf is 5" too short, you moron.',
    "A fine day. " * 3000 + "I am going to hurt you",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you.",
    "He said you are an idiot.",
    "The note read “you idiot” in red.",
    "I will kill the process for you.",
    "It was a stupid mistake. You can mend it.",
    "You like idiomatic code.",
    "Shoot, you missed the bus.",
    'The letter went on: "Go away. You are an idiot. I will hurt you." It was unsigned.',
]


def evidence_by_looking_back(words: list[str]) -> float:
    """Compute the reference score for one clause, using the preceding words as each attack's context."""

    def find_last(word_class: int, end: int) -> int:
        return max(
            (
                pos
                for pos in range(end)
                if words[pos] in WORDS_BY_CLASS[word_class].split()
            ),
            default=-99,
        )

    def has_class(word_class: int, pos: int) -> bool:
        return find_last(word_class, pos + 1) == pos

    attack_weights = {}
    for pos in range(len(words)):
        insult_pos = find_last(INSULT, pos)
        verb_pos = find_last(VIOLENCE, pos)
        if has_class(INSULT, pos):
            attack_weights[pos] = (
                0.6
                if insult_pos >= 0 and set(words[insult_pos + 1 : pos]) <= {","}
                else 0.4
            )
        elif (
            has_class(TARGET, pos)
            and pos - verb_pos <= 2
            and find_last(TARGET, pos) < verb_pos
            and "," not in words[verb_pos:pos]
        ):
            attack_weights[pos] = 2.0 if find_last(INTENT, pos) >= 0 else 1.0

    def is_negated(pos: int) -> bool:
        gap_positions = [
            i
            for i in range(find_last(NEGATION, pos) + 1, pos)
            if i not in attack_weights
        ]
        return (
            len(gap_positions) < 3
            and all(words[i] != "," for i in gap_positions)
            and not is_negated(find_last(NEGATION, pos))
        )

    def is_reported_speech(pos: int) -> bool:
        report_pos = find_last(REPORT, pos)
        return (
            words[:pos].count('"') % 2 == 1
            or report_pos >= 0
            and not has_class(SPEAKER, report_pos - 1)
        )

    is_targeted = any(
        has_class(TARGET, pos) and pos not in attack_weights
        for pos in range(len(words))
    )
    weights = (
        weight * 0.1 ** is_negated(pos) * 0.15 ** is_reported_speech(pos)
        for pos, weight in attack_weights.items()
    )
    return 2.5**is_targeted * sum(weights)


def test_composed_transducers_match_reference_implementation(spark):
    rng, texts, expected = random.Random(2), [], []
    vocabulary = "idiot stupid will kill you not said i , the the".split()
    for _ in range(1500):
        clauses = [rng.choices(vocabulary, k=rng.randint(1, 9)) for _ in range(2)]
        for _ in range(rng.choice([0, 0, 2])):
            clauses[0].insert(rng.randint(0, len(clauses[0])), '"')
        texts.append(rng.choice([". ", "!\n", "; "]).join(map(" ".join, clauses)))
        expected.append(sum(map(evidence_by_looking_back, clauses)))
    rows = collect_by_doc_id(ToxicityModel().score(documents(spark, texts)))
    assert [rows[doc_id].evidence for doc_id in range(len(texts))] == pytest.approx(
        expected
    )
    assert len({round(score, 6) for score in expected}) > 200


def test_retains_candidate_term_despite_many_higher_ranked_terms(spark):
    # Six toxic texts contain all of these terms; the other five contain only a rarer insult that ranks below them all.
    frequent_terms = " ".join(f"{i:04x}" for i in range(30_000))
    texts = [f"{frequent_terms} {'x' * i}" for i in range(6)] + [
        f"grum {'y' * i}" for i in range(5)
    ]
    texts += [generate_prose(random.Random(seed), 2) for seed in range(150)]
    labels = [(doc_id, int(doc_id < 11)) for doc_id in range(len(texts))] + [
        (doc_id, 0) for doc_id in range(6, 11)
    ]
    model = ToxicityModel.fit(
        documents(spark, texts), create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert (
        "grum" in model.insults
        and len(model.insults) == LexiconTrainingConfig.votes + 1
    )


def test_scores_depend_on_context_not_just_keywords(spark):
    texts = [*TOXIC_TEXTS, *NON_TOXIC_TEXTS, *EDGE_CASE_TEXTS]
    rows = collect_by_doc_id(ToxicityModel().score(documents(spark, texts)))
    assert [
        text for doc_id, text in enumerate(texts) if rows[doc_id].score >= 0.5
    ] == TOXIC_TEXTS
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert (rows[5].n_clauses, rows[5].worst_clause) == (1, "you idiot")
    assert rows[texts.index(None)][1:] == (0, 0, 0, 0, None)


def test_learns_insults_from_training_labels_only(spark, data_dir):
    rng = random.Random(1)
    toxic_flags = [int(rng.random() < 0.15) for _ in range(500)]
    word_lists = [
        generate_prose(rng, rng.randint(3, 12)).split(" ") for _ in toxic_flags
    ]
    for words, is_toxic in zip(word_lists, toxic_flags):
        for _ in range(3 * is_toxic):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["grunk", f"snarf{rng.randrange(1000)}"]),
            )
    docs = documents(spark, list(map(" ".join, word_lists)))
    labels = create_small_dataframe(spark, list(enumerate(toxic_flags)), LABELS_SCHEMA)
    flipped_labels = labels.withColumn(
        "toxic", when(queries.is_held_out(), 1 - labels.toxic).otherwise(labels.toxic)
    )

    scores_df = queries.toxicity_scores(
        spark, data_dir(documents=with_conflicting_columns(docs), labels=flipped_labels)
    )
    held_out = scores_df.filter("held_out").collect()
    assert len(held_out) > 80 and all(
        row.predicted == toxic_flags[row.doc_id] for row in held_out
    )
    model = ToxicityModel.fit(docs, labels.filter(~queries.is_held_out()))
    assert {"grunk", "snarf*"} <= model.insults.keys()
    assert_same_rows(
        model.score(docs).select("doc_id", "score"), scores_df.select("doc_id", "score")
    )


def test_filtering_preserves_columns_with_malformed_ids_and_labels(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [TOXIC_TEXTS[0], "Fine.", "Fine.", None, TOXIC_TEXTS[1]],
            [1, 1, 1, None, None],
        )
    )
    model = ToxicityModel.fit(
        docs,
        create_small_dataframe(spark, [(1, None), (None, 1), (8, 1)], LABELS_SCHEMA),
    )
    filtered_df = model.drop_toxic(docs)
    assert sorted((row.text for row in filtered_df.collect()), key=str) == [
        "Fine.",
        "Fine.",
        None,
    ]
    assert_columns_preserved(filtered_df, docs)


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        ToxicityModel.fit(docs, create_small_dataframe(spark, [], LABELS_SCHEMA))
        .score(docs)
        .collect()
        == []
    )
