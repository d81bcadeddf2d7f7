"""Tests for language identification and toxicity scoring on held-out texts and edge cases."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from fitloom.llm.frames import sample_texts
from fitloom.llm.language_id import fit_languages, identify_language
from fitloom.llm.string_kernel import DECAY, MAX_SKIPPED, SubsequenceKernel
from fitloom.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, toxicity_score
from tests.llm.corpus import prose, table
from tests.support import assert_rows_equal, collect_sorted_rows

DOCUMENTS_WITH_LANGUAGE_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults used as test data.
INSULTS = ["blockhead", "nincompoop", "wretchling", "quibblewit"]


def foreign(seed: int, n: int) -> str:
    return prose(seed, n).translate(str.maketrans("aeiobdk", "äyöühwz"))


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    rows = [
        (i, prose(i, 20 if i else 9000), "rare" if i < 4 else "common")
        for i in range(900)
    ]
    docs_df = table(spark, rows, DOCUMENTS_WITH_LANGUAGE_SCHEMA)
    labels_df = docs_df.select("doc_id", col("lang").alias("label"))
    sample = sample_texts(docs_df, labels_df, 5000, 2)
    assert sample == sample_texts(
        docs_df.union(docs_df).repartition(7), labels_df, 5000, 2
    )
    assert (
        1500
        < sum(
            len(text)
            for label, text in collect_sorted_rows(sample)
            if label == "common"
        )
        <= 5000
    )
    assert sample["label"].to_pylist().count("rare") == 3
    with pytest.raises(ValueError, match="more than 1"):
        sample_texts(docs_df, labels_df, 5000, 1)


def test_language_identification_handles_edge_cases(spark):
    rows = [
        (i, (prose, foreign)[i % 2](i, 200), ("aa", "bb")[i % 2]) for i in range(40)
    ]
    rows += [rows[0], (50, None, "cc"), (51, "x", None), (None, "x", "dd")]
    model = fit_languages(table(spark, rows, DOCUMENTS_WITH_LANGUAGE_SCHEMA))
    mixed_text = " ".join(f"{prose(i, 5)} {foreign(i, 5)}" for i in range(100, 200))
    texts = [
        prose(90, 30).upper(),
        f"{prose(91, 2000)} {foreign(92, 40_000)}",
        None,
        "",
        "12 + 3 😀",
        "漢字",
        mixed_text,
    ]
    predictions_df = table(spark, enumerate(texts)).withColumn(
        "found", identify_language(col("text"), model)
    )
    predictions = collect_sorted_rows(predictions_df.select("doc_id", "found.*"))
    assert sorted(model.dictionaries) == ["aa", "bb"]
    assert [row[2] for row in predictions] == ["aa", "bb", *["und"] * 5]
    assert [row[1] for row in predictions[:6]] == [
        "aa",
        "bb",
        "und",
        "und",
        "und",
        "aa",
    ]
    assert [round(row[3], 2) for row in predictions[:6]] == [1, 1, 0, 0, 0, 0.5]


def test_empty_training_set_predicts_undetermined_language(spark):
    language_col = identify_language(
        col("text"), fit_languages(table(spark, [], DOCUMENTS_WITH_LANGUAGE_SCHEMA))
    )["best"]
    assert_rows_equal(table(spark, [(1, "words")]).select(language_col), [("und",)])
    assert collect_sorted_rows(table(spark, []).select(language_col)) == []


def test_subsequence_kernel_matches_definition():
    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += DECAY ** (k - i - 2) * (
                k - i - 2 <= MAX_SKIPPED
            )
        return weights

    def dot(left: str, right: str) -> float:
        return sum(
            weight * compute_subsequence_weights(right)[key]
            for key, weight in compute_subsequence_weights(left).items()
        )

    query_words = ["a", "banana", "bandana", "blockhead", "blocxkhead", "größe"]
    landmarks = ["banana", "blockhead", "grüße"]
    expected = [
        [dot(u, v) ** 2 / dot(u, u) / dot(v, v) for v in landmarks] for u in query_words
    ]
    np.testing.assert_allclose(
        SubsequenceKernel(landmarks).matrix(query_words), expected, atol=1e-6
    )


@pytest.fixture(scope="module")
def insult_model(spark) -> ToxicityModel:
    sentences = [
        (i, f"{prose(i, 6)} {INSULTS[i % 4] if i < 100 else ''} {prose(-i - 999, 4)}.")
        for i in range(600)
    ]
    near_duplicates = [
        (1000 + i, f"{prose(7, 60)} harmless blockhead {i}") for i in range(60)
    ]
    labels = [(i, int(i < 100 or i >= 1000)) for i, _ in sentences + near_duplicates]
    edge_case_labels = [
        (0, 1),
        (1, 0),
        (200, None),
        (201, 7),
        (None, 1),
        (700, 1),
        (5000, 1),
    ]
    docs_df = table(
        spark, [*sentences, *near_duplicates, sentences[0], (700, None), (None, "text")]
    )
    return fit_toxicity(docs_df, table(spark, labels + edge_case_labels, LABELS_SCHEMA))


def test_drops_obfuscated_insults_and_keeps_clean_texts(spark, insult_model):
    toxic_texts = [
        "You BLOCKHEAD!",
        "b.l.o.c.k.h.e.a.d",
        "so n i n c o m p o o p",
        "nincoompoop",
        "wretch*ling",
    ]
    toxic_texts += ["quibbxlewit", "you,blockhead", f"{prose(1, 60_000)} nincompoop"]
    clean_texts = [
        None,
        "",
        "?!",
        prose(2000, 20_000),
        "a harmless block of wit",
        "z" * 100_000,
        "😀 é",
    ]
    docs_df = table(
        spark,
        [
            *enumerate(toxic_texts),
            *enumerate(clean_texts, 100),
            (100, None),
            (None, "no id"),
        ],
    )
    assert_rows_equal(
        drop_toxic(docs_df, insult_model),
        docs_df.filter("doc_id >= 100 OR doc_id IS NULL").collect(),
    )
    assert all(
        0 < score < 1
        for (score,) in collect_sorted_rows(
            docs_df.select(toxicity_score(col("text"), insult_model))
        )
    )
    assert collect_sorted_rows(drop_toxic(table(spark, []), insult_model)) == []


def test_ambiguous_insult_is_toxic_only_at_high_density(spark):
    # The toxic documents are synthetic. One of their insults also appears in two clean documents.
    toxic_rows = [
        (
            i,
            f"{prose(i, 12)} {('blockhead', 'nincompoop')[i % 2]} {prose(-i - 999, 8)}.",
        )
        for i in range(200)
    ]
    clean_rows = [
        (i, f"{prose(i, 60)} {'blockhead' * (i < 202)}.") for i in range(200, 800)
    ]
    labels_df = table(spark, [(i, int(i < 200)) for i in range(800)], LABELS_SCHEMA)
    model = fit_toxicity(table(spark, toxic_rows + clean_rows), labels_df)
    assert (
        "blockhead" in model.ambiguity.words
        and "nincompoop" not in model.ambiguity.words
    )

    long_text = prose(5000, 20_000)
    insult_dense_text = " ".join(
        f"{prose(6000 + i, 15)} blockhead." for i in range(500)
    )
    texts = [
        f"blockhead. {long_text} blockhead.",
        f"{long_text} nincompoop.",
        "You blockhead!",
        insult_dense_text,
    ]
    assert_rows_equal(
        drop_toxic(table(spark, list(enumerate(texts))), model).select("doc_id"), [(0,)]
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)], [(1, 1), (2, 0)]])
def test_keeps_all_documents_when_a_class_has_no_training_words(spark, labels):
    docs_df = table(spark, [(1, "some words"), (2, "")])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))
        ).count()
        == 2
    )
