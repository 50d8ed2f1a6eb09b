"""Tests for language identification on three synthetic languages and held-out sample documents."""

import random

import pytest

from sitetally.llm.corpus import read_table
from sitetally.llm.language import filter_by_language_score, train_language_model
from sitetally.llm.queries import language_id
from tests.llm.corpora import make_documents_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ta mi no su ra an".split(),
    "bb": "sch ung ver ein ach ber an".split(),
    "cc": "да ни ко ст ва".split(),
}


def generate_language_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def generate_mixed_language_text(**byte_counts):
    """Generate text with the given number of bytes per language."""
    parts = (
        generate_language_text(language, size).encode()[:size]
        for language, size in byte_counts.items()
    )
    return b" ".join(parts).decode(errors="ignore")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_language_text(language, 400, seed), language)
        for language in SYLLABLES
        for seed in (1, 2, 2)
    ]
    rows += [
        (1, None, "dd"),
        (2, "", "ee"),
        (3, "123", "ff"),
        (4, generate_language_text("aa", 99), None),
    ]
    return train_language_model(make_documents_df(spark, rows, LABELLED_SCHEMA))


def detect(spark, model, *texts):
    predictions_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.detect("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_learns_only_languages_with_alphabetic_training_text(model):
    assert model.languages == ("aa", "bb", "cc")


def test_estimates_proportions_without_spurious_languages(spark, model):
    texts = [
        generate_mixed_language_text(bb=3000),
        generate_mixed_language_text(aa=2800, bb=1200),
        generate_mixed_language_text(aa=1000, bb=1000, cc=3000),
    ]
    monolingual, bilingual, trilingual = detect(spark, model, *texts)
    assert (monolingual.lang_pred, monolingual.proportions) == (
        "bb",
        {"bb": 1},
    ) and monolingual.score > 0.99
    assert bilingual.proportions == pytest.approx({"aa": 0.7, "bb": 0.3}, abs=0.02)
    assert trilingual.proportions == pytest.approx(
        {"aa": 0.2, "bb": 0.2, "cc": 0.6}, abs=0.02
    )
    assert (trilingual.lang_pred, trilingual.score) == (
        "cc",
        pytest.approx(0.6, abs=0.02),
    )


def test_handles_edge_case_texts(spark, model):
    long_text = generate_mixed_language_text(aa=600_000, bb=900_000)
    non_alpha_texts = [None, "", " \n", "12 + 3 ™ 🙂"]
    long_pred, uppercase_pred, unknown_pred, *non_alpha_preds = detect(
        spark, model, long_text, "VEREINUNG!!", "字", *non_alpha_texts
    )
    assert long_pred.proportions == pytest.approx({"aa": 0.4, "bb": 0.6}, abs=0.01)
    assert uppercase_pred.lang_pred == "bb"
    assert unknown_pred.lang_pred in model.languages and unknown_pred.score < 0.5
    assert non_alpha_preds == [("und", 0, {})] * len(non_alpha_texts)


def test_prediction_is_independent_of_adjacent_rows(spark, model):
    text = generate_mixed_language_text(aa=300, bb=200)
    predictions = detect(
        spark,
        model,
        *(
            x
            for size in range(20)
            for x in (text, generate_mixed_language_text(cc=size))
        ),
    )
    assert all(prediction == predictions[0] for prediction in predictions[::2])


def test_filters_out_texts_without_dominant_language(spark, model):
    texts = [
        generate_mixed_language_text(aa=500),
        generate_mixed_language_text(aa=900, cc=300),
        generate_mixed_language_text(aa=900, bb=900, cc=900),
        None,
        "42",
    ]
    texts.append("未知の文字で書かれた長い文章" * 100)
    docs_df = make_documents_df(spark, enumerate(texts))
    assert (
        sorted(filter_by_language_score(docs_df, model).collect())
        == sorted(docs_df.collect())[:2]
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents_df(spark, [], LABELLED_SCHEMA))
    assert detect(spark, empty_model, "words") == [("und", 0, {})]


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            make_documents_df(
                spark, [(1, "a", language) for language in "xyz"], LABELLED_SCHEMA
            ),
            2,
        )


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels_df = read_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = language_id(spark, data_dir).join(labels_df, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(is_correct) > 200 and sum(is_correct) > 0.97 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)
