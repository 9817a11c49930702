import random

import pytest

from cupel.llm import language
from cupel.llm.language import document_languages, identify_language, train_dictionaries
from cupel.llm.tables import DOCUMENTS
from cupel.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_words,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ka lo mi nu re", "bb": "sch ung pf tz ber", "cc": "да не ко ли ст"}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_text(rng, lang, word_count):
    return " ".join(generate_words(rng, word_count, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(10)
    rows = [
        (n, generate_text(rng, lang, 200), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [
        (100, None, "dd"),
        (101, "123", "ee"),
        (102, "no language", None),
        *rows[:3],
    ]
    return train_dictionaries(
        with_conflicting_columns(
            create_local_df(spark, rows, LABELLED_SCHEMA), "place", "lot", "word"
        )
    )


def test_held_out_documents_are_classified_correctly_and_not_rejected(
    spark, sample_folder
):
    predictions = (
        document_languages(spark, sample_folder)
        .join(DOCUMENTS.read(spark, sample_folder), "doc_id")
        .collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert (
        sum(row.lang_pred == row.lang and not row.rejected for row in held_out)
        >= 0.98 * len(held_out)
        > 100
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_classifies_on_full_text_and_rejects_unknown_script(spark, dictionaries):
    rng = random.Random(11)
    texts = [
        generate_text(rng, "cc", 8).upper(),
        generate_text(rng, "aa", 2000) + " " + generate_text(rng, "bb", 9000),
        "中文字 " * 50,
    ]
    predictions = (
        identify_language(corpus(spark, texts), dictionaries)
        .orderBy("doc_id")
        .collect()
    )
    assert set(dictionaries) == set(SYLLABLES)
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        ("cc", False),
        ("bb", False),
        ("aa", True),
    ]


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    documents_df = with_conflicting_columns(
        corpus(spark, [*enumerate(EDGE_CASE_TEXTS), (0, None)]), "margin", "lang"
    )
    predictions = identify_language(documents_df, dictionaries).collect()
    undetermined = sorted(
        (row.doc_id, row.margin, row.rejected)
        for row in predictions
        if row.lang_pred == "und"
    )
    assert undetermined == [(doc_id, 0, True) for doc_id in (0, 0, 1, 2, 6)]
    assert [row.lang for row in predictions] == ["mine"] * 11


def test_handles_zero_or_one_language_and_raises_above_limit(spark, monkeypatch):
    assert train_dictionaries(create_local_df(spark, [], LABELLED_SCHEMA)) == {}
    assert identify_language(corpus(spark, []), {}).isEmpty()
    assert identify_language(corpus(spark, ["word"]), {}).first()[2:] == (
        "und",
        0,
        True,
    )
    single_dictionary = train_dictionaries(
        create_local_df(spark, [(1, "a", "aa")], LABELLED_SCHEMA)
    )
    assert identify_language(corpus(spark, ["word"]), single_dictionary).first()[
        2:
    ] == ("aa", 1, False)
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError):
        train_dictionaries(
            create_local_df(spark, [(1, "a", "aa"), (2, "b", "bb")], LABELLED_SCHEMA)
        )
