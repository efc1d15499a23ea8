import math
from collections import Counter

import pyarrow as pa
import pytest

from starcheck.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_numbered_docs_df,
    generate_text,
    with_clashing_columns,
    words,
)

LABELLED_SCHEMA = "text string, lang string"
# Two synthetic languages.
SYLLABLES = {
    "north": "kra sk ö vik tt ne".split(),
    "south": "la mo ñi que os ne".split(),
}
FLOOR = 1e-3


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(1, 2000, syllables).title(), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [(None, "north"), ("123", "digits"), ("zzz zzz", None)]
    return fit_languages(
        make_docs_df(spark, rows, LABELLED_SCHEMA), max_order=3, floor=FLOOR
    )


def features(word, order):
    padded = word if order == 1 else f" {word} "
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def test_words_back_off_to_longest_known_ngrams(model):
    gain_tables = {}
    for order in (0, 3, 2, 1):
        for lang, syllables in SYLLABLES.items():
            counts = Counter(
                f for word in words(1, 2000, syllables) for f in features(word, order)
            )
            gains = {f: math.log(n / counts.total() / FLOOR) for f, n in counts.items()}
            gain_tables.setdefault(order, []).append(
                {f: g for f, g in gains.items() if g > 0}
            )

    def compute_expected_gains(word):
        for order, lang_tables in gain_tables.items():
            ngrams = features(word, order)
            if any(feature in table for feature in ngrams for table in lang_tables):
                return [
                    sum(table.get(f, 0) for f in ngrams) / len(ngrams)
                    for table in lang_tables
                ]
        return [0, 0]

    sample_words = ["ne", "kra", "lamolamolamo", "xskx", "xñx", "zzz", "ö"]
    actual = model.word_gains(pa.array(sample_words)).T.tolist()
    assert model.languages == ("north", "south")
    assert actual == [
        pytest.approx(compute_expected_gains(word), abs=1e-5) for word in sample_words
    ]


def test_handles_edge_cases_and_ties_and_scores_long_texts_in_full(spark, model):
    long_text = f"{generate_text(2, 5000, SYLLABLES['north'])} {generate_text(3, 40_000, SYLLABLES['south'])}"
    docs_df = with_clashing_columns(
        make_numbered_docs_df(spark, [*EDGE_CASE_TEXTS, long_text, long_text]),
        "score _record",
    )
    predictions = identify_languages(docs_df, model).collect()
    languages = [row.lang_pred for row in predictions]
    assert languages[:7] == ["und", "und", "und", "north", "und", "north", "und"]
    assert languages[7] in SYLLABLES and languages[8:] == ["south", "south"]
    assert [row.score for row in predictions][:7] == [0, 0, 0, 0.5, 0, 0.5, 0]
    assert {row["_record"] for row in predictions} == {"_record"}


def test_filters_out_texts_not_in_target_languages(spark, model):
    texts = [generate_text(4, 30, syllables) for syllables in SYLLABLES.values()] + [
        "漢字",
        "42",
        None,
    ]
    docs_df = with_clashing_columns(
        make_numbered_docs_df(spark, texts), "score lang_pred _prediction"
    )
    assert filter_by_language(docs_df, model).collect() == docs_df.collect()[:2]
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, model, languages=["south"]).collect()
    ] == [1]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_languages(make_docs_df(spark, [], LABELLED_SCHEMA))
    assert identify_languages(
        make_numbered_docs_df(spark, ["kra"]), model
    ).collect() == [(0, "kra", "und", 0)]
