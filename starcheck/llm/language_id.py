"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its character n-grams, using the highest order
for which at least one of them is in the model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log

from starcheck.frames import unique_column_name
from starcheck.functions.keys import quoted
from starcheck.llm.arrays import (
    find_all_matches,
    mix64,
    concat_ranges,
    segment_ids,
    segment_sums,
)
from starcheck.llm.batches import (
    buffers,
    iter_text_chunks,
    map_text_chunks,
    to_struct_array,
)
from starcheck.llm.columns import sanitized_text_column, with_struct_fields
from starcheck.llm.words import Words, split_lowercase_words, padded_characters
from starcheck.operators.skew import computed_join
from starcheck.runtime import compact_checkpoint

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang_pred string, score double"
_WHOLE_WORD = 0
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class FrequencyTable:
    """Sorted feature hashes, each with a language and a gain of `log(frequency / floor)`."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with `tables` in backoff order: words, then n-grams, longest first."""

    languages: tuple[str, ...]
    tables: dict[int, FrequencyTable]

    def predict(self, texts: pa.Array) -> pa.Array:
        words = split_lowercase_words(texts, str.isalpha)
        labels = np.array([*self.languages, UNDETERMINED], object)
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if self.languages:
            vocabulary, vocab_indices = words.vocabulary()
            word_counts = np.diff(words.bounds)
            gains = [
                segment_sums(row[vocab_indices], words.bounds)
                for row in self.word_gains(vocabulary)
            ]
            # Words in a text are highly correlated, so logits grow only with sqrt(word count).
            logits = np.array(gains)[:, word_counts > 0] / np.sqrt(
                word_counts[word_counts > 0]
            )
            label_indices[word_counts > 0] = logits.argmax(axis=0)
            scores[word_counts > 0] = 1 / np.exp(logits - logits.max(axis=0)).sum(
                axis=0
            )
        return to_struct_array(
            lang_pred=pa.array(labels[label_indices], pa.string()), score=scores
        )

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return a (language, word) gain matrix, using the first table that matches each word."""
        gains = np.zeros((len(self.languages), len(words)))
        unmatched = np.arange(len(words))
        for order, table in self.tables.items():
            features, word_indices = _extract_features(words.take(unmatched), order)
            sort_indices = np.argsort(features)
            query_indices, table_indices = find_all_matches(
                table.features, features[sort_indices]
            )
            matched = word_indices[sort_indices[query_indices]]
            contributions = (
                table.gains[table_indices]
                / np.bincount(word_indices, minlength=len(unmatched))[matched]
            )
            np.add.at(
                gains,
                (table.languages[table_indices], unmatched[matched]),
                contributions,
            )
            unmatched = np.delete(unmatched, matched)
        return gains


def fit_languages(
    docs: DataFrame,
    *,
    max_order: int = 5,
    floor: float = 5e-6,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model from word and n-gram counts over the full text of every labelled document.

    `floor` is the relative frequency assigned to features unseen in a language. Rarer features
    would score no better and are pruned, so the model has at most `1 / floor` entries per language
    and table regardless of corpus size. Input rows are not deduplicated.
    """
    labelled = docs.select(
        col(quoted(lang)).cast("string").alias("lang"),
        sanitized_text_column(text).alias("text"),
    ).filter("lang IS NOT NULL")
    orders = (_WHOLE_WORD, *range(max_order, 0, -1))
    word_counts = (
        labelled.mapInArrow(_count_words, "lang string, text string, n bigint")
        .groupBy("lang", "text")
        .agg(F.sum("n").alias("n"))
    )
    schema = "lang string, order int, feature bigint, n bigint"
    feature_counts = compact_checkpoint(
        word_counts.mapInArrow(lambda batches: _count_features(batches, orders), schema)
        .groupBy("lang", "order", "feature")
        .agg(F.sum("n").alias("n"))
    )
    totals = feature_counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
    gain = log(col("n") / col("total") / floor)
    entries = (
        computed_join(feature_counts, totals, ["lang", "order"])
        .select("lang", "order", "feature", gain.cast("float").alias("gain"))
        .filter("gain > 0")
        .toArrow()
        .sort_by([("feature", "ascending"), ("lang", "ascending")])
    )

    languages = pc.unique(entries["lang"]).sort()
    tables = {}
    for order in orders:
        order_entries = entries.filter(pc.equal(entries["order"], order))
        language_indices = pc.index_in(order_entries["lang"], languages).to_numpy()
        tables[order] = FrequencyTable(
            order_entries["feature"].to_numpy(),
            language_indices,
            order_entries["gain"].to_numpy(),
        )
    return LanguageModel(tuple(languages.to_pylist()), tables)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its probability `score` to each row, replacing columns of those names.

    Predicts `und` with score 0 if the text is null or has no letters, or if the model is empty.
    Ties are broken by language name in ascending order. Does not trigger a shuffle.
    """
    return with_struct_fields(
        docs,
        map_text_chunks(
            model.predict, _PREDICTION_SCHEMA, sanitized_text_column(text), _CHUNK_BYTES
        ),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Iterable[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) with a score above `min_score`."""
    allowed_languages = list(model.languages if languages is None else languages)
    prediction_col = unique_column_name("_prediction", docs)
    prediction = map_text_chunks(
        model.predict, _PREDICTION_SCHEMA, sanitized_text_column(text), _CHUNK_BYTES
    )
    is_accepted = col(prediction_col)["lang_pred"].isin(allowed_languages) & (
        col(prediction_col)["score"] > min_score
    )
    return (
        docs.withColumn(prediction_col, prediction)
        .filter(is_accepted)
        .drop(prediction_col)
    )


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word or character n-gram hashes, and the source word index of each hash."""
    if order == _WHOLE_WORD:
        data, offsets = buffers(words)
        whole_words = Words(data, offsets[:-1], offsets[1:], np.arange(len(offsets)))
        return whole_words.hashes().view(np.int64), np.arange(len(words))
    characters, offsets = padded_characters(words)
    # Skip the padding for unigrams, since it carries no information on its own.
    margin = int(order == 1)
    ngram_counts = np.maximum(np.diff(offsets) - order + 1 - 2 * margin, 0)
    starts = concat_ranges(offsets[:-1] + margin, ngram_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(order):
        hashes = mix64(hashes + characters[shift:][starts])
    return hashes.view(np.int64), segment_ids(ngram_counts)


def _iter_language_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            yield from (
                (language, language_batch[rows])
                for rows in iter_text_chunks(language_batch["text"], max_bytes)
            )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, docs in _iter_language_chunks(batches, 2 * _CHUNK_BYTES):
        words, vocab_indices = split_lowercase_words(
            docs["text"], str.isalpha
        ).vocabulary()
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(words)),
                "text": words,
                "n": np.bincount(vocab_indices),
            }
        )


def _count_features(
    batches: Iterable[pa.RecordBatch], orders: Iterable[int]
) -> Iterator[pa.RecordBatch]:
    for language, words in _iter_language_chunks(batches, _CHUNK_BYTES // 4):
        for order in orders:
            features, word_indices = _extract_features(words["text"], order)
            unique_features, inverse = np.unique(features, return_inverse=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(unique_features)),
                    "order": np.full(len(unique_features), order, np.int32),
                    "feature": unique_features,
                    "n": np.bincount(
                        inverse, words["n"].to_numpy()[word_indices]
                    ).astype(np.int64),
                }
            )
