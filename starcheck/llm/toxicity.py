"""Toxicity scoring with a sentence-level support vector machine (SVM) and a subsequence kernel.

The similarity of two sentences is the sum of `string_kernel` over their word pairs. A few hundred
landmark words approximate that kernel (the Nyström method), which reduces the SVM to a small linear
model and a sentence's margin to a sum of scores computed once per distinct word.

Labels may apply to sentences or whole documents. Every sentence in a clean text is labelled clean.
In a toxic text, sentences with a strongly indicative word are labelled toxic, falling back to the
sentence with the highest evidence. A logistic layer then pools the sentence margins into a score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    get,
    inline,
    least,
    lit,
    log,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starcheck.llm.arrays import (
    find_runs,
    concat_ranges,
    segment_ids,
    segment_sums,
    sigmoid,
)
from starcheck.llm.batches import WordCache, to_list_array, map_text_chunks
from starcheck.llm.columns import sanitized_text_column
from starcheck.llm.sentences import split_sentences
from starcheck.llm.string_kernel import Landmarks
from starcheck.llm.training import (
    list_array_to_matrix,
    matrix_to_list_array,
    fit_classifier,
    logistic_loss,
    squared_hinge_loss,
)
from starcheck.operators.skew import lookup_join
from starcheck.runtime import compact_checkpoint

# A word is strong evidence if its frequency in toxic texts would arise by chance with p < e^-8.
STRONG_EVIDENCE_THRESHOLD = 8.0
TOP_K_SENTENCES = 3
_NUM_POOLED_FEATURES = TOP_K_SENTENCES + 3


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM with a logistic pooling layer.

    `machine` holds one SVM weight per landmark and `pooling` one weight per pooled feature. The
    last element of each is the bias.
    """

    landmarks: Landmarks
    machine: np.ndarray
    pooling: np.ndarray | None = None

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.pooled(texts) @ self.pooling[:-1] + self.pooling[-1]).round(9)
        )

    def margins(self, sentences: pa.Array) -> np.ndarray:
        """Return the SVM margin of each tokenized sentence. A positive margin means toxic."""
        words = sentences.flatten().dictionary_encode()
        word_margins = np.array(self._word_margins(words.dictionary), float)[
            words.indices.to_numpy()
        ]
        offsets = sentences.offsets.to_numpy()
        return segment_sums(word_margins, offsets - offsets[0]) + self.machine[-1]

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return pooled features per text: top sentence scores, toxicity densities and length."""
        sentences, offsets = split_sentences(texts)
        toxicity = np.clip((self.margins(sentences) + 1) / 2, 0, 1)
        text_ids = segment_ids(np.diff(offsets))
        ranks = concat_ranges(0, np.diff(offsets))
        top_scores = np.zeros((len(texts), TOP_K_SENTENCES))
        is_top_k = ranks < TOP_K_SENTENCES
        top_scores[text_ids[is_top_k], ranks[is_top_k]] = toxicity[
            np.lexsort((-toxicity, text_ids))
        ][is_top_k]

        n_words = np.diff(sentences.offsets.to_numpy()[offsets])
        # In a long text, a sentence or two will look toxic by chance.
        baseline = (n_words + 1) / 200
        squared_sum = segment_sums(toxicity**2, offsets)
        positive_sum = segment_sums(np.maximum(2 * toxicity - 1, 0), offsets)
        densities = squared_sum / (squared_sum + baseline), positive_sum / (
            positive_sum + baseline + 0.5
        )
        return np.column_stack([top_scores, *densities, np.log1p(n_words) / 10])

    @cached_property
    def _word_margins(self) -> WordCache:
        weights = self.machine[:-1]
        return WordCache(
            lambda words: self.landmarks.weighted_sums(
                pa.array(words), weights
            ).tolist()
        )


def fit_toxicity(
    sample: DataFrame,
    *,
    n_landmarks: int = 256,
    max_sentences: int = 4000,
    ridge: float = 0.3,
) -> ToxicityModel:
    """Fit a toxicity model on a `labelled_sample` of sentences or documents.

    The SVM is trained on up to `max_sentences` each of toxic sentences, hard negatives (the clean
    sentences most similar to the landmarks) and sampled clean sentences. Only numeric rows and the
    landmarks are collected to the driver. Without toxic examples, no text is predicted toxic.
    """
    sample = compact_checkpoint(sample)
    tokenized = map_text_chunks(
        lambda t: to_list_array(*split_sentences(t)),
        "array<array<string>>",
        col("text"),
    )
    sentences = compact_checkpoint(
        sample.select("example", "label", explode(tokenized).alias("words"))
    )
    ranked_words = _word_log_likelihood_ratios(sentences).orderBy(
        desc("evidence"), "word"
    )
    landmark_words = compact_checkpoint(ranked_words.limit(n_landmarks))
    landmark_table = landmark_words.toArrow().sort_by("word")
    kernel = Landmarks(landmark_table["word"].combine_chunks())

    initial_model = ToxicityModel(
        kernel, np.append(landmark_table["evidence"].to_numpy(), 0)
    )
    examples = _sample_training_sentences(
        sentences, landmark_words, initial_model, max_sentences
    )
    embed_udf = arrow_udf(
        lambda words: matrix_to_list_array(_sentence_kernel(kernel, words)),
        "array<float>",
    )
    features, labels = _collect_training_data(examples, embed_udf("words"), len(kernel))
    nystrom = kernel.nystrom_map()
    weights = fit_classifier(features @ nystrom, labels, squared_hinge_loss, ridge)
    model = ToxicityModel(kernel, np.append(nystrom @ weights[:-1], weights[-1]))

    pooled = map_text_chunks(
        lambda texts: matrix_to_list_array(model.pooled(texts)),
        "array<float>",
        col("text"),
    )
    features, labels = _collect_training_data(sample, pooled, _NUM_POOLED_FEATURES)
    pooling = fit_classifier(features, labels, logistic_loss, ridge)
    # Correct for oversampling of toxic texts, which affects only the bias.
    class_weights = dict(sample.groupBy("label").agg(F.max("weight")).collect())
    pooling[-1] += np.log(class_weights.get(1, 1) / class_weights.get(0, 1))
    return replace(model, pooling=pooling)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` columns, replacing existing columns of those names.

    Every sentence contributes to the score. Null texts are treated as empty, texts without letters
    are not toxic, and identical texts get identical scores. No shuffle is required.
    """
    scored = docs.withColumn(
        "score",
        map_text_chunks(model.scores, "double", sanitized_text_column(text), 2 << 20),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _word_log_likelihood_ratios(sentences: DataFrame) -> DataFrame:
    """Return the log-likelihood ratio of each word that is overrepresented in toxic texts.

    Occurrences are deduplicated by neighbouring words so that duplicate texts do not inflate counts.
    """
    words = col("words")
    occurrences = transform(
        words,
        lambda word, i: struct(
            word.alias("word"),
            F.hash(get(words, i - 1), get(words, i + 1)).alias("between"),
        ),
    )
    counts = compact_checkpoint(
        sentences.select("label", inline(occurrences))
        .distinct()
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), count("*").alias("uses"))
    )
    base_rate = counts.agg(try_divide(F.sum("toxic"), F.sum("uses"))).first()[0]

    def log_likelihood_term(observed: Column, expected_rate: Column) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("uses") * expected_rate))
        ).otherwise(0.0)

    n_toxic = col("toxic")
    base_rate = lit(base_rate).cast("double")
    evidence = log_likelihood_term(n_toxic, base_rate) + log_likelihood_term(
        col("uses") - n_toxic, 1 - base_rate
    )
    return counts.filter(n_toxic > base_rate * col("uses")).select(
        "word", evidence.alias("evidence")
    )


def _sample_training_sentences(
    sentences: DataFrame,
    landmark_words: DataFrame,
    initial_model: ToxicityModel,
    max_sentences: int,
) -> DataFrame:
    """Sample toxic sentences, hard negatives ranked by `initial_model`, and other clean sentences."""
    toxic_doc_sentences = sentences.filter("label = 1").withColumn(
        "sentence", xxhash64("words")
    )
    occurrences = toxic_doc_sentences.select(
        "example", "sentence", explode("words").alias("word")
    )
    candidates = (
        lookup_join(occurrences, landmark_words, "word")
        .groupBy("example", "sentence")
        .agg(F.max("evidence").alias("evidence"))
        .withColumn("most", F.max("evidence").over(Window.partitionBy("example")))
        .filter(col("evidence") >= least("most", lit(STRONG_EVIDENCE_THRESHOLD)))
    )
    positives = toxic_doc_sentences.join(
        candidates.hint("merge"), ["example", "sentence"], "left_semi"
    )
    positives = positives.select("label", "words").distinct()
    negatives = compact_checkpoint(
        sentences.filter("label = 0").select("label", "words").distinct()
    )

    margin_udf = arrow_udf(
        lambda words: pa.array(initial_model.margins(words).round(9)), "double"
    )
    sample_key = xxhash64("words")
    hard_negatives = negatives.withColumn("likeness", margin_udf("words")).orderBy(
        desc("likeness"), sample_key
    )
    return (
        positives.orderBy(sample_key)
        .limit(max_sentences)
        .union(hard_negatives.limit(max_sentences).drop("likeness"))
        .union(negatives.orderBy(sample_key).limit(max_sentences))
    )


def _sentence_kernel(landmarks: Landmarks, sentences: pa.Array) -> np.ndarray:
    """Return the kernel matrix between tokenized sentences and landmarks."""
    sums = np.zeros((len(sentences), len(landmarks)))
    sentence_ids = segment_ids(np.diff(sentences.offsets.to_numpy()))
    for rows, kernel in landmarks.kernel_chunks(sentences.flatten()):
        starts, _ = find_runs(sentence_ids[rows])
        sums[sentence_ids[rows][starts]] += np.add.reduceat(kernel, starts)
    return sums


def _collect_training_data(
    examples: DataFrame, features: Column, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels from a bounded sample, adding one empty example labelled clean."""
    table = examples.select(features.alias("features"), "label").toArrow()
    matrix = np.vstack(
        [list_array_to_matrix(table["features"], n_features), np.zeros(n_features)]
    )
    return matrix, np.append(table["label"].to_numpy(), 0)
