"""Convert raw documents to token ids: language filter, dedup, decontaminate, redact and tokenize.

    spark-submit --py-files starcheck.zip --conf spark.checkpoint.dir=SHARED \\
        corpus_pipeline.py DATA OUTPUT

Each stage reads the previous stage's full output, materialized as Parquet in the shared directory,
so losing an executor only recomputes part of one stage. All but the last keep the input columns.
Stages that run Python limit the Arrow batch size unless the session already configures it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from starcheck.frames import unique_column_name
from starcheck.llm.batches import limit_arrow_batch_size
from starcheck.llm.decontamination import decontaminate
from starcheck.llm.language_id import fit_languages, filter_by_language
from starcheck.llm.near_duplicates import drop_near_duplicates
from starcheck.llm.queries import default_piece_model
from starcheck.llm.secret_scan import redact_secrets
from starcheck.llm.sentence_pieces import encode_texts
from starcheck.runtime import build_session, scratch_folder
from starcheck.sources.tables import scan_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on documents with a `lang` and drop those in unknown languages.

    Null texts and texts without letters are dropped. A null `lang` alone does not drop a document.
    If no document is labeled, every text that contains a letter is kept.
    """
    limit_arrow_batch_size(spark)
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (80% similarity on 5-word shingles).

    Duplicate rows are kept once. Null texts and texts without words match nothing and are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of a `benchmark` item. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    return decontaminate(docs, scan_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`, keeping all rows. Rows without secrets are unchanged."""
    original_col = unique_column_name("_before", docs)
    redacted = redact_secrets(docs.withColumn(original_col, col("text")))
    if "n_chars" in docs.columns:
        length = when(col("text") != col(original_col), F.length("text"))
        redacted = redacted.withColumn("n_chars", length.otherwise(col("n_chars")))
    return redacted.drop(original_col)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its SentencePiece `ids` and `n_tokens`. Null text yields no ids."""
    limit_arrow_batch_size(spark)
    encoded = encode_texts(docs, default_piece_model())
    return encoded.withColumn("n_tokens", size("ids").cast("bigint")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table."""
    scratch_dir = scratch_folder(spark)
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
