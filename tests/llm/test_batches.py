import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from starcheck.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    map_text_chunks,
    limit_arrow_batch_size,
)
from tests.llm.corpora import make_numbered_docs_df


def test_chunked_batches_preserve_row_alignment(spark):
    texts = ["a" * size for size in (3, 0, 40, 5, 5, 5, 1, 0)]
    identity_col = map_text_chunks(lambda chunk: chunk, "string", col("text"), limit=10)
    assert make_numbered_docs_df(spark, texts).select(
        "text", identity_col
    ).collect() == [(t, t) for t in texts]


def test_limits_arrow_batch_size_unless_already_configured(spark):
    session, text_length = spark.newSession(), 100_000
    batch_size_udf = arrow_udf(
        lambda texts: pa.repeat(len(texts), len(texts)), "bigint"
    )
    limit_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        f"lpad(id, {text_length}, 'a') AS text"
    )
    assert (
        texts_df.agg(F.max(batch_size_udf("text"))).first()[0]
        <= BATCH_BYTES // text_length + 1
    )

    session.conf.set(BATCH_BYTES_CONFIG_KEY, 12345)
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "12345"
