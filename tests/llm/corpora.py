"""Small synthetic corpora for testing the text operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcheck.frames import create_local_df

DOCS_SCHEMA = "doc_id bigint, text string"
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SYLLABLES = "ba ke mi no pu ra se ti vo wa zu lé".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 345",
    "😀 漢字 ǅ",
    "\x00\ufeff",
    "a" * 100_000,
]


def words(seed, num_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words, syllables=SYLLABLES):
    return " ".join(words(seed, num_words, syllables))


def replace_random_words(text, seed, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_docs_df(spark, rows, schema=DOCS_SCHEMA):
    return create_local_df(spark, rows, schema).coalesce(2)


def make_numbered_docs_df(spark, texts):
    return make_docs_df(spark, enumerate(texts))


def with_clashing_columns(df, column_names):
    """Add columns to test for name collisions. Each holds its own name as a literal value."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in column_names.split()]
    )


def write_corpus(output_dir, **rows_by_table):
    """Write all corpus tables to `output_dir`. Tables not in `rows_by_table` are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
