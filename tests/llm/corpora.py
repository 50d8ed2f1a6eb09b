"""Test data builders for small corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally or in their output.
CLASHING_NAMES = (
    "doc variant row start end windows route piece node size label band kept spans score lang_pred "
    "component_id contaminated length offset sequence_id value kind _salt"
).split()


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{position}"
    return " ".join(words)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_NAMES))


def make_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Build a DataFrame from rows, adding columns that collide with the operators' column names."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return with_clashing_columns(spark.createDataFrame(table, struct_type).coalesce(3))


def make_edge_case_documents(first_id):
    """Return (doc_id, text) rows with null, empty, blank, multibyte, repetitive and long texts."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "no\u00a0break\u2003em \x00nul \x1fcontrol \x85next",
        "日本語のテキスト🙂 " * 40,
        "a" * 3000,
        "ab " * 1500,
        generate_text("long", 14_000),
    ]
    return list(enumerate(texts, first_id))
