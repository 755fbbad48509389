"""Column expressions and joins shared by all document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

# Both fields are nullable to match stored tables. Otherwise a join would add a cast and reshuffle.
IDENTITY_TYPE = "STRUCT<doc_id: LONG, text_hash: LONG>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def identity() -> Column:
    """Return a compact, non-null join key that distinguishes different texts with the same id."""
    return F.struct("doc_id", xxhash64(text_or_empty())).cast(IDENTITY_TYPE)


def join_by_identity(docs: DataFrame, identities: DataFrame, how: str) -> DataFrame:
    """Join documents to a table on `identity`, nesting their columns in a `doc` struct."""
    keyed_docs = docs.select(identity().alias("identity"), F.struct("*").alias("doc"))
    return keyed_docs.join(identities, "identity", how)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
