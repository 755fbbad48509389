"""Builders and assertions for small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Names that collide with the operators' intermediate and output columns, or that need quoting.
CLASHING_NAMES = """
    address block component cuts doc features fields fingerprint identity key label length n_words
    order place prediction probability rawPrediction row rule score seat shard size SLOT winner a.b
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate random words of alternating consonants and vowels."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    words = (
        syllables[n % 60] + syllables[n // 60 % 60] + "n" * (n // 3_600)
        for n in word_ids
    )
    return " ".join(words)


def make_edge_case_documents() -> list[Doc]:
    """Return documents with edge-case texts and IDs.

    Covers null, blank, very long and duplicate texts, irregular whitespace, and duplicate, null
    and extreme IDs.
    """
    passage = make_random_text(1, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, "ÄÖÜ ß İ ΣΑΣ 漢字 🙂 é ́no break wide\x1fsep\x00nul \x85 \a it's"),
        (7, passage),
        (7, passage),
        (7, make_random_text(2, 30)),
        (8, passage),
        (9, "\n " + passage.replace(" ", " \t\r\n", 20) + "  "),
        (10, f"{make_random_text(3, 40)}\n{passage}\n{make_random_text(4, 40)}"),
        (11, make_random_text(5, 70_000)),
        (12, "x" * 50_000),
        (13, "la " * 3_000),
        (None, make_random_text(6, 25)),
        (None, passage),
        (-(2**63), make_random_text(7, 20)),
        (2**63 - 2, make_random_text(7, 20)),
    ]


def make_text_df(
    spark: SparkSession, rows: list[tuple], column_names: str = "doc_id text"
) -> DataFrame:
    """Create a DataFrame with an ID column and a text column."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(texts, pa.string())]
    return spark.createDataFrame(pa.table(columns, names=column_names.split()))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    new_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.withColumns({name: lit("mine") for name in new_columns})


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row in the selected columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_keeps_columns(df: DataFrame, *overwritten: str) -> None:
    """Assert that column names are unique and clashing columns are unchanged unless overwritten."""
    assert len(df.columns) == len({name.lower() for name in df.columns})
    preserved_columns = [
        f"`{name}`" for name in CLASHING_NAMES if name.lower() not in overwritten
    ]
    assert set(count_rows(df, *preserved_columns)) == {
        ("mine",) * len(preserved_columns)
    }
