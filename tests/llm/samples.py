"""Synthetic texts and tables for the corpus tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "row key group count word mask size score digest place length tie shard host page _salt a.b".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
_FUNCTION_WORDS = "the of and to a in is that it for as with was on be by".split()


def generate_prose(seed, n_words=120, syllables=_SYLLABLES):
    """Generate sentences of random pseudo-words, mixed with about one third English function words."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=3))
        )
        words.append(
            {0: word.capitalize(), 9: f"{word}."}.get(i % 10, word)
            + ("\n" if i % 30 == 29 else " ")
        )
    return "".join(words).strip()


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "a",
    "a  b\n\nc ",
    " a b c",
    "A b c",
    "12 345 !?",
    "no break em\x1cfile\x85next\0nul",
    "▁lower ▁▁blocks▁",
    "é é İ ΟΔΟΣ straße J̌ it's IT'S",
    "漢字と𠛡 🙂\U000e0041",
    "<s> </s> <unk> <|endoftext|> a<|endoftext|>b",
    "go go go go\ngo go go go\n \n \ngo",
    "x" * 3000,
    generate_prose(0),
    generate_prose(1, 30_000),
]


def create_df(spark, rows, schema=DOCS_SCHEMA):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def add_conflicting_columns(df):
    """Add each column in `CONFLICTING_COLUMNS`, using its name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows():
    """Return a row per edge-case text, plus a duplicate row, a row with a duplicate id, and two with null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [
        *rows,
        rows[-2],
        (4, generate_prose(2)),
        (None, generate_prose(0)),
        (None, generate_prose(3)),
    ]


def get_conflicting_column_values(df, but=()):
    """Return the actual and expected distinct values of the conflicting columns.

    Use `but` to exclude columns that an operator is meant to overwrite.
    """
    names = [name for name in CONFLICTING_COLUMNS if name not in but]
    return [
        list(row)
        for row in df.select([f"`{name}`" for name in names]).distinct().collect()
    ], [names]
