"""Synthetic text and DataFrame builders for the corpus operator tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from saleday.sources.small import create_local_df

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = """
    a b block bucket component copies count digest edits host ids kept length node n_words offset
    path place rank row row_hash rule score shard size start target template text_hash verdict
    dotted.name""".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words, about 25% of which are stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(["the", "of", "and", "to"])
            if rng.random() < 0.25
            else "".join(rng.choices("abcdefghilmnoprstué", k=rng.randint(3, 8)))
        )
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 30 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_words(text: str, seed: int, n_changes: int) -> str:
    """Replace `n_changes` randomly chosen words in the text with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS ",
    "a  b   c\n\n d \n e\u00a0 f\u2003\u2003g \u3000h\x85 \x1c i",
    "it's we'LL don't 're x'y 12ab3 ...!? a.b,c",
    "İstanbul ÄÖÜ ß 日本語のテキスト 😀😀 привет, мир\0end",
    "a  <|endoftext|> b<|endoftext|>\n\n <|endof text|>",
    "ha " * 400,
    "x" * 5000,
    "same line\nsame line\n \n \nsame line\r\nother",
    generate_prose(0, 30_000),
]
# Includes a duplicate row, an ID shared by two texts, a negative ID and a null ID.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "one"),
    (5, "other"),
    (-7, "one"),
    (None, "no id"),
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns named after `CLASHING_NAMES`."""
    df = create_local_df(spark, rows, schema)
    extra_columns = [
        lit("clash").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_columns).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, "page_id long, url string, html string")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
