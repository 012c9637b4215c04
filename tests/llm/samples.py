"""Helpers for building small document tables. All text here is synthetic."""

import os
import random
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackpulse.llm.vocabulary import DEFAULT_TOKENIZER

SYLLABLES = {
    "en": "the and ing tion wh ea ould sh ly ter of with".split(),
    "de": "der und sch ung keit ei pf ü tz lich ß ge".split(),
    "el": "και το ση μα ος πρ αν ει ου τη λο γι".split(),
}


def generate_prose(n_words: int, seed: object = 0, lang: str = "en") -> str:
    """Generate deterministic pseudo-words grouped into sentences and paragraphs."""
    rng = random.Random(f"{lang}{seed}")
    words, separator = [], "\n"
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        word = word if separator in (" ", ", ") else word.capitalize()
        (separator,) = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 8, 4])
        words.append(word + separator)
    return "".join(words).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "12 + 34",
    "Twice the SAME row",
    "Twice the SAME row",
    "It's\tDÉJÀ  vu\r\n\x0b\x00\x1c\x85\xa0 日本語 😀 İ e\u0301",
    "a" * 5_000,
    generate_prose(90_000),
    None,
]


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def table(spark, schema: str, rows: list[tuple]):
    """Create a DataFrame from rows, split into three partitions unless empty."""
    if not rows:
        return spark.createDataFrame([], schema)
    names = [field.split()[0] for field in schema.split(", ")]
    arrays = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(pa.table(arrays, names=names), schema).repartition(3)


def documents(spark, texts: list[str | None]):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_conflicting_columns(df, *names: str):
    """Add dummy columns with the given names, plus one whose name requires quoting."""
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in (*names, "odd.`name"))
    )


def read_sample_rows(data_root, table_name: str) -> list[dict]:
    return pq.read_table(data_root / "sf0.01" / f"{table_name}.parquet").to_pylist()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
