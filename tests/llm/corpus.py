"""Small synthetic test corpora. All text is hand-written or generated from invented syllables."""

import os
import re
from collections.abc import Iterable
from random import Random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from topicworks.llm.texts import WORD_PATTERN

SYLLABLES = {
    "north": ["sk", "ald", "orn", "vik", "hu", "ström", "gr", "en"],
    "south": ["la", "mi", "ció", "to", "ra", "que", "ne", "so"],
    "east": ["ка", "ши", "то", "мир", "зе", "ну", "ля", "ов"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two WORDS",
    "a\x00b c 森林😀",
    "\n\nend.\n",
    "12 34 !",
]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row draw shard group rank next position version owner digest node pivot block runs lines "
    "number before place spans score found copies n quota a.b"
).split()


def prose(random: Random, words: int, language: str = "north") -> str:
    """Generate random words of one to three syllables. Short words repeat frequently."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(random.choices(syllables, k=random.randint(1, 3))) for _ in range(words)
    )


def junk(random: Random, words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    clean_words = prose(random, words).split()
    variants = [
        [f"{w.upper()}!!" for w in clean_words],
        [f"{w}###" for w in clean_words],
        clean_words[:1] * words,
    ]
    return " ".join(random.choice(variants))


def replace_random_words(random: Random, text: str, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with newly generated ones."""
    words = text.split(" ")
    for i in random.sample(range(len(words)), num_replacements):
        words[i] = f"new{random.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def get_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a two-partition documents DataFrame with extra columns operators must preserve."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("unrelated").alias(name) for name in CONFLICTING_COLUMNS]
    )


def get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
