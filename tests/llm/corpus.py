"""Small synthetic test corpora. All prose, low-quality text and languages are generated from syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka lo mi ne tu ra si po ve da".split(),
    "bb": "sch ung ber eit öl pf ach zu ßen gr".split(),
    "cc": "да не ко ви ст ра мо пр ль ни".split(),
}
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = """row size rank cell draw copies ticket salt identity fingerprint repeats doc version lines firsts
words score ids count good report place shard node vector first removed_lines a.b""".split()

EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "aa", ""),
    (9003, " \t\n\r\x0b\x0c\n", "aa", "web"),
    (9004, "One", None, "web"),
    (9005, "ÉCOLE a\u00a0b \u2003 c\x1fd 𝒳\x00y\r\nTwo\x0bwords", "bb", "Web"),
    (9006, "the same row comes twice", "aa", "𝒳"),
    (9006, "the same row comes twice", "aa", "𝒳"),
    (9006, "and its id a third time", "aa", "￮"),
    (None, "a row without an id", "aa", None),
    (None, "another one that lacks it", "aa", None),
    (-(2**63), "12 + 34 = 46", "aa", "web"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_sentence(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def prose(rng: random.Random, num_lines: int = 5, lang: str = "aa") -> str:
    return "\n".join(
        random_sentence(rng, rng.randint(15, 60), lang) for _ in range(num_lines)
    )


def corrupt_text(rng: random.Random, text: str) -> str:
    """Apply one of four randomly chosen corruptions to every line of the text."""
    corrupt_words = rng.choice(
        [
            " | ".join,
            lambda words: " ".join(word + 3 * rng.choice("#$%") for word in words),
            lambda words: " ".join(f"{word.upper()}!!" for word in words),
            lambda words: " ".join(len(words) * words[:1]),
        ]
    )
    return "\n".join(corrupt_words(line.split()) for line in text.split("\n"))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"x{rng.randrange(10**6)}"]
    return " ".join(words)


def numbered(texts: list[str]) -> list[tuple]:
    return [
        (doc_id, text, "aa", f"source{doc_id % 4}") for doc_id, text in enumerate(texts)
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string"
        )
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
