"""Small test corpora. All text is synthetic."""

import random
import re

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.pieces import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "One two",
    "a b c d",
    "  spaces   around  \n\n and\tbetween  ",
    "it's they'll I'M '' 's 12345 3.14 ?!... <|endoftext|>",
    "no break     wide \u0085 \x1c\x1f nul\x00byte   　x —dash",
    "ÄÖÜ straße İstanbul 漢字かな 🙂🙃 é العربية",
    "x" * 3000,
    " " * 700 + "\n" * 700,
    "ab " * 400,
]

# Column names that operators use internally.
_CONFLICTING_COLUMNS = "row identity n_rows copies size kept score label fingerprint statistics count ids gram start block".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def reference_sketch(text: str | None, scale: int) -> list[int]:
    """Return the lowest hashes of a text's five-word shingles. As in Spark, each word's hash seeds the next."""
    words, hashes = split_words(text), set()
    for start in range(max(1, len(words) - 4)):
        hash_value = 42
        for word in words[start : start + 5]:
            hash_value = xxhash.xxh64_intdigest(word.encode(), hash_value)
        hashes.add(hash_value >> 1)
    return sorted(
        hash_value for hash_value in hashes if hash_value < 2**63 // scale
    ) or [min(hashes)]


def prose(
    seed: int, n_words: int = 120, syllables: str = "ta ne ri so mu lak ven dor"
) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        (
            rng.choice(["a", "of", "the", "in"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllable_pool, k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 15]).capitalize() + "."
        for start in range(0, n_words, 15)
    )


def make_edge_case_rows(
    long_doc_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, a duplicate row, and conflicting, null and extreme IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, long_doc_words)]))
    duplicate = (100, prose(2))
    return [
        *rows,
        duplicate,
        duplicate,
        (101, prose(3)),
        (101, prose(4)),
        (None, prose(5)),
        (-(2**63), "z"),
        (2**63 - 1, "y"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from `rows`, with extra columns whose names collide with operators' internal columns."""
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples and sort them, nulls last."""
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [(value is None, value) for value in row],
    )
