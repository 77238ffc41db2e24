"""Helpers for reading corpus tables and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.folders import PathLike
from ebbline.sources.tables import read_columns

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus(
    spark: SparkSession, data_dir: PathLike, table_name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a corpus table (all by default), using the types in `SCHEMAS`."""
    return read_columns(
        spark,
        data_dir,
        table_name,
        {
            column: SCHEMAS[table_name][column]
            for column in columns or SCHEMAS[table_name]
        },
    )


def resolve_tokenizer_path(
    filename: str, tokenizer_dir: PathLike | None = None
) -> Path:
    """Return a vocabulary file's path on the submitting machine. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename
