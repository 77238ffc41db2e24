"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
process texts without truncation and return empty output for empty input. Every stage except the last
preserves the input schema, including any extra columns regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbline.llm.byte_bpe import BytePairCodec
from ebbline.llm.jobs import RANK_FILE, toxicity_model
from ebbline.llm.mixing import mix_documents
from ebbline.llm.pieces import limit_arrow_batch_size
from ebbline.llm.quality import drop_low_quality
from ebbline.llm.simhash import drop_near_duplicates
from ebbline.llm.tables import read_corpus, resolve_tokenizer_path
from ebbline.llm.toxicity import drop_toxic
from ebbline.sources.folders import PathLike, get_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Keep documents that pass both the base check and the weighted vote of the quality rules.

    Null and empty texts are dropped. Duplicate rows and rows with a null id are evaluated like any other row.
    """
    limit_arrow_batch_size(spark)
    return drop_low_quality(docs)


def filter_toxicity(
    spark: SparkSession, docs: DataFrame, sf_dir: PathLike
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Null and empty texts are scored using only the model's intercept. Duplicate rows get the same prediction.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates.

    Null and empty texts form one cluster, duplicate rows collapse to a single row, and null ids sort last.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Downsample or upsample each source to its target, preserving document ids.

    A null source is its own group, null and empty texts have size zero, and duplicate rows count as one document.
    """
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: PathLike) -> DataFrame:
    """Return each row's token ids and the SHA-256 of the decoded bytes, which matches the hash of its text.

    Null and empty texts produce no tokens. Duplicate rows and rows with a null id are all encoded.
    """
    limit_arrow_batch_size(spark)
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANK_FILE))
    encoded_df = codec.encode(docs, decode=True)
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(
    spark: SparkSession, sf_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Run all stages on the `documents` table. Each writes Parquet to a new directory named after the stage."""
    output_folder = get_output_folder(spark, out_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(str(output_folder / name))
        docs = spark.read.parquet(str(output_folder / name))
    return docs
