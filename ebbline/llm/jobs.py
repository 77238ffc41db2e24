"""Jobs that run the corpus operators on the tables in a data directory, with production settings."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm.byte_bpe import BytePairCodec
from ebbline.llm.chat import WindowBudget, format_chats, with_token_counts
from ebbline.llm.cross_entropy import cross_entropy_difference
from ebbline.llm.fingerprints import Sketcher, sketch_documents
from ebbline.llm.merkle import MerkleTreeConfig, build_manifest
from ebbline.llm.mixing import plan_mix
from ebbline.llm.pieces import limit_arrow_batch_size
from ebbline.llm.quality import score_quality
from ebbline.llm.repair import repair_conversations
from ebbline.llm.revisits import resolve_revisits
from ebbline.llm.sharding import plan_shards
from ebbline.llm.simhash import find_near_duplicate_groups
from ebbline.llm.tables import read_corpus, resolve_tokenizer_path
from ebbline.llm.token_store import TokenStore, ids_crc32
from ebbline.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from ebbline.llm.turn_grammar import EditCosts
from ebbline.llm.warc import read_warc
from ebbline.llm.word_cache import make_token_counter
from ebbline.operators.joins import look_up
from ebbline.sources.folders import PathLike, get_output_folder
from ebbline.sources.saved import SavedTable

log = logging.getLogger(__name__)

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
EOS_TOKEN_ID = 0


def quality_verdicts(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's base statistics and whether it passes the weighted vote of the quality rules."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_df = score_quality(_read_documents(spark, data_dir))
    return scored_df.select(
        "doc_id", *base_columns, "base_failed", "kept", "quality_probability"
    )


def document_sketches(
    spark: SparkSession, data_dir: PathLike, *, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Compute a hash sketch of each document for estimating similarity and containment."""
    return sketch_documents(
        read_corpus(spark, data_dir, "documents", "doc_id", "text"), sketcher
    )


def toxicity_model(spark: SparkSession, data_dir: PathLike) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, holding out a third for evaluation."""
    labels_df = read_corpus(spark, data_dir, "labels", "doc_id", "toxic").filter(
        ~_is_held_out()
    )
    documents_df = _read_documents(spark, data_dir)
    return fit_toxicity(
        look_up(
            documents_df,
            labels_df.withColumnRenamed("toxic", "label"),
            ["doc_id"],
            "inner",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out of training."""
    documents_df = _read_documents(spark, data_dir)
    scored_df = score_toxicity(documents_df, toxicity_model(spark, data_dir))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_files(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    tokenizer_dir: PathLike | None = None,
) -> DataFrame:
    """Tokenize all documents into the `tokens` store, and read back each one's offset, token count and checksum."""
    store = TokenStore(get_output_folder(spark, out_dir) / "tokens")
    documents_df = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    store.write(
        documents_df,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return store.documents().select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_crc32("ids").alias("ids_crc32"),
    )


def resolved_revisits(
    spark: SparkSession, data_dir: PathLike, out_dir: PathLike | None = None
) -> DataFrame:
    """Resolve each not-modified revisit record to its content. Here `data_dir` is a directory of WARC files.

    All record headers are saved as `warc_index`, with a row for each corrupt section.
    """
    index_table = SavedTable(get_output_folder(spark, out_dir) / "warc_index")
    index_table.replace(read_warc(spark, data_dir))
    if n_corrupt := index_table.read().filter("damage IS NOT NULL").count():
        log.warning(
            "the archive is damaged in %d places; see %s", n_corrupt, index_table.folder
        )
    return resolve_revisits(index_table.read())


def target_likeness(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Score each document by cross-entropy difference, using the documents labelled high quality as the target.

    No document is scored by a model trained on it, so labelled and unlabelled documents are comparable.
    """
    documents_df = _read_documents(spark, data_dir)
    high_quality_df = (
        read_corpus(spark, data_dir, "labels", "doc_id", "quality")
        .filter("quality = 1")
        .distinct()
    )
    return cross_entropy_difference(
        look_up(documents_df, high_quality_df, ["doc_id"]), F.col("quality") == 1
    )


def source_mix(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    return plan_mix(
        read_corpus(spark, data_dir, "documents", "doc_id", "text", "source")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: PathLike, *, tokenizer_dir: PathLike | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    return codec.encode(_read_documents(spark, data_dir), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_windows(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    tokens: int = WindowBudget.tokens,
    history: int = WindowBudget.history,
    tokenizer_dir: PathLike | None = None,
) -> DataFrame:
    """Split conversations into training windows with loss masks, sized in byte-level BPE tokens."""
    limit_arrow_batch_size(spark)
    count_tokens = make_token_counter(
        spark, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    turns_df = with_token_counts(
        read_corpus(spark, data_dir, "conversations"), count_tokens
    )
    return format_chats(
        turns_df, WindowBudget(tokens, history, count_tokens="n_tokens")
    )


def corpus_manifest(
    spark: SparkSession,
    data_dir: PathLike,
    out_dir: PathLike | None = None,
    *,
    shape: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Write each document's hash and Merkle inclusion proof to the `manifest` table."""
    table = SavedTable(get_output_folder(spark, out_dir) / "manifest")
    table.replace(
        build_manifest(read_corpus(spark, data_dir, "documents"), shape).proofs()
    )
    return table.read()


def repaired_conversations(
    spark: SparkSession, data_dir: PathLike, *, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Repair each conversation with minimum-cost edits; return its turns, its violations and the edits."""
    return repair_conversations(read_corpus(spark, data_dir, "conversations"), costs)


def balanced_shards(
    spark: SparkSession,
    data_dir: PathLike,
    *,
    n_shards: int = 24,
    shards_dir: PathLike | None = None,
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and keeping identical texts together.

    `law` names the balancing metric. `grown_shard` is null, since adding a shard would move every boundary.

    Args:
        shards_dir: If set, also write the shards to this new directory.
    """
    documents_df = read_corpus(spark, data_dir, "documents")
    plan = plan_shards(documents_df, n_shards)
    if shards_dir is not None:
        plan.write(documents_df, shards_dir)
    columns = (
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
    return plan.assignments().selectExpr(*columns)


def _read_documents(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read the documents and limit the Arrow batch size, for jobs that send them to Python workers."""
    limit_arrow_batch_size(spark)
    return read_corpus(spark, data_dir, "documents", "doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
