"""Fault detection and minimum-cost structural repair for conversations.

Spark sorts the rows and flags their faults. Python receives one symbol per row and returns an edit
script, which Spark applies. A conversation that fits in one chunk is shuffled once and repaired within its partition.

Longer conversations are range-partitioned into chunks, however their turn numbers are distributed. Each
chunk is decoded from every start state in parallel, then a second pass of the same decoder, over one
compact row per chunk, selects among the candidate scripts. The result is independent of chunk boundaries.
"""

import hashlib
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.llm.frames import stored, with_exclusive_running_sum
from ebbline.llm.pieces import null_to_empty
from ebbline.llm.turn_grammar import (
    FORCED_DELETE,
    EditCosts,
    ConversationRepairer,
    parse_edit_script,
)
from ebbline.llm.viterbi import Transition
from ebbline.operators.joins import attach, look_up

FAULT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
PIECE_BYTES = 1 << 20

# Minimum size counted per row, so that chunks of tiny texts also have a bounded row count.
_MIN_ROW_BYTES = 256
_WHITESPACE = " \t\n\v\f\r"
_SORT_COLUMNS = ("turn", "role", "text")

_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: long, label: string>>"
)
_EDIT_SCRIPT_SCHEMA = (
    "struct<cost: long, audit: string, plan: array<struct<row: int, role: string>>>"
)
_ARROW_TRANSITIONS_TYPE = pa.list_(
    pa.struct(
        {
            "source": pa.int32(),
            "target": pa.int32(),
            "cost": pa.int64(),
            "label": pa.utf8(),
        }
    )
)
_ARROW_PLAN_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.utf8()}))
_ARROW_EDIT_SCRIPT_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.utf8(), "plan": _ARROW_PLAN_TYPE}
)


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text`, returning one row per conversation or chunk of a long one.

    The chunk id `piece` increases in conversation order and is null for unchunked conversations. Each row
    has the repaired `turns` (`role`, `text`), an `audit` of the edits and these metrics, additive across chunks:

    - `gaps`: number of skipped turn numbers; null if the count overflows a long.
    - `blank`, `duplicate`, `truncated`: row counts by first matching fault: whitespace-only text, the same
      role and text as an earlier row, or no trailing `.`, `!` or `?`. Blank and duplicate rows are deleted.
    - `illegal`: number of invalid role transitions between adjacent rows.
    - `cost`: total edit cost.

    Rows are ordered by turn, nulls first, with ties broken by role and text. A null role or text is treated
    as empty, and rows with a null `conv_id` form one conversation. Long texts are not truncated, extra
    columns are ignored, and empty input yields empty output.
    """
    repairer = ConversationRepairer(costs)
    turns_df = turns_df.select(
        "conv_id",
        F.col("turn").cast("long"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    row_size = F.greatest(F.octet_length("text"), F.lit(_MIN_ROW_BYTES))
    sizes_df = turns_df.groupBy("conv_id").agg(F.sum(row_size).alias("size"))
    oversized_ids_df = stored(
        sizes_df.filter(F.col("size") > piece_bytes).select("conv_id")
    )
    if oversized_ids_df.isEmpty():
        return _repair_unchunked(turns_df, repairer)
    small_df, oversized_df = (
        look_up(turns_df, oversized_ids_df, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _repair_unchunked(small_df, repairer).union(
        _repair_chunked(oversized_df, repairer, row_size, piece_bytes)
    )


def build_repair_report(repaired_df: DataFrame) -> DataFrame:
    """Return each conversation's metrics, `audit` and `repaired_sha256`, the digest of its `role:text` lines.

    SHA-256 must be computed sequentially, so all chunks of a long conversation stream through one task.
    """

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, chunks in groupby(_iter_rows(batches), itemgetter("conv_id")):
            digest = hashlib.sha256()
            separator = b""
            audit_parts = []
            for chunk in chunks:
                audit_parts.append(chunk["audit"])
                if chunk["lines"]:
                    digest.update(separator + chunk["lines"])
                    separator = b"\n"
            columns = [
                pa.array([conv_id], pa.int64()),
                ["".join(audit_parts)],
                [digest.hexdigest()],
            ]
            yield pa.record_batch(columns, ["conv_id", "audit", "repaired_sha256"])

    lines = F.expr(
        r"binary(array_join(transform(turns, turn -> concat(turn.role, ':', turn.text)), '\n'))"
    )
    is_unchunked = F.col("piece").isNull()
    repaired_df = stored(
        repaired_df.select(
            F.col("conv_id").cast("long"),
            *METRIC_COLUMNS,
            "audit",
            F.when(is_unchunked, F.sha2(lines, 256)).alias("repaired_sha256"),
            F.when(~is_unchunked, lines).alias("lines"),
            "piece",
        )
    )
    chunks_df = repaired_df.filter(~is_unchunked)
    partitioned_df = chunks_df.select("conv_id", "piece", "audit", "lines").repartition(
        "conv_id"
    )
    digests_df = partitioned_df.sortWithinPartitions("conv_id", "piece").mapInArrow(
        merge_chunks, "conv_id long, audit string, repaired_sha256 string"
    )
    totals = (
        F.expr(f"if(count({name}) = count(*), try_sum({name}), NULL) AS {name}")
        for name in METRIC_COLUMNS
    )
    chunked_report_df = attach(
        chunks_df.groupBy("conv_id").agg(*totals), digests_df, ["conv_id"]
    )
    return (
        repaired_df.filter(is_unchunked)
        .drop("lines", "piece")
        .unionByName(chunked_report_df)
    )


def _repair_unchunked(turns_df: DataFrame, repairer: ConversationRepairer) -> DataFrame:
    def compute_edit_scripts(sequences: pa.Array) -> pa.Array:
        patterns = sequences.dictionary_encode()
        scripts = [
            _to_edit_script(repairer.repair(pattern))
            for pattern in patterns.dictionary.to_pylist()
        ]
        return pa.array(scripts, _ARROW_EDIT_SCRIPT_TYPE).take(patterns.indices)

    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    grouped_df = _group_chunk_rows(
        turns_df.repartition("conv_id").withColumn("is_repeat", is_duplicate), "conv_id"
    )
    grouped_df = grouped_df.selectExpr(
        "*",
        "bigint(NULL) AS piece",
        "bigint(NULL) AS last_turn",
        "string(NULL) AS last_role",
    )
    return _apply_edit_scripts(
        grouped_df.withColumn(
            "script", F.arrow_udf(compute_edit_scripts, _EDIT_SCRIPT_SCHEMA)("signs")
        )
    )


def _repair_chunked(
    turns_df: DataFrame,
    repairer: ConversationRepairer,
    row_size: Column,
    piece_bytes: int,
) -> DataFrame:
    def compute_transitions(sequences: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(map(tuple, repairer.crossings(symbols)))
                for symbols in sequences.to_pylist()
            ],
            _ARROW_TRANSITIONS_TYPE,
        )

    def select_edit_scripts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_chunk_ids = deque()

        def enqueue_chunk(chunk: dict) -> list[Transition]:
            pending_chunk_ids.append(chunk["piece"])
            return [Transition(**fields) for fields in chunk["moves"]]

        for _, chunks in groupby(_iter_rows(batches), itemgetter("conv_id")):
            for transition in repairer.decode(map(enqueue_chunk, chunks)):
                script = pa.array(
                    [_to_edit_script(transition)], _ARROW_EDIT_SCRIPT_TYPE
                )
                yield pa.record_batch(
                    {"piece": [pending_chunk_ids.popleft()], "script": script}
                )

    # A unique row id lets a range boundary fall between identical rows. Materialising keeps the ids stable.
    numbered_df = stored(turns_df.withColumn("copy", F.monotonically_increasing_id()))
    content_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    )
    offsets_df = with_exclusive_running_sum(
        numbered_df, "offset", row_size, "conv_id", *_SORT_COLUMNS, "copy"
    ).withColumn("said", content_hash)
    first_offsets_df = offsets_df.groupBy("conv_id", "said").agg(
        F.min("offset").alias("first_offset")
    )
    flagged_df = attach(offsets_df, first_offsets_df, ["conv_id", "said"]).selectExpr(
        "*",
        "offset > first_offset AS is_repeat",
        f"offset DIV {piece_bytes} AS stretch",
    )
    chunks_df = stored(
        _group_chunk_rows(flagged_df, "conv_id", "stretch", piece=F.min("offset"))
    )

    candidates_df = chunks_df.select(
        "conv_id",
        "piece",
        F.arrow_udf(compute_transitions, _TRANSITIONS_SCHEMA)("signs").alias("moves"),
    )
    sorted_df = candidates_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    scripts_df = sorted_df.mapInArrow(
        select_edit_scripts, f"piece long, script {_EDIT_SCRIPT_SCHEMA}"
    )
    window = Window.partitionBy("conv_id").orderBy("piece")
    lag_columns = (
        F.lag(F.element_at("rows", -1)[name]).over(window).alias(f"last_{name}")
        for name in ("turn", "role")
    )
    return _apply_edit_scripts(
        attach(
            chunks_df,
            attach(scripts_df, chunks_df.select("piece", *lag_columns), ["piece"]),
            ["piece"],
        )
    )


def _group_chunk_rows(
    turns_df: DataFrame, *keys: str, **aggregates: Column
) -> DataFrame:
    """Aggregate to one row per chunk: its sorted `rows`, each tagged with a `fault`, and their symbols in `signs`."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = F.when(last_char == "", "blank").when(F.col("is_repeat"), "duplicate")
    fault = fault.when(~last_char.isin(".", "!", "?"), "truncated")

    def to_symbol(row: Column) -> Column:
        initial = F.left(row.role, F.lit(1))
        role_code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
        return (
            F.when(row.fault.isNull(), role_code)
            .when(row.fault == "truncated", F.upper(role_code))
            .otherwise(FORCED_DELETE)
        )

    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*_SORT_COLUMNS, fault.alias("fault")))
    ).alias("rows")
    chunks_df = turns_df.groupBy(*keys).agg(
        sorted_rows, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return chunks_df.withColumn(
        "signs", F.array_join(F.transform("rows", to_symbol), "")
    )


def _apply_edit_scripts(chunks_df: DataFrame) -> DataFrame:
    """Apply each chunk's `script` and count its faults. `last_turn` and `last_role` come from the previous chunk."""

    def lag_expr(name: str) -> str:
        return f"if(place = 0, last_{name}, rows[place - 1].{name})"

    gap_size = f"if(row.turn > {lag_expr('turn')}, try_subtract(row.turn - 1, {lag_expr('turn')}), 0L)"
    role_pair = f"concat(left({lag_expr('role')}, 1), left(row.role, 1))"
    role = "coalesce(turn.role, get(rows, turn.row).role)"
    text = "coalesce(get(rows, turn.row).text, '')"
    return chunks_df.selectExpr(
        "conv_id",
        "piece",
        f"transform(script.plan, turn -> struct({role} AS role, {text} AS text)) AS turns",
        "script.audit",
        f"aggregate(transform(rows, (row, place) -> {gap_size}), 0L, (others, own) -> try_add(others, own)) AS gaps",
        *(
            f"bigint(size(filter(rows.fault, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULT_TYPES
        ),
        f"bigint(size(filter(rows, (row, place) -> {role_pair} NOT IN ('su', 'ua', 'au')))) AS illegal",
        "script.cost",
    )


def _to_edit_script(transition: Transition) -> tuple:
    return transition.cost, transition.label, parse_edit_script(transition)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
