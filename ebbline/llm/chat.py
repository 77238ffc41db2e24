"""Cutting conversations into training windows under a token budget, in built-in functions only.

A turn is written as `<turn ROLE>TEXT</turn>` and a line break. `&`, `<` and `>` inside roles and
texts are escaped as in XML, so no text can forge or end a turn.

The running total of a conversation's tokens is laid over a grid of equal strides, and the turns that
end in one stride form a window. No window depends on where the one before it ended, so no loop runs
over a conversation and no task holds a long one. Each window starts with the system turn and some
recent history. Those are context only: every assistant text is under the loss mask exactly once.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.llm.frames import stored, exclusive_running_sum
from ebbline.llm.pieces import null_to_empty

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_END_OF_TURN = "</turn>\n"
_TURN_PATTERN = f"<turn ([^>]*)>([^<]*){_END_OF_TURN}"

# Running totals are taken within blocks of this many turn numbers, and then over the blocks.
_TURNS_PER_BLOCK = 256


def rough_token_count(text: Column) -> Column:
    """Runs of letters and digits, and single marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|\S"))


@dataclass(frozen=True)
class WindowBudget:
    """How much goes into a window.

    Attributes:
        tokens: The most in a window, with its system turn, history and markup.
        history: The most that repeated earlier turns take; never over a third of what the system turn leaves.
        count_tokens: Measures a formatted turn, or names a column that holds its count. The default is rough:
            a subword tokenizer may need twice as many. For a hard limit, use `with_token_counts`.
    """

    tokens: int = 1024
    history: int = 256
    count_tokens: Callable[[Column], Column] | str = rough_token_count

    def __post_init__(self) -> None:
        if self.tokens < 1 or self.history < 0:
            raise ValueError("tokens must be positive and history not negative")


def with_token_counts(
    turns: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Add `n_tokens`, the measure of each turn as it will be formatted. A costly tokenizer thus runs only once."""
    return stored(
        turns.withColumn(
            "n_tokens",
            count_tokens(_format_turn(null_to_empty("role"), null_to_empty("text"))),
        )
    )


def format_chats(turns: DataFrame, budget: WindowBudget = WindowBudget()) -> DataFrame:
    """Turn rows of `conv_id`, `turn`, `role` and `text` into windows.

    A window has `conv_id`, its formatted `text` and `n_tokens`. Its first `n_repeated` turns are
    context; then come `n_turns` new ones, from number `first_turn` of the conversation. `loss_spans`
    gives the `start` (from 0) and `length`, in code points, of each new assistant text. `home` is the
    block of turn numbers that holds the whole conversation, or null if it reaches over several.

    The system turn is the conversation's first, if it has that role. Turns are never cut: one that
    cannot fit gets a window above the budget. A null role or text is empty, and null is a
    conversation like any other. Rows without a turn number come last; tied and repeated rows are all
    kept, ordered by role and text. Other columns are ignored, and no rows give no rows.
    """
    own = F.expr("filter(turns, turn -> turn.part = part)")
    earliest = "greatest(0, own[0].start - history, element_at(own, -1).end - room)"
    history = F.expr(
        f"filter(turns, turn -> turn.start >= {earliest} AND turn.end <= own[0].start)"
    )
    repeats_system = F.expr("system IS NOT NULL AND own[0].place > 0")
    context = F.concat_ws(
        "", F.when(repeats_system, F.col("system")), "earlier.formatted"
    )
    sized = _with_turn_sizes(turns, budget)
    bases = _compute_block_offsets(sized)
    # The strides of a conversation in one block are gathered where it lies. Only longer ones are shuffled again.
    in_place, across_blocks = (
        _group_by_stride(
            _with_turn_offsets(sized, bases.filter(condition), budget), key
        )
        for condition, key in (
            ("n_blocks = 1", "block"),
            ("n_blocks > 1", "struct(block.conv_id)"),
        )
    )
    return (
        in_place.withColumnRenamed("key", "home")
        .unionByName(across_blocks.drop("key"), allowMissingColumns=True)
        .withColumn(
            "part", F.expr("explode(array_distinct(array_compact(turns.part)))")
        )
        .withColumn("own", own)
        .withColumn("earlier", history)
        .withColumn("context", context)
        .select(
            "conv_id",
            F.expr("own[0].place AS first_turn"),
            F.size("own").alias("n_turns"),
            (F.size("earlier") + repeats_system.cast("int")).alias("n_repeated"),
            (
                F.expr(
                    "element_at(own, -1).end - coalesce(get(earlier, 0), own[0]).start"
                )
                + F.when(repeats_system, F.col("system_tokens")).otherwise(0)
            ).alias("n_tokens"),
            F.concat_ws("", "context", "own.formatted").alias("text"),
            _build_loss_spans(F.col("own"), F.length("context")).alias("loss_spans"),
            "home",
        )
    )


def aggregate_by_conversation(windows: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate windows by `conv_id`. Those with a `home` still lie together, so only the others are shuffled."""
    at_home = (
        windows.filter("home IS NOT NULL")
        .groupBy("home", "conv_id")
        .agg(*aggregates)
        .drop("home")
    )
    return at_home.union(
        windows.filter("home IS NULL").groupBy("conv_id").agg(*aggregates)
    )


def parse_turns(text: Column | str) -> Column:
    """The `role` and `text` of each turn in a window's text, as they were before formatting."""
    roles, texts = (
        F.regexp_extract_all(text, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, said: F.struct(
            _unescape_markup(role).alias("role"), _unescape_markup(said).alias("text")
        ),
    )


def extract_masked_text(text: Column | str, loss_spans: Column | str) -> Column:
    """All that lies under a window's loss mask, unescaped."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda span: _unescape_markup(F.substr(text, span.start + 1, span.length)),
        ),
        "",
    )


def _escape_markup(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape_markup(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _format_turn(role: Column, text: Column) -> Column:
    return F.concat(
        F.lit("<turn "),
        _escape_markup(role),
        F.lit(">"),
        _escape_markup(text),
        F.lit(_END_OF_TURN),
    )


def _with_turn_sizes(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    role = null_to_empty("role")
    text = null_to_empty("text")
    measure = budget.count_tokens
    tokens = (
        F.col(measure)
        if isinstance(measure, str)
        else measure(_format_turn(role, text))
    )
    return turns.select(
        F.struct(
            "conv_id", F.expr(f"turn DIV {_TURNS_PER_BLOCK}").alias("number")
        ).alias("block"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.greatest(tokens, F.lit(1)).alias("tokens"),
    )


def _compute_block_offsets(sized: DataFrame) -> DataFrame:
    """For each block, what comes before it in its conversation, and that conversation's system turn."""
    blocks = sized.groupBy("block").agg(
        F.sum("tokens").alias("tokens"),
        F.count("*").alias("turns"),
        F.expr(
            "min(struct(turn, role, if(role = 'system', struct(text, tokens), NULL) AS system)).system AS opening"
        ),
    )
    by_block = Window.partitionBy("block.conv_id").orderBy(
        F.asc_nulls_last("block.number")
    )
    opening = F.first("opening").over(by_block)
    return blocks.select(
        "block",
        F.count("*")
        .over(
            by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        .alias("n_blocks"),
        exclusive_running_sum("tokens", by_block).alias("tokens_before"),
        exclusive_running_sum("turns", by_block).alias("turns_before"),
        _format_turn(F.lit("system"), opening.text).alias("system"),
        F.coalesce(opening.tokens, F.lit(0)).alias("system_tokens"),
    )


def _with_turn_offsets(
    sized: DataFrame, bases: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Give each turn its `place` and its `start` and `end` in tokens, counted from the end of the system turn."""
    by_turn = Window.partitionBy("block").orderBy("turn", "role", "text")
    start = (
        F.col("tokens_before")
        + exclusive_running_sum("tokens", by_turn)
        - F.col("system_tokens")
    )
    room = f"if(system_tokens < {budget.tokens}, {budget.tokens} - system_tokens, {budget.tokens})"
    return sized.join(bases.hint("merge"), "block").withColumns(
        {
            "place": F.col("turns_before") + F.row_number().over(by_turn) - 1,
            "start": start,
            "end": start + F.col("tokens"),
            "room": F.expr(room),
            "history": F.expr(f"least({budget.history}, {room} DIV 3)"),
        }
    )


def _group_by_stride(placed: DataFrame, key: str) -> DataFrame:
    """One row per stride with its `turns`, which are bounded by the budget.

    A turn's `part` is 0 if it belongs to the stride's window. It is 1 for a turn that starts in the
    stride and reaches too far to share a window. It is null for one that the stride before lends as history.
    """
    width = "(room - history)"
    starts_in, ends_in = (
        f"greatest({position} - history, 0) DIV {width}"
        for position in ("start", "end - 1")
    )
    fits = f"greatest(start, 0) >= {ends_in} * {width}"
    may_be_history = f"tokens <= history AND start >= (stride + 1) * {width} - history"
    strided = placed.withColumn("stride", F.expr(f"if({fits}, {ends_in}, {starts_in})"))
    continues_stride = (
        F.lag("stride")
        .over(Window.partitionBy("block").orderBy("place"))
        .eqNullSafe(F.col("stride"))
    )
    turn = F.struct(
        "place",
        "start",
        "end",
        F.expr(f"CASE WHEN lent = 1 THEN NULL WHEN {fits} THEN 0 ELSE 1 END").alias(
            "part"
        ),
        F.when(
            F.col("role") == "assistant", F.length(_escape_markup(F.col("text")))
        ).alias("target_chars"),
        _format_turn(F.col("role"), F.col("text")).alias("formatted"),
    )
    return (
        strided.withColumn("system", F.when(~continues_stride, F.col("system")))
        .withColumn(
            "lent", F.expr(f"explode(if({may_be_history}, array(0, 1), array(0)))")
        )
        .groupBy(F.expr(f"{key} AS key"), F.expr("stride + lent AS stride"))
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            *(
                F.max(shared).alias(shared)
                for shared in ("system", "system_tokens", "room", "history")
            ),
        )
        .withColumn("conv_id", F.col("key.conv_id"))
    )


def _build_loss_spans(turns: Column, offset: Column) -> Column:
    def add(so_far: Column, turn: Column) -> Column:
        end = so_far.end + F.length(turn.formatted)
        span = F.struct(
            (end - len(_END_OF_TURN) - turn.target_chars).alias("start"),
            turn.target_chars.alias("length"),
        )
        spans = F.when(turn.target_chars.isNull(), so_far.spans).otherwise(
            F.array_append(so_far.spans, span)
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    none = F.array().cast("array<struct<start: int, length: int>>")
    return F.aggregate(
        turns, F.struct(offset.alias("end"), none.alias("spans")), add
    ).spans
