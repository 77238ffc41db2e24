"""Tests for conversation repair against a search over all edit scripts. All conversations are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from ebbline.llm.jobs import repaired_conversations
from ebbline.llm.repair import repair_conversations, build_repair_report
from ebbline.llm.turn_grammar import EditCosts, ConversationRepairer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, to_sorted_tuples

SCHEMA = "conv_id long, turn long, role string, text string"


def find_min_cost_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the optimal (cost, edit script, turns) for (role, text, fault) rows using uniform-cost search."""
    queue, visited = [(0, "", (), 0)], set()
    while True:
        cost, script, turns, position = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if not re.fullmatch("s?(ua)*u?", initials) or (position, initials) in visited:
            continue
        visited.add((position, initials))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, turns
        edits = [
            (costs.insert, "I", ((new_role, ""),), 0)
            for new_role in ("user", "assistant")
        ]
        for role, text, fault in rows[position : position + 1]:
            edits.append((costs.delete, "D", (), 1))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits.append((penalty, "K", ((role, text),), 1))
                edits += [
                    (penalty + costs.rerole, "R", ((new_role, text),), 1)
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op, added_turns, n_consumed in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    script + op,
                    turns + added_turns,
                    position + n_consumed,
                ),
            )


def reference_report(rows: list[tuple]) -> list[tuple]:
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        classified = []
        for *_, role, text in sorted(conv_rows):
            last_char = text.rstrip(" \t\n\v\f\r")[-1:]
            is_duplicate = any((role, text) == row[:2] for row in classified)
            faults = {
                "blank": not last_char,
                "duplicate": is_duplicate,
                "truncated": last_char not in ".!?",
                None: True,
            }
            classified.append(
                (
                    role,
                    text,
                    next(fault for fault, applies in faults.items() if applies),
                )
            )
        turn_numbers = {turn for _, turn, *_ in conv_rows} - {None}
        faults = Counter(fault for *_, fault in classified)
        n_invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(classified)
        )
        cost, script, turns = find_min_cost_repair(classified)
        digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        counts = (faults["blank"], faults["duplicate"], faults["truncated"])
        report.append(
            (conv_id, gaps, *counts, n_invalid_transitions, cost, script, digest)
        )
    return to_sorted_tuples(report)


def symbols_to_rows(symbols: str) -> list[tuple]:
    return [
        (
            symbol.lower(),
            "",
            "blank" if symbol == "-" else "truncated" if symbol.isupper() else None,
        )
        for symbol in symbols
    ]


def make_malformed_rows() -> list[tuple]:
    rng = random.Random(5)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "admin", "", None]
    texts = [
        *(f"Line {i}." for i in range(25)),
        "Really?\n ",
        "No!",
        "cut o",
        "stop. ",
        *EDGE_CASE_TEXTS,
    ]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, 2 * turn, -3, None]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(60)]
        for turn in range(rng.randint(1, 24))
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(2, 3, 1, 1), EditCosts(1, 1, 1, 0)]
)
def test_repair_returns_lexicographically_smallest_min_cost_script(costs):
    rng = random.Random(1)
    repairer = ConversationRepairer(costs)
    short_sequences = (
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaoU-", repeat=length)
    )
    for symbols in [
        *short_sequences,
        *("".join(rng.choices("uuuaaasoSUA-", k=14)) for _ in range(200)),
    ]:
        script = repairer.repair(symbols)
        assert (script.cost, script.label) == find_min_cost_repair(
            symbols_to_rows(symbols), costs
        )[:2], symbols


def test_decode_streams_edits_with_bounded_lag():
    repairer = ConversationRepairer(EditCosts())
    consumed = []

    def stream_transitions():
        for symbol in "s" + "uauua-uaUa" * 500:
            consumed.append(symbol)
            yield repairer.crossings(symbol)

    assert (
        max(
            len(consumed) - i
            for i, _ in enumerate(repairer.decode(stream_transitions()))
        )
        < 20
    )


@pytest.mark.parametrize(("n_rows", "opening"), [(40_000, "KRKR"), (40_001, "DKRK")])
def test_repair_handles_tie_broken_only_by_last_row(n_rows, opening):
    assert (
        ConversationRepairer(EditCosts()).repair("u" * n_rows).label.startswith(opening)
    )


@pytest.mark.parametrize("piece_bytes", [1 << 20, 1500, 1])
def test_repairs_match_reference_for_any_chunk_size(spark, as_if_huge, piece_bytes):
    rows = [
        *make_malformed_rows(),
        (70, 0, "user", "word " * 300_000 + "end."),
        *[(70, 1, "assistant", "Again.")] * 50,
    ]
    chunks_df = repair_conversations(
        documents(spark, rows, SCHEMA), piece_bytes=piece_bytes
    )
    assert to_sorted_tuples(
        build_repair_report(chunks_df).collect()
    ) == reference_report(rows)


@pytest.mark.parametrize("piece_bytes", [1 << 20, 1])
def test_inserted_turns_are_empty_and_new_roles_alternate(spark, piece_bytes):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("tool", "Hi."),
        ("user", "Still there?"),
    ]
    df = documents(spark, [(1, turn, *row) for turn, row in enumerate(turns)], SCHEMA)
    chunks = (
        repair_conversations(df, EditCosts(rerole=3, delete=9, insert=1), piece_bytes)
        .orderBy("piece")
        .collect()
    )
    assert "".join(chunk.audit for chunk in chunks) == "KIKIRKI"
    empty_user = ("user", "")
    empty_assistant = ("assistant", "")
    expected = [
        turns[0],
        empty_user,
        turns[1],
        empty_user,
        ("assistant", "Hi."),
        turns[3],
        empty_assistant,
    ]
    assert [tuple(turn) for chunk in chunks for turn in chunk.turns] == expected


def test_gap_overflow_returns_null_and_empty_input_returns_no_rows(spark):
    extremes_df = documents(
        spark, [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")], SCHEMA
    )
    assert repair_conversations(extremes_df).select("gaps", "audit").collect() == [
        (None, "KK")
    ]
    assert (
        build_repair_report(
            repair_conversations(documents(spark, [], SCHEMA))
        ).collect()
        == []
    )


def test_repair_job_returns_only_valid_conversations(spark, data_sets):
    repaired = repaired_conversations(spark, data_sets / "sf0.01").collect()
    assert repaired and all(
        re.fullmatch("(s?(ua)+)?", "".join(turn.role[0] for turn in row.turns))
        for row in repaired
    )
