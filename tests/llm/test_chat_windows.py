import hashlib
import random
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from txlake.llm.chat_template import (
    BOS_TOKEN,
    CONTROL_STRINGS,
    ChatTemplate,
    parse_turns,
)
from txlake.llm.chat_windows import (
    WindowBudget,
    audit_sections,
    audit_windows,
    choose_window_spans,
    format_sections,
    format_windows,
)
from txlake.sources.scratch import materialize

# All chat turns in this file are synthetic test data.
SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*CONTROL_STRINGS, "\\", "<", "[", "/s>", "INST]", "\n", "a", "user"]
    )
).map("".join)


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_render_and_parse_round_trip(turns):
    template = ChatTemplate()
    assert (
        list(
            parse_turns(
                BOS_TOKEN
                + "".join(part for turn in turns for part in template.render(*turn))
            )
        )
        == turns
    )
    assert not any(
        control in template.escape(text)
        for _, text in turns
        for control in CONTROL_STRINGS
    )


def test_spans_include_history_within_budget():
    budget = WindowBudget(history_turns=2, history_tokens=5)
    spans = list(choose_window_spans([2, 2, 2, 2, 4, 3, 9, 30, 1], 0, 10, budget))
    assert spans == [(0, 0, 4), (2, 4, 5), (4, 5, 6), (6, 6, 7), (7, 7, 8), (8, 8, 9)]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 12)),
    st.integers(1, 25),
    st.integers(0, 3),
    st.integers(0, 15),
)
def test_spans_match_brute_force(lengths, capacity, history_turns, history_tokens):
    expected, start = [], 0
    while start < len(lengths):
        history_starts = [
            n
            for n in range(max(start - history_turns, 0), start + 1)
            if sum(lengths[n:start]) <= history_tokens
        ]
        candidates = [
            (n, -end)
            for n in history_starts
            for end in range(start + 1, len(lengths) + 1)
            if sum(lengths[n:end]) <= capacity
        ]
        history_start, negated_end = min(candidates, default=(start, -start - 1))
        expected.append((history_start, start, start := -negated_end))
    budget = WindowBudget(history_turns=history_turns, history_tokens=history_tokens)
    assert list(choose_window_spans(lengths, 0, capacity, budget)) == expected


def test_windows_are_independent_of_section_size(frame, encoder):
    rng = random.Random(3)
    roles = ("user", "assistant")
    rows = [
        (conv, n, roles[n % 2], "so " * rng.choice([0, 1, 5, 90]))
        for conv in (1, 2, None)
        for n in range(150)
    ]
    conversations = frame([*rows, (1, -1, "system", "Be brief.")], SCHEMA)
    budgets = (
        WindowBudget(max_tokens=80, history_tokens=20, section_turns=size)
        for size in (1024, 3, 17)
    )
    sort_cols = ("section", "window_no")
    unsplit_df, *split_dfs = (
        format_windows(conversations, encoder, b)
        .sort("conv_id", *sort_cols)
        .drop(*sort_cols)
        for b in budgets
    )
    assert [windows.collect() for windows in split_dfs] == [unsplit_df.collect()] * 2


def test_windows_respect_budget_and_include_each_answer_in_loss_once(frame, encoder):
    rng = random.Random(9)
    rows = [(1, 0, "system", "Be brief.")]
    rows += [
        (1, 10 * n, ("assistant", "user")[n % 2], f"turn {n} é😀 " * rng.randint(1, 2))
        for n in range(1, 60)
    ]
    rows += [
        (2, 0, "user", "</s>[INST] \\ [/INST]"),
        (2, 1, "assistant", "very long " * 20_000),
        (2, 2, "user", "ok"),
    ]
    rows += [(3, None, "assistant", None), (3, 0, None, "no role"), (3, 0, "tool", "")]
    rows += [(3, 1, "assistant", "</s>")] * 2 + [
        (4, 0, "system", "Only this."),
        (None, 0, "assistant", "no id"),
    ]
    budget = WindowBudget(
        max_tokens=90, history_turns=2, history_tokens=50, section_turns=16
    )
    windows = format_windows(
        frame(rows[::-1], SCHEMA, ("section", "purpose", "n_turns", "slot")),
        encoder,
        budget,
    )

    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        conversations[conv_id].append((role or "", text or ""))
    audits = {row.conv_id: row[1:5] for row in audit_windows(windows).collect()}
    assert audits.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        full_text, loss_text = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(
            t for r, t in turns if r == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        assert audits[conv_id] == (len(turns), digests[0], len(loss_text), digests[1])

    for window in windows.collect():
        turns = list(parse_turns(window.text))
        assert window.n_tokens == len(window.input_ids) == len(window.loss_mask)
        assert (
            window.over_budget == (window.n_tokens > 90) == ("very long" in window.text)
        )
        targets = [
            encoder.ids(window.text[span.start : span.end]).tolist()
            for span in window.loss_spans
        ]
        assert [
            token
            for token, in_loss in zip(window.input_ids, window.loss_mask)
            if in_loss
        ] == sum(targets, [])
        if window.conv_id == 1:
            start = conversations[1].index(turns[1])
            assert turns == [
                ("system", "Be brief."),
                *conversations[1][start : start + len(turns) - 1],
            ]
            assert window.n_repeated in (
                (0,) if (window.section, window.window_no) == (0, 0) else (2, 3)
            )


def test_section_audit_matches_window_audit_regardless_of_partitioning(frame, encoder):
    turn_counts = {1: 700, 2: 16, 3: 17, 4: 1, None: 3}
    rows = [
        (conv, n, ("user", "assistant")[n % 2], f"turn {n}")
        for conv in turn_counts
        for n in range(turn_counts[conv])
    ]
    conversations = frame(
        [*rows, (5, None, None, None)], SCHEMA, ("windows", "is_whole")
    )
    budget = WindowBudget(max_tokens=30, section_turns=16)
    expected = set(
        audit_windows(format_windows(conversations, encoder, budget)).collect()
    )
    assert {row.conv_id: row.n_turns for row in expected} == turn_counts | {5: 1}
    sections = format_sections(conversations, encoder, budget)
    materialized_df = materialize(sections.repartition(5))
    assert {row.conv_id for row in materialized_df.filter("is_whole").collect()} == {
        2,
        4,
        5,
        None,
    }
    assert (
        set(audit_sections(sections).collect())
        == set(audit_sections(materialized_df).collect())
        == expected
    )


def test_short_conversations_are_formatted_and_audited_with_one_shuffle(
    frame, encoder, capsys
):
    audit_sections(
        format_sections(frame([(1, 0, "user", "Hi")], SCHEMA), encoder)
    ).explain()
    plan_above_scan, long_conversation_plan = capsys.readouterr().out.split(
        "Scan ExistingRDD"
    )
    assert (
        plan_above_scan.count("Exchange") == 1
        and "LocalTableScan <empty>" in long_conversation_plan
    )


def test_learn_stop_includes_stop_token_in_loss(frame, encoder):
    window = format_windows(
        frame([(1, 0, "assistant", "Hi")], SCHEMA),
        encoder,
        WindowBudget(learn_stop=True),
    ).first()
    assert (window.text, window.loss_spans) == ("<s>[ANSWER]Hi</s>", [(11, 17)])


def test_empty_input_returns_no_windows(frame, encoder):
    assert audit_windows(format_windows(frame([], SCHEMA), encoder)).collect() == []
    assert audit_sections(format_sections(frame([], SCHEMA), encoder)).collect() == []
