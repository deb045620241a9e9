import random

import pytest

from txlake.llm import line_dedup
from txlake.llm.line_dedup import dedup_lines


def within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not (a and b and max_edits):
        return max(len(a), len(b)) <= max_edits
    return any(
        within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def brute_force_dedup(texts: list[str], max_edits: int) -> list[str]:
    seen, deduped_texts = [], []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            matches = (
                within_edit_distance(line, seen_line, max_edits)
                for seen_line in seen
                if seen_line.strip()
            )
            if not line.strip() or not any(matches):
                kept_lines.append(line)
            seen.append(line)
        deduped_texts.append("\n".join(kept_lines))
    return deduped_texts


def make_similar_texts(n_texts: int, lengths: tuple[int, ...]) -> list[str]:
    rng = random.Random(2)
    base_lines = ["".join(rng.choices("abé😀 ", k=length)) for length in lengths]

    def make_edited_line() -> str:
        line = rng.choice(base_lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice(
                (0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line)))
            )
            line = (
                line[:pos]
                + rng.choice(("", "a", "é"))
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    return ["\n".join(make_edited_line() for _ in range(5)) for _ in range(n_texts)]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_matches_brute_force(frame, max_edits):
    texts = make_similar_texts(70, (0, 1, 2, 4, 9, 31, 33, 64, 65, 300))
    deduped_df = dedup_lines(frame(list(enumerate(texts))), max_edits)
    assert [text for _, text in sorted(deduped_df.collect())] == brute_force_dedup(
        texts, max_edits
    )


def test_short_lines_are_deduplicated_unless_below_min_chars(frame):
    docs = frame(
        [(1, "hello world\nhello worlds\nhello worle\ngood morning\ngood mornin")]
    )
    assert dedup_lines(docs).first().text == "hello world\ngood morning"
    assert (
        dedup_lines(docs, min_chars=12).first().text
        == "hello world\nhello worle\ngood morning\ngood mornin"
    )


def test_variant_hash_collisions_cause_no_false_or_missed_matches(frame, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "_variants", lambda df, _: df.selectExpr("0L AS variant", "place")
    )
    docs = frame([(1, "the same start: one\nthe same start: two\nthe same start: too")])
    assert dedup_lines(docs).first().text == "the same start: one\nthe same start: two"


def test_handles_edge_case_rows_and_very_long_lines(frame):
    long_line = " ".join(map(str, range(60_000)))
    rows = [
        (None, "a line that all share\nonly without an id"),
        (1, "a line that all share\n\n\nshort\nshirt\nshort"),
        (1, "a line that all share\n\n\nshort\nshirt\nshort"),
        (2, None),
        (3, ""),
        (4, "a line that all shared\n"),
        (5, long_line),
        (6, long_line.replace(" 31000 ", " 3100 ") + "\nits own"),
    ]
    deduped_rows = dedup_lines(
        frame(rows, clash=("row", "lines", "repeated", "doc_hash")), drop_emptied=True
    ).collect()
    assert {row[2:] for row in deduped_rows} == {("mine",) * 4} and len(
        deduped_rows
    ) == 6
    assert {row.doc_id: row.text for row in deduped_rows} == {
        None: "only without an id",
        1: "a line that all share\n\n\nshort",
        2: None,
        3: "",
        5: long_line,
        6: "its own",
    }


def test_empty_input_returns_no_rows(frame):
    assert dedup_lines(frame([])).collect() == []
