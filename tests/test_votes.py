"""Test locating fragments on their transcripts by k-mer voting. All sequences are synthetic."""

import random
from collections import Counter

from tests.tables import other_strand, random_bases, collect_sorted_rows
from txlake.functions.votes import place_mates_by_vote


def _reference_vote(read: str | None, sequences: list[str]) -> tuple | None:
    votes, read = Counter(), (read or "").upper()
    for reverse, query in ((False, read), (True, other_strand(read))):
        for offset in range(len(query) - 30):
            for sequence in sequences if "N" not in query[offset : offset + 31] else ():
                match_pos = -1
                while (
                    match_pos := sequence.find(
                        query[offset : offset + 31], match_pos + 1
                    )
                ) >= 0:
                    votes[match_pos + 1 - offset, reverse] += 1
    if not votes:
        return None
    start, reverse = min(votes, key=lambda candidate: (-votes[candidate], candidate))
    return start, start + len(read) - 1, reverse


def test_mate_positions_match_reference_vote_count(spark):
    rng = random.Random(3)
    repeat_unit = random_bases(rng, 45)
    transcripts = [
        random_bases(rng, 400),
        repeat_unit * 3 + "N" + other_strand(repeat_unit),
        "AT" * 40,
        repeat_unit + "A" * 300,
        "ACG",
    ]

    def simulate_read(transcript: str) -> str | None:
        start = rng.randrange(len(transcript))
        seq = (
            random_bases(rng, rng.choice((0, 5)), "ACGTN")
            + transcript[start : start + rng.randint(25, 90)]
        )
        return rng.choice(
            (seq, seq.lower(), other_strand(seq), other_strand(seq), "", None)
        )

    sequence_lists = [
        rng.choices(transcripts, k=rng.choice((1, 1, 2))) for _ in range(1500)
    ]
    rows = [
        (n, simulate_read(sequences[0]), simulate_read(sequences[-1]), sequences)
        for n, sequences in enumerate(sequence_lists)
    ]
    hits_df = spark.createDataFrame(
        rows, "n int, a string, b string, sequences array<string>"
    ).coalesce(1)
    actual = collect_sorted_rows(
        hits_df.withColumn("places", place_mates_by_vote("a", "b", "sequences")),
        "n",
        "places.*",
    )
    assert actual == [
        (n, _reference_vote(a, sequences), _reference_vote(b, sequences))
        for n, a, b, sequences in rows
    ]
