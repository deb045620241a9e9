"""Test validated mappings against a brute-force alignment of every read to every transcript, on synthetic sequences."""

import random
from collections import defaultdict

import numpy as np

from tests.tables import (
    exon,
    read_files_recursively,
    load_rows,
    other_strand,
    random_bases,
    collect_sorted_rows,
)
from txlake.plans.annotation import transcript_sequences
from txlake.plans.quantification import validated_transcript_mapping

ANCHOR_LENGTH = 31
# Each DP cell stores score * UNIT minus the alignment's start offset, so ties go to the lowest start.
UNIT = 1 << 20


def best_alignment(read: str, transcript: str) -> tuple[int, int, int]:
    """Return the best alignment's score, start and end, using a DP matrix with one layer per match-run length.

    The last layer holds the alignments that already contain an anchor.
    """
    ref_bases = np.array(list(transcript))
    columns = np.arange(len(transcript) + 1)
    neg_inf = np.full((ANCHOR_LENGTH + 1, len(columns)), -(UNIT**2))
    best, insertion = neg_inf.copy(), neg_inf
    best[0] = -columns

    def reset_match_run(cells: np.ndarray) -> np.ndarray:
        return np.vstack(
            [cells[:ANCHOR_LENGTH].max(axis=0), neg_inf[2:], cells[ANCHOR_LENGTH]]
        )

    for base in read:
        matched = (
            np.vstack(
                [
                    neg_inf[0],
                    best[: ANCHOR_LENGTH - 1],
                    best[ANCHOR_LENGTH - 1 :].max(axis=0),
                ]
            )
            + 2 * UNIT
        )
        diagonal = np.where(
            (ref_bases == base) & (base in "ACGT"),
            matched[:, :-1],
            reset_match_run(best)[:, :-1] - 4 * UNIT,
        )
        insertion = np.maximum(insertion, reset_match_run(best) - 6 * UNIT) - 2 * UNIT
        best = np.maximum(insertion, np.hstack([neg_inf[:, :1], diagonal]))
        deletion = np.maximum.accumulate(
            reset_match_run(best) + 2 * UNIT * columns, axis=1
        ) - UNIT * (6 + 2 * columns)
        best = np.maximum(best, deletion)
    neg_score, start = divmod(-int(best[ANCHOR_LENGTH].max()), UNIT)
    return -neg_score, start + 1, int(best[ANCHOR_LENGTH].argmax())


def best_placement(seq: str, transcript: str) -> tuple | None:
    """Return (negated score, is reverse, start, end) of the best valid alignment on either strand, or None."""
    candidates = []
    for reverse, read in enumerate((seq.upper(), other_strand(seq.upper()))):
        if any(
            read[i : i + ANCHOR_LENGTH] in transcript
            for i in range(len(read) - ANCHOR_LENGTH + 1)
        ):
            score, start, end = best_alignment(read, transcript)
            candidates += [(-score, bool(reverse), start, end)] * (
                10 * score >= 13 * len(read)
            )
    return min(candidates, default=None)


def brute_force_mappings(
    mates: dict[int, str], transcripts: dict[str, str]
) -> list[tuple]:
    """Return a fragment's top-scoring transcripts, each with its score, position, fragment length and orientation."""
    alignments = defaultdict(dict)
    for name, transcript in transcripts.items():
        alignments[name] = {
            mate: alignment
            for mate, seq in mates.items()
            if (alignment := best_placement(seq, transcript))
        }
    mapped_mates = set().union(*alignments.values())
    hits = []
    for name, by_mate in alignments.items():
        if by_mate and set(by_mate) == mapped_mates:
            scores, reverse, starts, ends = zip(
                *sorted(by_mate.values(), key=lambda alignment: alignment[1])
            )
            if len(by_mate) == 1 or (reverse == (False, True) and starts[0] <= ends[1]):
                length = max(ends) - min(starts) + 1 if len(by_mate) == 2 else None
                hits.append(
                    (
                        name,
                        -sum(scores),
                        min(starts),
                        length,
                        by_mate[1][1] if 1 in by_mate else not by_mate[2][1],
                    )
                )
    return [hit for hit in hits if hit[1] == max(hit[1] for hit in hits)]


def write_mapping_dataset(
    data,
    transcripts: dict[str, str],
    fragments: dict[str, dict[int, str]],
    samples=("S1",),
) -> str:
    """Write a dataset with one chromosome and one gene per transcript, in which every sample has all fragments."""
    return data(
        libraries=[{"sample_id": sample} for sample in samples],
        genome_contigs=[
            {"chrom": name, "bases": bases} for name, bases in transcripts.items()
        ],
        gtf_rows=[
            exon(f"G{name}", 1, len(bases), name, chrom=name)
            for name, bases in transcripts.items()
        ],
        fastq_reads=[
            {
                "sample_id": sample,
                "read_name": name,
                "mate": mate,
                "seq": seq,
                "qual": "F" * len(seq),
            }
            for sample in samples
            for name, mates in fragments.items()
            for mate, seq in mates.items()
        ],
    )


def test_hits_match_brute_force(spark, data):
    rng = random.Random(2)
    exons = [
        random_bases(rng, length, alphabet)
        for length, alphabet in ((70, "ACGT"), (9, "ACGT"), (90, "AAAC"))
    ]
    exons += [
        "CA" * 25,
        random_bases(rng, 60) + "N" + random_bases(rng, 50),
        other_strand(exons[0]),
    ]
    transcripts = {
        f"T{n}": "".join(exon_seq for exon_seq in exons if rng.random() < 0.75)
        for n in range(5)
    }

    def simulate_read(transcript: str, start: int) -> str:
        seq = (random_bases(rng, 12) + transcript + random_bases(rng, 12))[start:][
            : rng.choice([31, 45, 76, 76, 130])
        ]
        for _ in range(rng.randrange(4)):
            pos = rng.choice(
                [rng.randrange(5), len(seq) - rng.randrange(5), rng.randrange(len(seq))]
            )
            n_deleted, n_inserted = rng.choice(
                [(1, 1), (1, 1), (2, 2), (0, 1), (1, 0), (0, 5), (7, 0)]
            )
            seq = (
                seq[:pos]
                + random_bases(rng, n_inserted, "ACGTN")
                + seq[pos + n_deleted :]
            )
        return seq

    fragments = {}
    for i in range(250):
        source, alt_source = rng.choices(list(transcripts.values()), k=2)
        reads = [
            simulate_read(bases, rng.randrange(len(bases) - 20))
            for bases in (source, rng.choice([source, alt_source]))
        ]
        reads[1] = rng.choice([other_strand] * 9 + [str.lower])(reads[1])
        fragments[f"r{i}"] = dict(
            rng.sample(list(zip(rng.sample([1, 2], 2), reads)), rng.choice([1, 2]))
        )
    expected = [
        (name, *hit)
        for name, mates in fragments.items()
        for hit in brute_force_mappings(mates, transcripts)
    ]
    result_df = validated_transcript_mapping(
        spark, write_mapping_dataset(data, transcripts, fragments)
    )
    assert len(expected) > 200 and collect_sorted_rows(
        result_df.drop("sample_id")
    ) == sorted(expected)


def test_lowest_scoring_lab_fragments_match_brute_force(spark, lab_dir):
    hits = defaultdict(list)
    fragments = defaultdict(dict)
    sequences = defaultdict(dict)
    for sample, name, *hit in collect_sorted_rows(
        validated_transcript_mapping(spark, lab_dir)
    ):
        hits[sample, name].append(tuple(hit))
    for row in load_rows(lab_dir, "fastq_reads"):
        if row["seq"] and len(row["seq"]) == len(row["qual"] or ""):
            fragments[row["sample_id"], row["read_name"]][row["mate"]] = row["seq"]
    for row in transcript_sequences(spark, lab_dir).dropna().collect():
        sequences[row.species][row.transcript_id] = row.sequence
    species = {
        row["sample_id"]: row["species"] for row in load_rows(lab_dir, "libraries")
    }
    penalties = {
        key: 2 * sum(map(len, fragments[key].values())) - fragment_hits[0][1]
        for key, fragment_hits in hits.items()
    }
    unmapped = sorted(fragments.keys() - hits.keys())
    for key in [
        *sorted(penalties, key=penalties.get)[-240::4],
        *unmapped[:: len(unmapped) // 30],
    ]:
        assert hits[key] == sorted(
            brute_force_mappings(fragments[key], sequences[species.get(key[0])])
        )


def test_rejects_chimeras_and_single_kmer_hits_and_penalizes_gaps(spark, data, out):
    rng = random.Random(1)
    a = random_bases(rng, 300)
    b = random_bases(rng, 300)
    fragments = {
        "chimeric": {1: a[:50], 2: other_strand(b[200:250])},
        "facing away": {1: a[200:250], 2: other_strand(a[:50])},
        "one word": {1: a[:31] + random_bases(rng, 45)},
        "lost mate": {1: "N" * 50, 2: a[10:60]},
        "overhang": {1: "NNN" + a[:47]},
        "skipping": {1: b[20:60] + b[65:105], 2: other_strand(b[150:200])},
    }
    result_df = validated_transcript_mapping(
        spark, write_mapping_dataset(data, {"A": a, "B": b}, fragments), str(out)
    )
    assert collect_sorted_rows(result_df.drop("sample_id")) == [
        ("lost mate", "A", 100, 11, None, True),
        ("overhang", "A", 94 - 12, 1, None, False),
        ("skipping", "B", 160 - 16 + 100, 21, 180, False),
    ]
    assert read_files_recursively(out / "mapping") == {
        "S1.fragments.tsv": b"sample_id\tn_mapped\tn_unmapped\nS1\t3\t3\n"
    }
