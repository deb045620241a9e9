"""Tests for spliced alignment: synthetic reads must align to their source coordinates."""

import random
import re

import pytest

from tests.tables import (
    exon,
    read_files_recursively,
    load_rows,
    other_strand,
    random_bases,
    collect_sorted_rows,
)
from txlake.plans.alignments import spliced_read_alignment
from txlake.sources.folders import read_stored_files


@pytest.fixture(scope="module")
def genome() -> str:
    """Build a genome with introns at 501-700, 761-900 and 1501-1800, and region 2201-2300 duplicated at 2601."""
    bases = list(random_bases(random.Random(7), 3000))
    for start, end in ((501, 700), (761, 900), (1501, 1800)):
        bases[start - 2 : start + 1], bases[end - 2 : end + 1] = "CGT", "AGC"
    bases[2600:2700] = bases[2200:2300]
    bases[1138:1145], bases[1238:1242], bases[1360:1380] = "AACCCTT", "AATT", "C" * 20
    return "".join(bases)


def _make_reads(sequences: dict[str, str], **columns) -> list[dict]:
    return [
        {"read_name": name, "seq": seq, "qual": "#" + "F" * (len(seq) - 1), **columns}
        for name, seq in sequences.items()
    ]


def test_reads_align_to_source_coordinates(spark, data, genome):
    def extract(*ranges: tuple[int, int]) -> str:
        return "".join(genome[start - 1 : end] for start, end in ranges)

    cases = {
        "first bases": (extract((1, 60)).lower(), [(0, 1, "60M", 0)]),
        "last bases": (extract((2941, 3000)) + "ACGT", [(0, 2941, "60M4S", 0)]),
        "reverse": (other_strand(extract((231, 300))), [(16, 231, "70M", 0)]),
        "mismatch": (
            extract((101, 140))
            + other_strand(extract((141, 141)))
            + "N"
            + extract((143, 180)),
            [(0, 101, "80M", 1)],
        ),
        "short overhang": (extract((431, 500), (701, 705)), [(0, 431, "70M200N5M", 0)]),
        "two introns": (
            other_strand(extract((491, 500), (701, 760), (901, 910))),
            [(16, 491, "10M200N60M140N10M", 0)],
        ),
        "new intron": (
            extract((1461, 1500), (1801, 1840)),
            [(0, 1461, "40M300N40M", 0)],
        ),
        "deletion": (extract((1101, 1140), (1144, 1183)), [(0, 1101, "40M3D40M", 0)]),
        "insertion": (
            extract((1201, 1240)) + "GG" + extract((1241, 1280)),
            [(0, 1201, "40M2I40M", 0)],
        ),
        "adapter": (extract((1301, 1360)) + "AGATAGGAAGAG", [(0, 1301, "60M12S", 0)]),
        "repeat": (extract((2211, 2280)), [(0, 2211, "70M", 0), (256, 2611, "70M", 0)]),
        "foreign": (random_bases(random.Random(8), 70), [(4, 0, "*", None)]),
        "too short": ("ACG", [(4, 0, "*", None)]),
    }
    reads = _make_reads({name: seq for name, (seq, _) in cases.items()})
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        genome_contigs=[{"bases": genome}],
        gtf_rows=[exon("A", 401, 500), exon("A", 701, 760), exon("A", 901, 1000)],
        fastq_reads=reads
        + reads[:2]
        + _make_reads({"unregistered": extract((1, 60))}, sample_id="S2"),
    )
    expected = sorted(
        (name, *record) for name, (_, records) in cases.items() for record in records
    )
    assert (
        collect_sorted_rows(
            spliced_read_alignment(spark, data_dir),
            "qname",
            "flag",
            "pos",
            "cigar",
            "tags.nm",
        )
        == expected
    )


def test_aligns_read_with_only_repetitive_kmers(spark, data):
    rng = random.Random(3)
    repeat_unit = random_bases(rng, 60)
    segments = [repeat_unit[:45]] * 70 + [repeat_unit] + [repeat_unit[15:]] * 70
    bases = "".join(segment + "N" * rng.choice([20, 21]) for segment in segments)
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        genome_contigs=[{"bases": bases}],
        fastq_reads=_make_reads(
            {"whole unit": repeat_unit, "fits everywhere": repeat_unit[:45]}
        ),
    )
    actual = collect_sorted_rows(
        spliced_read_alignment(spark, data_dir),
        "qname",
        "pos",
        "cigar",
        "tags.nh",
        "mapq",
    )
    multimapped = [
        ("fits everywhere", match.start() + 1, "45M", 71, 0)
        for match in re.finditer(repeat_unit[:45], bases)
    ]
    assert actual == [
        *multimapped,
        ("whole unit", bases.index(repeat_unit) + 1, "60M", 1, 255),
    ]


def _mutate_bases(bases: str, *offsets: int) -> str:
    return "".join(
        other_strand(base) if offset in offsets else base
        for offset, base in enumerate(bases)
    )


def test_single_exact_seed_aligns_read_at_any_offset(spark, data, genome):
    sequences, expected = {}, []
    for start in range(100, 106):
        cases = {"perfect": (genome[start : start + 20], 0)}
        for mismatch_offset in (9, 10, 11):
            cases[f"seed after {mismatch_offset}"] = (
                _mutate_bases(
                    genome[start : start + 51], mismatch_offset, mismatch_offset + 21
                ),
                2,
            )
        for name, (seq, mismatches) in cases.items():
            for flag, read in ((0, seq), (16, other_strand(seq))):
                sequences[f"{name} {start} {flag}"] = read
                expected.append(
                    (
                        f"{name} {start} {flag}",
                        flag,
                        start + 1,
                        f"{len(seq)}M",
                        mismatches,
                    )
                )
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        genome_contigs=[{"bases": genome}],
        fastq_reads=_make_reads(sequences),
    )
    assert collect_sorted_rows(
        spliced_read_alignment(spark, data_dir),
        "qname",
        "flag",
        "pos",
        "cigar",
        "tags.nm",
    ) == sorted(expected)


def test_finds_tied_alignments_at_odd_and_even_positions(spark, data):
    repeat_unit = random_bases(random.Random(5), 51)
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        genome_contigs=[{"bases": repeat_unit + "N" * 30 + repeat_unit}],
        fastq_reads=_make_reads({"twice": _mutate_bases(repeat_unit, 11, 32)}),
    )
    assert collect_sorted_rows(
        spliced_read_alignment(spark, data_dir), "pos", "cigar", "tags.nh"
    ) == [(1, "51M", 2), (82, "51M", 2)]


def test_finds_best_alignments_exons_and_mates_in_repeats(spark, data):
    rng = random.Random(4)
    repeat_unit, first_exon, second_exon, repeat_mate, unique_mate, long_intron_read = (
        random_bases(rng, size) for size in (90, 50, 40, 70, 70, 60)
    )
    read = _mutate_bases(repeat_unit, 15)

    def repeat_with_spacers(bases: str, count: int) -> str:
        return "".join(
            bases + random_bases(rng, rng.randint(30, 40)) for _ in range(count)
        )

    contigs = {
        "repeat": repeat_with_spacers(repeat_unit, 60),
        "decoy": _mutate_bases(read, 45, 55, 65, 75),
        "spliced": first_exon
        + "GT"
        + random_bases(rng, 196)
        + "AG"
        + repeat_with_spacers(second_exon, 60),
        "mates": repeat_with_spacers(repeat_mate, 11)
        + repeat_mate
        + random_bases(rng, 100)
        + unique_mate,
        "long": long_intron_read[:50] + "N" * 600_000 + long_intron_read[50:],
    }
    first_mates = {
        "in repeat": read,
        "spliced": first_exon + second_exon,
        "long intron": long_intron_read,
    }
    first_mates |= {"pair": repeat_mate, "reversed pair": other_strand(unique_mate)}
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        genome_contigs=[
            {"chrom": chrom, "bases": bases} for chrom, bases in contigs.items()
        ],
        gtf_rows=[
            exon("A", 1, 50, chrom="long"),
            exon("A", 600_051, 600_060, chrom="long"),
        ],
        fastq_reads=_make_reads(first_mates)
        + _make_reads(
            {"pair": other_strand(unique_mate), "reversed pair": repeat_mate}, mate=2
        ),
    )
    pair_start = contigs["mates"].rindex(repeat_mate) + 1
    assert collect_sorted_rows(
        spliced_read_alignment(spark, data_dir),
        "qname",
        "chrom",
        "pos",
        "cigar",
        "tags.nh",
        "tags.nm",
    ) == [
        *(
            ("in repeat", "repeat", match.start() + 1, "90M", 60, 1)
            for match in re.finditer(repeat_unit, contigs["repeat"])
        ),
        ("long intron", "long", 1, "50M600000N10M", 1, 0),
        *(
            (name, "mates", pos, "70M", 1, 0)
            for name in ("pair", "reversed pair")
            for pos in (pair_start, pair_start + 170)
        ),
        ("spliced", "spliced", 1, "50M200N40M", 1, 0),
    ]


def test_rescues_unseeded_read_only_near_mapped_mate(spark, data, genome):
    unseeded_mate = _mutate_bases(genome[240:291], 16, 34)
    anchor_mate = genome[100:160]
    first_mates = {
        "forward": anchor_mate,
        "reverse": other_strand(genome[400:460]),
        "alone": _mutate_bases(genome[900:951], 16, 34),
    }
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        genome_contigs=[{"bases": genome}],
        fastq_reads=_make_reads(first_mates)
        + _make_reads(
            {"forward": other_strand(unseeded_mate), "reverse": unseeded_mate}, mate=2
        ),
    )
    assert collect_sorted_rows(
        spliced_read_alignment(spark, data_dir),
        "qname",
        "flag",
        "pos",
        "cigar",
        "tags.nm",
    ) == [
        ("alone", 4, 0, "*", None),
        *[("forward", 99, 101, "60M", 0), ("forward", 147, 241, "51M", 2)],
        *[("reverse", 83, 401, "60M", 0), ("reverse", 163, 241, "51M", 2)],
    ]


def test_only_annotated_introns_may_exceed_max_novel_intron(spark, data):
    rng = random.Random(6)
    exons = {
        chrom: [random_bases(rng, 100) for _ in "ab"] for chrom in ("known", "novel")
    }
    first_mates = {f"{chrom} read": a[-60:] + b[:30] for chrom, (a, b) in exons.items()}
    first_mates |= {f"{chrom} pair": a[:50] for chrom, (a, _) in exons.items()}
    second_mates = {
        f"{chrom} pair": other_strand(b[50:]) for chrom, (_, b) in exons.items()
    }
    data_dir = data(
        libraries=[{"sample_id": "S1"}],
        genome_contigs=[
            {"chrom": chrom, "bases": ("N" * 5000).join(exon_seqs)}
            for chrom, exon_seqs in exons.items()
        ],
        gtf_rows=[
            exon("A", 1, 100, chrom="known"),
            exon("A", 5101, 5200, chrom="known"),
        ],
        fastq_reads=_make_reads(first_mates) + _make_reads(second_mates, mate=2),
    )
    alignments_df = spliced_read_alignment(
        spark, data_dir, max_novel_intron=2000
    ).filter("flag & 128 = 0")
    expected = [
        ("known pair", 99, "50M"),
        ("known read", 0, "60M5000N30M"),
        ("novel pair", 97, "50M"),
    ]
    assert collect_sorted_rows(alignments_df, "qname", "flag", "cigar") == [
        *expected,
        ("novel read", 0, "60M30S"),
    ]


def test_log_is_written_after_alignments_and_recovered_on_retry(
    spark, data, out, genome, monkeypatch
):
    def raise_os_error(*_, **__) -> None:
        raise OSError("made-up crash")

    tables = {"libraries": [{"sample_id": "S1"}], "genome_contigs": [{"bases": genome}]}
    data_dir = data(**tables, fastq_reads=_make_reads({"read": genome[:60]}))
    for writer_name in ("write_sorted", "write_files"):
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="made-up crash"
        ):
            patch.setattr(f"txlake.plans.alignments.{writer_name}", raise_os_error)
            spliced_read_alignment(spark, data_dir, str(out))
        assert not (out / "delivery").exists()
    assert collect_sorted_rows(
        spliced_read_alignment(spark, data_dir, str(out)), "qname"
    ) == [("read",)]
    assert list(read_files_recursively(out / "delivery")) == [
        "P1/star/S1_Log.final.out"
    ]


def test_lab_reads_match_reference_at_aligned_positions(spark, lab_dir):
    contigs = {
        (row["genome"], row["chrom"]): row["bases"].upper()
        for row in load_rows(lab_dir, "genome_contigs")
    }
    species_by_sample = {
        row["sample_id"]: row["species"] for row in load_rows(lab_dir, "libraries")
    }
    reads = {
        (row["sample_id"], row["read_name"], row["mate"]): row["seq"]
        for row in load_rows(lab_dir, "fastq_reads")
    }
    records = spliced_read_alignment(spark, lab_dir).collect()
    mapped = [record for record in records if not record.flag & 4]
    assert len(mapped) > 0.75 * len(records)
    assert sum("N" in record.cigar for record in mapped) > 0.1 * len(mapped)
    for record in mapped:
        seq = reads[
            record.sample_id, record.qname, 2 if record.flag & 128 else 1
        ].upper()
        seq = other_strand(seq) if record.flag & 16 else seq
        contig = contigs[species_by_sample[record.sample_id], record.chrom]
        read_offset = 0
        ref_offset = record.pos - 1
        mismatches = 0
        for length, op in (
            (int(length), op) for length, op in re.findall(r"(\d+)(\D)", record.cigar)
        ):
            if op == "M":
                aligned_bases = zip(
                    seq[read_offset : read_offset + length],
                    contig[ref_offset : ref_offset + length],
                    strict=True,
                )
                mismatches += sum(
                    base not in ("N", ref_base) for base, ref_base in aligned_bases
                )
            read_offset = read_offset + length * (op in "MIS")
            ref_offset = ref_offset + length * (op in "MDN")
        assert (read_offset, mismatches) == (len(seq), record.tags.nm)
