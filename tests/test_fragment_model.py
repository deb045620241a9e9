"""Tests for fragment-model quantification against a pure-Python reference. All sequences are synthetic."""

import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from tests.tables import (
    read_files_recursively,
    other_strand,
    random_bases,
    collect_sorted_rows,
)
from tests.test_validated_mapping import write_mapping_dataset
from txlake.operators import annotation
from txlake.plans.importing import import_files
from txlake.plans.quantification import (
    fragment_model_quantification,
    validated_transcript_mapping,
)
from txlake.sources.tables import read_table


def reference_fragment_model(
    hits: list[dict], lengths: dict[str, int]
) -> dict[str, tuple[float, float, float]]:
    """Return the effective length, expected count and TPM of each transcript in one sample, estimated by EM."""
    hits_by_fragment = defaultdict(list)
    for hit in hits:
        hits_by_fragment[hit["fragment_id"]].append(hit)
    span_sets = (
        {hit["fragment_length"] for hit in fragment_hits}
        for fragment_hits in hits_by_fragment.values()
    )
    unambiguous_spans = [
        span
        for spans in span_sets
        if len(spans) == 1
        for span in spans
        if span is not None
    ]
    effective_lengths = {
        name: n + 1 - mean([span for span in unambiguous_spans if span <= n] or [1])
        for name, n in lengths.items()
    }
    smoothed_histogram = Counter(
        span + offset for span in unambiguous_spans for offset in range(-10, 11)
    )
    weights = defaultdict(lambda: 1.0)
    for _ in range(20):
        next_weights = defaultdict(float)
        for fragment_hits in hits_by_fragment.values():
            transcript_bins = [
                (
                    hit["transcript_id"],
                    20 * (hit["pos"] - 1) // lengths[hit["transcript_id"]],
                )
                for hit in fragment_hits
            ]
            likelihoods = [
                1 + smoothed_histogram[hit["fragment_length"]] for hit in fragment_hits
            ]
            scores = [
                weights[name] * weights[bin_] * n / effective_lengths[name]
                for (name, bin_), n in zip(transcript_bins, likelihoods)
            ]
            for transcript_bin, score in zip(transcript_bins, scores):
                for key in transcript_bin:
                    next_weights[key] += score / sum(scores)
        weights = next_weights
    counts = {
        name: count * (count >= 1e-6)
        for name, count in weights.items()
        if name in lengths
    }
    total = sum(count / effective_lengths[name] for name, count in counts.items())
    return {
        name: (
            effective_lengths[name],
            count,
            1e6 * count / effective_lengths[name] / total,
        )
        for name, count in counts.items()
    }


def test_lab_samples_match_reference_model_on_validated_hits(spark, lab_dir):
    lengths = dict(
        collect_sorted_rows(
            annotation.transcripts(read_table(spark, lab_dir, "gtf_rows")),
            "transcript_id",
            "length",
        )
    )
    hits_by_sample, expected = defaultdict(list), []
    for hit in (
        validated_transcript_mapping(spark, lab_dir)
        .withColumnRenamed("read_name", "fragment_id")
        .collect()
    ):
        hits_by_sample[hit.sample_id].append(hit.asDict())
    for sample, hits in hits_by_sample.items():
        sense, antisense = (
            {hit["fragment_id"] for hit in hits if hit["antisense"] == is_antisense}
            for is_antisense in (False, True)
        )
        sense_fraction = len(sense - antisense) / len(sense ^ antisense)
        library_type, excluded_orientation = (
            ("reverse", False)
            if sense_fraction < 0.3
            else ("forward", True) if sense_fraction >= 0.7 else ("none", None)
        )
        model = reference_fragment_model(
            [hit for hit in hits if hit["antisense"] is not excluded_orientation],
            lengths,
        )
        expected += [
            (sample, name, library_type, *estimates)
            for name, estimates in model.items()
        ]
    actual = collect_sorted_rows(
        fragment_model_quantification(spark, lab_dir).drop("gene_id")
    )
    assert actual == list(map(pytest.approx, sorted(expected)))


@pytest.fixture
def isoforms():
    """Build two isoforms that differ only between the mates, and a calibration gene with 200-base fragments."""
    rng = random.Random(1)
    first, middle, last, calibration_seq = (
        random_bases(rng, n) for n in (60, 80, 60, 400)
    )
    fragments = {
        f"ruler{n}": {
            2: calibration_seq[n : n + 50],
            1: other_strand(calibration_seq[n + 150 : n + 200]),
        }
        for n in range(30)
    }
    fragments |= {
        f"either{n}": {2: first[:50], 1: other_strand(last[10:])} for n in range(4)
    }
    fragments["wrong strand"] = {1: calibration_seq[:50]}
    tail = random_bases(rng, 300)
    return {
        "long": first + middle + last + tail,
        "short": first + last + tail,
        "ruler": calibration_seq,
    }, fragments


def test_resolves_isoforms_by_implied_fragment_length(spark, data, isoforms):
    # An ambiguous fragment spans 200 bases on the long isoform (observed 30 times) and 120 on the short one (never
    # observed). Each EM iteration therefore multiplies the odds of the long isoform by (31 / 301) / (1 / 221), even
    # though effective length alone favours the short one.
    result_df = fragment_model_quantification(
        spark, write_mapping_dataset(data, *isoforms)
    )
    assert collect_sorted_rows(
        result_df, "transcript_id", "library_type", "effective_length", "expected_count"
    ) == [
        ("long", "reverse", 301, pytest.approx(4)),
        ("ruler", "reverse", 201, pytest.approx(30)),
        ("short", "reverse", 221, 0),
    ]


def test_rerun_skips_completed_samples_and_gene_results_round_trip(
    spark, data, isoforms, out, tmp_path
):
    data_dir = write_mapping_dataset(data, *isoforms, samples=("S1", "_2"))
    results_dir = out / "modelled"
    initial_rows = collect_sorted_rows(
        fragment_model_quantification(spark, data_dir, str(out))
    )
    initial_files = read_files_recursively(results_dir)
    assert (
        initial_files["models/S1.fragment_lengths.tsv"]
        == b"sample_id\tfragment_length\tn_fragments\nS1\t200\t30\n"
    )
    assert b"reverse" in initial_files["models/S1.library_type.tsv"]
    assert initial_files["models/S1.read_starts.tsv"].count(b"\n") == 21

    (results_dir / "gene_results/S1.genes.results").unlink()
    mtimes = {
        path.name: path.stat().st_mtime_ns
        for path in (results_dir / "transcript_results").iterdir()
    }
    assert collect_sorted_rows(
        fragment_model_quantification(spark, data_dir, str(out))
    ) == list(map(pytest.approx, initial_rows))
    rewritten = [
        name
        for name, mtime in mtimes.items()
        if (results_dir / "transcript_results" / name).stat().st_mtime_ns != mtime
    ]
    assert (
        rewritten == ["S1.isoforms.results"]
        and read_files_recursively(results_dir).keys() == initial_files.keys()
    )

    import_files(
        spark,
        "gene_results",
        str(results_dir / "gene_results"),
        str(tmp_path / "lab"),
        None,
    )
    imported_df = read_table(spark, str(tmp_path / "lab"), "gene_results").filter(
        "sample_id = 'S1' AND expected_count > 0"
    )
    lengths = dict(collect_sorted_rows(imported_df, "gene_id", "effective_length"))
    assert lengths == pytest.approx({"Glong_glong": 301, "Gruler_gruler": 201})
