"""Tests for the LLM queries and the corpus pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.test_pii import reference_pattern_spans
from txlake.llm import queries


@pytest.fixture(scope="module")
def tables(lab_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "embeddings"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{lab_dir}/{name}.parquet')"
        )
    return connection


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.top_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
        (queries.duplicate_embeddings, queries.SIMILAR_VECTOR_GROUPS_SQL),
    ],
    ids=["near_duplicate_groups", "top_inner_products", "duplicate_embeddings"],
)
def test_query_matches_reference_sql(spark, lab_dir, tables, query, sql):
    actual = query(spark, lab_dir).toArrow()
    expected = tables.sql(sql).to_arrow_table()
    assert_same_rows(actual, expected)


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, lab_dir, tables):
    expected = tables.sql("""
        SELECT query.vec_id, other.vec_id FROM embeddings query JOIN embeddings other ON query.vec_id != other.vec_id
        WHERE query.vec_id % 100 = 0
        QUALIFY row_number() OVER (
            PARTITION BY query.vec_id
            ORDER BY list_distance(query.embedding::DOUBLE[], other.embedding::DOUBLE[]), other.vec_id) <= 10
    """).fetchall()
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, lab_dir).collect()
    }
    assert len(actual) == len(expected) and len(
        actual.intersection(expected)
    ) >= 0.9 * len(expected)


def test_toxicity_recall_and_specificity_on_held_out_documents(spark, lab_dir, tables):
    labels = dict(tables.sql("SELECT doc_id, toxic FROM labels").fetchall())
    scores = queries.toxicity_scores(spark, lab_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )


def test_pii_keeps_pattern_matches_and_adds_only_secrets_and_embedded_numbers(
    spark, lab_dir, tables
):
    texts = dict(tables.sql("SELECT doc_id, text FROM documents").fetchall())
    for row in queries.personal_data(spark, lab_dir).collect():
        text = texts.pop(row.doc_id)
        expected = [":".join(map(str, span)) for span in reference_pattern_spans(text)]
        actual = row.spans.split(",") if row.spans else []
        assert [span for span in actual if span in expected] == expected and len(
            expected
        ) == sum(row[1:5])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        added = [span.split(":") for span in actual if span not in expected]
        assert sum(kind == "secret" for kind, *_ in added) == sum(
            map(text.count, ("AKIA", "password=", 'token = "'))
        )
        assert all(
            kind == "secret"
            or reference_pattern_spans(text[int(start) : int(end)])[0][0] == kind
            for kind, start, end in added
        )
    assert not texts


def count_packed_documents(batches) -> Counter:
    """Count the copies of each document in the packed batches, keyed by doc_id and full token id sequence."""
    tokens_by_copy = defaultdict(list)
    slots = (
        slot
        for batch in batches
        for slot in zip(batch.origins, batch.input_ids, batch.lengths)
    )
    for origin, ids, length in sorted(slots, key=lambda slot: slot[0].start):
        tokens_by_copy[origin.doc_id, origin.copy] += ids[:length]
    return Counter((doc_id, tuple(ids)) for (doc_id, _), ids in tokens_by_copy.items())


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, tables, encoder, monkeypatch, tmp_path
):
    # Rewrapped copies share no line with their originals, so they survive line deduplication
    # and reach the near-duplicate stage.
    rewrapped_sql = "SELECT * REPLACE (doc_id + 1000000 AS doc_id, replace(text, chr(10), ' ') AS text) FROM documents"
    tables.sql(
        f"FROM documents UNION ALL {rewrapped_sql} WHERE doc_id < 20"
    ).write_parquet(f"{tmp_path}/documents.parquet")
    tables.sql("FROM labels").write_parquet(f"{tmp_path}/labels.parquet")
    stage_inputs = {}

    def record_input(name, stage):
        return lambda spark, docs, data_dir: stage_inputs.setdefault(
            name, docs.collect()
        ) and stage(spark, docs, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_input(name, f)) for name, f in corpus_pipeline.STAGES],
    )
    batches = corpus_pipeline.run(spark, str(tmp_path)).collect()
    raw, non_toxic, line_deduped, doc_deduped, mixed = stage_inputs.values()
    assert {tuple(rows[0].asDict()) for rows in stage_inputs.values()} == {
        tuple(raw[0].asDict())
    }
    assert set(non_toxic) < set(raw) and len(non_toxic) > 0.8 * len(raw)
    assert (
        max(
            Counter(
                line
                for row in line_deduped
                for line in row.text.split("\n")
                if line.strip()
            ).values()
        )
        == 1
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped) and len(
        line_deduped
    ) > 0.8 * len(non_toxic)
    assert set(mixed) <= set(doc_deduped) < set(line_deduped)
    n_words = [
        sum(len(row.text.split()) for row in rows) for rows in (doc_deduped, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.02)
    assert count_packed_documents(batches) == Counter(
        (row.doc_id, tuple(encoder.ids(row.text))) for row in mixed if row.text
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, frame, lab_dir, encoder, name, stage
):
    long_text = " ".join(map(str, range(50_000)))
    texts = [
        (1, None),
        (2, ""),
        (None, "a row without an id"),
        (3, long_text),
        *[(4, "said twice")] * 2,
        (5, "said twice"),
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = frame(
        [(*row, None, None, None) for row in texts],
        schema,
        clash=("score", "row", "size", "copy", "tokens"),
    )
    result = stage(spark, docs, lab_dir)
    assert stage(spark, docs.limit(0), lab_dir).isEmpty()
    if name == "packing":
        assert count_packed_documents(result.collect()) == Counter(
            (i, tuple(encoder.ids(text))) for i, text in texts if text
        )
        return
    rows = result.collect()
    assert result.dtypes == docs.dtypes and {row[5:] for row in rows} == {("mine",) * 5}
    output_counts = Counter(row[:2] for row in rows)
    if name == "mixing":
        assert set(output_counts) <= set(texts) and output_counts[3, long_text] in (
            1,
            2,
        )
    else:
        assert output_counts == Counter(texts if name == "toxicity" else texts[:5])
