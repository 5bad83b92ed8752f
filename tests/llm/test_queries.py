"""Tests that check query results against reference SQL or expected invariants."""

import zlib

import duckdb
import pyarrow as pa
import pytest

from cohortlake.llm import queries
from tests.support import assert_same_rows, make_df, collect_sorted


@pytest.fixture
def database(larger_study_data):
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(f"{larger_study_data}/{table}.parquet").create_view(
                table
            )
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        yield connection


@pytest.fixture
def ask(spark, larger_study_data, database):
    """Return a helper that registers a query's output as ``result`` and runs SQL against it."""

    def fetch_first_row(query, sql):
        database.register("result", query(spark, larger_study_data).toArrow())
        return database.sql(sql).fetchall()[0]

    return fetch_first_row


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicate_groups, "exact_duplicate_groups"),
        (queries.near_duplicate_components, "near_duplicate_components"),
        (queries.perplexity_scores, "unigram_baseline"),
    ],
)
def test_result_matches_reference_sql(
    spark, larger_study_data, database, query, statement
):
    expected = pa.table(database.sql(queries.load_reference_sql(statement)))
    assert_same_rows(
        query(spark, larger_study_data).toArrow().select(expected.column_names),
        expected,
    )


def test_span_removal_empties_duplicates_and_preserves_unmodified_digests(ask):
    sql = """
        SELECT bool_and(n_bytes = strlen(text)),
               bool_and(kept_sha256 = sha256(text)) FILTER (n_spans = 0),
               bool_and(n_removed = n_bytes) FILTER (doc_id > first AND n_bytes >= 100)
        FROM result JOIN (SELECT *, min(doc_id) OVER (PARTITION BY text) AS first FROM documents)
        USING (doc_id)"""
    assert ask(queries.repeated_span_removal, sql) == (True, True, True)


def test_flags_contaminated_documents_with_few_false_positives(ask):
    sql = """
        SELECT bool_and(contaminated) FILTER (holds),
               avg(contaminated::INT) FILTER (NOT holds) < 0.01
        FROM result JOIN (
            SELECT doc_id, bool_or(contains(d.text, b.text)) AS holds
            FROM documents d, benchmark b GROUP BY doc_id
        ) USING (doc_id)"""
    assert ask(queries.benchmark_contamination, sql) == (True, True)


def test_packing_is_within_two_sequences_of_lower_bound(ask):
    sql = """
        SELECT count(DISTINCT sequence_id) - sum(length) / 2048 BETWEEN 0 AND 2,
               count(DISTINCT doc_id) = (SELECT count(*) FROM documents), max("offset" + length)
        FROM result"""
    assert ask(queries.packed_sequences, sql) == (True, True, 2048)


def test_detects_licenses_without_false_positives(ask):
    sql = """
        SELECT bool_and(contains(licenses, 'MIT') = contains(text, 'Released under the MIT')),
               bool_and(category = 'none') FILTER (NOT regexp_matches(text, '(?i)licen|reserved'))
        FROM result JOIN documents USING (doc_id)"""
    assert ask(queries.document_licenses, sql) == (True, True)


def test_all_pages_round_trip_through_archives(ask):
    sql = """
        SELECT bool_and(payload_bytes IS NOT DISTINCT FROM strlen(coalesce(html, '')))
        FROM result FULL JOIN pages USING (page_id)"""
    assert ask(queries.archived_pages, sql) == (True,)


def test_predicts_quality_of_held_out_documents(ask):
    sql = """
        SELECT avg((predicted = quality)::INT) FILTER (held_out) > 0.98,
               bool_and(held_out = (crc32(doc_id::TEXT) % 3 = 1))
        FROM result JOIN labels USING (doc_id)"""
    assert ask(queries.quality_scores, sql) == (True, True)


def test_eight_shards_are_balanced_by_byte_size(ask):
    sql = """
        SELECT count(*), max(bytes) / min(bytes) < 1.01, bool_and(is_gapless)
        FROM (SELECT sum(size) AS bytes, max(slot) + 1 = count(DISTINCT slot) AS is_gapless
              FROM result GROUP BY shard)"""
    assert ask(queries.balanced_shards, sql) == (8, True, True)


@pytest.fixture(scope="module")
def blank_tables(spark, tmp_path_factory):
    """Write tables in which every text is null or empty, and return their directory."""
    data_dir = tmp_path_factory.mktemp("blank")
    rows = [(n, [None, ""][n % 2]) for n in range(12)]
    tables = {
        "documents": make_df(spark, "doc_id long, text string", rows),
        "benchmark": make_df(spark, "item_id long, text string", rows),
        "pages": make_df(spark, "page_id long, html string, url string", rows),
        "labels": make_df(
            spark, "doc_id long, quality int", [(n, n % 2) for n in range(12)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    """perplexity_scores repeated_span_removal benchmark_contamination near_duplicate_components
    packed_sequences document_licenses archived_pages exact_duplicate_groups quality_scores
    balanced_shards""".split(),
)
def test_null_or_empty_text_returns_one_row_per_input_row(spark, blank_tables, name):
    result_df = getattr(queries, name)(spark, blank_tables)
    assert [row[0] for row in collect_sorted(result_df)] == list(range(12))
