import zlib

import duckdb
import pytest

from daybreak.llm import jobs
from daybreak.statements import build_statement
from tests.llm.corpora import collect_by_id, write_data_dir, make_documents_df

JOBS = [
    jobs.source_mix,
    jobs.exact_copies,
    jobs.shard_manifest,
    jobs.toxicity_scores,
    jobs.nearest_embeddings,
    jobs.piece_encoding,
    jobs.near_duplicate_groups,
    jobs.language_predictions,
    jobs.license_report,
    jobs.secret_report,
    jobs.embedding_codes,
    jobs.packed_pieces,
    jobs.embedding_clusters,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("empty"),
        documents=make_documents_df(spark, []),
        labels=spark.createDataFrame([], "doc_id long, toxic int"),
        embeddings=spark.createDataFrame(
            [], "vec_id long, embedding array<float>, label int"
        ),
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_copies,
        jobs.near_duplicate_groups,
        jobs.embedding_codes,
        jobs.embedding_clusters,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir('sf0.01')}/{table}.parquet").create_view(
            table
        )
    expected = connection.sql(build_statement(job.__name__))
    result_df = job(spark, sample_dir("sf0.01"))
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_shard_manifest_computes_size_and_checksum_from_utf8_bytes(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, documents=make_documents_df(spark, [(1, "né"), (2, None)])
    )
    manifest = collect_by_id(jobs.shard_manifest(spark, data_dir))
    assert manifest[1][1:4] == (4, zlib.crc32("né".encode()), "rows")
    assert manifest[2][1:4] == (1, 0, "rows")
