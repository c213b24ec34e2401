"""Test that document jobs return the same results as their reference SQL queries."""

import duckdb
import pytest

from swipewatch.llm import jobs
from tests.llm.samples import prose, read, to_sorted_tuples, write_corpus

SQL_BY_JOB = {
    jobs.mine_collocations: jobs.COLLOCATIONS_SQL,
    jobs.link_similar_documents: jobs.SIMILAR_DOCUMENTS_SQL,
}
# These texts are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t",
    "One two",
    "one\vTWO",
    "É a",
    "é a",
    "a a\ta; " * 20,
    *[prose("zh", 300, 0)] * 2,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, medium_dir, tmp_path, job):
    edge_cases = [(-n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS, 1)]
    data_dir = write_corpus(
        tmp_path, documents=read(medium_dir, "documents") + edge_cases
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = to_sorted_tuples(conn.sql(SQL_BY_JOB[job]).fetchall())
    assert expected and to_sorted_tuples(job(spark, data_dir)) == expected
