"""Tests that reports match their SQL equivalents in DuckDB, on full sample tables and edge cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm import jobs, statements
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support.compare import assert_same_rows, query_duckdb, collect_rows

REPORTS = {
    jobs.quality_report: statements.QUALITY_REPORT_SQL,
    jobs.repeated_passage_report: statements.REPEATED_PASSAGE_REPORT_SQL,
    jobs.archive_report: statements.ARCHIVE_REPORT_SQL,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        f"- é{passage}…\r\n{generate_text(2, 9)}... \n{passage}",
    ]
    ids = list(range(len(texts), 0, -1))
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), data_dir / "documents.parquet"
    )
    pages_table = pa.table({"page_id": ids, "url": texts[::-1], "html": texts})
    pq.write_table(pages_table, data_dir / "pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_duckdb(spark, request, report, tables):
    data_dir = request.getfixturevalue(tables)
    expected = query_duckdb(data_dir, REPORTS[report])
    assert expected
    assert_same_rows(collect_rows(report(spark, data_dir)), expected)
