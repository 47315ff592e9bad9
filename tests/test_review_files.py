"""Compare review file parsing with Python's csv module. The malformed inputs are synthetic."""

import csv
import io
from datetime import date

import pytest

from salesmart.datasets import REVIEWS
from salesmart.plans import review_files
from tests.marketplace import write_exports
from tests.support import assert_rows_equal, query, collect_sorted_rows

HEADER = ",".join(REVIEWS.columns)
EDGE_CASE_FILES = {
    "plain": f"{HEADER}\nr,o,5,fine,2024-01-01\nr,o,5,fine,2024-01-01\n",
    "windows": f'\ufeff{HEADER}\r\n\r\nr,o,5,"two\r\n\r\nlines, ""quoted""",x\r\nr2,o, 1 ,c:\\,y',
    "markers": f'{HEADER}\nNA,"NA","", NA,#N/A N/A\n,,,,\n',
    "ragged": f'{HEADER}\nr\n \n""\nr,o,5,a,b,one too many\nr,o,5,a,b,\n',
    "reordered": 'zeta,"review_score",order_id,order_id,Alpha,zeta\nz,4,first,second,a,z\n',
    "late header": f'\n\n{HEADER}\nr,o,5,"""",""""""\n',
    "long": f'{HEADER}\nr,o,5,"' + 'a ""word"",\n' * 10_000 + '",😀\n',
    "header only": HEADER,
    "mark only": "\ufeff",
    "empty": "",
}


@pytest.fixture(params=["odd", "sample", "none"])
def data_dir(request, sample_dir, empty_dir, tmp_path) -> str:
    files = [
        (*file, date(2024, 1, 1 + i % 3))
        for i, file in enumerate(EDGE_CASE_FILES.items())
    ]
    edge_case_dir = write_exports(tmp_path / "exports", {"review_files": files})
    return {"odd": edge_case_dir, "sample": sample_dir, "none": empty_dir}[
        request.param
    ]


def parse_reference_csv(content: str) -> tuple[list[str], list[list[str]], int]:
    """Parse CSV text and return the header, accepted records and rejected record count."""
    buffer = io.StringIO(
        content.removeprefix("\ufeff").replace("\r\n", "\n"), newline="\n"
    )
    header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    accepted = [record for record in records if len(record) <= len(header)]
    return header, accepted, len(records) - len(accepted)


def test_each_file_is_audited_once(spark, data_dir, tmp_path):
    expected = []
    for name, content, _ in collect_sorted_rows(query(data_dir, "FROM review_files")):
        header, accepted, rejected_count = parse_reference_csv(content)
        missing = set(REVIEWS.columns) - set(header)
        extra = set(header) - set(REVIEWS.columns)
        schema_drift = ",".join(sorted(missing)), ",".join(sorted(extra))
        has_required_columns = {"review_id", "order_id", "review_score"} <= set(header)
        expected.append(
            (
                name,
                len(content.encode()),
                len(accepted),
                rejected_count,
                *schema_drift,
                has_required_columns,
            )
        )

    review_files.review_file_audit(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        review_files.review_file_audit(spark, data_dir, str(tmp_path)), expected
    )
