import gzip
from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from salesmart.datasets import SELLERS, Dataset
from salesmart.sources.csv_files import MALFORMED_RECORD_COLUMN, read_csv, write_csv
from salesmart.sources.frames import create_local_df
from salesmart.sources.scratch import materialize, new_scratch_dir
from salesmart.sources.tables import TableNotFoundError, Table
from tests.support import assert_rows_equal, settings

NOTES = Dataset("notes", ("id", "note"), dated=False)
DAYS = [date(2023, 12, 31), date(2024, 2, 1), date(2024, 10, 1)]


def create_sellers_df(spark, *rows: tuple[str, date]):
    return create_local_df(
        spark,
        [(seller_id, "city", "AA", day) for seller_id, day in rows],
        SELLERS.schema,
    )


class TestCsvFiles:
    @pytest.fixture
    def landed(self, spark, tmp_path):
        def read_csv_text(content: str, dataset: Dataset = NOTES, **options):
            (tmp_path / "delivery.csv").write_bytes(content.encode())
            return read_csv(spark, str(tmp_path / "delivery.csv"), dataset, **options)

        return read_csv_text

    def test_round_trip_preserves_arbitrary_text(self, spark, tmp_path):
        characters = [
            "a",
            " ",
            ",",
            '"',
            "\\",
            "\n",
            "\r",
            "\t",
            "#",
            "\0",
            "\ufeff",
            "😀",
        ]
        texts = [
            "".join(parts)
            for length in (1, 2, 3)
            for parts in product(characters, repeat=length)
        ]
        rows = [(text, text) for text in texts] + [
            (None, None),
            ("long", "word\n" * 50_000),
        ]
        write_csv(create_local_df(spark, rows, NOTES.schema), str(tmp_path / "notes"))
        assert_rows_equal(
            read_csv(spark, str(tmp_path / "notes"), NOTES),
            [(*row, None) for row in rows],
        )

    @pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
    @pytest.mark.parametrize("copies", [1, 2_000])
    def test_preserves_irregular_records_at_any_file_size(
        self, spark, landed, ending, copies
    ):
        # The irregular records are synthetic.
        records = ['1,5" disk', '2,"a\r\nb"', '3,"a\nb"', "  "] * copies
        expected = [("1", '5" disk', None), ("2", "a\r\nb", None), ("3", "a\nb", None)]
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
            df = landed(ending.join(["id,note", *records, ""]))
            assert_rows_equal(df, [*expected, ("  ", None, "  ")] * copies)

    def test_captures_record_with_too_many_fields_as_malformed(self, landed):
        assert_rows_equal(
            landed("id,note\n1,a,b\n2,c\n"), [("1", "a", "1,a,b"), ("2", "c", None)]
        )

    @pytest.mark.parametrize("multiline", [True, False])
    def test_resolves_columns_by_name_and_keeps_extra_columns(
        self, spark, landed, multiline
    ):
        content = (
            '\ufeffseller_state,ex.tra,seller_id,,Day\r\nAA,x," 1,",0,d\r\nNA,y,2,1,e'
        )
        df = landed(content, SELLERS, multiline=multiline, reserved=["day"])
        assert df.dtypes[:4] == create_local_df(spark, [], SELLERS.schema).dtypes
        assert df.columns[4:] == ["ex.tra", "_3", "Day_4", MALFORMED_RECORD_COLUMN]
        expected = [
            (" 1,", None, "AA", None, *"x0d", None),
            ("2", None, None, None, *"y1e", None),
        ]
        assert_rows_equal(df, expected)

    def test_reads_long_header_header_only_and_empty_files(self, landed):
        assert_rows_equal(
            landed(f"id,{'x' * 100_000},note\r\n1,2,3"), [("1", "3", "2", None)]
        )
        assert landed("id,note").collect() == landed("").collect() == []

    def test_reads_compressed_files(self, spark, tmp_path):
        (tmp_path / "notes.csv.gz").write_bytes(
            gzip.compress(b'note,id\r\n"a\r\nb",1\r\n')
        )
        assert_rows_equal(
            read_csv(spark, str(tmp_path), NOTES), [("1", "a\r\nb", None)]
        )

    @pytest.mark.parametrize("other", ["note,id\ntwo,2\n", "id,note\r\n2,two\r\n"])
    def test_rejects_files_with_mismatched_header_lines(self, spark, tmp_path, other):
        (tmp_path / "a.csv").write_text('id,note\n1,"two\nlines"\n')
        (tmp_path / "b.csv").write_bytes(other.encode())
        with pytest.raises(Exception, match="CSV header"):
            read_csv(spark, str(tmp_path), NOTES).collect()

    def test_splits_file_across_partitions_when_multiline_is_disabled(
        self, spark, landed
    ):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
            notes_df = landed("id,note\n" + "1,a\n" * 5_000, multiline=False)
            assert_rows_equal(notes_df, [("1", "a", None)] * 5_000)
            assert notes_df.select(F.spark_partition_id()).distinct().count() > 1


class TestTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> Table:
        table = Table(spark, str(tmp_path))
        table.replace(spark.range(2))
        return table

    def test_reads_have_snapshot_isolation(self, spark, table):
        initial_df = table.read()
        assert table.append(spark.range(5, 6)) == 1
        appended_df = table.read()
        table.replace(appended_df.select((F.col("id") * 2).alias("id")))
        assert_rows_equal(initial_df, [(0,), (1,)])
        assert_rows_equal(appended_df, [(0,), (1,), (5,)])
        assert_rows_equal(table.read(), [(0,), (2,), (10,)])

    def test_finds_latest_version_and_ignores_incomplete_commit(self, spark, table):
        for _ in range(11):
            table.append(spark.range(1))
        Path(table.uri, "versions", "0000000013.json.3f9c.tmp").write_text("{")
        assert (table.current().number, table.read().count()) == (12, 13)

    def test_staged_write_is_invisible_and_listed_as_unused(self, spark, table):
        staged_version = table.stage(spark.range(100))
        assert table.read().count() == 2
        assert table.unused_folders() == [f"{table.uri}/{staged_version.folders[0]}"]

    def test_rejects_write_based_on_stale_version(self, spark, table):
        staged_version = table.stage(spark.range(100))
        table.append(spark.range(1))
        with pytest.raises(FileExistsError):
            table.publish(staged_version)
        assert table.read().count() == 3

    def test_upsert_keeps_one_row_per_key(self, spark, table):
        table.upsert(spark.range(1, 3), ["id"])
        assert_rows_equal(table.read(), [(0,), (1,), (2,)])

    def test_reading_missing_table_raises(self, spark, tmp_path):
        with pytest.raises(TableNotFoundError):
            Table(spark, str(tmp_path / "nothing")).read()


class TestScratch:
    def test_materialize_writes_to_checkpoint_dir(self, spark):
        checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(file.startswith(checkpoint_uri) for file in files)

    def test_cluster_requires_checkpoint_dir(self):
        fake_context = SimpleNamespace(
            master="yarn", applicationId="1", getCheckpointDir=lambda: None
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_dir(SimpleNamespace(sparkContext=fake_context, conf={}), "step")
