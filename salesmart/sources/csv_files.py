"""Read and write CSV files with a header row, comma delimiters and quotes escaped by doubling."""

import csv
import io
import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.datasets import Dataset
from salesmart.functions.parsing import null_if_marker
from salesmart.sources.storage import Storage

log = logging.getLogger(__name__)

MALFORMED_RECORD_COLUMN = "_malformed_record"

_HEADER_BYTES = 2**14
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    uri: str,
    dataset: Dataset,
    multiline: bool = True,
    reserved: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header and line ending.

    Schema columns come first, matched by name and null if missing. Extra columns follow as
    strings, with their index appended if the name is empty, already in use or ``reserved``.
    The last column, ``_malformed_record``, holds the raw text of records whose field count differs
    from the header's. Empty fields and null markers become null. A header mismatch between files
    fails the read instead of misaligning columns.

    Each file is read by one task because fields may contain line breaks. If none do, pass
    ``multiline=False`` so that large files can be split. This also skips blank lines.
    """
    header, line_ending = _read_header(Storage(spark, uri), uri)
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, MALFORMED_RECORD_COLUMN)]
    )
    raw_df = spark.read.csv(
        uri,
        schema,
        header=True,
        enforceSchema=False,
        multiLine=multiline,
        # An explicit line separator makes the parser preserve line breaks inside fields.
        lineSep=line_ending if multiline else None,
        columnNameOfCorruptRecord=MALFORMED_RECORD_COLUMN,
        **_CSV_OPTIONS,
    ).toDF(*(f"_{i}" for i in range(len(header))), MALFORMED_RECORD_COLUMN)
    if not header:
        raw_df = raw_df.limit(0)

    if missing_columns := [name for name in dataset.columns if name not in header]:
        log.warning(
            "%s lacks the columns %s, which are read as null",
            uri,
            ", ".join(missing_columns),
        )
    source_columns = {name: null_if_marker(f"_{i}") for i, name in enumerate(header)}
    columns = [
        source_columns.pop(field.name, F.lit(None))
        .try_cast(field.dataType.simpleString())
        .alias(field.name)
        for field in dataset.schema
    ]
    reserved_names = {"", MALFORMED_RECORD_COLUMN, *dataset.schema.names, *reserved}
    for name, column in source_columns.items():
        suffix = f"_{header.index(name)}" if name.lower() in reserved_names else ""
        columns.append(column.alias(name + suffix))
    return raw_df.select(*columns, MALFORMED_RECORD_COLUMN)


def write_csv(df: DataFrame, uri: str, compression: str | None = None) -> None:
    """Write a new directory of CSV files that round-trip through :func:`read_csv`."""
    df.write.csv(uri, header=True, compression=compression, **_CSV_OPTIONS)


def _read_header(storage: Storage, uri: str) -> tuple[list[str], str]:
    """Read the input's column names and line ending without triggering a Spark job."""
    names = []
    for file_uri in storage.data_files(uri):
        names, line_ending = _read_first_record(storage, file_uri, _HEADER_BYTES)
        if names and line_ending:
            return names, line_ending
    return names, "\n"


def _read_first_record(
    storage: Storage, file_uri: str, num_bytes: int
) -> tuple[list[str], str]:
    prefix = storage.read_start(file_uri, num_bytes)
    buffer = io.StringIO(prefix.decode("utf-8-sig", "replace"), newline="")
    names = next(filter(None, csv.reader(buffer)), [])
    consumed = buffer.getvalue()[: buffer.tell()]
    if len(prefix) == num_bytes and not buffer.read(1):
        return _read_first_record(storage, file_uri, 4 * num_bytes)
    return names, consumed[len(consumed.rstrip("\r\n")) :]
