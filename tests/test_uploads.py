import io
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import to_tuples
from tests.trips import trip, build_upload_table, write
from tripmill.menu import ReportInputs
from tripmill.quality.uploads import (
    schema_drift_report,
    detect_type_drift,
    validate_upload_files,
    validate_uploads,
)
from tripmill.schema import SOURCE_COLUMNS


def to_parquet_bytes(table: pa.Table) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


def edge_case_files() -> dict[str, bytes]:
    # The corrupt file contents are synthetic.
    valid_bytes = to_parquet_bytes(build_upload_table([trip(), trip()]))
    missing_columns_table = build_upload_table(
        [trip()], VendorID=pa.int32()
    ).drop_columns(["PULocationID", "extra"])
    return {
        "yellow_tripdata_2023-01.parquet": valid_bytes,
        "copy of yellow_tripdata_2023-13.parquet": valid_bytes,
        "yellow_tripdata_2023-01.PARQUET": valid_bytes,
        "other.parquet": to_parquet_bytes(
            pa.table({"Extra": [1.0], "EXTRA": [1], "extra": [2], "stops": [[1]]})
        ),
        "yellow_tripdata_2023-02_cut.parquet": valid_bytes[:-20],
        "yellow_tripdata_2023-02_bad_footer.parquet": valid_bytes[:-200]
        + b"\xff" * 192
        + valid_bytes[-8:],
        "yellow_tripdata_2023-02_empty.parquet": b"",
        "yellow_tripdata_2023-03.parquet": to_parquet_bytes(build_upload_table([])),
        "yellow_tripdata_2023-04.parquet": to_parquet_bytes(missing_columns_table),
    }


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample_dir, tmp_path) -> tuple[str, dict[str, bytes]]:
    if request.param == "odd":
        files = edge_case_files()
        write(
            tmp_path / "raw_uploads.parquet",
            pa.table({"file_name": list(files), "content": list(files.values())}),
        )
        return str(tmp_path), files
    table = pq.read_table(
        f"{sample_dir}/raw_uploads.parquet", columns=["file_name", "content"]
    )
    return sample_dir, dict(to_tuples(table))


def read_parquet_footer(content: bytes) -> pq.FileMetaData | None:
    try:
        return pq.read_metadata(io.BytesIO(content))
    except (pa.ArrowInvalid, OSError):
        return None


def expected_validation_results(files: dict[str, bytes]) -> set[tuple]:
    def validate_file(name: str, content: bytes) -> tuple:
        if not name.endswith(".parquet"):
            return "ignored", None, None
        if not re.search(r"yellow_tripdata_\d{4}-\d\d", name, re.ASCII):
            return "bad_name", None, None
        if (footer := read_parquet_footer(content)) is None:
            return "unreadable", None, None
        missing_columns = ",".join(
            sorted(
                set(map(str.lower, SOURCE_COLUMNS))
                - set(map(str.lower, footer.schema.names))
            )
        )
        return (
            "missing_columns" if missing_columns else "ok",
            missing_columns or None,
            footer.num_rows,
        )

    content_counts = Counter(files.values())
    return {
        (name, *validate_file(name, content), content_counts[content])
        for name, content in files.items()
    }


def expected_schema_drift(files: dict[str, bytes]) -> set[tuple]:
    def get_name_and_type(leaf: pq.ColumnSchema) -> tuple[str, str]:
        return leaf.path.split(".")[0].lower(), (
            "GROUP" if "." in leaf.path else leaf.physical_type
        )

    footers = [
        footer
        for name, content in files.items()
        if name.endswith(".parquet") and (footer := read_parquet_footer(content))
    ]
    schemas = [set(map(get_name_and_type, footer.schema)) for footer in footers]
    file_counts = Counter(field for schema in schemas for field in schema)
    type_counts = Counter(name for name, _ in file_counts)
    return {
        (
            name,
            physical_type,
            count,
            sum(name not in dict(schema) for schema in schemas),
            type_counts[name] > 1,
        )
        for (name, physical_type), count in file_counts.items()
    }


def test_validation_matches_reference_implementation(spark, folder):
    data_dir, files = folder
    assert set(
        to_tuples(validate_uploads(spark, data_dir))
    ) == expected_validation_results(files)


def test_schema_drift_matches_reference_implementation(spark, folder):
    data_dir, files = folder
    assert set(
        to_tuples(schema_drift_report(spark, data_dir))
    ) == expected_schema_drift(files)


def test_reports_on_upload_directory_match_reference_implementation(lake, uploads):
    for name, content in edge_case_files().items():
        (uploads / name).write_bytes(content)
    assert set(
        to_tuples(validate_upload_files(ReportInputs(lake).uploads))
    ) == expected_validation_results(edge_case_files())
    assert set(
        to_tuples(detect_type_drift(ReportInputs(lake).uploads))
    ) == expected_schema_drift(edge_case_files())
