"""Reading files in small chunks produces the same results as reading them whole."""

import random
from functools import partial
from itertools import batched

import pytest

from shedflow.operators.deliveries import (
    bad_statements,
    validate_deliveries,
    deduplicate_rows,
)
from shedflow.sources.dumps import dump_files, parse_dump_rows
from shedflow.sources.intake_files import parse_intake_animals, intake_files
from shedflow.sources.result_files import result_files, parse_result_lines
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.uploads import read_upload_folder
from tests.building import make_arrow_table, insert_statement, item, make_upload
from tests.comparing import assert_same_rows
from tests.model.values import parse_csv_records, group_by, trim


@pytest.fixture
def uploaded(spark, tmp_path, configure):
    """Provide a helper that writes upload files and returns them as chunked and whole-file DataFrames."""

    def create_uploads(
        upload_type: str,
        files: list[tuple[int, str, str]],
        partition_bytes: int,
        chunk_bytes: int,
    ):
        configure(
            {
                "spark.sql.files.maxPartitionBytes": str(partition_bytes),
                "spark.sql.files.openCostInBytes": "0",
            }
        )
        rows = []
        for upload_id, (delivery_no, file_name, text) in enumerate(files, 1):
            path = tmp_path / f"{upload_id:05d}" / str(delivery_no) / file_name
            path.parent.mkdir(parents=True)
            path.write_bytes(text.encode())
            rows.append(
                make_upload(
                    upload_id,
                    upload_type,
                    text,
                    delivery_no=delivery_no,
                    file_name=file_name,
                )
            )
        chunked_df = read_upload_folder(
            spark, tmp_path, upload_type, chunk_bytes=chunk_bytes
        )
        configure(
            {
                "spark.sql.files.maxPartitionBytes": "128m",
                "spark.sql.files.openCostInBytes": "4m",
            }
        )
        return chunked_df, spark.createDataFrame(make_arrow_table("uploads", rows))

    return create_uploads


def test_large_dump_is_split_across_tasks_into_bounded_chunks(uploaded):
    items = (item(n, 1, name="é;'\n") for n in range(6000))
    statements = (insert_statement("order_items", batch) for batch in batched(items, 9))
    chunked_df, whole_df = uploaded(
        "dump", [(1, "wc_orders_items.sql", "".join(statements))], 20_000, 4000
    )
    # Each task that reads an input split writes its own scratch file, so the file count reflects the task count.
    assert (
        max(
            map(
                len,
                group_by(
                    chunked_df.inputFiles(), lambda uri: uri.rpartition("/")[0]
                ).values(),
            )
        )
        >= 10
    )
    assert chunked_df.selectExpr("max(octet_length(text))").first()[0] < 4100
    assert_same_rows(
        *(
            parse_dump_rows(dump_files(uploads_df))
            for uploads_df in (chunked_df, whole_df)
        )
    )


@pytest.mark.usefixtures("many_tasks")
def test_chunking_preserves_parsing_and_validation_of_edge_case_dumps(
    uploaded, odd_tables
):
    files = [
        (row.delivery_no, row.file_name, row.file_text or "")
        for row in odd_tables.uploads
        if row.delivery_no
    ]

    def parse_and_validate(uploads_df) -> list:
        parsed_df = materialize_to_parquet(parse_dump_rows(dump_files(uploads_df)))
        malformed_df = bad_statements(parsed_df).selectExpr(
            "* EXCEPT (statement)", r"btrim(statement, '\n')"
        )
        return [
            deduplicate_rows(parsed_df),
            malformed_df,
            validate_deliveries(dump_files(uploads_df), malformed_df),
        ]

    for chunked_df, whole_df in zip(
        *map(parse_and_validate, uploaded("dump", files, 9000, 100))
    ):
        assert_same_rows(chunked_df, whole_df)


def test_chunking_preserves_result_line_numbers(uploaded, odd_tables):
    texts = [
        row.file_text or ""
        for row in odd_tables.uploads
        if row.upload_type == "results"
    ]
    lines = (f"é{n},7-S_1_{n % 9}\r\n" if n % 7 else "\n" for n in range(2003))
    texts.append("\ufeffResult,Unique ID\r\n" + "".join(lines))
    upload_dfs = uploaded(
        "results", [(0, "results.csv", text) for text in texts], 4001, 150
    )
    assert_same_rows(
        *(parse_result_lines(result_files(df)).drop("uploaded_at") for df in upload_dfs)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 40])
def test_quoted_fields_span_chunks_and_input_splits(uploaded, chunk_bytes):
    # Fuzz the input so that quotes, line breaks and whitespace hit chunk and split boundaries in every combination.
    rng = random.Random(chunk_bytes)
    header = '"Snake ID",Known Genetics\n'
    sample_tokens = partial(
        rng.choices, ['"', '"', ",", ',"', "é", " ", "\r", "\n", "\n", "\r\n"]
    )
    texts = [
        rng.choice(["", " \n\n\t"]) + header + "".join(sample_tokens(k=size))
        for size in [*range(90), 15_000]
    ]
    texts += [
        "",
        " \n \n",
        header + '"open\n' + "line\n" * 500 + " \n\n",
        header + "a \n \n \nb\n \n",
    ]
    chunked_df, _ = uploaded(
        "intake", [(0, "animals.csv", text) for text in texts], 2003, chunk_bytes
    )
    expected = [
        (upload_id, row_no, *[*cells, ""][:2])
        for upload_id, text in enumerate(texts, 1)
        for row_no, cells in enumerate(filter(None, parse_csv_records(trim(text))))
        if row_no
    ]
    assert_same_rows(
        parse_intake_animals(intake_files(chunked_df)).drop("product_id", "requested"),
        expected,
    )


def test_empty_folder_returns_no_uploads(spark, tmp_path):
    assert read_upload_folder(spark, tmp_path, "results").isEmpty()
