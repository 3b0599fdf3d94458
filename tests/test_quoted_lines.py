"""Test multiline CSV parsing against a sequential parser. All lines, including malformed ones, are synthetic."""

import random
import re
from collections.abc import Iterator

import pytest

from roadtoll.operators import scans
from roadtoll.plans.ingest import csv_record_report, stage_csv_records
from roadtoll.schemas import CSV_LINES, EXPORT, CORRUPT_RECORDS
from roadtoll.sources.quoted_lines import join_quoted_lines
from tests.comparison import collect_sorted_rows
from tests.datasets import make_df

FIELD_PATTERN = r'"(?:[^"]|"")*+"|(?!")[^;\n]*+'


def parse_records_sequentially(
    lines: list[str], n_fields: int
) -> Iterator[tuple[int, int, str, bool]]:
    """Yield (first line number, line count, text, is valid) for each record or unparseable line."""
    record_pattern = re.compile(
        f"(?:(?:{FIELD_PATTERN});){{{n_fields - 1}}}(?:{FIELD_PATTERN})(?=\n)"
    )
    content = "".join(f"{line}\n" for line in lines)
    offset = 0
    line_no = 1
    while offset < len(content):
        match = record_pattern.match(content, offset)
        text = match[0] if match else lines[line_no - 1]
        yield line_no, text.count("\n") + 1, text, bool(match)
        offset = offset + len(text) + 1
        line_no = line_no + text.count("\n") + 1


@pytest.mark.parametrize("block_size", [2, 7, 1 << 16])
def test_records_match_sequential_parser_across_block_boundaries(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(scans, "POSITIONS_PER_BLOCK", block_size)
    rng = random.Random(block_size)
    tokens = ['"', '"', '""', ";", ";", ';"', '";', "a", "é ", "\r"]
    files = {
        name: ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(1500)]
        for name in "abc"
    }
    files["long"] = [
        'a;"opens',
        *["inside"] * 50,
        '";"again',
        'closes"',
        'a;"never closed',
        "a;b;c",
    ]
    lines = [
        (name, *line)
        for name, file_lines in files.items()
        for line in enumerate(file_lines, 1)
    ]
    records_df = join_quoted_lines(
        make_df(spark, CSV_LINES, rng.sample(lines, len(lines))), n_fields=3
    )
    expected = [
        (name, *record[:3])
        for name, file_lines in files.items()
        for record in parse_records_sequentially(file_lines, 3)
    ]
    assert (
        collect_sorted_rows(
            records_df, "source_file", "line_no", "nb_lines", "line_text"
        )
        == expected
    )
    assert sum(n_lines > 2 for _, _, n_lines, _ in expected) > 50


def test_staging_preserves_multiline_values_and_rejects_only_malformed_lines(
    spark, layer
):
    def make_csv_record(**values: str) -> str:
        return ";".join(values.get(column, "") for column in EXPORT.columns)

    unclosed_quote_line = make_csv_record(num_acc="1", adr='"stray')
    first_line, _, last_line = make_csv_record(
        num_acc="3", adr='"say ""a;b""\r\n\nend"'
    ).split("\n")
    lines = [
        unclosed_quote_line,
        make_csv_record(num_acc="2"),
        first_line,
        None,
        last_line,
        None,
    ]
    staged = stage_csv_records(
        make_df(spark, CSV_LINES, (("f", *line) for line in enumerate(lines, 1))), layer
    )
    assert collect_sorted_rows(
        csv_record_report(staged), "first_line", "nb_lines", "status", "num_acc", "adr"
    ) == [
        (1, 1, "rejected", None, None),
        (2, 1, "landed", "2", None),
        (3, 3, "landed", "3", 'say "a;b"\r\n\nend'),
        (6, 1, "rejected", None, None),
    ]
    assert collect_sorted_rows(staged.read(CORRUPT_RECORDS), "position", "content") == [
        (1, unclosed_quote_line),
        (6, None),
    ]
