"""Compare flattening of unknown-schema records with Python's JSON parser, using synthetic API pages."""

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress

import pyarrow.parquet as pq

from roadtoll.plans.ingest import discover_fields
from roadtoll.queries.bronze import api_field_discovery
from roadtoll.schemas import API_PAGES
from roadtoll.sources.nested import (
    DECLARED_PATHS,
    ENTRY_VALUES,
    pivot_paths,
    flatten_entries,
)
from tests.comparison import collect_sorted_rows
from tests.datasets import make_df


def iter_leaf_fields(
    value, path_parts: tuple[str, ...] = ()
) -> Iterator[tuple[str, object]]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from iter_leaf_fields(child, (*path_parts, name))
    elif path_parts:
        yield ".".join(path_parts), value


def expected_report(pages: list[tuple]) -> list[tuple]:
    occurrences_by_path, rows = defaultdict(list), []
    for page_id, status, body in pages:
        with suppress(TypeError, ValueError, KeyError):
            for entry in json.loads(body)["records"] if status == 200 else []:
                for path, value in iter_leaf_fields(entry):
                    occurrences_by_path[path].append((page_id, value))
    for path, occurrences in sorted(occurrences_by_path.items()):
        page_ids, values = zip(*occurrences)
        type_groups = ([str], [int, float], [bool], [list], [type(None)])
        type_counts = (
            sum(type(value) in type_group for value in values)
            for type_group in type_groups
        )
        max_length = max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        rows.append(
            (
                path,
                path in DECLARED_PATHS,
                len(values),
                *type_counts,
                max_length,
                min(page_ids),
                max(page_ids),
            )
        )
    return rows


def test_field_discovery_matches_python_reference(spark, sample_dir):
    pages = pq.read_table(
        f"{sample_dir}/api_pages.parquet", columns=API_PAGES.columns
    ).to_pylist()
    assert collect_sorted_rows(
        api_field_discovery(spark, sample_dir)
    ) == expected_report([(*page.values(),) for page in pages])


def test_fields_of_any_depth_name_and_type_are_stored_and_reported(spark, layer):
    nested_entry = {"leaf": "é😀", "none": {}}
    for _ in range(7):
        nested_entry = {"in": nested_entry}
    unusual_keys_entry = {
        "a.b": 1,
        "a": {"b": "12", "B": True, "": {"": None}},
        "": {"x": 1.5e300},
        "$[0] `'": [{"hidden": 1}],
    }
    entries = [
        {"recordid": "r", "fields": {"num_acc": 7, "new": {"speed": 50}}},
        nested_entry,
        unusual_keys_entry,
        {},
        {"text": "{}"},
    ]
    entries += [None, 3, [{"listed": 1}], '{"quoted": 1}', entries[0]]
    body = json.dumps({"records": entries})
    pages = [
        (5, 200, body),
        (9, 200, body),
        (1, 500, body),
        (2, 200, body[:-5]),
        (3, 200, None),
        (4, 200, "{}"),
    ]
    assert collect_sorted_rows(
        discover_fields(make_df(spark, API_PAGES, pages), layer)
    ) == expected_report(pages)

    pivoted_df = pivot_paths(
        layer.read(ENTRY_VALUES).filter("page_id = 5"), {"speed": "fields.new.speed"}
    )
    assert dict(collect_sorted_rows(pivoted_df, "position", "speed")) == {
        0: "50",
        1: None,
        2: None,
        3: None,
        4: None,
        9: "50",
    }


def test_entry_with_duplicate_keys_is_kept_as_raw_json_without_affecting_others(spark):
    pages_df = make_df(
        spark, API_PAGES, [(1, 200, '{"records": [{"a":1,"a":2}, {"b": "x"}]}')]
    )
    assert collect_sorted_rows(flatten_entries(pages_df)) == [
        (1, 0, None, "object", '{"a":1,"a":2}'),
        (1, 1, "b", "string", "x"),
    ]


def test_empty_input_returns_no_fields(spark, empty_dir):
    assert api_field_discovery(spark, empty_dir).isEmpty()
