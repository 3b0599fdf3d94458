"""Compare the parsers' compact regexes with the step-by-step SQL on exhaustively generated short strings."""

import random
from itertools import product

import pytest

from roadtoll.queries import bronze, bronze_sql
from roadtoll.schemas import BRONZE
from tests.comparison import assert_matches_sql
from tests.datasets import write_inputs


@pytest.fixture(scope="module")
def every_text_dir(tmp_path_factory) -> str:
    rng = random.Random(6)
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("27-.,: ", repeat=length)
    ]
    texts += [
        sign + "4872760123"[:length]
        for sign in ("", "-", "0", "-0")
        for length in range(1, 11)
    ]

    def format_random_number(*numbers: int) -> str:
        digits = str(rng.choice(numbers)).zfill(rng.choice([0, 0, 0, 2, 9, 10]))
        return (
            rng.choice(6 * [""] + [" ", "-", "/"])
            + digits
            + rng.choice(6 * [""] + [".0", ".00\t", ".", ".5", "/1"])
        )

    rows = (
        {
            "row_id": row_id,
            "hrmn": text,
            "lat": text,
            "long": text[::-1],
            "an": format_random_number(999, 1000, 1900, 2000, 2016, 9999, 10_000),
            "mois": format_random_number(0, 1, 2, 4, 12, 13, 101),
            "jour": format_random_number(0, 1, 28, 29, 30, 31, 32),
        }
        for row_id, text in enumerate(texts)
    )
    return write_inputs(tmp_path_factory.mktemp("texts"), {BRONZE: rows})


@pytest.mark.parametrize(
    "name", ["parse_date_time", "parse_coordinates", "staging_accidents"]
)
def test_parser_matches_reference_sql(spark, every_text_dir, name):
    assert_matches_sql(
        getattr(bronze, name)(spark, every_text_dir),
        getattr(bronze_sql, name.upper()),
        every_text_dir,
    )
