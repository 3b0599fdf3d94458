"""Input tables for tests. All records, labels and corrupted values are synthetic."""

import json
import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadtoll import schemas
from roadtoll.schemas import Table
from roadtoll.sources.inputs import Silver

INPUT_TABLES = (
    *(
        schemas.BRONZE,
        schemas.EXPORT,
        schemas.CSV_LINES,
        schemas.API_PAGES,
        *schemas.STORED_TABLES,
    ),
    *(
        schemas.COMMUNES,
        schemas.CODE_LABELS,
        schemas.VEHICLE_CATEGORIES,
        schemas.CODE_DOCUMENTS,
    ),
    *(schemas.SCHOOLS, schemas.SCHOOL_ZONES, schemas.SCHOOL_CALENDAR),
)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _to_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        (column, ARROW_TYPES[dtype]) for column, dtype in table.types.items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, table: Table | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of a table or DDL string. Columns missing from a row are null."""
    table = Table("rows", table) if isinstance(table, str) else table
    records = (
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    )
    return spark.createDataFrame(_to_arrow_table(table, records), table.ddl)


def make_silver(
    spark: SparkSession, accidents=(), lieux=(), vehicules=(), usagers=()
) -> Silver:
    tables = zip(schemas.STORED_TABLES, (accidents, lieux, vehicules, usagers))
    return Silver.of(*(make_df(spark, table, rows) for table, rows in tables))


def write_file(path: Path, table: Table, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_inputs(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> str:
    """Write all input tables to `data_dir` and return its path. Tables missing from `rows_by_table` are empty."""
    for table in INPUT_TABLES:
        write_file(
            data_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any job that reads one of them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_text("not Parquet")
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


BLANKS = [None, "", " ", "nan", "NaN", " NONE\t", "\xa0", "\r\n"]
NUMBERS = [
    *(
        "0",
        "1",
        "2",
        "03",
        "3.0",
        "-1",
        " 2\xa0",
        "-0",
        "999.99",
        "1000",
        "999999999",
        "-999999999",
    ),
    *(
        "2.5",
        "3.",
        ".5",
        "+1",
        "1e2",
        "1234567890",
        "١",
        "1\x85",
        "1 2",
        "6,5",
        "1.0d",
        "Infinity",
    ),
]
LABEL_VALUES = [
    *(
        "Alpha",
        "Alpha",
        "Alpha",
        "ALPHA",
        " alpha\t",
        "L'été - tôt",
        "l’ÉTÉ\xa0–\xa0tôt",
        "L'ete - tot",
    ),
    *(
        "Twin",
        "twin",
        "Gamma ray",
        "gamma\xa0ray",
        "Delta",
        "unheard of",
        "-1",
        "2",
        "7.0",
        "04",
        "55",
    ),
]
COORDINATES = [
    *(
        "48.8566",
        "48,8566",
        "4872760",
        "-247876",
        "-2478760",
        "23522190",
        "-23522190",
        "12345",
        "0",
        "48",
        "-4",
    ),
    *(
        "90",
        "-180,0",
        "90,0",
        "90.0001",
        "5",
        ".5",
        "5.",
        ",5",
        "-",
        ".",
        "1.2.3",
        "1,2.3",
        "1.0d",
        "9" * 400,
    ),
    " 47,5 ",
]
TIMES = [
    "14:05",
    "1405",
    "9:5",
    "7",
    "07",
    "905",
    "24:00",
    "23:60",
    "2460",
    "10:20:30",
    "8h15",
    ":5",
    "5:",
    " 0:00\n",
]
LABEL_FIELDS = (
    "lum atm agg intsect col catr circ vosp prof plan surf infra situ".split()
)
LABEL_LIST_FIELDS = "catv obs obsm choc manv catu grav sexe secu secu_utl".split()
NUMERIC_LIST_FIELDS = "senc occutc place trajet locp actp etatp".split()
COMMUNE_CODES = [
    "01001",
    "01002",
    "01003",
    "01004",
    "01005",
    "01006",
    "01007",
    "2A004",
    "75056",
    "97101",
]

# Centres of dense location clusters, including some near the antimeridian and a pole.
SITES = [
    (48.85, 2.35),
    (48.855, 2.36),
    (-0.001, 0.001),
    (10.0, 179.999),
    (10.0, -179.999),
    (89.999, 45.0),
]


def code_labels() -> list[dict]:
    entries = [
        *(
            ("Alpha", 1),
            ("L'été - tôt", 2),
            ("twin", 4),
            ("Twin", 3),
            (" Gamma\xa0ray ", 7),
        ),
        *(("Delta", 3), ("-1", 0), ("nan", 5), ("Other alpha", 1)),
    ]
    rows = [
        (field, *entry)
        for entry in entries
        for field in LABEL_FIELDS + LABEL_LIST_FIELDS
        if field != "situ"
    ]
    return [
        dict(zip(schemas.CODE_LABELS.columns, (index, *row)))
        for index, row in enumerate(rows)
    ][::-1]


def _make_lookup_tables() -> dict[Table, list[dict]]:
    light_conditions = [
        ("1", "Alpha", False),
        ("03", "L'été - tôt", True),
        ("3", "Late", False),
        ("x", "Delta", True),
    ]
    light_conditions.append(("4", None, None))
    weather_conditions = [
        ("2", " Gamma\xa0ray", True),
        ("4", "twin", True),
        ("1", "Twin", False),
        ("9", "Alpha", False),
    ]
    documents = {
        "a.json": '{"conditions_meteo": [{"code": "8", "libelle": "Delta", "est_intemperie": true}], "cut": [',
        "b.json": {
            "conditions_luminosite": [
                dict(zip(("code", "libelle", "est_nuit"), e)) for e in light_conditions
            ]
        },
        "c.json": {
            "conditions_meteo": [
                dict(zip(("code", "libelle", "est_intemperie"), e))
                for e in weather_conditions
            ]
        },
        "d.json": {
            "conditions_luminosite": [
                {"code": "1", "libelle": "Second", "est_nuit": True}
            ]
        },
    }
    categories = [
        *(
            ("01", "Alpha", "Cycle", "Faible"),
            ("07", "twin", "Car", "Intermédiaire"),
            ("7", "Lone", "Car", None),
        ),
        *(
            ("03", "TWIN ", None, "Elevée"),
            ("100", "Gamma ray", "Lorry", "Élevée"),
            ("x9", "Delta", "Odd", "?"),
        ),
    ]
    sizes = [
        (None, 3.0),
        (0, 0.0),
        (1999, None),
        (2000, 4.0),
        (10000, -1.0),
        (10001, 2.5),
        (INT_MAX, 9.0),
        (-5, 1.0),
    ]
    communes = [
        (
            code,
            f"Town {code}",
            code[:2],
            None if code > "9" else "Shared",
            None if code > "7" else "R1",
            None,
            *size,
        )
        for code, size in zip(COMMUNE_CODES + ["01999"], sizes + sizes[5:])
    ]
    return {
        schemas.CODE_LABELS: code_labels(),
        schemas.CODE_DOCUMENTS: [
            {
                "file_name": name,
                "json_text": (
                    document
                    if isinstance(document, str)
                    else json.dumps(document, indent=2)
                ),
            }
            for name, document in documents.items()
        ],
        schemas.VEHICLE_CATEGORIES: [
            dict(zip(schemas.VEHICLE_CATEGORIES.columns, row)) for row in categories
        ],
        schemas.COMMUNES: [
            dict(zip(schemas.COMMUNES.columns, row)) for row in communes
        ],
    }


def _make_school_tables() -> dict[Table, list[dict]]:
    """Build schools at and around `SITES`, and holiday periods with duplicates, overlaps and invalid end dates."""
    positions = [
        (latitude - step * 0.002, longitude)
        for latitude, longitude in SITES
        for step in (0, 0, 1, 3)
    ]
    positions += [
        (None, None),
        (48.85, None),
        (0.0, 0.0),
        (91.0, 2.35),
        (float("nan"), 1.0),
    ]
    periods = [
        ("Z1", "Noël", date(2015, 12, 19), date(2016, 1, 3)),
        ("Z1", "Noël again", date(2015, 12, 19), date(2016, 1, 3)),
        ("Z1", "Noël moved", date(2015, 12, 26), date(2016, 1, 10)),
        ("Z2", "No end", date(2016, 2, 6), None),
        ("Z2", "Reversed", date(2016, 4, 20), date(2016, 4, 6)),
        ("Z2", "Endless", date(2025, 7, 1), date(9999, 12, 31)),
        ("z1", "No such zone", date(2016, 7, 1), date(2016, 8, 31)),
    ]
    rows_by_table = {
        schemas.SCHOOLS: [
            (-index, *position) for index, position in enumerate(positions)
        ],
        schemas.SCHOOL_ZONES: [("01", "Z1"), ("2A", "Z1"), ("75", "Z2"), ("99", "Z3")],
        schemas.SCHOOL_CALENDAR: [
            (-index, *period) for index, period in enumerate(periods)
        ],
    }
    return {
        table: [dict(zip(table.columns, row)) for row in rows]
        for table, rows in rows_by_table.items()
    }


def generate_bronze_rows(rng: random.Random, count: int) -> list[dict]:
    """Generate Bronze rows with malformed values. About a third share one accident key to simulate skew."""

    def random_value(candidates: list) -> str | None:
        return rng.choice(BLANKS if rng.random() < 0.15 else candidates)

    def random_delimited_list(candidates: list) -> str | None:
        return random_value(
            [
                ",".join(
                    random_value(candidates) or ""
                    for _ in range(rng.choice([1, 1, 2, 2, 3, 6]))
                )
            ]
        )

    load_timestamps = [
        None,
        *(
            datetime(year, 1, 1) + timedelta(microseconds=m)
            for year in (2016, 2017)
            for m in (-1, 0, 1)
        ),
    ]
    dates = [
        "2016-01-01",
        "2004-12-31",
        "2030-12-31",
        "2031-01-01",
        "2015-02-30",
        "0999-01-01",
        "2016-1-1",
        "1/2/2016",
    ]
    years = [
        "2016",
        "2016",
        "2019.0",
        "2005",
        "2008",
        "2027",
        "1000",
        "9999",
        "999",
        "10000",
        "-2016",
    ]
    rows = []
    for row_id in rng.sample(range(-count, 10 * count), count):
        accident_key = str(rng.randrange(count))
        rows.append(
            {
                **{
                    column: random_value(["x", "X", " é𝄞 ", "y" * 101])
                    for column in schemas.BRONZE_TEXT_COLUMNS
                },
                **{
                    column: random_value(NUMBERS)
                    for column in (
                        "nbv",
                        "pr1",
                        "env1",
                        "lartpc",
                        "larrout",
                        "year_georef",
                    )
                },
                **{column: random_value(LABEL_VALUES) for column in LABEL_FIELDS},
                **{
                    column: random_delimited_list(LABEL_VALUES)
                    for column in LABEL_LIST_FIELDS
                },
                **{
                    column: random_delimited_list(NUMBERS)
                    for column in NUMERIC_LIST_FIELDS
                },
                "row_id": row_id * 10**14,
                "num_acc": (
                    "hot"
                    if rng.random() < 1 / 3
                    else random_value(
                        [
                            accident_key,
                            f" {accident_key}\xa0",
                            f"a{accident_key}",
                            "HOT",
                        ]
                    )
                ),
                "num_veh": random_delimited_list(["A01", "B01", "C01", "a01", " A01"]),
                "an_nais": random_delimited_list(
                    [
                        "1990",
                        "1896",
                        "1895",
                        "2016",
                        "2040",
                        "1980.0",
                        "x",
                        "-999999999",
                    ]
                ),
                "an": random_value(years),
                "mois": random_value(
                    ["1", "02", "2", "5", "5.0", "12", "13", "0", "-1"]
                ),
                "jour": random_value(["1", "01", "8", "16", "29", "31", "32", "101"]),
                "date": random_value(
                    [
                        *dates,
                        *(
                            str(date(2015, 12, 1) + timedelta(rng.randrange(90)))
                            for _ in range(9)
                        ),
                    ]
                ),
                "hrmn": random_value(TIMES),
                "lat": random_value(COORDINATES),
                "long": random_value(COORDINATES),
                "dep": random_value(["01", "2A", " 75", "971"]),
                "com": random_value(
                    ["001", "02", "3", "056", "1056", "75056", "123456", "é𝄞"]
                ),
                "com_code": random_value([*COMMUNE_CODES, " 01001", accident_key]),
                "load_timestamp": rng.choice(
                    [*load_timestamps, datetime(2019, 3, 31, 2, 30)]
                ),
            }
        )
    rows += [{**row, "row_id": row["row_id"] + 1} for row in rows[:20]]
    rows += [
        {**row, "row_id": row["row_id"] + 2, "adr": "", "gps": None}
        for row in rows[10:30]
    ]
    return rows


def _generate_stored_tables(rng: random.Random, count: int) -> dict[Table, list[dict]]:
    """Generate Silver tables with orphaned rows and out-of-range codes. One accident has a third of the persons."""

    def random_code(*common_codes: int) -> int | None:
        return (
            rng.choice(common_codes)
            if rng.random() < 0.92
            else rng.choice([None, -1, 0, 99, INT_MIN, INT_MAX])
        )

    def random_coordinates() -> tuple:
        if rng.random() < 0.2:
            return rng.choice(
                [
                    (None, None),
                    (1.0, None),
                    (0.0, 0.0),
                    (-0.0, 0.0),
                    (91.0, 0.0),
                    (float("nan"), 1.0),
                ]
            )
        jitter = rng.choice([0, 0.001, 0.001, 0.03])
        return tuple(
            degrees + rng.uniform(-jitter, jitter) for degrees in rng.choice(SITES)
        )

    def random_date() -> date:
        if rng.random() < 0.15:
            return rng.choice(
                [
                    date(2004, 12, 31),
                    date(2016, 1, 1),
                    date(2017, 6, 30),
                    date(2026, 2, 1),
                ]
            )
        return date(2014, 1, 1) + timedelta(rng.randrange(2900))

    accident_keys = [str(index) for index in range(count)]
    load_timestamps = [
        None,
        datetime(2019, 12, 31, 23, 59, 59, 999999),
        datetime(2020, 1, 1),
        datetime(2015, 3, 29, 2, 30),
    ]
    accidents = [
        {
            "num_acc": accident_key,
            "date_accident": random_date(),
            "heure": random_code(0, 8, 23),
            "minute": random_code(0, 59),
            "com_code": rng.choice([*COMMUNE_CODES, None, "unknown"]),
            "departement_code": rng.choice(["01", "01", "2A", "75", "971", "", None]),
            "en_agglomeration": rng.choice([True, False, None]),
            **dict(zip(("latitude", "longitude"), random_coordinates())),
            "luminosite": random_code(1, 1, 3),
            "conditions_atmospheriques": random_code(1, 1, 1, 3),
            "type_intersection": random_code(1, 2),
            "type_collision": random_code(1, 7),
            "date_chargement": rng.choice(load_timestamps),
        }
        for accident_key in accident_keys[:-20]
    ]
    lieux = [
        {
            **{
                column: random_code(1, 5)
                for column, dtype in schemas.STORED_LIEUX.types.items()
                if dtype == "int"
            },
            "num_acc": accident_key,
            "categorie_route": random_code(3, 3, 3, 4),
            "profil_route": random_code(1, 3),
            "trace_plan": random_code(1, 4),
            "etat_surface": random_code(1, 1, 1, 7),
            "largeur_chaussee": rng.choice(
                [None, 0.0, 99.99, 100.0, -0.5, float("nan"), float("inf")]
            ),
        }
        for accident_key in accident_keys[15:]
    ]
    vehicle_keys = [
        (accident_key, vehicle_id)
        for accident_key in accident_keys
        for vehicle_id in rng.sample(
            ["A01", "B01", "a01", ""], rng.choice([0, 1, 2, 2, 3])
        )
    ]
    vehicules = [
        {
            **{
                column: random_code(0, 1, 2)
                for column, dtype in schemas.STORED_VEHICULES.types.items()
                if dtype == "int"
            },
            "num_acc": accident_key,
            "num_veh": vehicle_id,
            "categorie_vehicule": random_code(1, 3, 7, 7, 100, 9),
        }
        for accident_key, vehicle_id in vehicle_keys
        + [("20", f"Z{index}") for index in range(200)]
    ]
    person_vehicle_keys = (
        rng.choices(vehicle_keys, k=2 * count) + [("20", "Z0")] * count
    )
    person_vehicle_keys += [
        (rng.choice([None, *accident_keys[::40]]), rng.choice([None, "A01", "?"]))
        for _ in range(100)
    ]
    usagers = [
        {
            **{
                column: random_code(0, 1, 2)
                for column, dtype in schemas.STORED_USAGERS.types.items()
                if dtype == "int"
            },
            "id_usager": 3 * person_index - 50,
            "num_acc": accident_key,
            "num_veh": vehicle_id,
            "categorie_usager": (user_category := random_code(1, 1, 1, 2, 2, 3, 4)),
            "gravite": random_code(
                1, 1, 1, 1, 2, 3, 4, 4, 4, *([2] * 9 if user_category == 4 else [])
            )
            or 0,
            "annee_naissance": random_code(*range(1890, 2025)),
            "equipement_securite": rng.choice(
                [None, "", "0", "01", "1", "11", "22", "13", " 11", "x1", "912", "١1"]
            ),
        }
        for person_index, (accident_key, vehicle_id) in enumerate(person_vehicle_keys)
    ]
    return dict(zip(schemas.STORED_TABLES, (accidents, lieux, vehicules, usagers)))


def generate_edge_case_tables(seed: int = 1) -> dict[Table, list[dict]]:
    """Generate small tables that satisfy their key constraints but are otherwise full of edge cases."""
    rng = random.Random(seed)
    export_rows = [
        {**row, "int": row["intsect"], "datetime": "unused"}
        for row in generate_bronze_rows(rng, 40)
    ]
    raw_tables = {
        schemas.BRONZE: generate_bronze_rows(rng, 900),
        schemas.EXPORT: export_rows,
    }
    return (
        raw_tables
        | _generate_stored_tables(rng, 1200)
        | _make_lookup_tables()
        | _make_school_tables()
    )
