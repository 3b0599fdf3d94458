"""DuckDB reference queries for the data quality reports."""

from roadtoll.queries.sql_parts import (
    ACCEPTED,
    ACCIDENTS,
    PERSONS,
    PARSED_COORDINATES,
    VEHICLES,
    clean,
    count,
    number,
    lookup_numeric_code,
    pieces,
    total,
    parse_int,
    worded_code,
    parse_iso_date,
)

_BRONZE_VALUES = """bronze_values AS (
    FROM (SELECT * EXCLUDE (load_timestamp) FROM raw_accidents)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)"""

BRONZE_SCHEMA_CONFORMANCE = f"""
WITH {_BRONZE_VALUES},
declared AS (
    SELECT unnest(string_split(names, ' ')) AS column_name, declared_type, width FROM (VALUES
        ('jour mois an nbv pr1 env1 year_georef', 'integer', NULL), ('lartpc larrout', 'decimal', NULL),
        ('date', 'date', NULL), ('num_acc', 'text', 20), ('voie v1 v2 pr epci_code', 'text', 10),
        ('hrmn com com_code', 'text', 5), ('dep dep_code', 'text', 3), ('reg_code', 'text', 2),
        ('gps', 'text', 1), ('com_name com_arm_name dep_name epci_name reg_name', 'text', 100)
    ) types(names, declared_type, width)
),
tested AS (
    SELECT column_name, declared_type, row_id, {clean("value")} IS NOT NULL AS is_present, CASE declared_type
        WHEN 'integer' THEN {parse_int("value")} IS NOT NULL WHEN 'decimal' THEN abs({number("value")}) < 1000
        WHEN 'date' THEN {parse_iso_date("value")} IS NOT NULL ELSE length({clean("value")}) <= width
    END IS TRUE AS fits
    FROM declared LEFT JOIN bronze_values USING (column_name)
)
SELECT column_name, declared_type, count(row_id) FILTER (NOT is_present) AS nb_missing,
    {count("fits")} AS nb_fitting, {count("is_present AND NOT fits")} AS nb_failing,
    min(row_id) FILTER (is_present AND NOT fits) AS first_failing_row_id
FROM tested GROUP BY ALL
"""

BRONZE_COLUMN_PROFILE = f"""
WITH {_BRONZE_VALUES}
SELECT column_name, count(row_id) AS nb_rows, count(row_id) - count(value) AS nb_null,
    count(value) - count({clean("value")}) AS nb_blank,
    100 * (nb_null + nb_blank) / nullif(nb_rows, 0) AS pct_missing,
    count(DISTINCT {clean("value")}) AS nb_distinct, max(length(value))::INT AS max_length
FROM (SELECT column_name FROM (DESCRIBE raw_accidents) WHERE column_type = 'VARCHAR')
LEFT JOIN bronze_values USING (column_name) GROUP BY column_name
"""

BRONZE_VALUE_FREQUENCIES = """
SELECT field_name, raw_value, count(*) AS nb_rows,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY field_name) AS pct_rows
FROM (
    SELECT unnest(['an', 'mois', 'jour', 'heure', 'minute']) AS field_name,
        unnest([an, mois, jour, string_split(hrmn, ':')[1], string_split(hrmn, ':')[2]]) AS raw_value
    FROM raw_accidents
)
WHERE raw_value IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_DELIVERIES = f"""
WITH {_BRONZE_VALUES},
numbered AS (
    SELECT row_id, {clean("num_acc")} AS number, [*COLUMNS(* EXCLUDE (row_id, num_acc, load_timestamp))] AS version
    FROM raw_accidents WHERE number IS NOT NULL QUALIFY count(*) OVER (PARTITION BY number) > 1
),
changes AS (
    SELECT number, column_name FROM numbered JOIN bronze_values USING (row_id) WHERE column_name != 'num_acc'
    GROUP BY ALL HAVING count(DISTINCT [value]) > 1
)
SELECT number AS num_acc, count(*) AS nb_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(DISTINCT version) AS nb_versions,
    (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM changes c WHERE c.number = n.number)
        AS changed_columns
FROM numbered n GROUP BY number
"""

PACKED_LIST_ALIGNMENT = " UNION ALL ".join(
    f"""
    SELECT '{lead_column}' AS lead_column, '{list_column}' AS list_column, {count("items IS NULL")} AS nb_missing,
        {count("len(items) < wanted")} AS nb_shorter, {count("len(items) = wanted")} AS nb_equal,
        {count("len(items) > wanted")} AS nb_longer,
        coalesce({total("greatest(wanted - len(items), 0)")}, 0) AS nb_items_padded,
        coalesce({total(f"list_count([{clean('item')} FOR item IN items[wanted + 1:]])")}, 0) AS nb_items_lost
    FROM (
        SELECT len({pieces(lead_column)}) AS wanted, IF({clean(list_column)} IS NULL, NULL, {pieces(list_column)}) AS items
        FROM raw_accidents
    )"""
    for lead_column, list_columns in {
        "num_veh": "senc catv obs obsm choc manv occutc",
        "an_nais": "place catu grav sexe trajet secu secu_utl locp actp etatp num_veh",
    }.items()
    for list_column in list_columns.split()
)

LABEL_RESOLUTION_REPORT = f"""
WITH {_BRONZE_VALUES},
found AS (
    SELECT column_name, value FROM bronze_values
    WHERE column_name IN string_split('lum atm agg intsect col catr circ vosp prof plan surf infra situ', ' ')
    UNION ALL
    SELECT column_name, unnest({pieces("value")}) FROM bronze_values
    WHERE column_name IN string_split('catv obs obsm choc manv catu grav sexe secu secu_utl', ' ')
),
wordings AS (
    SELECT column_name, {clean("value")} AS wording, count(*) AS nb_occurrences FROM found
    WHERE wording IS NOT NULL GROUP BY ALL
)
SELECT column_name AS field_name, wording, coalesce(worded, numeral) AS code, nb_occurrences,
    CASE WHEN worded IS NOT NULL THEN 'label' WHEN numeral IS NOT NULL THEN 'number' ELSE 'none' END AS resolved_by
FROM (
    SELECT *, {worded_code("column_name", "wording")} AS worded, {lookup_numeric_code("column_name", "wording")} AS numeral
    FROM wordings
)
"""

COORDINATE_VALIDITY_RATES = f"""
WITH {ACCEPTED}
SELECT year(date_accident)::INT AS annee, count(*) AS nb_accidents, count(lat_parsed) AS nb_lat_readable,
    count(long_parsed) AS nb_long_readable, {count("position_status = 'missing'")} AS nb_missing,
    {count("position_status = 'incomplete'")} AS nb_incomplete,
    {count("position_status = 'out_of_range'")} AS nb_out_of_range,
    {count("position_status = 'valid'")} AS nb_valid, 100 * nb_lat_readable / nb_accidents AS pct_lat_readable,
    100 * nb_long_readable / nb_accidents AS pct_long_readable, 100 * nb_valid / nb_accidents AS pct_valid
FROM (SELECT date_accident, {PARSED_COORDINATES} FROM accepted) GROUP BY 1
"""

# Inclusive min and max bounds per column, followed by the relaxed bounds where they differ.
_LIMITS = {
    "stored_accidents": """heure 0 23, minute 0 59, luminosite 1 5, conditions_atmospheriques 1 9,
        type_intersection 1 9, type_collision 1 7, latitude -90 90, longitude -180 180, date_accident 2005 2030""",
    "stored_lieux": """categorie_route 1 9, etat_surface 1 9, regime_circulation 1 4 -1 5, nombre_voies 1 20,
        voie_reservee 0 3 -1 3, profil_route 1 4 -1 4, trace_plan 1 4 -1 4, infrastructure 0 7 0 9,
        situation 0 5 0 8, largeur_terre_plein 0 99, largeur_chaussee 0 99""",
    "stored_vehicules": """sens_circulation 1 2, categorie_vehicule 0 99, obstacle_fixe 0 16, obstacle_mobile 0 9,
        point_choc 0 9 -1 9, manoeuvre 0 24 1 26, nb_occupants_tc 0 2147483647""",
    "stored_usagers": """categorie_usager 1 4, gravite 1 4, sexe 1 2, annee_naissance 1900 2025,
        localisation_pieton 0 8, action_pieton 0 9, etat_pieton 0 3, motif_deplacement 0 9""",
}


def _out_of_range(column: str, lower_bound: str, upper_bound: str) -> str:
    transforms = {
        "date_accident": "year",
        "largeur_terre_plein": "floor",
        "largeur_chaussee": "floor",
    }
    value = f"{transforms.get(column, '')}({column})"
    return f"{value} < {lower_bound} OR {value} > {upper_bound}"


def _violations(table: str, column: str, *limits: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS nb_rows,
        {count(f"{column} IS NULL")} AS nb_null,
        {count(_out_of_range(column, *limits[:2]))} AS nb_violations_base,
        {count(_out_of_range(column, *limits[-2:]))} AS nb_violations_relaxed
    FROM {table}"""


_RULES = [
    (table, *rule.split())
    for table, rules in _LIMITS.items()
    for rule in rules.split(",")
]
_ROW_KEYS = {
    "stored_vehicules": "num_acc || '/' || num_veh",
    "stored_usagers": "id_usager::VARCHAR",
}


def violates_any_limit(table: str) -> str:
    return " OR ".join(
        _out_of_range(column, *limits[-2:])
        for name, column, *limits in _RULES
        if name == table
    )


CHECK_RULE_VIOLATIONS = " UNION ALL ".join(_violations(*rule) for rule in _RULES)

OUT_OF_RANGE_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {_ROW_KEYS.get(table, "num_acc")} AS row_key, '{column}' AS column_name
    FROM {table} WHERE {_out_of_range(column, *limits[-2:])}"""
    for table, column, *limits in _RULES
)

MISSING_REQUIRED_VALUES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS nb_rows,
        {count(f"{column} IS NULL AND {required_when}")} AS nb_violations FROM {table}"""
    for table, columns, required_when in [
        ("stored_accidents", "num_acc date_accident", "true"),
        (
            "stored_accidents",
            "latitude longitude",
            "coalesce(latitude, longitude) IS NOT NULL",
        ),
        ("stored_lieux", "num_acc", "true"),
        ("stored_vehicules", "num_acc num_veh", "true"),
        (
            "stored_usagers",
            "id_usager num_acc num_veh gravite categorie_usager",
            "true",
        ),
    ]
    for column in columns.split()
)

ORPHAN_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{problem}' AS problem, {id_columns} FROM stored_{left_table} ANTI JOIN stored_{right_table} USING ({join_keys})"
    for problem, id_columns, left_table, right_table, join_keys in [
        ("lieu_without_accident", "num_acc", "lieux", "accidents", "num_acc"),
        (
            "vehicule_without_accident",
            "num_acc, num_veh",
            "vehicules",
            "accidents",
            "num_acc",
        ),
        (
            "usager_without_accident",
            "num_acc, num_veh, id_usager",
            "usagers",
            "accidents",
            "num_acc",
        ),
        (
            "usager_without_vehicule",
            "num_acc, num_veh, id_usager",
            "usagers",
            "vehicules",
            "num_acc, num_veh",
        ),
        ("accident_without_lieu", "num_acc", "accidents", "lieux", "num_acc"),
        ("accident_without_vehicule", "num_acc", "accidents", "vehicules", "num_acc"),
        ("accident_without_usager", "num_acc", "accidents", "usagers", "num_acc"),
    ]
)

SILVER_KEY_INTEGRITY = (
    f"WITH orphans AS (FROM ({ORPHAN_ROWS}) WHERE num_acc IS NOT NULL) "
    + " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, count(*) AS nb_rows, count(DISTINCT ({key_columns})) AS nb_distinct_ids,
        (SELECT count(*) FROM orphans WHERE {orphan_filter}) AS nb_dangling FROM stored_{table}"""
        for table, key_columns, orphan_filter in [
            ("accidents", "num_acc", "problem LIKE '%without_accident'"),
            ("lieux", "num_acc", "false"),
            (
                "vehicules",
                "num_acc, num_veh",
                "problem = 'usager_without_vehicule' AND num_veh IS NOT NULL",
            ),
            ("usagers", "id_usager", "false"),
        ]
    )
)

REJECTED_PERSONS = f"""
WITH {PERSONS}
SELECT u.*, CASE WHEN a.num_acc IS NULL THEN 'no_accident' WHEN v.num_veh IS NULL THEN 'no_vehicule'
    WHEN u.gravite BETWEEN 1 AND 4 THEN 'invalid_categorie_usager' ELSE 'invalid_gravite' END AS reason
FROM stored_usagers u ANTI JOIN persons USING (id_usager)
LEFT JOIN stored_accidents a ON a.num_acc = u.num_acc
LEFT JOIN stored_vehicules v ON v.num_acc = u.num_acc AND v.num_veh = u.num_veh
"""

QUALITY_KPIS = f"""
SELECT *, 100 * nb_matching / nullif(nb_rows, 0) AS pct,
    CASE kpi WHEN 'geolocation' THEN pct < 80 WHEN 'geo_orphans' THEN pct >= 5 ELSE pct < 100 END IS TRUE
        AS is_alert
FROM (
    SELECT unnest(['geolocation', 'score_coherence', 'accident_uniqueness', 'geo_orphans']) AS kpi,
        count(*) AS nb_rows,
        unnest([count(latitude), count(*), count(DISTINCT num_acc), {count("c.com_code IS NULL")}]) AS nb_matching
    FROM stored_accidents a LEFT JOIN communes c ON c.com_code = a.com_code
)
"""

DEPARTMENT_VICTIMS_BY_GRAIN = f"""
WITH {ACCIDENTS}, {VEHICLES}, {PERSONS}
SELECT departement_code, {total("victims")} AS nb_accident_grain,
    {total("(SELECT coalesce(sum(v.killed + v.injured), 0) FROM vehicles v WHERE v.num_acc = a.num_acc)")}
        AS nb_vehicle_grain,
    {total("(SELECT count(*) FROM persons p WHERE p.num_acc = a.num_acc AND p.gravite > 1)")} AS nb_person_grain,
    nb_accident_grain - nb_person_grain AS nb_lost
FROM accidents a GROUP BY departement_code
"""
