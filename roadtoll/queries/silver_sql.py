"""DuckDB reference queries for the Silver tables and their load jobs."""

from roadtoll.queries.quality_sql import violates_any_limit
from roadtoll.queries.sql_parts import (
    ACCEPTED,
    ACCIDENTS,
    FULL_COMMUNE_CODE,
    HOUR,
    MINUTE,
    PERSON_SCORE,
    PARSED_COORDINATES,
    TRIAGE,
    VALID_COORDINATES,
    clean,
    code,
    count,
    number,
    pieces,
    total,
    parse_int,
)


def unpacked(table: str, passthrough_columns: str, list_columns: str) -> str:
    """Build SQL that explodes `list_columns` by position into cleaned values, one row per item of the first list."""
    names = list_columns.split()
    values = ", ".join(
        f"{clean(f'{pieces(name)}[list_position + 1]')} AS {name}" for name in names
    )
    positions = f"unnest(range(len({pieces(names[0])})))::INT AS list_position"
    return f"(SELECT {passthrough_columns}, list_position, {values} FROM (SELECT *, {positions} FROM {table}))"


VEHICLE_LIST_COLUMNS = "num_veh senc catv obs obsm choc manv occutc"
_PERSON_LIST_COLUMNS = (
    "an_nais num_veh place catu grav sexe trajet secu secu_utl locp actp etatp"
)

CIRCUMSTANCES = f"""CASE {code("agg")} WHEN 2 THEN true WHEN 1 THEN false END AS en_agglomeration,
    {code("lum")} AS luminosite, {code("atm")} AS conditions_atmospheriques,
    {code("intsect")} AS type_intersection, {code("col")} AS type_collision"""

SILVER_ROW_TRIAGE = f"WITH {TRIAGE} SELECT row_id, number AS num_acc, first_row_id, date_accident, status FROM triage"

SILVER_ACCIDENTS = f"""
WITH {ACCEPTED}
SELECT num_acc, date_accident, {HOUR} AS heure, {MINUTE} AS minute, year(date_accident)::INT AS annee,
    month(date_accident)::INT AS mois, day(date_accident)::INT AS jour,
    isodow(date_accident)::INT AS jour_semaine, {FULL_COMMUNE_CODE} AS com_code,
    {clean("dep")} AS departement_code, {VALID_COORDINATES}, {clean("adr")} AS adresse, {CIRCUMSTANCES},
    row_id AS source_row_id
FROM (SELECT *, {PARSED_COORDINATES} FROM accepted)
"""

SILVER_LIEUX = f"""
WITH {ACCEPTED}
SELECT num_acc, {code("catr")} AS categorie_route, {clean("voie")} AS numero_route,
    {code("circ")} AS regime_circulation, {parse_int("nbv")} AS nombre_voies, {code("vosp")} AS voie_reservee,
    {code("prof")} AS profil_route, {code("plan")} AS trace_plan,
    {number("lartpc")} / 100 AS largeur_terre_plein, {number("larrout")} / 100 AS largeur_chaussee,
    {code("surf")} AS etat_surface, coalesce({code("infra")}, 0) AS infrastructure,
    coalesce({code("situ")}, 0) AS situation, {number("env1")} IS NOT NULL AS proximite_ecole
FROM accepted
"""

SILVER_VEHICULES = f"""
WITH {ACCEPTED}
SELECT num_acc, list_position, num_veh, {parse_int("senc")} AS sens_circulation,
    {code("catv")} AS categorie_vehicule, {code("obs")} AS obstacle_fixe,
    coalesce({code("obsm")}, 0) AS obstacle_mobile, {code("choc")} AS point_choc, {code("manv")} AS manoeuvre,
    {parse_int("occutc")} AS nb_occupants_tc
FROM {unpacked("accepted", "num_acc", VEHICLE_LIST_COLUMNS)}
QUALIFY list_position = min(list_position) OVER (PARTITION BY num_acc, num_veh)
"""

SILVER_USAGERS = f"""
WITH {ACCEPTED}
SELECT num_acc, list_position, num_veh, {parse_int("place")} AS place_vehicule, {code("catu")} AS categorie_usager,
    {code("grav")} AS gravite, {code("sexe")} AS sexe, {parse_int("an_nais")} AS annee_naissance,
    IF(accident_year - annee_naissance BETWEEN 0 AND 120, accident_year - annee_naissance, NULL)::INT
        AS age_au_moment_accident,
    {parse_int("trajet")} AS motif_deplacement,
    {code("secu")}::VARCHAR || concat({code("secu_utl")}) AS equipement_securite,
    {parse_int("locp")} AS localisation_pieton, {parse_int("actp")} AS action_pieton, {parse_int("etatp")} AS etat_pieton
FROM {unpacked("accepted", "num_acc, year(date_accident) AS accident_year", _PERSON_LIST_COLUMNS)}
"""


def _row_counts_sql(
    table: str,
    loaded_sql: str,
    candidate_count_sql: str,
    is_missing_num_veh: str = "false",
) -> str:
    return f"""
    SELECT '{table}' AS table_name, ({candidate_count_sql}) AS nb_candidates, count(*) AS nb_loaded,
        ({candidate_count_sql}) - count(*) AS nb_dropped, {count(is_missing_num_veh)} AS nb_without_num_veh
    FROM ({loaded_sql})"""


def _count_accepted_items_sql(lead_column: str) -> str:
    return f"WITH {ACCEPTED} SELECT count(*) FROM (SELECT unnest({pieces(lead_column)}) FROM accepted)"


SILVER_FULL_REFRESH = " UNION ALL ".join(
    [
        _row_counts_sql(
            "accidents", SILVER_ACCIDENTS, "SELECT count(*) FROM raw_accidents"
        ),
        _row_counts_sql("lieux", SILVER_LIEUX, "SELECT count(*) FROM raw_accidents"),
        _row_counts_sql(
            "vehicules",
            SILVER_VEHICULES,
            _count_accepted_items_sql("num_veh"),
            "num_veh IS NULL",
        ),
        _row_counts_sql(
            "usagers",
            SILVER_USAGERS,
            _count_accepted_items_sql("an_nais"),
            "num_veh IS NULL",
        ),
    ]
)

_ACCEPTED_ROW_COUNT = f"WITH {ACCEPTED} SELECT count(*) FROM accepted"

SILVER_ROW_ACCOUNTS = " UNION ALL ".join(
    f"SELECT '{step}' AS step, ({input_count_sql}) AS nb_rows_in, ({output_count_sql}) AS nb_rows_out"
    for step, input_count_sql, output_count_sql in [
        ("triage", "SELECT count(*) FROM raw_accidents", _ACCEPTED_ROW_COUNT),
        ("unpack_vehicules", _ACCEPTED_ROW_COUNT, _count_accepted_items_sql("num_veh")),
        (
            "deduplicate_vehicules",
            _count_accepted_items_sql("num_veh"),
            f"SELECT count(*) FROM ({SILVER_VEHICULES})",
        ),
        ("unpack_usagers", _ACCEPTED_ROW_COUNT, _count_accepted_items_sql("an_nais")),
    ]
)

SILVER_INCREMENTAL_LOAD = f"""
WITH new_rows AS (FROM raw_accidents WHERE load_timestamp > TIMESTAMP '2016-01-01')
SELECT num_acc, 'stored' AS origin, NULL::BIGINT AS source_row_id, date_accident, departement_code,
    (SELECT count(*) FROM stored_vehicules v WHERE v.num_acc = a.num_acc) AS nb_vehicules,
    (SELECT count(*) FROM stored_usagers u WHERE u.num_acc = a.num_acc) AS nb_usagers
FROM stored_accidents a
UNION ALL (
    WITH raw_accidents AS (FROM new_rows), {ACCEPTED}
    SELECT num_acc, 'inserted', row_id, date_accident, {clean("dep")},
        list_unique([{clean("mark")} FOR mark IN {pieces("num_veh")}])::BIGINT, len({pieces("an_nais")})
    FROM accepted ANTI JOIN stored_accidents USING (num_acc)
)
"""

SILVER_CASCADE_DELETE = f"""
WITH remaining AS (SELECT num_acc FROM stored_accidents EXCEPT SELECT {clean("num_acc")} FROM raw_accidents),
fates AS (
    SELECT 'stored_accidents' AS table_name, num_acc IN (FROM remaining) AS stays FROM stored_accidents
    UNION ALL SELECT 'stored_lieux', num_acc IN (FROM remaining) FROM stored_lieux
    UNION ALL SELECT 'stored_vehicules', num_acc IN (FROM remaining) FROM stored_vehicules
    UNION ALL SELECT 'stored_usagers', num_acc IN (FROM remaining) AND (num_veh IS NULL
        OR EXISTS (FROM stored_vehicules v WHERE v.num_acc = u.num_acc AND v.num_veh = u.num_veh))
    FROM stored_usagers u
)
SELECT name AS table_name, count(fates.table_name) AS nb_before, {count("stays")} AS nb_after,
    nb_before - nb_after AS nb_deleted
FROM unnest(['stored_accidents', 'stored_lieux', 'stored_vehicules', 'stored_usagers']) names(name)
LEFT JOIN fates ON fates.table_name = name
GROUP BY name
"""


def _constraint_status_sql(
    table: str, is_orphan: str = "false", has_rejected_parent: str = "false"
) -> str:
    return f"""'{table}' AS table_name, CASE WHEN {violates_any_limit(table)} THEN 'invalid' WHEN {is_orphan} THEN 'orphan'
        WHEN {has_rejected_parent} THEN 'parent_rejected' ELSE 'published' END AS status"""


SILVER_CONSTRAINED_LOAD = f"""
WITH a AS (
    SELECT table_name, num_acc, IF((latitude IS NULL) != (longitude IS NULL), 'invalid', status) AS status
    FROM (SELECT *, {_constraint_status_sql("stored_accidents")} FROM stored_accidents)
),
l AS (
    SELECT num_acc, {_constraint_status_sql("stored_lieux", "a.status IS NULL", "a.status != 'published'")}
    FROM stored_lieux LEFT JOIN a USING (num_acc)
),
v AS (
    SELECT num_acc, num_veh, {_constraint_status_sql("stored_vehicules", "a.status IS NULL", "a.status != 'published'")}
    FROM stored_vehicules LEFT JOIN a USING (num_acc)
),
u AS (
    SELECT num_acc, num_veh, id_usager, {_constraint_status_sql("stored_usagers", "is_orphan", "has_rejected_parent")}
    FROM (
        SELECT p.*, a.status IS NULL OR (p.num_veh IS NOT NULL AND v.status IS NULL) AS is_orphan,
            a.status != 'published' OR v.status != 'published' AS has_rejected_parent
        FROM stored_usagers p LEFT JOIN a ON a.num_acc = p.num_acc
        LEFT JOIN v ON v.num_acc = p.num_acc AND v.num_veh = p.num_veh
    )
)
FROM a UNION ALL BY NAME FROM l UNION ALL BY NAME FROM v UNION ALL BY NAME FROM u
"""

_LOAD_NO = """IF(
    num_acc IN (SELECT num_acc FROM stored_accidents WHERE date_chargement < TIMESTAMP '2020-01-01'), NULL, 2
) AS load_no"""

SILVER_SCHEMA_MIGRATION = f"""
SELECT 'stored_vehicules' AS table_name, num_acc, num_veh, {_LOAD_NO}, sens_circulation::VARCHAR AS sens_circulation,
    nb_occupants_tc::BIGINT AS nb_occupants
FROM stored_vehicules
UNION ALL BY NAME
SELECT 'stored_usagers' AS table_name, num_acc, num_veh, id_usager, {_LOAD_NO},
    {parse_int("equipement_securite")} AS equipement_securite
FROM stored_usagers
"""

COLOCATED_PERSON_CONTEXT = """
SELECT id_usager, num_acc, num_veh, categorie_usager, gravite, categorie_vehicule, manoeuvre, date_accident,
    departement_code, luminosite, categorie_route
FROM stored_usagers JOIN stored_vehicules USING (num_acc, num_veh) JOIN stored_accidents USING (num_acc)
LEFT JOIN stored_lieux USING (num_acc)
"""

COLOCATED_ACCIDENT_TOTALS = f"""
WITH {ACCIDENTS},
occupied AS (
    SELECT num_acc, num_veh, count(*) AS seated, {count("gravite = 2")} AS dead, {total(PERSON_SCORE)} AS points
    FROM ({COLOCATED_PERSON_CONTEXT}) GROUP BY ALL
)
SELECT num_acc, departement_code, vehicles AS nb_vehicules, persons AS nb_usagers_total, killed AS nb_tues_total,
    score AS score_gravite_total, count(num_veh) AS nb_vehicules_occupes,
    {total("coalesce(seated, 0)")} AS nb_usagers_lies, {total("coalesce(dead, 0)")} AS nb_tues_lies,
    coalesce(max(points), 0) AS score_pire_vehicule
FROM accidents LEFT JOIN occupied USING (num_acc) GROUP BY ALL
"""

COLOCATED_DEPARTMENT_DEATHS = f"""
SELECT departement_code, count(*) AS nb_lignes, count(DISTINCT (num_acc, num_veh)) AS nb_vehicules,
    count(DISTINCT num_acc) AS nb_accidents, {count("gravite = 2")} AS nb_tues
FROM ({COLOCATED_PERSON_CONTEXT}) GROUP BY ALL
"""

COLOCATED_INCREMENTAL_TOTALS = f"""
SELECT * FROM ({COLOCATED_ACCIDENT_TOTALS})
ANTI JOIN (SELECT {clean("num_acc")} AS num_acc FROM raw_accidents) USING (num_acc)
"""
