"""DuckDB SQL equivalents of the Gold queries."""

from roadtoll.queries.sql_parts import (
    ACCIDENTS,
    CATEGORY_ATTRIBUTES,
    CONDITION_RISK_COLUMNS,
    DENSITY,
    PERSONS,
    DATE_FROM_PARTS,
    ROAD_CODES,
    ROAD_RISK_LEVEL,
    ROAD_LABELS,
    VEHICLES,
    ZONE_TYPE,
    clean,
    code,
    pieces,
    total,
    parse_int,
)


def date_attributes_sql(dates_sql: str) -> str:
    """Return SQL adding calendar attributes to each `date_complete`. Easter uses the anonymous Gregorian algorithm."""
    return f"""
    SELECT days.*, strftime(d, '%Y%m%d')::INT AS date_id, y::INT AS annee, month(d)::INT AS mois,
        day(d)::INT AS jour, quarter(d)::INT AS trimestre, IF(month(d) > 6, 2, 1) AS semestre,
        isodow(d)::INT AS jour_semaine,
        ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(d)] AS nom_jour,
        ['Janvier', 'Février', 'Mars', 'Avril', 'Mai', 'Juin', 'Juillet', 'Août', 'Septembre', 'Octobre',
            'Novembre', 'Décembre'][month(d)] AS nom_mois,
        week(d)::INT AS semaine_annee, dayofyear(d)::INT AS jour_annee, isodow(d) > 5 AS est_weekend,
        strftime(d, '%d/%m') IN ('01/01', '01/05', '08/05', '14/07', '15/08', '01/11', '11/11', '25/12')
            OR d - easter IN (1, 39, 50) AS est_jour_ferie,
        ['Hiver', 'Printemps', 'Été', 'Automne'][month(d) % 12 // 3 + 1] AS saison
    FROM ({dates_sql}) days, LATERAL (
        SELECT date_complete AS d, year(date_complete) AS y, y // 100 AS b, y % 100 AS c,
            (19 * (y % 19) + b - b // 4 - (b - (b + 8) // 25 + 1) // 3 + 15) % 30 AS h,
            (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l,
            h + l - 7 * ((y % 19 + 11 * h + 22 * l) // 451) + 114 AS n,
            make_date(y, n // 31, n % 31 + 1) AS easter
    )"""


_BRONZE_DAYS = f"SELECT DISTINCT {DATE_FROM_PARTS} AS date_complete FROM raw_accidents WHERE date_complete IS NOT NULL"
_CALENDAR = "SELECT unnest(generate_series(DATE '2005-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE"

DIM_DATE_OBSERVED = date_attributes_sql(_BRONZE_DAYS)

DIM_DATE_CALENDAR_UPSERT = date_attributes_sql(
    f"""SELECT date_complete, IF(year(date_complete) BETWEEN 2005 AND 2025, 'calendar', 'observed') AS origin
    FROM ({_BRONZE_DAYS} UNION {_CALENDAR} UNION SELECT date_accident FROM stored_accidents)"""
)

_COMMUNE_MENTIONS = f"""mentions AS (
    SELECT row_id, IF(load_timestamp < TIMESTAMP '2017-01-01', 1, 2) AS load_no, {clean("com_code")} AS com_code,
        coalesce({clean("com_name")}, {clean("nom_com")}) AS com_name, {clean("com_arm_name")} AS com_arm_name,
        {clean("dep_code")} AS departement_code, {clean("dep_name")} AS departement_name,
        {clean("reg_code")} AS region_code, {clean("reg_name")} AS region_name,
        {clean("epci_code")} AS epci_code, {clean("epci_name")} AS epci_name
    FROM raw_accidents r WHERE {clean("r.com_code")} IS NOT NULL AND {clean("dep_code")} IS NOT NULL
)"""

DIM_GEOGRAPHIE = f"""
WITH {_COMMUNE_MENTIONS}
SELECT m.* EXCLUDE (row_id, load_no), {ZONE_TYPE} AS type_zone, population, superficie_km2,
    {DENSITY} AS densite_population
FROM mentions m LEFT JOIN communes c ON c.com_code = m.com_code
WHERE row_id IN (SELECT min(row_id) FROM mentions GROUP BY com_code)
"""

DIM_GEOGRAPHIE_INCREMENTAL = f"""
WITH {_COMMUNE_MENTIONS}
SELECT row_number() OVER (ORDER BY load_no, row_id)::INT AS geo_id, com_code, com_name, departement_code,
    load_no, row_id AS source_row_id
FROM (FROM mentions QUALIFY row_number() OVER (PARTITION BY com_code ORDER BY load_no, row_id) = 1)
"""


def _reference_entries(array_key: str, flag_key: str) -> str:
    return f"""(
    SELECT {parse_int("entry ->> 'code'")} AS code, entry ->> 'libelle' AS libelle, (entry ->> '{flag_key}') = 'true' AS flag
    FROM (
        SELECT file_name, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
        FROM (
            SELECT file_name, json_extract(IF(json_valid(json_text), json_text, NULL), '$.{array_key}[*]') AS entries
            FROM reference_files
        )
    )
    WHERE code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY file_name, position) = 1)"""


_REFERENCE_CTES = f"""lights AS {_reference_entries("conditions_luminosite", "est_nuit")},
    weathers AS {_reference_entries("conditions_meteo", "est_intemperie")}"""


def _lookup_reference_code(column: str, lookup_table: str) -> str:
    return f"""coalesce({parse_int(column)}, (SELECT min(code) FROM {lookup_table} WHERE
        replace(lower({clean("libelle")}), chr(160), ' ') = replace(lower({clean(column)}), chr(160), ' ')))"""


DIM_CONDITIONS_OBSERVED = f"""
WITH {_REFERENCE_CTES},
pairs AS (
    SELECT DISTINCT {_lookup_reference_code("lum", "lights")} AS luminosite_code,
        {_lookup_reference_code("atm", "weathers")} AS atm_code
    FROM raw_accidents
)
SELECT pairs.*, IF(l.code IS NULL, 'Code ' || luminosite_code, l.libelle) AS luminosite_libelle,
    IF(w.code IS NULL, 'Code ' || atm_code, w.libelle) AS atm_libelle, l.code IS NOT NULL AND l.flag AS est_nuit,
    w.code IS NOT NULL AND w.flag AS est_intemperie,
    [1, 4, 5][1 + (l.flag IS TRUE)::INT + (w.flag IS TRUE)::INT] AS niveau_risque
FROM pairs LEFT JOIN lights l ON l.code = luminosite_code LEFT JOIN weathers w ON w.code = atm_code
WHERE luminosite_code IS NOT NULL AND atm_code IS NOT NULL
"""

DIM_CONDITIONS_GRID = f"""
WITH {_REFERENCE_CTES}
SELECT l.code AS luminosite_code, l.libelle AS luminosite_libelle, w.code AS atm_code, w.libelle AS atm_libelle,
    {CONDITION_RISK_COLUMNS} AS niveau_risque,
    (SELECT count(*) FROM stored_accidents WHERE luminosite = l.code AND conditions_atmospheriques = w.code)
        AS nb_accidents
FROM lights l, weathers w
"""

DIM_ROUTE_OBSERVED = f"""
SELECT *, {ROAD_LABELS},
    CASE WHEN {ROAD_RISK_LEVEL} > 2 THEN {ROAD_RISK_LEVEL} WHEN etat_surface_code BETWEEN 2 AND 6 THEN 3
        WHEN etat_surface_code = 1 AND profil_route_code IN (2, 4) THEN 2 ELSE 1 END AS niveau_risque_route
FROM (
    SELECT DISTINCT {code("catr")} AS categorie_route_code, {code("prof")} AS profil_route_code,
        {code("plan")} AS trace_plan_code, {code("surf")} AS etat_surface_code
    FROM raw_accidents
)
WHERE categorie_route_code IS NOT NULL
"""

DIM_ROUTE_FROM_LIEUX = f"""
SELECT *, {ROAD_LABELS}, {ROAD_RISK_LEVEL} AS niveau_risque_route
FROM (SELECT DISTINCT {ROAD_CODES} FROM stored_lieux WHERE categorie_route IS NOT NULL)
"""

DIM_VEHICULE_OBSERVED = f"""
WITH mentions AS (
    SELECT (
        SELECT min(code) FROM vehicle_categories
        WHERE {parse_int("code")} IS NOT NULL AND lower({clean("libelle")}) = lower({clean("item")})
    ) AS code
    FROM (SELECT unnest({pieces("catv")}) AS item FROM raw_accidents)
)
SELECT code, {parse_int("code")} AS categorie_code, {CATEGORY_ATTRIBUTES}, nb_mentions
FROM vehicle_categories JOIN (SELECT code, count(*) AS nb_mentions FROM mentions GROUP BY code) USING (code)
"""

FAIT_ACCIDENTS = f"""
WITH {ACCIDENTS}
SELECT num_acc, strftime(date_accident, '%Y%m%d')::INT AS date_id, heure, weekend AS est_weekend,
    night AS est_nuit, built_up AS en_agglomeration, (type_intersection > 1) IS TRUE AS est_intersection,
    type_collision, vehicles AS nb_vehicules, persons AS nb_usagers_total, killed AS nb_tues_total,
    hospitalised AS nb_blesses_hosp_total, slight AS nb_blesses_legers_total, unhurt AS nb_indemnes_total,
    victims AS nb_victimes_total, score AS score_gravite_total, killed > 0 AS est_accident_mortel,
    severe AS est_accident_grave, latitude, longitude
FROM accidents
"""

FAIT_VEHICULES = f"""
WITH {VEHICLES}
SELECT num_acc, num_veh, IF(code IS NULL, NULL, categorie_vehicule) AS categorie_code, sens_circulation,
    obstacle_fixe, obstacle_mobile, point_choc, manoeuvre, persons AS nb_occupants, killed AS nb_tues_vehicule,
    injured AS nb_blesses_vehicule, unhurt AS nb_indemnes_vehicule, killed > 0 AS est_vehicule_implique_mortel,
    (obstacle_fixe > 0) IS TRUE AS a_heurte_obstacle_fixe, (obstacle_mobile = 2) IS TRUE AS a_heurte_pieton
FROM vehicles
"""

FAIT_USAGERS = f"""
WITH {PERSONS}
SELECT id_usager AS usager_id, num_acc, num_veh, place_vehicule, categorie_usager, gravite, sexe, age,
    tranche_age, motif_deplacement, equipement_securite,
    CASE WHEN regexp_matches(equipement_securite, '^[1-9]') THEN true
        WHEN equipement_securite LIKE '0%' THEN false END AS equipement_present,
    equipement_utilise, localisation_pieton, action_pieton, etat_pieton, score AS score_gravite_usager,
    categorie_usager = 1 AS est_conducteur, categorie_usager > 2 AS est_pieton, score > 0 AS est_victime,
    score = 100 AS est_tue, score >= 10 AS est_blesse_grave
FROM persons
"""

COLOCATED_GOLD_BUILD = f"""
SELECT usager_id, age, score_gravite_usager, num_veh, nb_occupants, nb_tues_vehicule,
    num_acc, date_id, nb_vehicules, nb_usagers_total, score_gravite_total, com_code
FROM ({FAIT_USAGERS}) JOIN ({FAIT_VEHICULES}) USING (num_acc, num_veh) JOIN ({FAIT_ACCIDENTS}) USING (num_acc)
LEFT JOIN (SELECT num_acc, com_code FROM stored_accidents JOIN communes USING (com_code)) USING (num_acc)
"""

FAIT_ACCIDENTS_YEAR_PARTITIONS = f"""
SELECT IF(date_id // 10000 BETWEEN 2005 AND 2020, (date_id // 10000)::VARCHAR, 'default') AS partition_name,
    count(*) AS nb_accidents, min(date_id) AS min_date_id, max(date_id) AS max_date_id,
    {total("score_gravite_total")} AS score_total
FROM ({FAIT_ACCIDENTS}) GROUP BY ALL
"""


def _size(table: str, query: str, source: str | None = None) -> str:
    rejected_count = (
        f"(SELECT count(*) FROM {source}) - count(*)" if source else "0::BIGINT"
    )
    return f"SELECT '{table}' AS table_name, count(*) AS nb_lignes, {rejected_count} AS nb_rejected FROM ({query})"


GOLD_CONSTELLATION_BUILD = " UNION ALL ".join(
    [
        _size(
            "dim_date", f"{_CALENDAR} UNION SELECT date_accident FROM stored_accidents"
        ),
        _size("dim_geographie", "FROM communes"),
        _size("dim_conditions", "FROM range(45)"),
        _size("dim_route", DIM_ROUTE_FROM_LIEUX),
        _size("dim_vehicule", "FROM vehicle_categories"),
        _size("fait_accidents", FAIT_ACCIDENTS, "stored_accidents"),
        _size("fait_vehicules", FAIT_VEHICULES, "stored_vehicules"),
        _size("fait_usagers", FAIT_USAGERS, "stored_usagers"),
    ]
)

DIM_DATE_SCHOOL_PERIODS = f"""
WITH days(date_complete) AS ({_CALENDAR} UNION SELECT date_accident FROM stored_accidents),
zone_days AS (
    SELECT *, (
        SELECT min(periode_id) FROM school_calendar c
        WHERE c.zone = z.zone AND date_complete BETWEEN date_debut AND date_fin
    ) AS periode_id
    FROM days, (SELECT DISTINCT zone FROM school_zones) z
)
SELECT d.*, strftime(date_complete, '%Y%m%d')::INT AS date_id, periode_id IS NOT NULL AS est_vacances, periode_vacances,
    (
        SELECT count(*) FROM stored_accidents JOIN school_zones z USING (departement_code)
        WHERE z.zone = d.zone AND date_accident = date_complete
    ) AS nb_accidents
FROM zone_days d LEFT JOIN school_calendar USING (periode_id)
"""
