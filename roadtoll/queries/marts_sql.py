"""DuckDB SQL equivalents of the mart queries."""

from roadtoll.queries import silver_sql
from roadtoll.queries.sql_parts import (
    ACCIDENTS,
    CATEGORY_ATTRIBUTES,
    CONDITION_RISK_COLUMNS,
    DENSITY,
    HAS_CONDITIONS_AND_ROAD,
    PERSONS,
    ROAD_CODES,
    ROAD_RISK_LEVEL,
    ROAD_LABELS,
    TRIAGE,
    VEHICLES,
    ZONE_TYPE,
    clean,
    count,
    primary_label,
    total,
)
from roadtoll.schemas import EXPORT

_SEVERITY = f"""{count("killed > 0")} AS nb_accidents_mortels, {count("severe")} AS nb_accidents_graves,
    avg(score) AS gravite_moyenne, max(score) AS gravite_max, {count("weekend")} AS nb_accidents_weekend,
    {count("built_up")} AS nb_accidents_agglomeration"""
_NIGHT_AND_RURAL_COUNTS = f"""{count("night")} AS nb_accidents_nuit,
    {count("NOT built_up")} AS nb_accidents_hors_agglomeration"""

_WEEKLY_COLUMNS = f"""week(date_accident)::INT AS semaine_annee, min(date_accident) AS date_debut_semaine,
    max(date_accident) AS date_fin_semaine, count(*) AS nb_accidents, {_SEVERITY}, {_NIGHT_AND_RURAL_COUNTS},
    {total("killed")} AS nb_tues, {total("hospitalised")} AS nb_blesses_hospitalises,
    {total("slight")} AS nb_blesses_legers, {total("victims")} AS nb_victimes_total,
    {total("unhurt")} AS nb_indemnes, stddev_samp(score) AS ecart_type_gravite, min(score) AS gravite_min,
    avg(vehicles) AS nb_vehicules_moyen_par_accident, avg(victims) AS nb_victimes_moyen_par_accident,
    100 * avg(killed) AS taux_mortalite_par_accident,
    100 * sum(killed) / greatest(sum(victims), 1) AS taux_mortalite_par_victime"""

MART_WEEKLY_STATS = f"""
WITH {ACCIDENTS} SELECT year(date_accident)::INT AS annee, {_WEEKLY_COLUMNS} FROM accidents GROUP BY 1, 2
"""

MART_ISO_WEEKLY_STATS = f"""
WITH {ACCIDENTS} SELECT isoyear(date_accident)::INT AS annee, {_WEEKLY_COLUMNS} FROM accidents GROUP BY 1, 2
"""

MART_WEEKLY_LATE_REFRESH = f"""
WITH {ACCIDENTS}
SELECT year(date_accident)::INT AS annee, {_WEEKLY_COLUMNS},
    {count("date_chargement < TIMESTAMP '2020-01-01'")} AS nb_accidents_before,
    CASE nb_accidents_before WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END
        AS refresh_action
FROM accidents GROUP BY 1, 2
"""

MART_RISK_ZONES = f"""
WITH {ACCIDENTS},
zones AS (
    SELECT com_code, count(*) AS nb_accidents_total, {_SEVERITY}, {_NIGHT_AND_RURAL_COUNTS},
        {total("killed")} AS nb_tues_total, {total("hospitalised")} AS nb_blesses_hosp_total,
        {total("slight")} AS nb_blesses_legers_total, {total("victims")} AS nb_victimes_total,
        100 * avg(severe::INT) AS pct_accidents_graves, avg(killed) AS nb_tues_moyen_par_accident,
        min(date_accident) AS premiere_date, max(date_accident) AS derniere_date,
        count(DISTINCT year(date_accident)) AS nb_annees_observees
    FROM accidents GROUP BY com_code HAVING count(*) >= 3
)
SELECT * EXCLUDE (superficie_km2), {ZONE_TYPE} AS type_zone, {DENSITY} AS densite_population,
    IF(population > 0, 1e4 * nb_accidents_total / population, NULL) AS taux_accidents_pour_10k_hab,
    IF(population > 0, 1e5 * nb_tues_total / population, NULL) AS taux_tues_pour_100k_hab,
    IF(population > 0, 1e4 * nb_victimes_total / population, NULL) AS taux_victimes_pour_10k_hab
FROM zones JOIN communes USING (com_code)
"""

MART_CONDITION_RISK = f"""
WITH {ACCIDENTS}
SELECT *, {primary_label("lum", "luminosite_code")} AS luminosite_libelle,
    {primary_label("atm", "atm_code")} AS atm_libelle, {CONDITION_RISK_COLUMNS} AS niveau_risque_conditions,
    {ROAD_LABELS}, {ROAD_RISK_LEVEL} AS niveau_risque_route
FROM (
    SELECT luminosite AS luminosite_code, conditions_atmospheriques AS atm_code, {ROAD_CODES},
        count(*) AS nb_accidents, {_SEVERITY}, {total("killed")} AS nb_tues,
        {total("hospitalised")} AS nb_blesses_hosp, {total("slight")} AS nb_blesses_legers,
        {total("victims")} AS nb_victimes, stddev_samp(score) AS ecart_type_gravite,
        100 * avg(severe::INT) AS pct_accidents_graves, 100 * avg(sign(killed)) AS pct_accidents_mortels,
        100 * sum(killed) / greatest(sum(victims), 1) AS taux_mortalite_par_victime,
        avg(killed) AS nb_tues_moyen_par_accident,
        0.005 * avg(score) + 0.3 * avg(severe::INT) + 0.2 * sum(killed) / nullif(sum(victims), 0)
            AS score_risque_composite
    FROM accidents WHERE {HAS_CONDITIONS_AND_ROAD} GROUP BY ALL HAVING count(*) >= 10
)
"""

MART_VEHICLE_RISK = f"""
WITH {VEHICLES},
by_category AS (
    SELECT code, categorie_vehicule AS categorie_code, count(*) AS nb_vehicules_impliques,
        count(DISTINCT num_acc) AS nb_accidents_impliques, {total("persons")} AS nb_occupants_total,
        {total("killed")} AS nb_tues_total, {total("injured")} AS nb_blesses_total,
        {total("unhurt")} AS nb_indemnes_total, {count("killed > 0")} AS nb_vehicules_avec_tues,
        100 * sum(killed) / greatest(sum(persons), 1) AS taux_mortalite_occupants,
        avg(killed) AS nb_tues_moyen_par_vehicule, 100 * avg(sign(killed)) AS pct_vehicules_avec_tues,
        {count("obstacle_fixe > 0")} AS nb_avec_obstacle_fixe,
        {count("obstacle_mobile = 2")} AS nb_ayant_heurte_pieton
    FROM vehicles GROUP BY ALL HAVING count(*) >= 5
)
SELECT by_category.* EXCLUDE (code), {CATEGORY_ATTRIBUTES}, (
    SELECT manoeuvre FROM vehicles v WHERE v.code = by_category.code AND manoeuvre IS NOT NULL
    GROUP BY manoeuvre ORDER BY count(*) DESC, manoeuvre LIMIT 1
) AS manoeuvre_la_plus_frequente
FROM by_category JOIN vehicle_categories USING (code)
"""

_CONDITION_CODE_COLUMNS = "luminosite_code, atm_code, categorie_route_code, profil_route_code, trace_plan_code, etat_surface_code"

TOP_COMPOSITE_RISK = f"""
SELECT row_number() OVER (ORDER BY round(score_risque_composite, 10) DESC, {_CONDITION_CODE_COLUMNS})::INT AS rang,
    {_CONDITION_CODE_COLUMNS}, luminosite_libelle, atm_libelle, categorie_route_libelle, etat_surface_libelle,
    nb_accidents, pct_accidents_graves, score_risque_composite
FROM ({MART_CONDITION_RISK}) WHERE score_risque_composite IS NOT NULL QUALIFY rang <= 10
"""

MARTS_VALIDATION_SUMMARY = f"""
SELECT * FROM (
    SELECT count(*) AS nb_semaines, min(annee) AS annee_min, max(annee) AS annee_max FROM ({MART_WEEKLY_STATS})
) POSITIONAL JOIN (
    SELECT count(*) AS nb_communes, count(DISTINCT departement_code) AS nb_departements,
        count(DISTINCT region_code) AS nb_regions, {total("nb_accidents_total")} AS zones_total_accidents,
        {total("nb_tues_total")} AS zones_total_tues
    FROM ({MART_RISK_ZONES})
) POSITIONAL JOIN (
    SELECT count(*) AS nb_combinaisons, {total("nb_accidents")} AS conditions_total_accidents,
        {total("nb_tues")} AS conditions_total_tues, avg(gravite_moyenne) AS gravite_moyenne_globale,
        max(score_risque_composite) AS score_risque_max
    FROM ({MART_CONDITION_RISK})
)
"""

MARTS_REFRESH = " UNION ALL ".join(
    f"SELECT '{name}' AS vue_name, {order} AS refresh_order, 'OK' AS statut, count(*) AS nb_rows FROM ({mart_sql})"
    for order, name, mart_sql in [
        (1, "mv_stats_hebdomadaires", MART_WEEKLY_STATS),
        (2, "mv_zones_a_risque", MART_RISK_ZONES),
        (3, "mv_profil_risque_conditions", MART_CONDITION_RISK),
        (4, "mv_analyse_vehicules", MART_VEHICLE_RISK),
    ]
)

_SILVER_FROM_BRONZE = f"""
    stored_accidents AS ({silver_sql.SILVER_ACCIDENTS}), stored_lieux AS ({silver_sql.SILVER_LIEUX}),
    stored_vehicules AS ({silver_sql.SILVER_VEHICULES}), stored_usagers AS ({silver_sql.SILVER_USAGERS})"""

MEDALLION_END_TO_END = f"WITH {_SILVER_FROM_BRONZE} SELECT * FROM ({MART_WEEKLY_STATS})"

_SCORES = "gravite_moyenne, ecart_type_gravite, gravite_max"
_MART_DIGEST = f"""
SELECT 'mv_stats_hebdomadaires' AS vue_name, concat(annee, '/', semaine_annee) AS cle, nb_accidents, nb_tues, {_SCORES}
FROM ({MART_WEEKLY_STATS})
UNION ALL BY NAME
SELECT 'mv_zones_a_risque' AS vue_name, com_code AS cle, nb_accidents_total AS nb_accidents, nb_tues_total AS nb_tues,
    gravite_moyenne, gravite_max, nb_annees_observees
FROM ({MART_RISK_ZONES})
UNION ALL BY NAME
SELECT 'mv_profil_risque_conditions' AS vue_name, concat({_CONDITION_CODE_COLUMNS.replace(",", ", '/',")}) AS cle, nb_accidents,
    nb_tues, {_SCORES}, score_risque_composite
FROM ({MART_CONDITION_RISK})
UNION ALL BY NAME
SELECT 'mv_analyse_vehicules' AS vue_name, concat(categorie_code) AS cle, nb_accidents_impliques AS nb_accidents,
    nb_tues_total AS nb_tues, manoeuvre_la_plus_frequente
FROM ({MART_VEHICLE_RISK})
"""

MARTS_INCREMENTAL_UPKEEP = " UNION ALL ".join(
    f"""SELECT {load_no} AS load_no, * FROM (
        WITH loaded AS (FROM stored_accidents WHERE {predicate})
        SELECT * FROM (WITH stored_accidents AS (FROM loaded) SELECT * FROM ({_MART_DIGEST}))
    )"""
    for load_no, predicate in enumerate(
        ["date_chargement < '2016-07-01'", "date_chargement < '2021-07-01'", "true"], 1
    )
)

_CSV_FIELD = '("(?:[^"]|"")*"|(?:[^;"][^;]*)?);'
_CSV_VALUES = ", ".join(
    f"""IF(fields[{index}] ^@ '"', replace(fields[{index}][2:-2], '""', '"'), nullif(fields[{index}], ''))
        AS {"intsect" if column == "int" else column}"""
    for index, column in enumerate(EXPORT.columns, 1)
)
_WITH_CSV_LANDED = f"""
FROM raw_accidents UNION ALL BY NAME
SELECT (SELECT coalesce(max(row_id), 0) FROM raw_accidents) + row_number() OVER (ORDER BY source_file, line_no)
    AS row_id, {_CSV_VALUES}
FROM (SELECT *, regexp_extract_all(line_text || ';', '{_CSV_FIELD}', 1) AS fields FROM csv_lines)
WHERE line_no != 1 AND regexp_full_match(line_text || ';', '(?:{_CSV_FIELD}){{{len(EXPORT.columns)}}}')
    AND source_file IN (
        SELECT source_file FROM csv_lines
        WHERE line_no = 1 AND translate(line_text, chr(65279) || chr(13) || '"', '') = '{";".join(EXPORT.columns)}'
    )
"""

MEDALLION_CORRECTIONS = f"""
WITH landed AS MATERIALIZED ({_WITH_CSV_LANDED}),
judged AS MATERIALIZED (WITH raw_accidents AS (FROM landed), {TRIAGE} FROM triage),
fates AS MATERIALIZED (
    SELECT number AS num_acc, max(row_id) AS latest,
        CASE WHEN number IN (SELECT {clean("num_acc")} FROM export_accidents) THEN 'deleted'
            WHEN count(*) > 1 THEN 'corrected' ELSE 'unchanged' END AS action
    FROM judged WHERE year(date_accident) BETWEEN 2005 AND 2030 GROUP BY number HAVING bool_or(status = 'accepted')
),
rebuilt AS (
    WITH raw_accidents AS (FROM landed WHERE row_id IN (SELECT latest FROM fates WHERE action != 'deleted')),
        {_SILVER_FROM_BRONZE}, {ACCIDENTS}, {PERSONS}
    SELECT num_acc, source_row_id, strftime(date_accident, '%Y%m%d')::INT AS date_id, heure,
        score AS score_gravite_total, vehicles, (SELECT count(*) FROM persons p WHERE p.num_acc = a.num_acc) AS linked,
        (sum(killed) OVER (PARTITION BY year(date_accident), week(date_accident)))::BIGINT AS nb_tues_semaine,
        IF(com_code IN (SELECT com_code FROM communes) AND count(*) OVER commune >= 3, max(score) OVER commune, NULL)
            AS gravite_max_commune
    FROM accidents a WINDOW commune AS (PARTITION BY com_code)
)
SELECT * EXCLUDE (latest, vehicles, linked), coalesce(vehicles, 0) AS nb_vehicules_lies,
    coalesce(linked, 0) AS nb_usagers_lies
FROM fates LEFT JOIN rebuilt USING (num_acc)
"""
