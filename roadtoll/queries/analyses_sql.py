"""DuckDB reference SQL for the analysis queries."""

from roadtoll.queries.gold_sql import DIM_DATE_SCHOOL_PERIODS, date_attributes_sql
from roadtoll.queries.sql_parts import (
    ACCIDENTS,
    HAS_CONDITIONS_AND_ROAD,
    HAS_VALID_COORDINATES,
    PERSONS,
    ROAD_CODES,
    VEHICLES,
    ZONE_TYPE,
    count,
    haversine_metres,
    total,
)

HIGH_RISK_CONDITIONS = f"""
WITH {ACCIDENTS},
nation AS (SELECT count(*) AS all_accidents, sum(killed) AS all_killed FROM accidents),
combinations AS (
    SELECT conditions_atmospheriques, luminosite, categorie_route, etat_surface, count(*) AS nb_accidents,
        {total("killed")} AS nb_tues, 100 * sum(killed) / count(*) AS taux_mortalite
    FROM accidents
    WHERE COLUMNS(['conditions_atmospheriques', 'luminosite', 'categorie_route', 'etat_surface']) IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 50
)
SELECT row_number() OVER (ORDER BY taux_mortalite DESC, nb_accidents DESC, conditions_atmospheriques,
        luminosite, categorie_route, etat_surface)::INT AS rang,
    combinations.*, 100 * all_killed / all_accidents AS taux_national,
    nb_tues * all_accidents / nullif(nb_accidents * all_killed, 0) AS ratio_surmortalite,
    CASE WHEN ratio_surmortalite > 3 THEN 'TRÈS DANGEREUX' WHEN ratio_surmortalite > 2 THEN 'DANGEREUX'
        WHEN ratio_surmortalite > 1.5 THEN 'RISQUE ÉLEVÉ' ELSE 'NORMAL' END AS classement
FROM combinations, nation QUALIFY rang <= 20
"""

CONDITION_ROUTE_MEAN_SCORE = f"""
WITH {ACCIDENTS}
SELECT luminosite AS luminosite_code, conditions_atmospheriques AS atm_code, {ROAD_CODES},
    count(*) AS nb_accidents, avg(score) AS gravite_moyenne
FROM accidents WHERE {HAS_CONDITIONS_AND_ROAD} GROUP BY ALL HAVING count(*) > 100
"""

CONDITION_RISK_SIGNIFICANCE = f"""
WITH {ACCIDENTS}
SELECT *, (severe_share - national_share)
        / nullif(sqrt(national_share * (1 - national_share) / nb_accidents), 0) AS z_score,
    CASE WHEN z_score > 1.96 THEN 'higher' WHEN z_score < -1.96 THEN 'lower' ELSE 'not_significant' END
        AS verdict
FROM (
    SELECT luminosite, conditions_atmospheriques, categorie_route, count(*) AS nb_accidents,
        {count("severe")} AS nb_accidents_graves, avg(severe::INT) AS severe_share
    FROM accidents WHERE COLUMNS(['luminosite', 'conditions_atmospheriques', 'categorie_route']) IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 50
), (SELECT avg(severe::INT) AS national_share FROM accidents)
"""

RISK_FACTOR_SETS = f"""
WITH RECURSIVE {ACCIDENTS},
factors AS (
    SELECT num_acc, severe, unnest(['agg=' || en_agglomeration::INT, 'atm=' || conditions_atmospheriques,
        'col=' || type_collision, 'lum=' || luminosite, 'catr=' || categorie_route, 'plan=' || trace_plan,
        'prof=' || profil_route, 'surf=' || etat_surface]) AS factor
    FROM accidents
),
subsets AS (
    SELECT num_acc, severe, factor AS factors, factor AS latest, 1 AS nb_factors FROM factors
    WHERE factor IS NOT NULL
    UNION ALL
    SELECT s.num_acc, s.severe, s.factors || ',' || f.factor, f.factor, s.nb_factors + 1
    FROM subsets s JOIN factors f ON f.num_acc = s.num_acc AND f.factor > s.latest
)
SELECT factors, nb_factors, count(*) AS nb_accidents, {count("severe")} AS nb_accidents_graves,
    avg(severe::INT) / (SELECT nullif(avg(severe::INT), 0) FROM accidents) AS lift
FROM subsets GROUP BY 1, 2 HAVING count(*) >= 50 AND 100 * count(*) >= (SELECT count(*) FROM accidents)
"""

TOP_COMMUNES_PER_DEPARTMENT = f"""
WITH {ACCIDENTS}
SELECT *, row_number() OVER (PARTITION BY departement_code
    ORDER BY taux_accidents_pour_10k_hab DESC NULLS LAST, nb_accidents_graves DESC, com_code)::INT AS rang
FROM (
    SELECT c.departement_code, com_code, com_name, population, count(*) AS nb_accidents,
        {count("severe")} AS nb_accidents_graves,
        IF(population > 0, 10000 * count(*) / population, NULL) AS taux_accidents_pour_10k_hab
    FROM accidents JOIN communes c USING (com_code) GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
)
QUALIFY rang <= 5
"""

DEPARTMENT_ZONE_TYPOLOGY = f"""
WITH {ACCIDENTS},
departments AS (
    SELECT departement_code, count(*) AS nb_accidents, {count("severe")} AS nb_accidents_graves,
        100 * nb_accidents_graves / nb_accidents AS taux_graves
    FROM accidents WHERE departement_code IS NOT NULL GROUP BY departement_code
)
SELECT *,
    ['SOUS SURVEILLANCE', 'FRÉQUENTÉE', 'DANGEREUSE', 'TRÈS PRIORITAIRE']
        [1 + (nb_accidents >= seuil_volume)::INT + 2 * (taux_graves >= seuil_gravite - 1e-9)::INT] AS typologie,
    (SELECT 1 + count(*) FROM departments o WHERE o.nb_accidents > d.nb_accidents)::INT AS rang_volume,
    (SELECT 1 + count(*) FROM departments o WHERE o.taux_graves > d.taux_graves)::INT AS rang_gravite
FROM departments d, (
    SELECT quantile_cont(nb_accidents::DOUBLE, 0.5) AS seuil_volume,
        quantile_cont(taux_graves, 0.75) AS seuil_gravite
    FROM departments
)
"""

_MEAN_SEVERITY = f"""count(*) AS nb_accidents, {total("score")} AS gravite_cumul,
    avg(score) AS gravite_moyenne_par_accident FROM accidents JOIN communes USING (com_code) GROUP BY ALL"""

DEPARTMENT_MEAN_SEVERITY = f"WITH {ACCIDENTS} SELECT departement_name, {_MEAN_SEVERITY}"

COMMUNE_MEAN_SEVERITY = f"WITH {ACCIDENTS} SELECT com_code, com_name, {_MEAN_SEVERITY}"

GEOGRAPHIC_DRILLDOWN = f"WITH {ACCIDENTS} " + " UNION ALL BY NAME ".join(
    f"""SELECT '{level}' AS niveau, {group_columns} count(*) AS nb_accidents, {count("severe")} AS nb_accidents_graves,
        {total("killed")} AS nb_tues, {total("score")} AS score_total, avg(score) AS gravite_moyenne
    FROM accidents JOIN communes c USING (com_code) GROUP BY ALL HAVING count(*) > 0"""
    for level, group_columns in {
        "commune": "region_code, c.departement_code, com_code,",
        "departement": "region_code, c.departement_code,",
        "region": "region_code,",
        "total": "",
    }.items()
)

ZONE_TYPE_COMPARISON = f"""
WITH {ACCIDENTS}
SELECT *, IF(population > 0, 1e4 * nb_accidents / population, NULL) AS taux_accidents_pour_10k_hab,
    IF(population > 0, 1e5 * nb_tues / population, NULL) AS taux_tues_pour_100k_hab
FROM (
    SELECT region_code, {ZONE_TYPE} AS type_zone, count(*) AS nb_communes, {total("population")} AS population,
        {total("(SELECT count(*) FROM accidents a WHERE a.com_code = c.com_code)")} AS nb_accidents,
        {total("(SELECT coalesce(sum(killed), 0) FROM accidents a WHERE a.com_code = c.com_code)")} AS nb_tues
    FROM communes c GROUP BY 1, 2
)
"""

PERIOD_ZONE_SEVERITY = f"""
WITH {ACCIDENTS}
SELECT c.com_code, count(*) AS nb_accidents, {total("killed")} AS nb_tues, {total("victims")} AS nb_victimes,
    {total("score")} AS score_total
FROM accidents a LEFT JOIN communes c ON c.com_code = a.com_code
WHERE date_accident BETWEEN DATE '2015-07-01' AND DATE '2017-06-30' GROUP BY ALL
"""

DEPARTMENT_DEATHS_NORMALISED = f"""
SELECT departement_code, count(*) AS nb_lignes, count(DISTINCT (num_acc, num_veh)) AS nb_vehicules,
    count(DISTINCT num_acc) AS nb_accidents, {count("gravite = 2")} AS nb_tues
FROM stored_usagers JOIN stored_vehicules USING (num_acc, num_veh) JOIN stored_accidents USING (num_acc)
GROUP BY ALL
"""

_CELLS = f"""{ACCIDENTS},
cells AS (
    SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
        count(*) AS nb_accidents, {total("killed")} AS nb_tues, {total("score")} AS score_total
    FROM accidents WHERE {HAS_VALID_COORDINATES} GROUP BY ALL
)"""
_CELLS_ADJACENT = """b.cell_lat BETWEEN a.cell_lat - 1 AND a.cell_lat + 1
    AND b.cell_lon BETWEEN a.cell_lon - 1 AND a.cell_lon + 1"""

HOTSPOT_GRID = f"""
WITH {_CELLS}
SELECT a.*, {total("b.nb_accidents")} AS nb_accidents_around FROM cells a JOIN cells b ON {_CELLS_ADJACENT} GROUP BY ALL
"""

HOTSPOT_CLUSTERS = f"""
WITH RECURSIVE {_CELLS},
dense AS (FROM cells WHERE nb_accidents >= 2),
reachable AS (
    SELECT cell_lat, cell_lon, [cell_lat, cell_lon] AS origin FROM dense
    UNION
    SELECT b.cell_lat, b.cell_lon, a.origin FROM reachable a JOIN dense b ON {_CELLS_ADJACENT}
    WHERE a.origin < [b.cell_lat, b.cell_lon]
)
SELECT anchor[1] AS anchor_lat, anchor[2] AS anchor_lon, count(*) AS nb_cells,
    {total("nb_accidents")} AS nb_accidents, {total("nb_tues")} AS nb_tues
FROM dense JOIN (SELECT cell_lat, cell_lon, min(origin) AS anchor FROM reachable GROUP BY ALL)
    USING (cell_lat, cell_lon)
GROUP BY ALL
"""

FATAL_SITE_HISTORY = f"""
WITH {ACCIDENTS}, located AS (FROM accidents WHERE {HAS_VALID_COORDINATES}),
forerunners AS (
    SELECT a.num_acc, b.date_accident AS day, {haversine_metres("a", "b")} AS metres
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 0.003 AND a.latitude + 0.003
    WHERE a.killed > 0 AND a.date_accident - b.date_accident BETWEEN 1 AND 1825 AND metres <= 250
)
SELECT num_acc, date_accident, count(day) AS nb_earlier, max(day) AS last_earlier_date, min(metres) AS nearest_m
FROM located LEFT JOIN forerunners USING (num_acc) WHERE killed > 0 GROUP BY ALL
"""

VICTIMS_BY_HOUR = f"""
WITH {ACCIDENTS}
SELECT heure, weekend AS est_weekend, count(*) AS nb_accidents, {total("victims")} AS nb_victimes,
    avg(victims) AS victimes_par_accident
FROM accidents GROUP BY ALL
"""

SEVERE_FLAG_COMBINATIONS = f"""
WITH {ACCIDENTS}
SELECT night AS est_nuit, weekend AS est_weekend, killed > 0 AS est_accident_mortel,
    built_up AS en_agglomeration, count(*) AS nb_accidents,
    100 * count(*) / (SELECT count(*) FROM accidents WHERE severe) AS pct_accidents
FROM accidents WHERE severe GROUP BY 1, 2, 3, 4
"""


def _anomalous_weeks(year_function: str, group_columns: str) -> str:
    return f"""
    WITH {ACCIDENTS},
    weeks AS (
        SELECT mesure, {year_function}(date_accident)::INT AS annee, week(date_accident)::INT AS semaine_annee,
            {total("IF(mesure = 'nb_tues', killed, 1)")} AS valeur
        FROM accidents, unnest(['nb_accidents', 'nb_tues']) measures(mesure) GROUP BY ALL
    )
    SELECT *, (valeur - moyenne) / ecart_type AS z_score
    FROM weeks JOIN (
        SELECT {group_columns}, avg(valeur) AS moyenne, stddev_samp(valeur) AS ecart_type FROM weeks GROUP BY ALL
    ) USING ({group_columns})
    WHERE valeur > moyenne + 2 * ecart_type"""


ANOMALOUS_WEEKS = _anomalous_weeks("year", "mesure")

ANOMALOUS_WEEKS_WITHIN_YEAR = _anomalous_weeks("isoyear", "mesure, annee")

DEPARTMENT_MONTHLY_TREND = f"""
WITH dated AS (SELECT departement_code, date_trunc('month', date_accident)::DATE AS month FROM stored_accidents),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start,
        min(month) AS first_month
    FROM dated
)
SELECT departement_code, month_start, {count("months_ago = 0")} AS nb_accidents,
    IF(elapsed >= 11, {count("months_ago BETWEEN 0 AND 11")}, NULL) AS nb_last_12_months,
    IF(elapsed >= 12, {count("months_ago = 12")}, NULL) AS nb_year_before,
    100 * (nb_accidents - nb_year_before) / nullif(nb_year_before, 0) AS pct_change
FROM (
    SELECT *, date_diff('month', month, month_start) AS months_ago,
        date_diff('month', first_month, month_start) AS elapsed
    FROM dated, months WHERE departement_code IS NOT NULL
)
GROUP BY departement_code, month_start, elapsed
"""

_DATE_SPINE = """SELECT unnest(generate_series(min(date_accident), max(date_accident), INTERVAL 1 DAY))::DATE
    AS date_complete FROM stored_accidents"""

HOLIDAY_SEASON_RATES = f"""
WITH {ACCIDENTS}
SELECT saison, jour_semaine, est_jour_ferie, count(DISTINCT date_complete) AS nb_jours,
    count(num_acc) AS nb_accidents, {total("coalesce(killed, 0)")} AS nb_tues,
    nb_accidents / nb_jours AS accidents_par_jour, nb_tues / nb_jours AS tues_par_jour
FROM ({date_attributes_sql(_DATE_SPINE)}) LEFT JOIN accidents ON date_accident = date_complete
GROUP BY 1, 2, 3
"""

_DEATHS = f"count(*) AS nb_usagers, {count('gravite = 2')} AS nb_tues"
_INJURIES = f"{_DEATHS}, {count('gravite = 3')} AS nb_blesses_hosp, {count('gravite = 4')} AS nb_blesses_legers"

USER_CATEGORY_VULNERABILITY = f"""
WITH {PERSONS},
categories AS (
    SELECT categorie_usager, {_INJURIES}, {count("gravite = 1")} AS nb_indemnes,
        100 * nb_tues / nb_usagers AS taux_mortalite, 100 * avg((score >= 10)::INT) AS taux_gravite
    FROM persons GROUP BY 1 HAVING count(*) >= 100
)
SELECT c.*, 100 * everyone.nb_tues / everyone.nb_usagers AS taux_global,
    c.nb_tues * everyone.nb_usagers / nullif(c.nb_usagers * everyone.nb_tues, 0) AS ratio_vulnerabilite,
    CASE WHEN ratio_vulnerabilite > 3 THEN 'TRÈS VULNÉRABLE' WHEN ratio_vulnerabilite > 2 THEN 'VULNÉRABLE'
        WHEN ratio_vulnerabilite > 1.5 THEN 'À RISQUE' ELSE 'NORMAL' END AS classement,
    (SELECT 1 + count(*) FROM categories o WHERE o.taux_mortalite > c.taux_mortalite)::INT AS rang
FROM categories c, (SELECT {_DEATHS} FROM persons) everyone
"""

DRIVER_MORTALITY_BY_AGE = f"""
WITH {PERSONS}
SELECT CASE WHEN age >= 65 THEN '65+' WHEN age >= 25 THEN '25-64' ELSE tranche_age END AS tranche_age,
    {_DEATHS}, 100 * nb_tues / nb_usagers AS taux_mortalite_pct
FROM persons WHERE categorie_usager = 1 GROUP BY 1
"""

DEATH_RATE_AGE_SEX = f"""
WITH {PERSONS} SELECT tranche_age, sexe, {_DEATHS}, nb_tues / nb_usagers AS taux_deces FROM persons GROUP BY 1, 2
"""

VICTIM_PROFILE_TOTALS = f"""
WITH {PERSONS}
SELECT totalled::INT AS totalled, IF(totalled & 4 = 0, categorie_usager, NULL) AS categorie_usager,
    IF(totalled & 2 = 0, sexe, NULL) AS sexe, IF(totalled & 1 = 0, tranche_age, NULL) AS tranche_age,
    {_INJURIES}, avg(score) AS score_moyen
FROM persons, range(8) subsets(totalled) GROUP BY 1, 2, 3, 4
"""

EQUIPMENT_EFFECT = f"""
WITH {PERSONS}
SELECT equipement_utilise, count(*) AS nb_conducteurs, {count("gravite = 2")} AS nb_tues, avg(score) AS score_moyen
FROM persons WHERE categorie_usager = 1 GROUP BY ALL
"""

PEDESTRIAN_PROFILE = f"""
WITH {PERSONS}
SELECT localisation_pieton, action_pieton, count(*) AS nb_pietons, {count("gravite = 2")} AS nb_tues,
    {count("score >= 10")} AS nb_blesses_graves, 100 * nb_blesses_graves / nb_pietons AS pct_blesses_graves
FROM persons WHERE categorie_usager > 2 GROUP BY 1, 2
"""

VEHICLE_TYPE_MORTALITY = f"""
WITH {VEHICLES}
SELECT type_vehicule, count(*) AS nb_vehicules_total, {total("killed")} AS total_tues,
    {count("killed > 0")} AS nb_vehicules_avec_tues, avg(killed) AS taux_mortalite,
    avg(sign(killed)) AS part_vehicules_mortels
FROM vehicles WHERE code IS NOT NULL GROUP BY ALL
"""

_VEHICLE_SHARES = (
    "count(*) AS nb_vehicules, 100 * count(*) / sum(count(*)) OVER () AS pct_vehicules"
)

MANOEUVRE_OBSTACLE_FREQUENCY = f"""
WITH {VEHICLES}
SELECT 'manoeuvre' AS axe, manoeuvre, {_VEHICLE_SHARES} FROM vehicles WHERE manoeuvre IS NOT NULL GROUP BY 2
UNION ALL BY NAME
SELECT 'obstacle' AS axe, obstacle_fixe, obstacle_mobile, {_VEHICLE_SHARES}
FROM vehicles WHERE greatest(obstacle_fixe, obstacle_mobile) > 0 GROUP BY 2, 3
"""

VEHICLE_PAIR_OUTCOMES = f"""
WITH {VEHICLES}, in_pairs AS (FROM vehicles QUALIFY count(*) OVER (PARTITION BY num_acc) = 2)
SELECT a.type_vehicule, b.type_vehicule AS type_adverse, count(DISTINCT (a.num_acc, a.num_veh)) AS nb_vehicules,
    count(id_usager) AS nb_occupants, {count("gravite = 2")} AS nb_tues,
    {count("gravite IN (2, 3)")} AS nb_blesses_graves,
    100 * nb_blesses_graves / nullif(nb_occupants, 0) AS pct_blesses_graves
FROM in_pairs a JOIN in_pairs b ON a.num_acc = b.num_acc AND a.num_veh != b.num_veh
LEFT JOIN stored_usagers u ON u.num_acc = a.num_acc AND u.num_veh = a.num_veh AND categorie_usager IN (1, 2)
GROUP BY 1, 2
"""

SCHOOL_PROXIMITY_FLAG = f"""
WITH pairs AS (
    SELECT num_acc, school_id, {haversine_metres("a", "s")} AS metres
    FROM (FROM stored_accidents WHERE {HAS_VALID_COORDINATES}) a
    JOIN (FROM schools WHERE {HAS_VALID_COORDINATES}) s ON s.latitude BETWEEN a.latitude - 0.005 AND a.latitude + 0.005
)
SELECT num_acc, {HAS_VALID_COORDINATES} IS TRUE AS est_localise, count(school_id) > 0 AS proximite_ecole,
    count(school_id) AS nb_ecoles, first(school_id ORDER BY round(metres, 6), school_id) AS nearest_school_id,
    min(metres) AS nearest_m
FROM stored_accidents LEFT JOIN (FROM pairs WHERE metres < 500) USING (num_acc) GROUP BY ALL
"""

SCHOOL_PROXIMITY_SEVERITY = f"""
WITH {ACCIDENTS},
classed AS (
    SELECT a.*, l.proximite_ecole AS recorded, IF(est_localise, m.proximite_ecole, NULL) AS measured,
        (
            SELECT count(*) FROM stored_usagers u WHERE u.num_acc = a.num_acc AND gravite IN (2, 3, 4)
                AND year(date_accident) - annee_naissance BETWEEN 0 AND 14
        ) AS children
    FROM accidents a JOIN ({SCHOOL_PROXIMITY_FLAG}) m USING (num_acc) LEFT JOIN stored_lieux l USING (num_acc)
)
SELECT source, IF(source = 'recorded', recorded, measured) AS proximite_ecole, count(*) AS nb_accidents,
    {count("recorded = measured")} AS nb_agreeing, {count("severe")} AS nb_accidents_graves,
    {total("killed")} AS nb_tues, {total("children")} AS nb_enfants_victimes,
    100 * avg(severe::INT) AS pct_accidents_graves, avg(score) AS gravite_moyenne
FROM (SELECT *, unnest(['recorded', 'measured']) AS source FROM classed) GROUP BY 1, 2
"""

SCHOOL_HOLIDAY_EFFECT = f"""
WITH observed AS (
    SELECT *, (
        SELECT count(*) FROM stored_usagers JOIN stored_accidents USING (num_acc)
        JOIN school_zones z USING (departement_code)
        WHERE z.zone = d.zone AND date_accident = date_complete AND gravite = 2
    ) AS killed
    FROM ({DIM_DATE_SCHOOL_PERIODS}) d
    WHERE date_complete >= (SELECT min(date_accident) FROM stored_accidents)
        AND date_complete <= (SELECT max(date_accident) FROM stored_accidents)
),
term AS (
    SELECT zone, avg(nb_accidents) AS usual, stddev_samp(nb_accidents) AS spread
    FROM observed WHERE periode_id IS NULL GROUP BY zone
)
SELECT zone, periode_id, periode_vacances, count(*) AS nb_jours, {total("o.nb_accidents")} AS nb_accidents,
    {total("killed")} AS nb_tues, avg(o.nb_accidents) AS accidents_par_jour, usual AS moyenne_hors_vacances,
    spread AS ecart_type_hors_vacances, IF(usual > 0, accidents_par_jour / usual, NULL) AS ratio,
    {count("o.nb_accidents > usual + 2 * spread")} AS nb_jours_anormaux,
    coalesce(abs(accidents_par_jour - usual) > 2 * spread / sqrt(nb_jours), false) AS est_anormale
FROM observed o LEFT JOIN term USING (zone) WHERE periode_id IS NOT NULL
GROUP BY zone, periode_id, periode_vacances, usual, spread
"""
