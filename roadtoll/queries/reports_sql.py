"""DuckDB reference queries for the Gold reports, computed from Gold's source tables."""

from roadtoll.queries.analyses_sql import (
    DEPARTMENT_ZONE_TYPOLOGY,
    HIGH_RISK_CONDITIONS,
    USER_CATEGORY_VULNERABILITY,
)
from roadtoll.queries.gold_sql import DIM_GEOGRAPHIE
from roadtoll.queries.sql_parts import ACCIDENTS, PERSONS, count, primary_label, total

GOLD_PERIOD_SEVERITY = f"""
WITH {ACCIDENTS}
SELECT year(date_accident)::INT AS annee, c.departement_code, count(*) AS nb_accidents,
    {count("severe")} AS nb_accidents_graves, {count("killed > 0")} AS nb_accidents_mortels,
    {total("killed")} AS nb_tues, {total("victims")} AS nb_victimes, {total("score")} AS score_total,
    avg(score) AS gravite_moyenne
FROM accidents LEFT JOIN communes c USING (com_code)
WHERE date_accident BETWEEN DATE '2019-07-01' AND DATE '2021-06-30' GROUP BY 1, 2
"""

GOLD_EPCI_SEVERITY = f"""
WITH {ACCIDENTS},
geography AS (
    SELECT com_code, c.population, epci_code, epci_name, com_arm_name
    FROM communes c LEFT JOIN ({DIM_GEOGRAPHIE}) USING (com_code)
),
totals AS (
    SELECT epci_code AS union_code, count(num_acc) AS nb_accidents, {count("severe")} AS nb_accidents_graves,
        {total("coalesce(killed, 0)")} AS nb_tues, {total("coalesce(score, 0)")} AS score_total,
        avg(score) AS gravite_moyenne
    FROM geography LEFT JOIN accidents USING (com_code) GROUP BY 1
)
SELECT * EXCLUDE (union_code), IF(population > 0, 1e4 * nb_accidents / population, NULL) AS taux_accidents_pour_10k_hab
FROM (
    SELECT epci_code, min(epci_name) FILTER (epci_code IS NOT NULL) AS epci_name, count(*) AS nb_communes,
        count(com_arm_name) AS nb_communes_avec_arrondissement, {total("population")} AS population
    FROM geography GROUP BY 1
) JOIN totals ON union_code IS NOT DISTINCT FROM epci_code
"""

GOLD_LINK_AGREEMENT = f"""
WITH {PERSONS}
SELECT c.departement_code,
    {total("(SELECT count(*) FROM stored_vehicules v WHERE v.num_acc = a.num_acc)")} AS nb_vehicules,
    {total("coalesce(victims, 0)")} AS nb_victimes_direct, {total("coalesce(victims, 0)")} AS nb_victimes_via_vehicule,
    0::BIGINT AS nb_disagreeing
FROM stored_accidents a LEFT JOIN communes c USING (com_code)
LEFT JOIN (SELECT num_acc, {count("gravite > 1")} AS victims FROM persons GROUP BY 1) USING (num_acc)
GROUP BY 1
"""


def _label(field: str, column: str) -> str:
    return f"coalesce({primary_label(field, column)}, 'Code ' || {column})"


GOLD_HEADLINE_REPORT = f"""
WITH as_in_gold AS (
    SELECT a.* REPLACE (
        c.departement_code AS departement_code,
        IF(luminosite BETWEEN 1 AND 5 AND conditions_atmospheriques BETWEEN 1 AND 9, luminosite, NULL) AS luminosite
    )
    FROM stored_accidents a LEFT JOIN communes c USING (com_code)
)
FROM (
    WITH stored_accidents AS (FROM as_in_gold)
    SELECT 'conditions' AS "analyse",
        concat_ws('/', conditions_atmospheriques, luminosite, categorie_route, etat_surface) AS code,
        concat_ws(' / ', {_label("atm", "conditions_atmospheriques")}, {_label("lum", "luminosite")},
            {_label("catr", "categorie_route")}, {_label("surf", "etat_surface")}) AS libelle,
        nb_accidents AS effectif, taux_mortalite AS taux, ratio_surmortalite AS ratio, classement, rang
    FROM ({HIGH_RISK_CONDITIONS})
    UNION ALL
    SELECT 'zones', departement_code, coalesce(name, 'Code ' || departement_code), nb_accidents, taux_graves, NULL,
        typologie, rang_gravite
    FROM ({DEPARTMENT_ZONE_TYPOLOGY})
    JOIN (SELECT departement_code, min(departement_name) AS name FROM communes GROUP BY 1) USING (departement_code)
    UNION ALL
    SELECT 'usagers', categorie_usager::VARCHAR, {_label("catu", "categorie_usager")}, nb_usagers, taux_mortalite,
        ratio_vulnerabilite, classement, rang
    FROM ({USER_CATEGORY_VULNERABILITY})
)
"""

GOLD_SELECTIVE_READS = f"""
WITH {ACCIDENTS}, {PERSONS},
described AS (
    SELECT num_acc, strftime(date_accident, '%Y%m%d')::INT AS date_id, a.score AS score_gravite_total, c.com_code,
        com_arm_name, epci_code,
        (SELECT coalesce(string_agg(num_veh, ',' ORDER BY num_veh), '') FROM stored_vehicules v
            WHERE v.num_acc = a.num_acc) AS vehicules,
        (SELECT count(*) FROM persons p WHERE p.num_acc = a.num_acc) AS nb_usagers_lies,
        (SELECT coalesce({total("p.score")}, 0) FROM persons p WHERE p.num_acc = a.num_acc) AS score_usagers
    FROM accidents a LEFT JOIN communes c ON c.com_code = a.com_code
    LEFT JOIN ({DIM_GEOGRAPHIE}) g ON g.com_code = c.com_code
)
SELECT 'commune' AS request, * FROM described WHERE com_code = '79001'
UNION ALL SELECT 'period', * FROM described WHERE date_id BETWEEN 20201228 AND 20210103
UNION ALL SELECT 'commune_period', * FROM described WHERE com_code = '58001' AND date_id // 100 = 202106
UNION ALL SELECT 'accident', * FROM described
    QUALIFY row_number() OVER (PARTITION BY date_id // 10000 ORDER BY score_gravite_total DESC, num_acc) = 1
"""

# Incremental loading and reclustering must not change query results.
GOLD_RECLUSTERED_READS = GOLD_SELECTIVE_READS
