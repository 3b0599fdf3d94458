"""Shared SQL fragments for the DuckDB reference queries in the `*_sql` modules.

Each reference query defines the expected output of the Spark query of the same name, excluding columns with
arbitrary values, such as surrogate keys. They share no code or constants with the Spark implementation, so that
tests can use them as an independent check.
"""


def clean(text: str) -> str:
    trimmed = f"trim({text}, ' ' || chr(9) || chr(13) || chr(10) || chr(160))"
    return f"(CASE WHEN lower({trimmed}) NOT IN ('', 'nan', 'none') THEN {trimmed} END)"


def _if_matches(text: str, pattern: str, value: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END)"


def number(text: str) -> str:
    return _if_matches(
        clean(text), r"-?[0-9]{1,9}(\.[0-9]+)?", f"TRY_CAST({clean(text)} AS DOUBLE)"
    )


def parse_int(text: str) -> str:
    return _if_matches(
        clean(text),
        r"-?[0-9]{1,9}(\.0+)?",
        f"TRY_CAST(split_part({clean(text)}, '.', 1) AS INT)",
    )


def pieces(list_column: str) -> str:
    return f"string_split(coalesce({list_column}, ''), ',')"


def folded(text: str) -> str:
    return f"replace(replace(replace(lower({clean(text)}), chr(160), ' '), '’', ''''), '–', '-')"


def worded_code(field: str, text: str) -> str:
    return f"""(SELECT arg_min(l.code, l.label_id) FROM code_labels l
        WHERE l.field_name = {field} AND {folded("l.libelle")} = {folded(text)})"""


def lookup_numeric_code(field: str, text: str) -> str:
    return f"(SELECT min(l.code) FROM code_labels l WHERE l.field_name = {field} AND l.code = {parse_int(text)})"


def code(column: str) -> str:
    return f"coalesce({worded_code(repr(column), column)}, {lookup_numeric_code(repr(column), column)})"


def primary_label(field: str, value: str) -> str:
    return f"""(SELECT arg_min(l.libelle, l.label_id) FROM code_labels l
        WHERE l.field_name = '{field}' AND l.code = {value})"""


def parse_iso_date(text: str) -> str:
    return _if_matches(
        clean(text),
        "[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}",
        f"TRY_CAST({clean(text)} AS DATE)",
    )


def _parse_degrees(column: str) -> str:
    text = f"replace({clean(column)}, ',', '.')"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({text}, '[0-9]{{7}}|-[0-9]{{6,7}}') THEN {text}[:2] || '.' || {text}[3:]
        WHEN regexp_full_match({text}, '[0-9]{{8}}') THEN {text}[:1] || '.' || {text}[2:]
        WHEN regexp_full_match({text}, '-?[0-9]*\.?[0-9]*') AND regexp_matches({text}, '[0-9]') THEN {text}
    END AS DOUBLE)"""


def haversine_metres(left_alias: str, right_alias: str) -> str:
    return f"""2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians({left_alias}.latitude - {right_alias}.latitude) / 2), 2)
        + cos(radians({left_alias}.latitude)) * cos(radians({right_alias}.latitude))
            * pow(sin(radians({left_alias}.longitude - {right_alias}.longitude) / 2), 2))))"""


def count(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def total(value: str) -> str:
    return f"sum({value})::BIGINT"


DATE_FROM_PARTS = f"""(CASE WHEN {parse_int("an")} BETWEEN 1000 AND 9999
    THEN try(make_date({parse_int("an")}, {parse_int("mois")}, {parse_int("jour")})) END)"""
ACCIDENT_DATE = f"coalesce({parse_iso_date('date')}, {DATE_FROM_PARTS})"

_TIME = clean("hrmn")
_TIME_PARTS = f"""(CASE
    WHEN regexp_full_match({_TIME}, '[0-9]{{1,2}}(:[0-9]{{1,2}})?') THEN string_split({_TIME}, ':')
    WHEN regexp_full_match({_TIME}, '[0-9]{{4}}') THEN [{_TIME}[:2], {_TIME}[3:]]
END::INT[])"""
HOUR = f"IF({_TIME_PARTS}[1] < 24, {_TIME_PARTS}[1], NULL)"
MINUTE = f"IF({_TIME_PARTS}[2] < 60, {_TIME_PARTS}[2], NULL)"

PARSED_COORDINATES = f"""{_parse_degrees("lat")} AS lat_parsed, {_parse_degrees("long")} AS long_parsed,
    CASE WHEN lat_parsed IS NULL AND long_parsed IS NULL THEN 'missing'
        WHEN lat_parsed IS NULL OR long_parsed IS NULL THEN 'incomplete'
        WHEN abs(lat_parsed) > 90 OR abs(long_parsed) > 180 THEN 'out_of_range'
        ELSE 'valid' END AS position_status"""
VALID_COORDINATES = """IF(position_status = 'valid', lat_parsed, NULL) AS latitude,
    IF(position_status = 'valid', long_parsed, NULL) AS longitude"""
HAS_VALID_COORDINATES = "(abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0))"

FULL_COMMUNE_CODE = f"""CASE WHEN {clean("dep")} IS NULL THEN NULL
    WHEN length({clean("com")}) >= 5 THEN {clean("com")}
    ELSE {clean("dep")} || IF(length({clean("com")}) = 2, '0', '') || {clean("com")} END"""
ZONE_TYPE = """CASE WHEN population < 2000 THEN 'Rural' WHEN population <= 10000 THEN 'Périurbain'
    WHEN population > 10000 THEN 'Urbain' END"""
DENSITY = "IF(superficie_km2 > 0, population / superficie_km2, NULL)"
PERSON_SCORE = "CASE gravite WHEN 2 THEN 100 WHEN 3 THEN 10 WHEN 4 THEN 1 ELSE 0 END"

TRIAGE = f"""triage AS (
    SELECT *, CASE WHEN number IS NULL THEN 'no_num_acc' WHEN row_id != first_row_id THEN 'repeat'
        WHEN date_accident IS NULL THEN 'no_date'
        WHEN year(date_accident) NOT BETWEEN 2005 AND 2030 THEN 'year_out_of_range'
        ELSE 'accepted' END AS status
    FROM (
        SELECT *, IF(number IS NULL, NULL, min(row_id) OVER (PARTITION BY number)) AS first_row_id
        FROM (SELECT *, {clean("num_acc")} AS number, {ACCIDENT_DATE} AS date_accident FROM raw_accidents)
    )
)"""
ACCEPTED = f"{TRIAGE}, accepted AS (SELECT * REPLACE (number AS num_acc) FROM triage WHERE status = 'accepted')"

ACCIDENTS = f"""accidents AS (
    SELECT a.*, l.categorie_route, l.profil_route, l.trace_plan, l.etat_surface,
        isodow(a.date_accident) > 5 AS weekend, coalesce(a.luminosite BETWEEN 3 AND 5, false) AS night,
        coalesce(a.en_agglomeration, false) AS built_up,
        (SELECT count(v.num_veh) FROM stored_vehicules v WHERE v.num_acc = a.num_acc) AS vehicles,
        coalesce(p.persons, 0) AS persons, coalesce(p.unhurt, 0) AS unhurt, coalesce(p.killed, 0) AS killed,
        coalesce(p.hospitalised, 0) AS hospitalised, coalesce(p.slight, 0) AS slight,
        coalesce(p.killed + p.hospitalised + p.slight, 0) AS victims, coalesce(p.score, 0) AS score,
        coalesce(p.killed + p.hospitalised > 0, false) AS severe
    FROM stored_accidents a
    LEFT JOIN stored_lieux l ON l.num_acc = a.num_acc
    LEFT JOIN (
        SELECT num_acc, count(*) AS persons, {count("gravite = 1")} AS unhurt, {count("gravite = 2")} AS killed,
            {count("gravite = 3")} AS hospitalised, {count("gravite = 4")} AS slight,
            {total(PERSON_SCORE)} AS score
        FROM stored_usagers GROUP BY num_acc
    ) p ON p.num_acc = a.num_acc
)"""

CATEGORY_ATTRIBUTES = f"""libelle AS categorie_libelle, type_vehicule, {parse_int("code")} != 1 AS est_motorise,
    CASE WHEN niveau_protection = 'Faible' THEN 1 WHEN niveau_protection = 'Intermédiaire' THEN 2
        WHEN niveau_protection IN ('Élevée', 'Elevée') THEN 3 END AS niveau_protection"""

VEHICLES = f"""vehicles AS (
    SELECT v.*, c.*, count(u.id_usager) AS persons, {count("u.gravite = 2")} AS killed,
        {count("u.gravite IN (3, 4)")} AS injured, {count("u.gravite = 1")} AS unhurt
    FROM stored_vehicules v
    JOIN stored_accidents a ON a.num_acc = v.num_acc
    LEFT JOIN vehicle_categories c ON c.code = printf('%02d', v.categorie_vehicule)
    LEFT JOIN stored_usagers u ON u.num_acc = v.num_acc AND u.num_veh = v.num_veh
    GROUP BY ALL
)"""

PERSONS = f"""persons AS (
    SELECT *, {PERSON_SCORE} AS score,
        CASE WHEN age < 15 THEN '0-14' WHEN age >= 75 THEN '75+'
            ELSE ((age + 5) // 10 * 10 - 5) || '-' || ((age + 5) // 10 * 10 + 4) END AS tranche_age,
        CASE WHEN regexp_matches(equipement_securite, '^[1-9]1') THEN true
            WHEN regexp_matches(equipement_securite, '^[1-9]2') THEN false END AS equipement_utilise
    FROM (
        SELECT u.*, year(a.date_accident) - u.annee_naissance AS years,
            IF(years BETWEEN 0 AND 120, years, NULL)::INT AS age
        FROM stored_usagers u
        JOIN stored_accidents a ON a.num_acc = u.num_acc
        JOIN stored_vehicules v ON v.num_acc = u.num_acc AND v.num_veh = u.num_veh
        WHERE u.categorie_usager IN (1, 2, 3, 4) AND u.gravite IN (1, 2, 3, 4)
    )
)"""

CONDITION_RISK_COLUMNS = """luminosite_code BETWEEN 3 AND 5 AS est_nuit, atm_code BETWEEN 2 AND 6 AS est_intemperie,
    CASE WHEN luminosite_code IN (3, 4) AND atm_code IN (3, 4, 5) THEN 5
        WHEN luminosite_code = 3 OR atm_code IN (2, 3) THEN 4 ELSE 2 END"""
ROAD_CODES = """categorie_route AS categorie_route_code, profil_route AS profil_route_code,
    trace_plan AS trace_plan_code, etat_surface AS etat_surface_code"""
ROAD_LABELS = f"""{primary_label("catr", "categorie_route_code")} AS categorie_route_libelle,
    {primary_label("prof", "profil_route_code")} AS profil_route_libelle,
    {primary_label("plan", "trace_plan_code")} AS trace_plan_libelle,
    {primary_label("surf", "etat_surface_code")} AS etat_surface_libelle"""
ROAD_RISK_LEVEL = "IF(etat_surface_code = 7, 5, IF(profil_route_code = 3 AND trace_plan_code = 4, 4, 2))"
HAS_CONDITIONS_AND_ROAD = """luminosite BETWEEN 1 AND 5 AND conditions_atmospheriques BETWEEN 1 AND 9
    AND categorie_route IS NOT NULL"""
