"""Schema definitions for every table that is read or written.

Column names follow the French injury-accident dataset: an accident occurs at a road location (lieu) and
involves vehicles (vehicules) and road users (usagers).
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from roadtoll.errors import SchemaError


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema (`name type` pairs), primary key and partition column.

    `partition_by` names an existing column, unless `partition_value` provides a SQL expression to derive it. If
    `searched_by` is set, the table is written in input order, in small row groups with a Bloom filter on that column.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    partition_value: str | None = None
    searched_by: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def extended(self, ddl: str, **overrides) -> "Table":
        """Return a copy of this table definition with the columns in `ddl` appended."""
        return replace(self, ddl=f"{self.ddl}, {ddl}", **overrides)

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in self.types.items()
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` in schema order and cast them to the declared types."""
        self.require(df, self.columns)
        return df.selectExpr(
            *(f"CAST(`{column}` AS {dtype})" for column, dtype in self.types.items())
        )

    def require(self, df: DataFrame, columns: Iterable[str]) -> None:
        """Raise a SchemaError listing any of `columns` that are missing from `df`."""
        missing = sorted(set(columns) - set(df.columns))
        if missing:
            raise SchemaError(f"{self.name}: missing columns {', '.join(missing)}")

    def verify(self, df: DataFrame, *, allow_undeclared: bool = False) -> None:
        """Validate the schema of `df`, raising a SchemaError that lists missing, mistyped or undeclared columns."""
        expected = self.types
        # Whether a Parquet timestamp is read with a time zone depends on the session config as well as the file.
        actual = {
            column: "timestamp_ntz" if dtype == "timestamp" else dtype
            for column, dtype in df.dtypes
        }
        mismatches = {
            "missing": [column for column in expected if column not in actual],
            "mistyped": [
                column
                for column, dtype in expected.items()
                if actual.get(column, dtype) != dtype
            ],
            "undeclared": [
                column
                for column in actual
                if column not in expected and not allow_undeclared
            ],
        }
        errors = [
            f"{category} columns {', '.join(columns)}"
            for category, columns in mismatches.items()
            if columns
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")


def _string_columns_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


# Source data and Bronze

BRONZE_TEXT_COLUMNS = tuple(
    """num_acc num_veh jour mois an hrmn lum dep com agg intsect atm col adr gps lat long
    catr voie v1 v2 circ nbv vosp prof pr pr1 trace_plan lartpc larrout surf infra situ env1
    senc catv obs obsm choc manv occutc
    place catu grav sexe an_nais trajet secu locp actp etatp
    date year_georef com_name dep_code dep_name epci_code epci_name reg_code reg_name com_arm_name
    com_code code_postal insee num coordonnees plan nom_com secu_utl""".split()
)

# Comma-separated lists aligned by position. The first column of each group determines the number of entries.
VEHICLE_LIST_COLUMNS = (
    "num_veh",
    "senc",
    "catv",
    "obs",
    "obsm",
    "choc",
    "manv",
    "occutc",
)
PERSON_LIST_COLUMNS = tuple(
    "an_nais place catu grav sexe trajet secu secu_utl locp actp etatp num_veh".split()
)

# Maps Bronze column names to the publisher's names, where they differ.
SOURCE_COLUMN_NAMES = {"intsect": "int"}

UNKNOWN_MONTH = "unknown"
BRONZE = Table(
    "raw_accidents",
    f"row_id bigint, {_string_columns_ddl(BRONZE_TEXT_COLUMNS)}, load_timestamp timestamp_ntz",
    key=("row_id",),
    partition_by="load_month",
    partition_value=f"coalesce(left(string(load_timestamp), 7), '{UNKNOWN_MONTH}')",
)
LANDED = BRONZE.extended("source_file string")
EXPORT = Table(
    "export_accidents",
    _string_columns_ddl(
        SOURCE_COLUMN_NAMES.get(column, column)
        for column in BRONZE_TEXT_COLUMNS
        if column != "trace_plan"
    ),
).extended("datetime string")
CSV_LINES = Table("csv_lines", "source_file string, line_no int, line_text string")
CSV_RECORDS = Table(
    "csv_records",
    f"source_file string, first_line bigint, nb_lines bigint, {_string_columns_ddl(BRONZE_TEXT_COLUMNS)}",
    key=("source_file", "first_line"),
)
API_PAGES = Table(
    "api_pages", "page_id bigint, http_status int, body string", key=("page_id",)
)
CORRUPT_RECORDS = Table(
    "unreadable", "source_file string, position bigint, reason string, content string"
)

# Lookup tables

COMMUNES = Table(
    "communes",
    """com_code string, com_name string, departement_code string, departement_name string,
    region_code string, region_name string, population int, superficie_km2 double""",
    key=("com_code",),
)
CODE_LABELS = Table(
    "code_labels",
    "label_id bigint, field_name string, libelle string, code int",
    key=("label_id",),
)
VEHICLE_CATEGORIES = Table(
    "vehicle_categories",
    "code string, libelle string, type_vehicule string, niveau_protection string",
    key=("code",),
)
CODE_DOCUMENTS = Table(
    "reference_files", "file_name string, json_text string", key=("file_name",)
)
SCHOOLS = Table(
    "schools", "school_id bigint, latitude double, longitude double", key=("school_id",)
)
SCHOOL_ZONES = Table(
    "school_zones", "departement_code string, zone string", key=("departement_code",)
)
SCHOOL_CALENDAR = Table(
    "school_calendar",
    "periode_id bigint, zone string, periode_vacances string, date_debut date, date_fin date",
    key=("periode_id",),
)

# Silver read schemas: the columns that downstream consumers require

STORED_ACCIDENTS = Table(
    "stored_accidents",
    """num_acc string, date_accident date, heure int, minute int, com_code string, departement_code string,
    en_agglomeration boolean, latitude double, longitude double, adresse string, luminosite int,
    conditions_atmospheriques int, type_intersection int, type_collision int,
    date_chargement timestamp_ntz""",
    key=("num_acc",),
)
STORED_LIEUX = Table(
    "stored_lieux",
    """num_acc string, categorie_route int, numero_route string, regime_circulation int, nombre_voies int,
    voie_reservee int, profil_route int, trace_plan int, largeur_terre_plein double, largeur_chaussee double,
    etat_surface int, infrastructure int, situation int, proximite_ecole boolean""",
    key=("num_acc",),
)
STORED_VEHICULES = Table(
    "stored_vehicules",
    """num_acc string, num_veh string, sens_circulation int, categorie_vehicule int, obstacle_fixe int,
    obstacle_mobile int, point_choc int, manoeuvre int, nb_occupants_tc int""",
    key=("num_acc", "num_veh"),
)
STORED_USAGERS = Table(
    "stored_usagers",
    """id_usager bigint, num_acc string, num_veh string, place_vehicule int, categorie_usager int,
    gravite int, sexe int, annee_naissance int, motif_deplacement int, equipement_securite string,
    localisation_pieton int, action_pieton int, etat_pieton int""",
    key=("id_usager",),
)
STORED_TABLES = (STORED_ACCIDENTS, STORED_LIEUX, STORED_VEHICULES, STORED_USAGERS)

# Silver write schemas: the output of the Silver jobs, including derived and audit columns

ACCIDENTS = STORED_ACCIDENTS.extended(
    "annee int, mois int, jour int, jour_semaine int, source_row_id bigint",
    name="accidents",
)
LIEUX = replace(STORED_LIEUX, name="lieux")
VEHICULES = STORED_VEHICULES.extended("list_position int", name="vehicules")
USAGERS = STORED_USAGERS.extended(
    "list_position int, age_au_moment_accident int", name="usagers"
)
SILVER_TABLES = (ACCIDENTS, LIEUX, VEHICULES, USAGERS)
SILVER_TO_STORED = dict(zip(SILVER_TABLES, STORED_TABLES))
QUARANTINE = BRONZE.extended(
    "status string", name="quarantine", partition_by=None, partition_value=None
)
# Change log for stored accidents. `row_id` is the correcting Bronze row, or null if the accident was deleted.
AMENDMENTS = Table("amendments", "num_acc string, row_id bigint")

# Gold dimensions

DIM_DATE = Table(
    "dim_date",
    """date_id int, date_complete date, annee int, mois int, jour int, trimestre int, semestre int,
    jour_semaine int, nom_jour string, nom_mois string, semaine_annee int, jour_annee int,
    est_weekend boolean, est_jour_ferie boolean, nom_jour_ferie string, saison string, periode_vacances string""",
    key=("date_id",),
)
DIM_GEOGRAPHIE = Table(
    "dim_geographie",
    """geo_id int, com_code string, com_name string, com_arm_name string, departement_code string,
    departement_name string, region_code string, region_name string, epci_code string, epci_name string,
    type_zone string, population int, superficie_km2 double, densite_population double""",
    key=("geo_id",),
)
DIM_CONDITIONS = Table(
    "dim_conditions",
    """condition_id int, luminosite_code int, luminosite_libelle string, est_nuit boolean, atm_code int,
    atm_libelle string, est_intemperie boolean, niveau_risque int""",
    key=("condition_id",),
)
DIM_ROUTE = Table(
    "dim_route",
    """route_id int, categorie_route_code int, categorie_route_libelle string, profil_route_code int,
    profil_route_libelle string, trace_plan_code int, trace_plan_libelle string, etat_surface_code int,
    etat_surface_libelle string, niveau_risque_route int""",
    key=("route_id",),
)
DIM_VEHICULE = Table(
    "dim_vehicule",
    """vehicule_id int, code string, categorie_code int, categorie_libelle string, type_vehicule string,
    est_motorise boolean, niveau_protection int""",
    key=("vehicule_id",),
)
DIMENSIONS = (DIM_DATE, DIM_GEOGRAPHIE, DIM_CONDITIONS, DIM_ROUTE, DIM_VEHICULE)
# Arrondissement and EPCI attributes from each commune's first Bronze row, since the communes lookup lacks them.
COMMUNE_MENTIONS = Table(
    "commune_mentions",
    "com_code string, source_row_id bigint, com_arm_name string, epci_code string, epci_name string",
    key=("com_code",),
)
# School holidays vary by zone, so they have a separate table to keep the date dimension at one row per day.
SCHOOL_PERIODS = Table(
    "date_school_periods",
    "zone string, date_id int, est_vacances boolean, periode_id bigint, periode_vacances string",
    key=("zone", "date_id"),
)

# Gold facts

FAIT_ACCIDENTS = Table(
    "fait_accidents",
    """accident_id bigint, num_acc string, date_id int, geo_id int, condition_id int, route_id int, heure int,
    est_weekend boolean, est_nuit boolean, en_agglomeration boolean, est_intersection boolean,
    type_collision int, nb_vehicules bigint, nb_usagers_total bigint, nb_tues_total bigint,
    nb_blesses_hosp_total bigint, nb_blesses_legers_total bigint, nb_indemnes_total bigint,
    nb_victimes_total bigint, score_gravite_total bigint, est_accident_mortel boolean,
    est_accident_grave boolean, latitude double, longitude double, partition_name string""",
    key=("accident_id",),
    partition_by="partition_name",
)
FAIT_VEHICULES = Table(
    "fait_vehicules",
    """vehicule_id bigint, accident_fk bigint, num_acc string, num_veh string, vehicule_type_id int,
    categorie_code int, sens_circulation int, obstacle_fixe int, obstacle_mobile int, point_choc int,
    manoeuvre int, nb_occupants bigint, nb_tues_vehicule bigint, nb_blesses_vehicule bigint,
    nb_indemnes_vehicule bigint, est_vehicule_implique_mortel boolean, a_heurte_obstacle_fixe boolean,
    a_heurte_pieton boolean""",
    key=("vehicule_id",),
)
FAIT_USAGERS = Table(
    "fait_usagers",
    """usager_id bigint, vehicule_fk bigint, accident_fk bigint, num_acc string, num_veh string,
    place_vehicule int, categorie_usager int, gravite int, sexe int, age int, tranche_age string,
    motif_deplacement int, equipement_securite string, equipement_present boolean,
    equipement_utilise boolean, localisation_pieton int, action_pieton int, etat_pieton int,
    score_gravite_usager int, est_conducteur boolean, est_pieton boolean, est_victime boolean,
    est_tue boolean, est_blesse_grave boolean""",
    key=("usager_id",),
)
FACTS = (FAIT_ACCIDENTS, FAIT_VEHICULES, FAIT_USAGERS)
REJECTED_VEHICULES = STORED_VEHICULES.extended(
    "reason string", name="rejected_vehicules"
)
REJECTED_USAGERS = STORED_USAGERS.extended("reason string", name="rejected_usagers")

# Marts

WEEKLY_MART = Table(
    "mv_stats_hebdomadaires",
    """annee int, semaine_annee int, date_debut_semaine date, date_fin_semaine date, nb_accidents bigint,
    nb_accidents_mortels bigint, nb_accidents_graves bigint, nb_tues bigint, nb_blesses_hospitalises bigint,
    nb_blesses_legers bigint, nb_victimes_total bigint, nb_indemnes bigint, gravite_moyenne double,
    ecart_type_gravite double, gravite_min bigint, gravite_max bigint, nb_accidents_weekend bigint,
    nb_accidents_nuit bigint, nb_accidents_agglomeration bigint, nb_accidents_hors_agglomeration bigint,
    nb_vehicules_moyen_par_accident double, nb_victimes_moyen_par_accident double,
    taux_mortalite_par_accident double, taux_mortalite_par_victime double""",
    key=("annee", "semaine_annee"),
)
ZONE_MART = Table(
    "mv_zones_a_risque",
    """com_code string, com_name string, departement_code string, departement_name string,
    region_code string, region_name string, type_zone string, population int, densite_population double,
    nb_accidents_total bigint, nb_accidents_mortels bigint, nb_accidents_graves bigint, nb_tues_total bigint,
    nb_blesses_hosp_total bigint, nb_blesses_legers_total bigint, nb_victimes_total bigint,
    gravite_moyenne double, gravite_max bigint, nb_accidents_weekend bigint, nb_accidents_nuit bigint,
    nb_accidents_agglomeration bigint, nb_accidents_hors_agglomeration bigint,
    taux_accidents_pour_10k_hab double, taux_tues_pour_100k_hab double, taux_victimes_pour_10k_hab double,
    pct_accidents_graves double, nb_tues_moyen_par_accident double, premiere_date date, derniere_date date,
    nb_annees_observees bigint""",
    key=("com_code",),
)
CONDITION_MART = Table(
    "mv_profil_risque_conditions",
    """luminosite_code int, luminosite_libelle string, est_nuit boolean, atm_code int, atm_libelle string,
    est_intemperie boolean, niveau_risque_conditions int, categorie_route_code int,
    categorie_route_libelle string, profil_route_code int, profil_route_libelle string, trace_plan_code int,
    trace_plan_libelle string, etat_surface_code int, etat_surface_libelle string, niveau_risque_route int,
    nb_accidents bigint, nb_accidents_mortels bigint, nb_accidents_graves bigint, nb_tues bigint,
    nb_blesses_hosp bigint, nb_blesses_legers bigint, nb_victimes bigint, gravite_moyenne double,
    ecart_type_gravite double, gravite_max bigint, pct_accidents_graves double, pct_accidents_mortels double,
    taux_mortalite_par_victime double, nb_tues_moyen_par_accident double, score_risque_composite double,
    nb_accidents_weekend bigint, nb_accidents_agglomeration bigint""",
    key=(
        "luminosite_code",
        "atm_code",
        "categorie_route_code",
        "profil_route_code",
        "trace_plan_code",
        "etat_surface_code",
    ),
)
VEHICLE_MART = Table(
    "mv_analyse_vehicules",
    """categorie_code int, categorie_libelle string, type_vehicule string, est_motorise boolean,
    niveau_protection int, nb_vehicules_impliques bigint, nb_accidents_impliques bigint,
    nb_occupants_total bigint, nb_tues_total bigint, nb_blesses_total bigint, nb_indemnes_total bigint,
    nb_vehicules_avec_tues bigint, taux_mortalite_occupants double, nb_tues_moyen_par_vehicule double,
    pct_vehicules_avec_tues double, nb_avec_obstacle_fixe bigint, nb_ayant_heurte_pieton bigint,
    manoeuvre_la_plus_frequente int""",
    key=("categorie_code",),
)
MARTS = (WEEKLY_MART, ZONE_MART, CONDITION_MART, VEHICLE_MART)
