"""Predict the probability that a person involved in an accident is killed or hospitalised."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, year

from roadtoll.functions import people
from roadtoll.operators.joins import join_to_parents
from roadtoll.sources.inputs import Silver
from roadtoll.sources.scratch import new_workspace
from roadtoll.tables.facts import VEHICLE_KEY

LABEL = "est_blesse_grave"
# All predictors are categorical. None identifies a person or leaks the injury outcome.
PERSON_PREDICTORS = ("categorie_usager", "sexe", "tranche_age", "equipement_securite")
VEHICLE_PREDICTORS = (
    "categorie_vehicule",
    "obstacle_fixe",
    "obstacle_mobile",
    "point_choc",
)
ROAD_PREDICTORS = ("categorie_route", "trace_plan", "etat_surface")
ACCIDENT_PREDICTORS = (
    "en_agglomeration",
    "luminosite",
    "conditions_atmospheriques",
    "type_collision",
)
PREDICTORS = (
    *PERSON_PREDICTORS,
    *VEHICLE_PREDICTORS,
    *ROAD_PREDICTORS,
    *ACCIDENT_PREDICTORS,
)

HASHED_FEATURES = 1 << 13
REGULARISATION = 0.01
MAX_ITERATIONS = 30
DEFAULT_PROBABILITY = 0.5


def labelled_persons(silver: Silver) -> DataFrame:
    """Return the label and predictors for each person with a known injury severity and a matching accident."""
    severity = col("gravite")
    join = partial(join_to_parents, spread_by="id_usager", sample_from=silver.usagers)
    with_vehicles = join(
        silver.usagers.filter(severity.isin(*people.SEVERITY_POINTS)),
        silver.vehicules,
        VEHICLE_KEY,
        "left",
    )
    return (
        join(
            with_vehicles,
            silver.accidents.join(silver.lieux, "num_acc", "left"),
            ["num_acc"],
        )
        .withColumn("age", people.age_in(year("date_accident"), "annee_naissance"))
        .withColumns(
            {
                "tranche_age": people.age_band("age"),
                LABEL: severity.isin(*people.SEVERE_INJURY_CODES),
            }
        )
        .select("id_usager", "num_acc", "date_accident", LABEL, *PREDICTORS)
    )


def train(persons: DataFrame, path: str | None = None) -> PipelineModel | None:
    """Fit a logistic regression on the hashed predictors, or return None if `persons` is empty.

    Feature hashing needs no vocabulary, so nulls and categories unseen in training simply contribute nothing.
    Rows with the same predictors and label are aggregated into one weighted row, so the cost of an iteration
    doesn't grow with the input row count.

    The model is saved to `path`, or to a new workspace, and reloaded before it is returned. A freshly fitted model
    references the session in its training summary, and can't be serialized to tasks once that session has observed
    any metric.
    """
    if persons.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=PREDICTORS,
        categoricalCols=PREDICTORS,
        outputCol="features",
        numFeatures=HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    weighted_rows = persons.groupBy(
        *PREDICTORS, col(LABEL).cast("double").alias("label")
    ).count()
    path = path or f"{new_workspace(persons.sparkSession, 'severity')}/model"
    Pipeline(stages=[hasher, regression]).fit(weighted_rows).save(path)
    return PipelineModel.load(path)


def score(persons: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return `id_usager`, `num_acc`, the label and the predicted `probability` for each person."""
    probability = lit(DEFAULT_PROBABILITY)
    if model is not None:
        persons = model.transform(persons)
        probability = get(vector_to_array("probability"), 1)
    return persons.select(
        "id_usager", "num_acc", LABEL, probability.alias("probability")
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the area under the ROC curve, or None if fewer than two classes are present."""
    predictions = scored.selectExpr(
        f"double({LABEL}) AS label", "probability AS rawPrediction"
    )
    if predictions.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator().evaluate(predictions)
