"""Train the models and persist their artifacts."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadtoll.models import segments, severity
from roadtoll.schemas import Table
from roadtoll.sources.files import Folder
from roadtoll.sources.inputs import Silver
from roadtoll.sources.layer import Layer
from roadtoll.sources.scratch import materialize

log = logging.getLogger(__name__)

SEVERITY_SCORES = Table(
    "severity_scores",
    "id_usager bigint, num_acc string, est_blesse_grave boolean, probability double",
    key=("id_usager",),
)


def segment_communes(silver: Silver, communes_df: DataFrame, layer: Layer) -> DataFrame:
    """Fit and store the segment centroids, and return each commune's profile and segment."""
    profiles_df = materialize(segments.build_commune_profiles(silver, communes_df))
    with layer.update() as txn:
        txn.replace(segments.SEGMENT_CENTRES, segments.fit_segment_centres(profiles_df))
    return segments.assign_segments(profiles_df, txn.read(segments.SEGMENT_CENTRES))


def train_and_score_severity(
    silver: Silver, split_date: date, layer: Layer
) -> DataFrame:
    """Train on persons in accidents before `split_date`, and score those in accidents on or after it.

    Saves the scores and the model to the layer, and records the holdout `area_under_roc` in its metadata.
    """
    persons_df = materialize(severity.labelled_persons(silver))
    is_holdout = col("date_accident") >= split_date
    model_path = f"{Folder(layer.spark, layer.path).new_subfolder('severity')}/model"
    model = severity.train(persons_df.filter(~is_holdout), model_path)
    with layer.update() as txn:
        txn.replace(
            SEVERITY_SCORES, severity.score(persons_df.filter(is_holdout), model)
        )
        auc = severity.area_under_roc(txn.read(SEVERITY_SCORES))
        txn.notes.update(severity_model=model and model_path, area_under_roc=auc)
    log.info("area under the ROC curve from %s: %s", split_date, auc)
    return txn.read(SEVERITY_SCORES)


def load_severity_model(layer: Layer) -> PipelineModel | None:
    """Load the saved model for `severity.score`, or return None if there was no usable training data."""
    model_path = layer.snapshot().notes["severity_model"]
    return model_path and PipelineModel.load(model_path)
