"""Save fitted models and load them in a later run.

Every model file records the ID of the run that wrote it. If a run fails between its two models or partway
through a file, the directory is rejected on load instead of producing incorrect scores.
"""

import json
import uuid
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from almoner.errors import InputError
from almoner.models.scoring import INTERCEPT, MODEL_NAMES, TERM_NAMES, Scorecard
from almoner.models.training import FittedModel, TrainingResult, to_scorecard
from almoner.runtime.files import file_exists, read_file
from almoner.runtime.staging import create_local_dataframe
from almoner.sources.outputs import Location, write_report, overwrite_table


def new_run_id() -> str:
    """Generate a unique ID for a training run."""
    return uuid.uuid4().hex


def write_model_file(
    spark: SparkSession, model: FittedModel, model_dir: str, run_id: str
) -> None:
    """Write ``<name>_model.json``."""
    payload = asdict(replace(model, run_id=run_id)) | {
        "terms": [term for term in model.weights if term != INTERCEPT]
    }
    write_report(spark, payload, model_dir, f"{model.model_name}_model")


def save_model(
    spark: SparkSession, model: FittedModel, model_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write ``<name>_model.json`` and the table ``<name>_coefficients``, and return that table."""
    write_model_file(spark, model, model_dir, run_id or new_run_id())
    coefficients_df = create_local_dataframe(
        spark, model.weights.items(), "term_name string, coefficient double"
    )
    return overwrite_table(
        coefficients_df.coalesce(1), model_dir, f"{model.model_name}_coefficients"
    )


def save_training_result(
    result: TrainingResult, model_dir: str, run_id: str | None = None
) -> FittedModel:
    """Save a model together with ``<name>_test_predictions``, and return the model."""
    model, predictions_df = result
    overwrite_table(
        predictions_df.filter("split = 'test'").drop("split"),
        model_dir,
        f"{model.model_name}_test_predictions",
    )
    save_model(predictions_df.sparkSession, model, model_dir, run_id)
    return model


def load_model(
    spark: SparkSession, model_dir: Location, model_name: str
) -> FittedModel:
    """Load the 'response' or 'amount' model from ``model_dir``. Raise ``InputError`` if it is missing or incomplete."""
    path = f"{model_dir}/{model_name}_model.json"
    if not file_exists(spark, path):
        raise InputError(f"there is no saved model at {path}")
    try:
        payload = json.loads(read_file(spark, path))
        terms = {INTERCEPT, *payload.pop("terms")}
        model = FittedModel(
            **payload
            | {
                "weights": {
                    term: float(value) for term, value in payload["weights"].items()
                }
            }
        )
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise InputError(f"the model at {path} is incomplete") from error
    if model.model_name != model_name or not model.weights.keys() == terms <= set(
        TERM_NAMES
    ):
        raise InputError(f"the model at {path} is incomplete or of another kind")
    return model


def load_models(spark: SparkSession, model_dir: Location) -> Scorecard:
    """Load both models from ``model_dir`` as a scorecard. They must come from the same training run."""
    response_model, amount_model = (
        load_model(spark, model_dir, name) for name in MODEL_NAMES
    )
    if response_model.run_id is None or response_model.run_id != amount_model.run_id:
        raise InputError(f"the two models in {model_dir} come from different runs")
    return to_scorecard(response_model, amount_model)
