"""Train the response and amount models from the feature table."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from almoner.config import DEFAULT_TRAINING, PENALTY_RULES, Training
from almoner.errors import InputError, TooFewRowsError
from almoner.features.design import (
    KNOWN_TERMS,
    filter_amount_examples,
    get_required_features,
    filter_response_examples,
    term_columns,
)
from almoner.features.table import FEATURES, LABELS
from almoner.functions.columns import named_columns
from almoner.models.examples import TrainingExamples, load_examples
from almoner.models.families import ElasticNet, ModelFamily, LassoLogistic
from almoner.models.losses import amount_losses, response_losses
from almoner.models.scoring import INTERCEPT, Scorecard, linear_predictor, probability
from almoner.models.validation import cross_validate, fit_path, penalty_path
from almoner.operators.blocks import estimate_block_partitions
from almoner.operators.oversampling import oversample
from almoner.operators.sampling import Strata, deal_folds
from almoner.runtime.staging import checkpoint_to_shared_dir, run_concurrently

MIN_ROWS_PER_CLASS = 10
MIN_DONORS = 15

# Oversampling uses both labels and features for neighbour search and interpolation.
SIMILARITY_COLUMNS = (*LABELS, *FEATURES)
BALANCED_KEY = ("contact_id", "copy")


@dataclass(frozen=True)
class FittedModel:
    """A model's weights by term, its regularisation penalty, and holdout metrics if it was evaluated.

    ``penalty`` is None if all terms were constant. ``run_id`` identifies the run that saved the model.
    """

    model_name: str
    penalty: float | None
    alpha: float
    weights: dict[str, float]
    holdout: dict[str, float | None] = field(default_factory=dict)
    run_id: str | None = None


@dataclass(frozen=True)
class ModelSpecification:
    """A model's label, terms and family (loss function and penalty type)."""

    name: str
    label: str
    terms: tuple[str, ...]
    family: ModelFamily

    def __post_init__(self) -> None:
        invalid_terms = [
            term
            for term in self.terms
            if term not in KNOWN_TERMS or self.terms.count(term) > 1
        ]
        if invalid_terms:
            raise InputError(
                f"the {self.name} model has unknown or repeated terms: {', '.join(invalid_terms)}"
            )

    def columns(self, features_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Select the key, ``label`` and term columns from the feature table."""
        return features_df.selectExpr(
            *key, f"{self.label} AS label", *term_columns(self.terms)
        )

    def design(
        self, features_df: DataFrame, key: Sequence[str] = ("contact_id",)
    ) -> DataFrame:
        """Build the design table (key, ``label`` and terms) and checkpoint it, as fitting takes several passes."""
        return checkpoint_to_shared_dir(self.columns(features_df, key))

    def load(
        self,
        design_df: DataFrame,
        key: Sequence[str] = ("contact_id",),
        num_partitions: int | None = None,
    ) -> AbstractContextManager[TrainingExamples]:
        """Cache a design table on the executors for the duration of a ``with`` block."""
        return load_examples(design_df, key, "label", self.terms, num_partitions)

    def model(self, penalty: float | None, coefficients: np.ndarray) -> FittedModel:
        """Build a :class:`FittedModel` from a coefficient vector with the intercept first."""
        weights = dict(zip((INTERCEPT, *self.terms), coefficients.tolist()))
        return FittedModel(
            self.name,
            None if penalty is None else float(penalty),
            self.family.alpha,
            weights,
        )


def response_specification(training: Training = DEFAULT_TRAINING) -> ModelSpecification:
    """Return the specification of the response model, which predicts whether a contact donates."""
    return ModelSpecification(
        "response", "will_donate", tuple(training.response_terms), LassoLogistic()
    )


def amount_specification(training: Training = DEFAULT_TRAINING) -> ModelSpecification:
    """Return the specification of the amount model, which predicts the log donation amount."""
    return ModelSpecification(
        "amount",
        "ln(final_amount)",
        tuple(training.amount_terms),
        ElasticNet(training.amount_alpha),
    )


class TrainingResult(NamedTuple):
    """A fitted model and its predictions for all train and test rows."""

    model: FittedModel
    predictions: DataFrame


def fit_at_penalty(
    spec: ModelSpecification, rows: DataFrame, penalty: float
) -> FittedModel:
    """Fit a model on all ``rows`` at a fixed penalty. ``rows`` must contain only eligible feature rows."""
    with spec.load(spec.design(rows)) as examples:
        return spec.model(
            penalty, fit_path(examples, spec.family, np.array([penalty]))[0]
        )


def fit_by_penalty_rule(
    spec: ModelSpecification,
    folds_df: DataFrame,
    key: Sequence[str],
    training: Training,
    num_partitions: int | None = None,
) -> dict[str, FittedModel]:
    """Cross-validate on a design table with assigned folds and return the model selected by each penalty rule."""
    with spec.load(folds_df, key, num_partitions) as examples:
        penalties = penalty_path(examples, spec.family, training.penalties)
        if not penalties.any():
            # No term is correlated with the label, so every penalty gives an intercept-only model.
            intercept_only = np.append(
                spec.family.intercept(examples), np.zeros(len(spec.terms))
            )
            return dict.fromkeys(
                PENALTY_RULES,
                spec.model(0.0 if len(penalties) else None, intercept_only),
            )
        curve = cross_validate(examples, spec.family, penalties, training.folds)
    step_by_rule = {"min": curve.best_step, "1se": curve.simplest_good_step}
    return {
        rule: spec.model(penalties[step], curve.coefficients[step])
        for rule, step in step_by_rule.items()
    }


@dataclass(frozen=True)
class Prepared:
    """A model's data, prepared for cross-validation and evaluation.

    ``divided`` holds the eligible feature rows with their train/test ``split``. ``dealt`` holds the train
    rows with their fold assignments, in ``tasks`` partitions that are reused for fitting.
    """

    specification: ModelSpecification
    divided: DataFrame
    dealt: DataFrame
    key: Sequence[str]
    tasks: int

    @classmethod
    def of(
        cls,
        spec: ModelSpecification,
        divided: DataFrame,
        train_df: DataFrame,
        key: Sequence[str],
        training: Training,
    ) -> "Prepared":
        """Build the design table from ``train_df`` and assign folds. This is the only shuffle of that table."""
        design_df = spec.columns(train_df, key)
        num_partitions = estimate_block_partitions(train_df)
        return cls(
            spec,
            divided,
            deal_folds(design_df, key, training.folds, training.seed, num_partitions),
            key,
            num_partitions,
        )

    def fit(self, training: Training) -> dict[str, FittedModel]:
        """Cross-validate and return the model selected by each penalty rule."""
        return fit_by_penalty_rule(
            self.specification, self.dealt, self.key, training, self.tasks
        )

    def measure(self, model: FittedModel) -> TrainingResult:
        """Score all rows and attach the test-set metrics to the model."""
        linear_expr = linear_predictor(model.weights)
        if model.model_name == "response":
            label_col = "will_donate"
            pred_col = "prob"
            pred_expr = probability(linear_expr)
            loss_fn = response_losses
        else:
            label_col = "final_amount"
            pred_col = "predicted_amount"
            pred_expr = f"exp({linear_expr})"
            loss_fn = amount_losses
        predictions_df = self.divided.selectExpr(
            "contact_id", label_col, "split", f"{pred_expr} AS {pred_col}"
        )
        metrics = (
            predictions_df.filter("split = 'test'")
            .agg(*named_columns(test_rows="count(*)", **loss_fn(label_col, pred_col)))
            .first()
        )
        return TrainingResult(replace(model, holdout=metrics.asDict()), predictions_df)


def balance_classes(rows: DataFrame, training: Training) -> DataFrame:
    """Add synthetic minority-class rows to labelled feature rows. The result is keyed by ``BALANCED_KEY``."""
    return oversample(
        rows,
        "contact_id",
        "will_donate",
        SIMILARITY_COLUMNS,
        neighbours=training.neighbours,
        copies=training.synthetic_copies,
        seed=training.seed,
        slack=training.neighbour_slack,
    )


def get_response_strata(features_df: DataFrame, training: Training) -> Strata:
    """Stratify the response model's eligible rows by class, requiring ``MIN_ROWS_PER_CLASS`` rows in each."""
    eligible_df = filter_response_examples(
        features_df, response_specification(training).terms
    )
    strata = Strata.of(eligible_df, "will_donate", training.response_share)
    minority_count = strata.smallest if strata.count > 1 else 0
    if minority_count < MIN_ROWS_PER_CLASS:
        raise TooFewRowsError(
            f"the response model needs {MIN_ROWS_PER_CLASS} rows in each class, found {minority_count}"
        )
    return strata


def split_for_response(features_df: DataFrame, training: Training) -> DataFrame:
    """Return the response model's eligible rows with a train/test ``split``. ``features_df`` should be materialised."""
    return get_response_strata(features_df, training).stored_split(
        "contact_id", training.seed
    )


def prepare_response(divided: DataFrame, training: Training) -> Prepared:
    """Oversample the train rows from ``split_for_response`` and assign them to folds.

    Oversampling happens before cross-validation and is not corrected for afterwards, so minority-class
    probabilities are biased upwards: one synthetic copy doubles the odds.
    """
    balanced_df = balance_classes(divided.filter("split = 'train'"), training)
    return Prepared.of(
        response_specification(training), divided, balanced_df, BALANCED_KEY, training
    )


def prepare_amount(features_df: DataFrame, training: Training) -> Prepared:
    """Split the amount model's eligible donors into train and test sets, and assign the train rows to folds."""
    spec = amount_specification(training)
    key = ["contact_id"]
    donors_df = filter_amount_examples(features_df, spec.terms)
    donors_df = donors_df.select(
        *key, "final_amount", *get_required_features(spec.terms)
    )
    strata = Strata.of(donors_df, "final_amount", training.amount_share)
    if strata.size < MIN_DONORS:
        raise TooFewRowsError(
            f"the amount model needs {MIN_DONORS} donors, found {strata.size}"
        )
    split_df = strata.stored_split(*key, training.seed)
    return Prepared.of(
        spec, split_df, split_df.filter("split = 'train'"), key, training
    )


def fit_response(rows: DataFrame, training: Training) -> FittedModel:
    """Train the response model on all of the given eligible rows, without a holdout set."""
    return prepare_response(rows.selectExpr("*", "'train' AS split"), training).fit(
        training
    )[training.response_rule]


def train_response_on(divided: DataFrame, training: Training) -> TrainingResult:
    """Train the response model on the train rows from ``split_for_response`` and evaluate it on the test rows."""
    prepared = prepare_response(divided, training)
    return prepared.measure(prepared.fit(training)[training.response_rule])


def train_response(features_df: DataFrame, training: Training) -> TrainingResult:
    """Train and evaluate the response model. ``features_df`` is read several times, so it should be materialised."""
    return train_response_on(split_for_response(features_df, training), training)


def train_amount(features_df: DataFrame, training: Training) -> TrainingResult:
    """Train and evaluate the amount model. ``features_df`` is read several times, so it should be materialised.

    The model predicts the log amount, so in euros it estimates the geometric mean, which is below the arithmetic mean.
    """
    prepared = prepare_amount(features_df, training)
    return prepared.measure(prepared.fit(training)[training.amount_rule])


def train_both(features_df: DataFrame, training: Training) -> list[FittedModel]:
    """Train the response and amount models concurrently and return them in that order."""
    jobs = [
        lambda: train_response(features_df, training),
        lambda: train_amount(features_df, training),
    ]
    return [result.model for result in run_concurrently(features_df.sparkSession, jobs)]


def to_scorecard(response_model: FittedModel, amount_model: FittedModel) -> Scorecard:
    """Combine the fitted response and amount models into a scorecard."""
    return Scorecard("trained", response_model.weights, amount_model.weights)
