"""Configuration for appeals and model training."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date

# Terms of the response model, which predicts whether a contact donates.
RESPONSE_TERMS = (
    "log1p_conversion_rate",
    "conversion_rate",
    "log1p_years_since_latest_donation",
    "log1p_years_since_first_donation_ever",
    "may_june_conversion",
    "log1p_time_todonate_ratio",
    "consistency",
    "log1p_consistency",
    "average_do_amount",
    "num_solicitations",
    "avg_summer_donations",
    "avg_overall_amount",
    "max_summer_donation",
    "num_donations",
    "num_summer_donations",
    "max_do_donation",
    "is_female",
    "is_male",
    "is_couple",
    "is_gender_unkown",
    "pa_doner",
    "max_overall_donation",
    "donated_june16",
    "donated_june17",
)

# Terms of the amount model, which predicts how much a donor gives.
AMOUNT_TERMS = (
    "log1p_max_do_donation",
    "log1p_average_do_amount",
    "log1p_max_overall_donation",
    "log1p_avg_overall_amount",
    "log1p_max_summer_donation",
    "log1p_avg_summer_donations",
)

# "min" selects the penalty with the lowest cross-validation error; "1se" the largest within one standard error of it.
PENALTY_RULES = ("min", "1se")


@dataclass(frozen=True)
class Appeal:
    """Configuration for the appeal being planned.

    Attributes:
        as_of: Date of the targeting decision. Recency is measured from this date.
        cost: Cost per solicitation, in euros.
        month: Calendar month in which the appeal is sent each year.
        season_months: Months that make up the appeal's season, in any year.
        window_months: Months in which the historical response rate is measured.
        window_years: Lookback period for ``window_months``, in years up to the ``as_of`` year.
        response_days: Attribution window: days after a solicitation in which a gift counts as a response.
    """

    as_of: date = date(2018, 6, 25)
    cost: float = 2.0
    month: int = 6
    season_months: tuple[int, ...] = (5, 6, 7, 8)
    window_months: tuple[int, ...] = (5, 6)
    window_years: int = 4
    response_days: int = 60

    def __post_init__(self) -> None:
        if self.cost <= 0:
            raise ValueError("the cost of a solicitation must be positive")
        object.__setattr__(self, "cost", float(self.cost))

    def years_earlier(self, years: int) -> date:
        """Return the as-of date shifted back by ``years``, clamping 29 February to the 28th in non-leap years."""
        year = self.as_of.year - years
        month = self.as_of.month
        return date(year, month, min(self.as_of.day, monthrange(year, month)[1]))


@dataclass(frozen=True)
class Training:
    """Training configuration for the response and amount models.

    Attributes:
        seed: Seed for all random sampling. The same seed reproduces the same results.
        response_share: Fraction of calibration contacts used to train the response model.
        amount_share: Fraction of donors used to train the amount model.
        neighbours: Number of nearest neighbours to sample from when oversampling.
        synthetic_copies: Synthetic rows per minority-class row; 0 disables oversampling.
        neighbour_slack: Neighbour search tolerance: 0 is exact; ``s`` allows ``1 + s`` times the distance.
        folds: Number of cross-validation folds.
        penalties: Number of regularisation penalties to try for each model.
        amount_alpha: Elastic net mixing parameter of the amount model: the lasso fraction, with the rest ridge.
        response_terms: Response model terms: feature names, optionally prefixed with ``log1p_``.
        amount_terms: Amount model terms.
        response_rule: Penalty selection rule for the response model: 'min' or '1se'.
        amount_rule: Penalty selection rule for the amount model: 'min' or '1se'.
    """

    seed: int = 0
    response_share: float = 0.8
    amount_share: float = 0.7
    neighbours: int = 5
    synthetic_copies: int = 1
    neighbour_slack: float = 0.0
    folds: int = 10
    penalties: int = 100
    amount_alpha: float = 0.6
    response_terms: tuple[str, ...] = RESPONSE_TERMS
    amount_terms: tuple[str, ...] = AMOUNT_TERMS
    response_rule: str = "1se"
    amount_rule: str = "min"

    def __post_init__(self) -> None:
        if not all(
            0 < fraction <= 1
            for fraction in (self.response_share, self.amount_share, self.amount_alpha)
        ):
            raise ValueError(
                "training shares and amount_alpha must lie above 0 and at most at 1"
            )
        if self.folds < 2 or self.penalties < 2:
            raise ValueError(
                "cross-validation needs at least two folds and two penalties"
            )
        if self.neighbours < 1 or self.synthetic_copies < 0 or self.neighbour_slack < 0:
            raise ValueError(
                "oversampling needs a neighbour, and no negative copies or slack"
            )
        if not {self.response_rule, self.amount_rule} <= set(PENALTY_RULES):
            raise ValueError(f"a penalty rule is one of {PENALTY_RULES}")


DEFAULT_APPEAL = Appeal()
DEFAULT_TRAINING = Training()
