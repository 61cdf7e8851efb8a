"""The feature table: two labels and 22 features for each contact in the appeal's cohort."""

from pyspark.sql import DataFrame

from almoner.config import DEFAULT_APPEAL, Appeal
from almoner.features.summaries import summarise_payments, summarise_solicitations
from almoner.functions.codes import salutation_from_prefix
from almoner.functions.columns import flag
from almoner.functions.dates import years_since
from almoner.functions.numbers import coalesce_zero, safe_divide


def _build_feature_exprs(appeal: Appeal) -> dict[str, str]:
    """Map each feature to a SQL expression over the summary columns and salutation. Undefined values default to 0."""
    recency = years_since("last_gift_date", appeal.as_of)
    tenure = years_since("first_gift_date", appeal.as_of)
    years_per_gift = f"try_divide({tenure} - {recency}, gift_amounts)"
    return {
        "years_since_latest_donation": coalesce_zero(recency),
        "years_since_first_donation_ever": coalesce_zero(tenure),
        "average_do_amount": safe_divide("gift_cents", "100 * gift_amounts"),
        "num_donations": coalesce_zero("gift_amounts"),
        "num_solicitations": coalesce_zero("solicitations"),
        "conversion_rate": safe_divide("gift_amounts", "solicitations"),
        "pa_doner": flag("deduction_cents > 0"),
        "time_todonate_ratio": safe_divide(recency, years_per_gift),
        "consistency": coalesce_zero(years_per_gift),
        "max_do_donation": coalesce_zero("largest_gift"),
        "max_overall_donation": coalesce_zero("largest_payment"),
        "avg_overall_amount": safe_divide("payment_cents", "100 * payment_amounts"),
        "max_summer_donation": coalesce_zero("largest_in_season"),
        "avg_summer_donations": safe_divide("season_cents", "100 * season_amounts"),
        "num_summer_donations": coalesce_zero("season_payments"),
        "may_june_conversion": safe_divide("window_payments", "window_solicitations"),
        "is_female": flag("salutation = 'female'"),
        "is_male": flag("salutation = 'male'"),
        "is_gender_unkown": flag("salutation = 'unknown'"),
        "is_couple": flag("salutation = 'couple'"),
        "donated_june16": coalesce_zero("gave_two_years_before"),
        "donated_june17": coalesce_zero("gave_year_before"),
    }


# Persisted scorecards reference features by these names, so their spelling must not change.
FEATURES = tuple(_build_feature_exprs(DEFAULT_APPEAL))
# Features that cannot be derived from payments alone.
BACKGROUND_FEATURES = frozenset(
    "num_solicitations conversion_rate may_june_conversion is_female is_male is_gender_unkown is_couple".split()
)
LABELS = ("final_amount", "will_donate")
MEMBER_COLUMNS = ("contact_id", "calibration", *LABELS)


def feature_columns(appeal: Appeal, *names: str) -> list[str]:
    """Return select expressions that derive the named features from the summary columns."""
    feature_exprs = _build_feature_exprs(appeal)
    return [f"{feature_exprs[name]} AS {name}" for name in names]


def label_cohort(cohort: DataFrame) -> DataFrame:
    """Convert the cohort's outcomes to label columns. A null outcome is treated as no gift."""
    return cohort.selectExpr(
        "contact_id",
        "calibration",
        f"{coalesce_zero('amount')} AS final_amount",
        f"{coalesce_zero('donation')} AS will_donate",
    )


def with_salutation(members: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add a ``salutation`` column, which is null for members without a contact record."""
    salutations = contacts.selectExpr(
        "id AS contact_id", f"{salutation_from_prefix('prefix_id')} AS salutation"
    )
    return members.join(salutations, "contact_id", "left")


def build_member_backgrounds(
    cohort: DataFrame, actions: DataFrame, contacts: DataFrame, appeal: Appeal
) -> DataFrame:
    """Build the non-payment inputs for each member: labels, salutation and solicitation summary."""
    members = with_salutation(label_cohort(cohort), contacts)
    return members.join(summarise_solicitations(actions, appeal), "contact_id", "left")


def build_member_summaries(
    cohort: DataFrame,
    acts: DataFrame,
    actions: DataFrame,
    contacts: DataFrame,
    appeal: Appeal,
) -> DataFrame:
    """Join each member's non-payment inputs to their payment summary.

    Each table is scanned once, and the fact tables are aggregated to one row per contact before any join.
    """
    backgrounds = build_member_backgrounds(cohort, actions, contacts, appeal)
    return backgrounds.join(summarise_payments(acts, appeal), "contact_id", "left")


def derive_features(summaries: DataFrame, appeal: Appeal) -> DataFrame:
    """Derive the feature table from member summaries."""
    return summaries.selectExpr(*MEMBER_COLUMNS, *feature_columns(appeal, *FEATURES))


def build_features(
    cohort: DataFrame,
    acts: DataFrame,
    actions: DataFrame,
    contacts: DataFrame,
    appeal: Appeal = DEFAULT_APPEAL,
) -> DataFrame:
    """Build the feature table with one row per cohort row, including contacts with no history."""
    return derive_features(
        build_member_summaries(cohort, acts, actions, contacts, appeal), appeal
    )


def build_payment_features(
    cohort: DataFrame, acts: DataFrame, appeal: Appeal, *names: str
) -> DataFrame:
    """Build a feature table with only the named features, which must depend on payments alone."""
    summaries = label_cohort(cohort).join(
        summarise_payments(acts, appeal), "contact_id", "left"
    )
    return summaries.selectExpr(*MEMBER_COLUMNS, *feature_columns(appeal, *names))
