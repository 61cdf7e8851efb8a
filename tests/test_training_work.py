"""Training shuffles rows once and skips unused Hessians, without changing random sampling or fitted models."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest

from almoner import Training
from almoner.models import newton
from almoner.models.examples import load_examples
from almoner.models.families import LassoLogistic
from almoner.models.training import (
    SIMILARITY_COLUMNS,
    prepare_response,
    split_for_response,
)
from almoner.models.validation import cross_validate, penalty_path
from almoner.operators.ranking import (
    assign_random_positions,
    repartition_in_random_order,
)
from tests.support import assert_same_rows, sigmoid


def test_training_input_has_one_shuffle_and_no_intermediate_checkpoint(spark, capsys):
    feature_exprs = [
        f"double(id % 7) AS {name}"
        for name in SIMILARITY_COLUMNS
        if name != "will_donate"
    ]
    features_df = spark.range(2000).selectExpr(
        "id AS contact_id", "1 AS calibration", "id % 2 AS will_donate", *feature_exprs
    )
    config = Training(synthetic_copies=0)
    prepared = prepare_response(split_for_response(features_df, config), config)
    dataframe_cls = type(features_df)
    with mock.patch.object(
        dataframe_cls, "persist", autospec=True, side_effect=InterruptedError
    ) as mock_persist:
        with pytest.raises(InterruptedError):
            prepared.fit(config)
    mock_persist.call_args.args[0].explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Range (0, 2000" in plan


@pytest.mark.parametrize("size, tasks", [(3000, 1), (3000, 7), (4, 30), (0, 2)])
def test_random_positions_do_not_depend_on_partition_count(spark, size, tasks):
    df = spark.range(size).selectExpr("nullif(id div 2, 1) AS key")
    expected_df = assign_random_positions(df, [], ["key"], 1, "order")
    assert_same_rows(
        repartition_in_random_order(df, ["key"], 1, "order", tasks), expected_df
    )


def test_converging_refits_skip_hessian_without_changing_losses(spark, monkeypatch):
    rng = np.random.default_rng(0)
    terms = pd.DataFrame(rng.normal(size=(30_000, 4)), columns=list("abcd"))
    labels = rng.random(len(terms)) < sigmoid(terms.to_numpy() @ [1, -1, 0.5, 0])
    design = terms.assign(
        id=terms.index, fold=terms.index % 10 + 1, label=labels.astype(float)
    )
    with load_examples(
        spark.createDataFrame(design), ["id"], "label", list(terms)
    ) as examples:

        def run_cross_validation() -> tuple[np.ndarray, int]:
            with mock.patch.object(
                examples.blocks, "aggregate", wraps=examples.blocks.aggregate
            ) as mock_aggregate:
                curve = cross_validate(
                    examples,
                    LassoLogistic(),
                    penalty_path(examples, LassoLogistic(), 20),
                    10,
                )
            scans = [call.args[0] for call in mock_aggregate.call_args_list]
            return curve.fold_losses, sum(
                len(scan.points) for scan in scans if scan.with_curvature
            )

        losses, hessian_count = run_cross_validation()
        monkeypatch.setattr(newton, "LAST_STEP_TOLERANCES", 0)
        eager_losses, eager_hessian_count = run_cross_validation()
    np.testing.assert_allclose(losses, eager_losses, rtol=1e-12)
    assert hessian_count < eager_hessian_count * 0.7
