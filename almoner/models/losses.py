"""SQL aggregate expressions for model evaluation metrics, keyed by metric name."""


def response_losses(gave: str, prob: str) -> dict[str, str]:
    """Return expressions for the Brier score, and for the mean probability and response rate that reveal bias."""
    return {
        "brier": f"avg(pow({gave} - {prob}, 2))",
        "mean_prob": f"avg({prob})",
        "response_rate": f"avg({gave})",
    }


def amount_losses(actual: str, predicted: str) -> dict[str, str]:
    """Return mean squared error expressions for a positive amount, on the log scale and in euros.

    ``mse_mixed_scale`` compares the log of the actual amount with the prediction in euros. It has no
    meaningful unit and exists only for comparison with older reports that use it.
    """
    return {
        "mse_log": f"avg(pow(ln({actual}) - ln({predicted}), 2))",
        "mse_amount": f"avg(pow({actual} - {predicted}, 2))",
        "mse_mixed_scale": f"avg(pow(ln({actual}) - {predicted}, 2))",
    }
