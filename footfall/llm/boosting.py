"""Gradient-boosted decision trees, trained in NumPy and evaluated as a single Spark SQL expression."""

from collections.abc import Sequence

import numpy as np

from footfall.llm.calibration import sigmoid

MAX_CUTS_PER_FEATURE = 32
REGULARISATION = 1.0
MIN_GAIN = 0.5


def fit_trees(
    features: np.ndarray,
    feature_names: Sequence[str],
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> list[str]:
    """Fit trees by Newton boosting on log loss.

    Returns one SQL expression per tree over the `feature_names` columns. Their sum is the predicted logit.
    """
    quantiles = np.linspace(0, 1, MAX_CUTS_PER_FEATURE)
    splits = [
        (feature_idx, float(threshold))
        for feature_idx, values in enumerate(features.T if len(features) else [])
        for threshold in np.unique(
            np.quantile(np.unique(values), quantiles, method="lower")
        )[:-1]
    ]
    left_masks = np.array(
        [features[:, feature_idx] <= threshold for feature_idx, threshold in splits],
        bool,
    ).reshape(len(splits), len(labels))
    logits = np.zeros(len(labels))

    def build_subtree(
        row_indices: np.ndarray, grad_hess: np.ndarray, remaining_depth: int
    ) -> str:
        """Fit a subtree to the rows' gradients and Hessians, add its leaf values to their logits, and return its SQL."""
        node_sums = grad_hess[row_indices].sum(axis=0)
        if remaining_depth and splits:
            left_sums = left_masks[:, row_indices] @ grad_hess[row_indices]
            gains = (
                _leaf_score(left_sums)
                + _leaf_score(node_sums - left_sums)
                - _leaf_score(node_sums)
            )
            best_idx = gains.round(6).argmax()
            if gains[best_idx] >= MIN_GAIN:
                (feature_idx, threshold), left_mask = (
                    splits[best_idx],
                    left_masks[best_idx, row_indices],
                )
                branches = [
                    build_subtree(child_indices, grad_hess, remaining_depth - 1)
                    for child_indices in (
                        row_indices[left_mask],
                        row_indices[~left_mask],
                    )
                ]
                return f"IF({feature_names[feature_idx]} <= {threshold!r}D, {branches[0]}, {branches[1]})"
        leaf_value = round(
            float(-learning_rate * node_sums[0] / (node_sums[1] + REGULARISATION)), 4
        )
        logits[row_indices] += leaf_value
        return f"{leaf_value!r}D"

    def compute_grad_hess() -> np.ndarray:
        probabilities = sigmoid(logits)
        return np.column_stack(
            [probabilities - labels, probabilities * (1 - probabilities)]
        )

    return [
        build_subtree(np.arange(len(labels)), compute_grad_hess(), max_depth)
        for _ in range(num_trees)
    ]


def _leaf_score(grad_hess_sums: np.ndarray) -> np.ndarray:
    return grad_hess_sums[..., 0] ** 2 / (grad_hess_sums[..., 1] + REGULARISATION)
