"""Unoptimized pandas and NumPy reference implementations of computations SQL cannot express."""

import numpy as np
import pandas as pd

from panelspark.credit import (
    BALANCE_COLUMNS,
    KEYS,
    MEASURE_COLUMNS,
    TRANSACTION_COLUMNS,
)


def roc_area(labels, scores) -> float:
    """Compute ROC AUC from the Mann-Whitney U statistic, using average ranks for ties."""
    positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    u_statistic = ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2
    return u_statistic / (positive.sum() * (~positive).sum())


def log_loss(labels, scores) -> float:
    return -np.log(np.clip(np.where(labels == 1, scores, 1 - scores), 1e-7, 1)).mean()


def ks_distance(first, second) -> float:
    """Compute the two-sample Kolmogorov-Smirnov statistic."""
    points = np.concatenate([first, second])
    cdf_a, cdf_b = (
        np.searchsorted(np.sort(x), points, "right") / len(x) for x in (first, second)
    )
    return np.abs(cdf_a - cdf_b).max()


def sigmoid(log_odds):
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logistic_fit(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by damped Newton steps; return intercept and slopes."""
    design = np.column_stack([np.ones(len(targets)), features])
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        fitted = sigmoid(design @ coefficients)
        hessian = (design.T * weights * fitted * (1 - fitted)) @ design
        coefficients += (
            np.linalg.solve(hessian, design.T @ (weights * (targets - fitted))) / 2
        )
    return coefficients


def isotonic_levels(scores, labels) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression and return the distinct scores with their fitted values."""
    grouped = (
        pd.Series(np.asarray(labels, float))
        .groupby(np.asarray(scores))
        .agg(["sum", "size"])
    )
    blocks = []
    for total, size in grouped.itertuples(index=False):
        block = np.array([total, size, 1])
        while blocks and blocks[-1][0] / blocks[-1][1] >= block[0] / block[1]:
            block = block + blocks.pop()
        blocks.append(block)
    levels = [total / size for total, size, width in blocks for _ in range(int(width))]
    return grouped.index.to_numpy(), np.array(levels)


def platt_curve(train: pd.DataFrame, scores: np.ndarray) -> np.ndarray:
    if train["score"].nunique() < 2:
        return np.full(len(scores), np.nan)
    positives = (train["label"] == 1).sum()
    negatives = (train["label"] == 0).sum()
    targets = np.where(
        train["label"] == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    intercept, slope = logistic_fit(
        train["score"].to_numpy(), targets, np.ones(len(train))
    )
    return sigmoid(intercept + slope * scores)


def isotonic_curve(train: pd.DataFrame, scores: np.ndarray) -> np.ndarray:
    if train.empty:
        return np.full(len(scores), np.nan)
    return np.interp(scores, *isotonic_levels(train["score"], train["label"]))


def loess_value(x: np.ndarray, y: np.ndarray, x0: float) -> float | None:
    """Evaluate a quadratic LOESS fit (span 0.75) at ``x0``, or return None if it is undefined."""
    distance = np.abs(x - x0)
    radius = np.sort(distance)[max(int(0.75 * len(x)) - 1, 0)]
    in_window = distance < radius
    weight = (1 - (distance[in_window] / radius) ** 3) ** 3
    if len(set(x[in_window][weight > 0.001])) < 3:
        return None
    return np.polyfit(x[in_window] - x0, y[in_window], 2, w=np.sqrt(weight))[-1]


def kernel_density(
    values: np.ndarray, grid: np.ndarray, bandwidth: float
) -> np.ndarray:
    kernel_means = [
        np.exp(-(((point - values) / bandwidth) ** 2) / 2).mean() for point in grid
    ]
    return np.array(kernel_means) / (bandwidth * np.sqrt(2 * np.pi))


def shape_distance(series, centroid) -> float:
    norms = np.linalg.norm(series) * np.linalg.norm(centroid)
    return 1 - np.correlate(series, centroid, "full").max() / norms if norms else 1.0


def _impute_grades_from_donors(df: pd.DataFrame, train_mask: pd.Series) -> None:
    graded = df[train_mask & df["crg"].notna()].groupby("client_nr")
    donors = graded[["volume_debit_trx", "crg"]].median().dropna().sort_index()
    for client, rows in df.groupby("client_nr"):
        if (
            rows["crg"].isna().all()
            and rows["volume_debit_trx"].notna().any()
            and len(donors)
        ):
            median_volume = np.round(rows["volume_debit_trx"].median(), 9)
            distances = (
                (donors["volume_debit_trx"].round(9) - median_volume).abs().round(9)
            )
            df.loc[df["client_nr"] == client, "crg"] = donors["crg"][distances.idxmin()]


def feature_table(panel: pd.DataFrame, test_start: int | None) -> pd.DataFrame:
    """Build the 261-column feature table.

    If ``test_start`` is None, missing values are backfilled. Otherwise there is no look-ahead,
    and preprocessing statistics are fitted only on the months before ``test_start``.
    """
    df = panel.sort_values(KEYS, ignore_index=True).astype(float)
    train_mask = df["yearmonth"] < (test_start or np.inf)

    def get_lags(name: str, lags) -> pd.DataFrame:
        return pd.concat(
            [df.groupby("client_nr")[name].shift(lag) for lag in lags], axis=1
        )

    def append_and_impute(features: dict) -> pd.DataFrame:
        values = pd.concat([df.iloc[:, 4:], pd.DataFrame(features)], axis=1)
        if test_start is None:
            values = values.groupby(df["client_nr"]).bfill()
        medians = values[train_mask].median().fillna(0)
        return pd.concat([df.iloc[:, :4], values.fillna(medians)], axis=1)

    for name in TRANSACTION_COLUMNS[:4]:
        df[name] = np.log1p(df[name].where(df[name] > -1))
    for name in ("volume_debit_trx", "volume_credit_trx", "max_balance"):
        df[name] = df[name].clip(upper=df[name][train_mask].quantile(0.99))
    _impute_grades_from_donors(df, train_mask)

    divisors = df.replace(0, np.nan)
    features = {
        "transaction_balance_ratio": df["total_nr_trx"] / divisors["max_balance"],
        "debit_credit_ratio": df["nr_debit_trx"] / divisors["nr_credit_trx"],
    }
    for name in BALANCE_COLUMNS:
        features[f"{name}_negative_flag"] = (df[name] < 0) * 1
        features[f"{name}_abs"] = np.log1p(df[name].abs())
    features |= {f"crg_{name}": df["crg"] * df[name] for name in TRANSACTION_COLUMNS}
    edges = np.unique(df["crg"][train_mask].quantile(np.arange(6) / 5).round(9))[1:-1]
    bins = np.minimum(np.searchsorted(edges, df["crg"]), 3)
    for bin_index, label in enumerate(["low", "medium_low", "medium_high", "high"]):
        features[f"crg_binned_{label}"] = ((bins == bin_index) & df["crg"].notna()) * 1
    for name in MEASURE_COLUMNS:
        recent = get_lags(name, range(3))
        features[f"{name}_rolling_mean_3"] = recent.mean(axis=1)
        features[f"{name}_rolling_std_3"] = recent.std(axis=1)
        features[f"{name}_rolling_sum_3"] = recent.sum(axis=1, min_count=1)
    features["recency_6_months"] = get_lags("credit_application", range(1, 7)).max(
        axis=1
    )
    counts = get_lags("nr_credit_applications", range(1, 7))
    features["nr_applications_6_months"] = counts.sum(axis=1, min_count=1)
    df = append_and_impute(features)

    features = {}
    for name in MEASURE_COLUMNS:
        lagged = get_lags(name, range(1, 7))
        features |= {
            f"{name}_lag_{lag}": lagged.iloc[:, lag - 1] for lag in range(1, 7)
        }
        for window in range(2, 7):
            for stat in ("min", "max", "mean", "std"):
                features[f"{name}_{stat}_last_{window}"] = lagged.iloc[:, :window].agg(
                    stat, axis=1
                )
    return append_and_impute(features)


def crossed_logit(design, labels, groupings) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic model with two crossed random effects; return coefficients and standard errors.

    Maximizes the Laplace-approximated likelihood by Newton's method with finite differences.
    """
    u_idx, v_idx = (
        np.unique(grouping, return_inverse=True)[1] for grouping in groupings
    )
    u = np.zeros(u_idx.max() + 1)
    v = np.zeros(v_idx.max() + 1)

    def log_likelihood(params: np.ndarray) -> float:
        """The last two ``params`` are standard deviations that scale standard normal effects."""
        fixed, (s, t) = (design * params[:-2]).sum(axis=1), params[-2:]
        for _ in range(50):
            log_odds = fixed + s * u[u_idx] + t * v[v_idx]
            fitted = sigmoid(log_odds)
            weights = np.zeros((len(u), len(v)))
            weights[u_idx, v_idx] = fitted * (1 - fitted)
            hess_uu = 1 + s * s * weights.sum(axis=1)
            hess_uv = s * t * weights
            schur = np.diag(1 + t * t * weights.sum(axis=0))
            schur -= np.einsum("ij,ik->jk", hess_uv, hess_uv / hess_uu[:, None])
            grad_u = s * np.bincount(u_idx, labels - fitted) - u
            grad_v = t * np.bincount(v_idx, labels - fitted) - v
            step_v = np.linalg.solve(
                schur, grad_v - (hess_uv.T * grad_u / hess_uu).sum(axis=1)
            )
            step_u = (grad_u - (hess_uv * step_v).sum(axis=1)) / hess_uu
            u[:], v[:] = u + step_u.clip(-1, 1), v + step_v.clip(-1, 1)
            if np.abs(step_u).max() < 1e-9:
                break
        data_term = (labels * log_odds - np.logaddexp(0, log_odds)).sum()
        return (
            data_term
            - (u @ u + v @ v + np.log(hess_uu).sum() + np.linalg.slogdet(schur)[1]) / 2
        )

    params, eps = np.array([-3.5, *np.zeros(design.shape[1] - 1), 1.0, 0.2]), 0.002
    deltas = eps * np.eye(len(params))
    for _ in range(12):
        center = log_likelihood(params)
        plus, minus = (
            np.array([log_likelihood(params + s * d) for d in deltas]) for s in (1, -1)
        )
        second_diffs = np.diag(plus + minus - 2 * center)
        for a, b in zip(*np.triu_indices(len(params), 1)):
            plus_ab = log_likelihood(params + deltas[a] + deltas[b])
            second_diffs[a, b] = second_diffs[b, a] = (
                plus_ab - plus[a] - plus[b] + center
            )
        eigenvalues, eigenvectors = np.linalg.eigh(second_diffs / eps**2)
        covariance = eigenvectors / np.abs(eigenvalues) @ eigenvectors.T
        step = covariance @ (plus - minus) / (2 * eps)
        params += step / max(1, 2 * np.abs(step).max())
        if np.abs(step).max() < 0.01:
            return params[:-2], np.sqrt(np.diag(covariance))[:-2]
    raise ArithmeticError("the likelihood has no top nearby")
