"""A small ridge regression per zone and month, as a local alternative to the global tree model."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from curbcast.columns import SERIES_KEYS, ZONE_HOUR_KEYS
from curbcast.exceptions import SettingError
from curbcast.operators.features import drop_warmup, add_lag_features
from curbcast.operators.splits import get_last_feature_hours, split_last_days

# Single-letter aliases, so that column ``uv`` can hold the centred sum of products of ``u`` and ``v``.
_REGRESSION_TERMS = {"u": "lag_1", "v": "lag_2", "w": "lag_24", "y": "pickups"}


def autoregression_forecast(pickups: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Forecast the holdout as ``a + b*lag_1 + c*lag_2 + d*lag_24``, fitted on each zone's training rows.

    The fit minimises squared error plus ``penalty * (b*b + c*c + d*d)``. Centring removes the
    unpenalised intercept and leaves a positive definite 3-by-3 system, which is solved by Gaussian
    elimination in the same pass that computes the lags. Zones without training rows are omitted.
    """
    if penalty <= 0:
        raise SettingError(
            "the penalty must be positive, or the solution may not be unique"
        )
    features = drop_warmup(
        add_lag_features(pickups.selectExpr(*ZONE_HOUR_KEYS, "pickups"), (1, 2, 24))
    )
    split_df = split_last_days(features, hours=get_last_feature_hours(pickups))

    zone_window = f"OVER (PARTITION BY {', '.join(SERIES_KEYS)})"
    scatter_exprs = [
        f"count(y) {zone_window} * covar_pop({a}, {b}) {zone_window} + {float(penalty if a == b else 0)}D AS {a}{b}"
        for a, b in combinations_with_replacement(_REGRESSION_TERMS, 2)
        if a != "y"
    ]
    mean_exprs = [
        f"avg({term}) {zone_window} AS mean_{term}" for term in _REGRESSION_TERMS
    ]
    eliminate_u_exprs = [
        f"{a}{b} - u{a} * u{b} / uu AS {a}{b}_u"
        for a, b in ("vv", "vw", "vy", "ww", "wy")
    ]
    return (
        split_df.selectExpr(
            "*",
            *(
                f"if(is_test, NULL, {column}) AS {term}"
                for term, column in _REGRESSION_TERMS.items()
            ),
        )
        .selectExpr("*", *scatter_exprs, *mean_exprs)
        .filter("is_test AND mean_y IS NOT NULL")
        .selectExpr("*", *eliminate_u_exprs)
        .selectExpr(
            "*", "(wy_u - vw_u * vy_u / vv_u) / (ww_u - vw_u * vw_u / vv_u) AS d"
        )
        .selectExpr("*", "(vy_u - vw_u * d) / vv_u AS c")
        .selectExpr("*", "(uy - uv * c - uw * d) / uu AS b")
        .selectExpr("*", "mean_y - b * mean_u - c * mean_v - d * mean_w AS a")
        .selectExpr(
            *ZONE_HOUR_KEYS, "pickups", "a + b * lag_1 + c * lag_2 + d * lag_24 AS pred"
        )
    )
