"""Binary logistic regression on high-cardinality categorical features.

Each category, such as one monitor among millions, is target-encoded as the difference between its log-odds and the
global log-odds. A logistic regression then fits one coefficient per encoded feature. The trained model is a table
of effects that is joined to the input rows, so it never has to fit on a single machine.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitebeacon.operators.skew import skew_aware_join
from sitebeacon.sources.warehouse import Table, Warehouse
from sitebeacon.sources.workspace import discard, materialize, materialize_measured

# Pseudo-count of samples at the base rate, which shrinks rare categories towards the global mean.
_PRIOR_CASES = 20
_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class RiskModel:
    """Models a row's log-odds as `intercept` plus the `effects` of its feature values. Unseen values contribute 0."""

    features: Sequence[str]
    intercept: float
    effects: DataFrame

    @classmethod
    def train(
        cls, df: DataFrame, features: Sequence[str], label_col: str
    ) -> "RiskModel":
        """Fit a model to the boolean `label_col`. If either class is missing, the model predicts a constant risk."""
        df, metrics = materialize_measured(
            df.select(*features, label_col),
            cases="count(*)",
            hits=f"count_if({label_col})",
        )
        base_rate = (metrics["hits"] + 1) / (metrics["cases"] + 2)
        category_counts = materialize(
            _count_outcomes_by_feature(df, features, label_col)
        )

        weights, intercept = [0.0] * len(features), math.log(
            base_rate / (1 - base_rate)
        )
        if 0 < metrics["hits"] < metrics["cases"]:
            estimator = LogisticRegression(
                regParam=0.001, standardization=False, tol=1e-4
            )
            model = estimator.fit(
                _encode_leave_one_out(
                    df, category_counts, features, label_col, base_rate
                )
            )
            weights, intercept = model.coefficients.toArray().tolist(), model.intercept
        discard(df)

        when_clauses = " ".join(
            f"WHEN '{feature}' THEN {weight:e}D"
            for feature, weight in zip(features, weights)
        )
        effect_sql = f"CASE feature {when_clauses} END * {_log_odds_shift_sql('hits', 'cases', base_rate)} AS effect"
        return cls(
            features,
            intercept,
            category_counts.selectExpr("feature", "value", effect_sql),
        )

    @classmethod
    def load(
        cls, warehouse: Warehouse, name: str, features: Sequence[str]
    ) -> "RiskModel":
        """Load the model from the table `name`."""
        effects = warehouse.read(_table(name))
        intercept_row = effects.filter(F.col("feature") == _INTERCEPT).first()
        if intercept_row is None:
            raise LookupError(f"{warehouse.root} holds no model {name}")
        return cls(
            features,
            intercept_row.effect,
            effects.filter(F.col("feature") != _INTERCEPT),
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the model to the table `name`, overwriting its contents."""
        intercept_df = warehouse.spark.range(0, 1, 1, 1).select(
            F.lit(_INTERCEPT), F.lit(None), F.lit(self.intercept)
        )
        warehouse.replace(_table(name), self.effects.union(intercept_df))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `risk` column with the predicted probability of the positive class."""
        joined = _with_feature_values(df, self.effects, self.features, "effect")
        log_odds = (
            F.expr(" + ".join(f"coalesce(_{feature}, 0)" for feature in self.features))
            + self.intercept
        )
        return joined.select(
            *df.columns, F.round(1 / (1 + F.exp(-log_odds)), 6).alias("risk")
        )


def _table(name: str) -> Table:
    return Table(name, "feature string, value string, effect double")


def _count_outcomes_by_feature(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    stack_args = ", ".join(f"'{feature}', string({feature})" for feature in features)
    return (
        df.selectExpr(
            f"stack({len(features)}, {stack_args}) AS (feature, value)", label_col
        )
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("cases"), F.count_if(label_col).alias("hits"))
    )


def _encode_leave_one_out(
    df: DataFrame,
    category_counts: DataFrame,
    features: Sequence[str],
    label_col: str,
    base_rate: float,
) -> DataFrame:
    """Build training vectors using leave-one-out target encoding, so a row's own label does not leak into them."""
    joined = _with_feature_values(df, category_counts, features, "struct(hits, cases)")
    shifts = [
        _log_odds_shift_sql(
            f"_{c}.hits - int({label_col})", f"_{c}.cases - 1", base_rate
        )
        for c in features
    ]
    vector = array_to_vector(
        F.expr(f"array({', '.join(f'coalesce({shift}, 0)' for shift in shifts)})")
    )
    return joined.select(
        vector.alias("features"), F.expr(f"double({label_col}) AS label")
    )


def _with_feature_values(
    df: DataFrame, lookup: DataFrame, features: Sequence[str], expression: str
) -> DataFrame:
    """Left-join `lookup` on each feature's value, adding `expression` from the matching row as `_<feature>`."""
    for feature in features:
        mapping = lookup.filter(f"feature = '{feature}'").selectExpr(
            "value AS _value", f"{expression} AS _{feature}"
        )
        df = skew_aware_join(
            df.selectExpr("*", f"string({feature}) AS _value"),
            mapping,
            ["_value"],
            "left",
        )
        df = df.drop("_value")
    return df


def _log_odds_shift_sql(positives: str, total: str, base_rate: float) -> str:
    prior_positives = _PRIOR_CASES * base_rate
    prior_negatives = _PRIOR_CASES * (1 - base_rate)
    return f"(log1p(({positives}) / {prior_positives:e}D) - log1p(({total} - ({positives})) / {prior_negatives:e}D))"
