"""Linear and logistic regression models, fitted with Spark ML and scored as native column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.quoting import array_literal

# A light ridge penalty shrinks the coefficients of rare categories towards zero and keeps unseen ones at exactly zero.
SOLVER_OPTIONS = {
    "regParam": 1e-4,
    "standardization": False,
    "tol": 1e-4,
    "weightCol": "weight",
}


@dataclass(frozen=True)
class AdditiveModel:
    """A linear model with an intercept, an effect per categorical level and a slope per numeric feature.

    It holds only lists of numbers, so it can be stored as JSON, and it scores batches and streams without a UDF.
    A categorical feature is a zero-based index unless it has an entry in ``levels``, the ids seen in training.
    """

    intercept: float
    effects: Mapping[str, Sequence[float]]
    slopes: Mapping[str, float]
    levels: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the linear predictor. Feature columns must have the same names as in training."""
        indices = {name: F.col(name) for name in self.effects} | _encode_categories(
            self.levels
        )
        effects = (
            array_literal(list(coefs), "array<double>")[indices[name]]
            for name, coefs in self.effects.items()
        )
        return sum(
            [*effects, *(F.col(name) * slope for name, slope in self.slopes.items())],
            F.lit(self.intercept),
        )


def fit_additive(
    df: DataFrame,
    category_sizes: Mapping[str, int | None],
    numeric_cols: Sequence[str],
    logistic: bool = False,
) -> AdditiveModel:
    """Fit a regression that predicts ``label``, weighting rows by ``weight``.

    A categorical column with a given size holds indices in ``[0, size)``. One without a size holds arbitrary ids:
    each id in the training data gets its own coefficient, as does null, while unseen ids have no effect.
    """
    level_aggs = [
        F.sort_array(F.collect_set(name)).alias(name)
        for name, size in category_sizes.items()
        if size is None
    ]
    levels = df.agg(*level_aggs).first().asDict() if level_aggs else {}
    df = df.withColumns(_encode_categories(levels))
    category_sizes = {
        name: size or len(levels[name]) + 2 for name, size in category_sizes.items()
    }
    onehot_cols = [f"{name}_indicators" for name in category_sizes]
    # Declaring sizes in the metadata avoids a scan and keeps the fit binary even if all labels are identical.
    for name, size in {**category_sizes, **({"label": 2} if logistic else {})}.items():
        df = df.withMetadata(name, {"ml_attr": {"type": "nominal", "num_vals": size}})
    if category_sizes:
        df = (
            OneHotEncoder(
                inputCols=list(category_sizes), outputCols=onehot_cols, dropLast=False
            )
            .fit(df)
            .transform(df)
        )
    assembled_df = VectorAssembler(
        inputCols=[*onehot_cols, *numeric_cols], outputCol="features"
    ).transform(df)

    model = (LogisticRegression if logistic else LinearRegression)(
        **SOLVER_OPTIONS
    ).fit(assembled_df)
    coefficients = iter(model.coefficients.toArray().tolist())
    effects = {
        name: list(islice(coefficients, size)) for name, size in category_sizes.items()
    }
    return AdditiveModel(
        model.intercept,
        effects,
        dict(zip(numeric_cols, coefficients, strict=True)),
        levels,
    )


def _encode_categories(levels: Mapping[str, Sequence[int]]) -> dict[str, Column]:
    """Encode each id as its one-based index in ``levels``. Unseen ids map to 0 and null to the last index plus one."""
    return {
        name: F.coalesce(
            F.array_position(array_literal(list(ids), "array<bigint>"), F.col(name)),
            F.lit(len(ids) + 1),
        )
        for name, ids in levels.items()
    }
