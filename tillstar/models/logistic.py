"""Logistic regression with a prior as its offset, returned as a SQL scoring expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from tillstar.functions.literals import literal
from tillstar.sources.tables import create_df_from_records

# Regularization strength: the number of pseudo-observations shrinking each coefficient toward zero.
PRIOR_EXAMPLES = 64


def fit_logistic_regression(
    train_df: DataFrame,
    prior: str,
    features: Sequence[str],
    label: str,
    weight: str = "1",
) -> str:
    """Return SQL for the probability of ``label``: the ``prior`` adjusted by numeric ``features``.

    All arguments except ``train_df`` are SQL expressions. A row may represent ``weight``
    observations, with their positive rate as its label. The result moves smoothly from the prior
    with no training data toward unregularized logistic regression with a large training set.
    """
    terms = ["1D", *(f"double({feature})" for feature in features)]
    clipped_prior = f"least(greatest({prior}, 1E-12), 1 - 1E-12)"
    log_odds = f"(ln({clipped_prior}) - log1p(-{clipped_prior}))"
    observations_df = train_df.selectExpr(
        f"array({', '.join(terms)})", log_odds, f"double({label})", f"double({weight})"
    )
    # Each pseudo-observation is one-hot with label 0.5, which shrinks that coefficient toward zero.
    pseudo_observations_df = create_df_from_records(
        train_df.sparkSession,
        "terms array<double>, offset double, label double, weight double",
        (
            dict(
                terms=[int(i == term_index) for i in range(len(terms))],
                offset=0,
                label=0.5,
            )
            | dict(weight=PRIOR_EXAMPLES)
            for term_index in range(len(terms))
        ),
    )
    model = GeneralizedLinearRegression(
        family="binomial",
        fitIntercept=False,
        offsetCol="offset",
        weightCol="weight",
        tol=1e-4,
    ).fit(
        pseudo_observations_df.union(observations_df).withColumn(
            "features", array_to_vector("terms")
        )
    )
    weighted_terms = [
        f"{literal(coefficient)} * {term}"
        for coefficient, term in zip(model.coefficients.toArray(), terms, strict=True)
    ]
    return f"1 / (1 + exp(-({log_odds} + {' + '.join(weighted_terms)})))"
