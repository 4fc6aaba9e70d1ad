"""Predict a positive amount from a row's other columns in order to impute missing values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.operators.skew import join_salted, salt_count
from rowferry.session import materialize

# L2 penalty: shrinks each coefficient towards zero as if this many extra rows showed no effect.
_RIDGE = 0.2
# Log-space residual at which a row's weight halves in each reweighting pass. Residuals are relative
# to the median in the first pass and to the first fit in the second.
_OUTLIER_SCALES = (2.0, 0.2)
# Convergence tolerance: stop when a step lowers the log-space mean squared error by less than this.
_MIN_IMPROVEMENT = 1e-5


class NoTrainingDataError(ValueError):
    """Raised when no training row has a positive amount."""


@dataclass(frozen=True)
class Accuracy:
    """Median absolute errors of the model and the training-median baseline on held-out rows."""

    rows: int
    model: float | None
    baseline: float | None


class AmountModel:
    """A log-linear regression model in which each feature has a multiplicative effect.

    Training rows with identical features are aggregated to their median, and outliers are
    down-weighted, so the model is robust to heavily duplicated rows and data entry errors.
    Coefficients are stored in a DataFrame with one row per term, so there may be any number of
    terms. Neither coefficients nor predictions are collected to the driver.

    Args:
        train_df: Training rows; those without a positive `amount` are ignored.
        categories: Text columns whose whole value is a feature.
        phrases: Text columns in which each word is a feature.
        numbers: Numeric columns. Nulls are imputed with the median, and extremes are clamped.
    """

    def __init__(
        self,
        train_df: DataFrame,
        amount: str,
        *,
        categories: Sequence[str] = (),
        phrases: Sequence[str] = (),
        numbers: Sequence[str] = (),
    ) -> None:
        self._amount = amount
        self._categories = categories
        self._phrases = phrases
        self._numbers = numbers
        valid_df = train_df.filter(F.col(amount) > 0)
        self._baseline = valid_df.agg(F.percentile_approx(amount, 0.5)).first()[0]
        if self._baseline is None:
            raise NoTrainingDataError(f"no training row has a positive {amount}")
        label = F.log(F.percentile_approx(amount, 0.5)).alias("label")
        examples = materialize(valid_df.groupBy(self._cell()).agg(label))
        feature_quantiles = [
            F.percentile_approx(F.col("_cell")[name], [0.01, 0.5, 0.99])
            for name in numbers
        ]
        label_quantiles = F.percentile_approx("label", [0.0, 0.5, 1.0])
        n_examples, self._labels, *self._spans = examples.agg(
            F.count("*"), label_quantiles, *feature_quantiles
        ).first()

        centered_label = (F.col("label") - self._labels[1]).alias("excess")
        row_id = F.monotonically_increasing_id().alias("row")
        indexed = examples.select(row_id, centered_label, "_cell")
        entries = indexed.select(
            "row", "excess", F.posexplode(self._terms()).alias("place", "of")
        )
        design_matrix = materialize(entries.select("row", "excess", "place", "of.*"))
        self._effects = design_matrix.select(
            "term", F.lit(0.0).alias("effect")
        ).distinct()
        n_salts = salt_count(design_matrix, "term")
        for scale in _OUTLIER_SCALES:
            self._effects = _fit_reweighted_ridge(
                design_matrix,
                n_salts,
                self._effects,
                scale,
                _MIN_IMPROVEMENT * n_examples,
            )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted amount as `output_col`, clamped to the range seen in training."""
        min_label, median_label, max_label = self._labels
        feature_hash = F.sha2(F.to_json("_cell"), 256).alias("_digest")
        keyed = df.select("*", self._cell()).select("*", feature_hash)
        distinct_features = materialize(keyed.select("_digest", "_cell").distinct())
        terms = distinct_features.select("_digest", F.inline(self._terms()))
        log_prediction = median_label + F.sum(F.col("value") * F.col("effect"))
        predictions = materialize(
            join_salted(terms, self._effects, "term", salt_count(terms, "term"))
            .groupBy("_digest")
            .agg(F.exp(_clamp(log_prediction, min_label, max_label)).alias(output_col))
        )
        n_salts = salt_count(keyed, "_digest")
        scored = join_salted(keyed.drop("_cell"), predictions, "_digest", n_salts)
        return scored.select(*df.columns, output_col)

    def evaluate(self, test_df: DataFrame) -> Accuracy:
        """Compute model and baseline errors on the rows of `test_df` with a positive amount."""
        amount = F.col(self._amount)
        scored = self.predict(test_df.filter(amount > 0), "_predicted")
        predictions = F.col("_predicted"), F.lit(float(self._baseline))
        errors = (
            F.percentile_approx(F.abs(amount - pred), 0.5) for pred in predictions
        )
        return Accuracy(*scored.agg(F.count("*"), *errors).first())

    def _cell(self) -> Column:
        return F.struct(*self._categories, *self._phrases, *self._numbers).alias(
            "_cell"
        )

    def _terms(self) -> Column:
        """Return `term, value` structs for the intercept and each hashed feature of `_cell`."""
        features = F.col("_cell")

        def build_term(
            name: str, text: Column | str = "", value: Column | float = 1.0
        ) -> Column:
            term_hash = F.xxhash64(F.lit(name), F.lit(text))
            return F.struct(term_hash.alias("term"), F.lit(value).alias("value"))

        def normalize_text(name: str) -> Column:
            return F.lower(F.trim(F.coalesce(features[name], F.lit(""))))

        def encode_words(name: str) -> Column:
            unique_words = F.array_distinct(F.split(normalize_text(name), r"\s+"))
            return F.transform(unique_words, lambda word: build_term(name, word))

        def encode_numeric(name: str, quantiles: Sequence[float] | None) -> Column:
            low, median, high = map(float, quantiles or (0, 0, 0))
            clamped = _clamp(F.coalesce(features[name], F.lit(median)), low, high)
            return build_term(name, value=(clamped - median) / (high - low or 1.0))

        category_terms = (
            build_term(name, normalize_text(name)) for name in self._categories
        )
        scalar_terms = F.array(
            build_term(""),
            *category_terms,
            *map(encode_numeric, self._numbers, self._spans),
        )
        return F.concat(scalar_terms, *map(encode_words, self._phrases))


def _fit_reweighted_ridge(
    design_matrix: DataFrame,
    n_salts: Column,
    coefficients: DataFrame,
    scale: float,
    tolerance: float,
) -> DataFrame:
    """Reweight rows by their residuals under `coefficients` and solve the ridge regression.

    Uses the conjugate gradient method, preconditioned by the Hessian diagonal (`stiffness`). Every
    vector is a column of the terms DataFrame, and only scalar sums are collected to the driver.
    `n_salts` is the `salt_count` of the terms in `design_matrix`.
    """
    value = F.col("value")
    weight = F.col("weight")
    error = F.col("error")
    neg_gradient = F.col("pull")
    direction = F.col("direction")
    hessian_diag = F.col("stiffness")
    # Iterations amplify rounding errors, so sum each row's terms in a shuffle-independent order.
    ordered_window = Window.partitionBy("row").orderBy("place")
    row_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def with_dot_product(df: DataFrame, terms: DataFrame, vector_col: str) -> DataFrame:
        joined = join_salted(df, terms.select("term", vector_col), "term", n_salts)
        return joined.withColumn(
            "sum", F.sum(value * F.col(vector_col)).over(row_window)
        )

    weighted = materialize(
        with_dot_product(design_matrix, coefficients, "effect")
        .withColumn("error", F.col("excess") - F.col("sum"))
        .withColumn("weight", 1 / (1 + (error / scale) ** 2))
    )
    terms = weighted.groupBy("term", "effect").agg(
        (F.sum(weight * value * error) - _RIDGE * F.col("effect")).alias("pull"),
        (F.sum(weight * value * value) + _RIDGE).alias("stiffness"),
    )
    terms = terms.withColumn("direction", neg_gradient / hessian_diag)
    entries = weighted.select("row", "place", "term", "value", "weight")
    hessian_product = F.col("response")
    vector_cols = ("effect", "pull", "stiffness", "direction", "response")
    while True:
        terms = materialize(
            with_dot_product(entries, terms, "direction")
            .select("term", (weight * value * F.col("sum")).alias("response"))
            .unionByName(
                terms.withColumn("response", _RIDGE * direction),
                allowMissingColumns=True,
            )
            .groupBy("term")
            .agg(*(F.sum(name).alias(name) for name in vector_cols))
        )
        products = (direction * neg_gradient, direction * hessian_product)
        products += (
            hessian_product * neg_gradient / hessian_diag,
            hessian_product * hessian_product / hessian_diag,
        )
        slope, curvature, cross_term, squared_norm = terms.agg(
            *map(F.sum, products)
        ).first()
        step = slope / curvature if curvature else 0.0
        updates = {
            "effect": F.col("effect") + step * direction,
            "pull": neg_gradient - step * hessian_product,
        }
        terms = terms.withColumns(updates).drop("response")
        if step * slope <= tolerance:
            return terms.select("term", "effect")
        beta = (step * squared_norm - cross_term) / curvature
        terms = terms.withColumn(
            "direction", neg_gradient / hessian_diag + beta * direction
        )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
