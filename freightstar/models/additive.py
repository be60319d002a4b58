"""A generalised linear model over categorical features, trained on pre-aggregated data.

The count and mean label are sufficient statistics for rows with identical features. A single
aggregation therefore reduces the training data, and the cost of a solver iteration is independent
of the original row count. Every observed value gets a coefficient, regardless of cardinality. A
ridge penalty shrinks the coefficients of rare values toward 0, and unseen values contribute 0.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
)

from freightstar.functions import as_column
from freightstar.functions.numbers import INT_MAX
from freightstar.sources.scratch import materialize

# Each feature is a combination of columns, with one coefficient per distinct value.
Features = Mapping[str, Sequence[Column | str]]

# Shrink each coefficient as if it had this many additional rows with the mean label.
_REGULARIZATION = 10

# The solver stops once its last 20 iterations improve by less than this fraction of initial loss.
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. Predicts ``constant`` for every row if the training data has no signal."""

    features: Features
    pipeline: PipelineModel | None
    constant: float

    @classmethod
    def fit(
        cls, df: DataFrame, features: Features, label: Column, family: str, prior: float
    ) -> "AdditiveModel":
        """Fit a ``gaussian`` or ``binomial`` model. ``prior`` is predicted if there are no rows."""
        aggregated = materialize(
            df.groupBy(_terms(features).alias("_terms")).agg(
                count("*").alias("weight"), avg(label).alias("label")
            )
        )
        row_count, min_label, max_label = aggregated.agg(
            F.sum("weight"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            return cls(features, None, prior if min_label is None else min_label)
        if family == "binomial":
            aggregated = _split_weights_by_label(aggregated)
            regression = LogisticRegression()
        else:
            regression = LinearRegression()
        regression.setParams(
            weightCol="weight",
            regParam=_REGULARIZATION / row_count,
            standardization=False,
            tol=_TOLERANCE,
        )
        encoder = CountVectorizer(
            inputCol="_terms", outputCol="features", vocabSize=INT_MAX
        )
        return cls(
            features, Pipeline(stages=[encoder, regression]).fit(aggregated), prior
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, which is never null."""
        if self.pipeline is None:
            return df.withColumn(output_col, lit(float(self.constant)))
        scored = self.pipeline.transform(df.withColumn("_terms", _terms(self.features)))
        is_classifier = "probability" in scored.columns
        prediction = (
            vector_to_array("probability")[1] if is_classifier else col("prediction")
        )
        return scored.select(*df.columns, prediction.alias(output_col))


def _split_weights_by_label(aggregated: DataFrame) -> DataFrame:
    """Split each group into weighted rows for labels 0 and 1, dropping zero-weight rows."""
    outcome = explode(lit([0.0, 1.0])).alias("outcome")
    weight = col("weight") * (1 - F.abs(col("outcome") - col("label")))
    exploded = aggregated.select("*", outcome).filter(weight > 0)
    return exploded.withColumns({"weight": weight, "label": col("outcome")})


def _terms(features: Features) -> Column:
    def build_term(name: str, columns: Sequence[Column | str]) -> Column:
        values = (
            coalesce(as_column(column).cast("string"), lit("?")) for column in columns
        )
        return concat_ws("|", lit(name), *values)

    return array(*(build_term(name, columns) for name, columns in features.items()))
