"""Jobs that explain the forest's predictions.

If ``model_dir`` is provided, jobs load the saved forest instead of fitting a new one.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from staycurve.catalog import job
from staycurve.forest.explanation import feature_contributions, partial_dependence
from staycurve.forest.settings import DEFAULT_FOREST, ForestSettings
from staycurve.plans.inputs import Inputs
from staycurve.runtime import repartition_to_cores
from staycurve.schemas import KEY
from staycurve.settings import AS_OF, HORIZON_DAYS


@job
def churn_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    forest: ForestSettings = DEFAULT_FOREST,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute feature contributions to each restaurant's predicted survival at day 210."""
    inputs = Inputs(spark, data_dir, as_of)
    model = inputs.model(model_dir, forest)
    features_df = repartition_to_cores(inputs.features, KEY)
    contributions = feature_contributions(model, features_df, HORIZON_DAYS)
    return contributions.withColumnRenamed("survival", f"survival_{HORIZON_DAYS}")


@job
def feature_effect_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    forest: ForestSettings = DEFAULT_FOREST,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute the partial dependence of survival at day 210 on each feature, at its deciles."""
    inputs = Inputs(spark, data_dir, as_of)
    model = inputs.model(model_dir, forest)
    training_df = repartition_to_cores(inputs.training_rows, KEY)
    return partial_dependence(model, training_df, HORIZON_DAYS)
