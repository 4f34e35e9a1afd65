"""Input readers shared by the query modules."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from wearily.catalog import DEFAULT_OPTIONS, FeatureOptions
from wearily.models.spec import ModelInputs, get_required_features
from wearily.operators.daily import History
from wearily.sources.tables import Feeds


def read_history(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[ModelInputs],
    options: FeatureOptions = DEFAULT_OPTIONS,
) -> History:
    """Read the feed history from ``data_dir``, limited to the features that ``models`` require."""
    return History.of(
        Feeds.read(spark, data_dir), get_required_features(models), options
    )
