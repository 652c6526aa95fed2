"""Train and evaluate models with a time-based holdout split, and save them for scoring new readings."""

import datetime
import logging
from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from sunledger.sources.filesystem import Location
from sunledger.sources.tables import write_table
from sunledger.workspace import checkpoint_to_shared_folder

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = datetime.date(2020, 1, 1)


class Evaluation(NamedTuple):
    """Predictions and evaluation metrics for the holdout period."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def feature_vector(expressions: list[str]) -> Column:
    """Assemble SQL expressions into an MLlib vector. None of them may evaluate to null."""
    return array_to_vector(
        expr(f"array({', '.join(f'double({term})' for term in expressions)})")
    )


def root_mean_squared_errors(predictions_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row with the RMSE of each column against ``actual``."""
    rmse_exprs = (
        f"sqrt(avg(pow({name} - actual, 2))) AS {name}_rmse" for name in columns
    )
    return predictions_df.selectExpr("count(*) AS n_rows", *rmse_exprs)


class SupervisedModel(ABC):
    """Base class for supervised models of the feed. Subclasses define how to build examples, fit and predict."""

    name: str
    model_type: type[Model]

    @abstractmethod
    def cases(self, feed_df: DataFrame) -> DataFrame:
        """Build examples with ``obs_date``, the model's inputs and a ``label`` that is null if unknown."""

    @abstractmethod
    def features(self) -> Column:
        """Return the feature vector expression for an example."""

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return the estimator to fit on ``features`` and ``label``."""

    @abstractmethod
    def predict(self, examples_df: DataFrame, model: Model | None) -> DataFrame:
        """Add predictions to examples that have ``features``. ``model`` is None if the training set was empty."""

    @abstractmethod
    def compare(self, predictions_df: DataFrame, train_df: DataFrame) -> DataFrame:
        """Return the output rows for the holdout period, pairing each prediction with its reference values."""

    @abstractmethod
    def measure(self, comparison_df: DataFrame) -> DataFrame:
        """Return one row of evaluation metrics."""

    def train(
        self,
        feed_df: DataFrame,
        folder: str,
        holdout_start: datetime.date = HOLDOUT_START_DATE,
    ) -> Evaluation:
        """Fit on dates before ``holdout_start``, and write ``model``, holdout ``predictions`` and ``metrics``."""
        Location(feed_df.sparkSession, folder).require_absent()
        examples_df = checkpoint_to_shared_folder(
            self.cases(feed_df).filter("label IS NOT NULL")
        ).withColumn("features", self.features())
        is_train = col("obs_date") < lit(holdout_start)
        train_df = examples_df.filter(is_train)

        model = None
        if train_df.isEmpty():
            log.warning("%s: nothing to learn from before %s", self.name, holdout_start)
        else:
            self.estimator().fit(train_df).save(f"{folder}/model")
            # Reload the model: a newly fitted one references its session, which cannot always be serialized for tasks.
            model = self.model_type.load(f"{folder}/model")

        comparison_df = self.compare(
            self.predict(examples_df.filter(~is_train), model), train_df
        )
        predictions_df = write_table(comparison_df, f"{folder}/predictions")
        metrics = (
            write_table(self.measure(predictions_df), f"{folder}/metrics")
            .first()
            .asDict()
        )
        log.info("%s from %s on: %s", self.name, holdout_start, metrics)
        return Evaluation(predictions_df, metrics)

    def score(self, feed_df: DataFrame, folder: str) -> DataFrame:
        """Score new readings, labelled or not, with the model that ``train`` saved in ``folder``."""
        examples_df = self.cases(feed_df).withColumn("features", self.features())
        return self.predict(examples_df, self.model_type.load(f"{folder}/model")).drop(
            "features", "label"
        )
