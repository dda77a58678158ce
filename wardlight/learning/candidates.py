"""The five candidate classifiers and their hyperparameters."""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Protocol

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from wardlight.functions.literals import literal
from wardlight.learning.boosting import BoostedTrees, boost
from wardlight.learning.histogram_trees import Boosting
from wardlight.sources.files import Folder

SEED = 42

_boosting = partial(Boosting, n_trees=100, learning_rate=0.1, row_share=0.8, seed=SEED)
LEAFWISE_PARAMS = _boosting(
    most_leaves=31, most_depth=30, feature_share=0.9, patience=10
)
DEPTHWISE_PARAMS = _boosting(most_leaves=64, most_depth=6, feature_share=0.8)


class FittedClassifier(Protocol):
    """A fitted classifier that scores feature vectors."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the predicted probability ``proba_1`` from the ``vector`` column."""

    def save(self, directory: Folder) -> None:
        """Save the classifier to a directory."""


@dataclass(frozen=True)
class Candidate:
    """A candidate model type. ``fit`` takes a materialised DataFrame with ``row_no``, ``vector`` and ``readmitted``."""

    name: str
    model_type: str
    fit: Callable[[DataFrame], FittedClassifier]
    load: Callable[[Folder], FittedClassifier]


def _fit_with_spark_ml(estimator: Estimator, train: DataFrame) -> Model:
    return estimator.fit(
        train.select(array_to_vector("vector"), "readmitted").toDF("features", "label")
    )


@dataclass(frozen=True)
class RegressionTrees:
    """A Spark ML regression tree or forest, fitted on the 0/1 label.

    On a binary label, variance selects the same splits as Gini impurity, and each leaf predicts its
    readmission rate. Spark's classification trees merge leaves with the same majority class, which would
    lose most of the ranking information for a rare outcome.
    """

    model: Model

    def predict(self, df: DataFrame) -> DataFrame:
        predictions = self.model.transform(
            df.withColumn("features", array_to_vector("vector"))
        )
        return predictions.selectExpr(*df.columns, "prediction AS proba_1")

    def save(self, directory: Folder) -> None:
        self.model.save(f"{directory.path}/trees")

    @classmethod
    def load(cls, model_class: type, directory: Folder) -> "RegressionTrees":
        return cls(model_class.load(f"{directory.path}/trees"))


def _fit_random_forest(train: DataFrame) -> RegressionTrees:
    forest = RandomForestRegressor(
        numTrees=50,
        maxDepth=10,
        minInstancesPerNode=5,
        featureSubsetStrategy="sqrt",
        seed=SEED,
    )
    # Cache node IDs to avoid traversing every tree from the root at each level. Depth 10 needs no checkpointing.
    forest.setParams(cacheNodeIds=True, checkpointInterval=-1)
    return RegressionTrees(_fit_with_spark_ml(forest, train))


def _fit_decision_tree(train: DataFrame) -> RegressionTrees:
    tree = DecisionTreeRegressor(maxDepth=8, minInstancesPerNode=10, seed=SEED)
    return RegressionTrees(_fit_with_spark_ml(tree, train))


@dataclass(frozen=True)
class Logistic:
    """A logistic regression model, stored as plain coefficients so that scoring uses Spark SQL code generation."""

    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(cls, train: DataFrame, inverse_penalty: float = 1.0) -> "Logistic":
        """Minimise the total log loss plus an L2 penalty of half the squared weights of the standardised features.

        The penalty is rescaled because Spark averages the loss and standardises by the sample standard deviation.
        """
        n, n_positive, n_features = train.selectExpr(
            "count(*)", "sum(readmitted)", "max(size(vector))"
        ).first()
        if not n:
            raise ValueError("there are no rows to train on")
        if not n_features:
            return cls([], math.log(n_positive / (n - n_positive)))
        penalty = (n - 1) / (inverse_penalty * n * n)
        estimator = LogisticRegression(
            family="binomial", maxIter=500, regParam=penalty, tol=1e-15
        )
        model = _fit_with_spark_ml(estimator, train)
        return cls(model.coefficients.toArray().tolist(), model.intercept)

    def predict(self, df: DataFrame) -> DataFrame:
        terms = (
            f"{literal(weight)} * vector[{index}]"
            for index, weight in enumerate(self.weights)
        )
        log_odds = " + ".join((literal(self.intercept), *terms))
        return df.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS proba_1")

    def save(self, directory: Folder) -> None:
        directory.write_text("weights.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, directory: Folder) -> "Logistic":
        return cls(**json.loads(directory.read_text("weights.json")))


_load_forest = partial(RegressionTrees.load, RandomForestRegressionModel)
_load_tree = partial(RegressionTrees.load, DecisionTreeRegressionModel)

CANDIDATES = {
    candidate.name: candidate
    for candidate in (
        Candidate("random_forest", "RandomForest", _fit_random_forest, _load_forest),
        Candidate(
            "leafwise_boosting",
            "LeafwiseBoosting",
            partial(boost, LEAFWISE_PARAMS),
            BoostedTrees.load,
        ),
        Candidate(
            "depthwise_boosting",
            "DepthwiseBoosting",
            partial(boost, DEPTHWISE_PARAMS),
            BoostedTrees.load,
        ),
        Candidate(
            "logistic_regression", "LogisticRegression", Logistic.fit, Logistic.load
        ),
        Candidate("decision_tree", "DecisionTree", _fit_decision_tree, _load_tree),
    )
}
