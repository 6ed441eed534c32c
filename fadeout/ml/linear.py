"""Linear churn classifiers, fitted by regularised logistic regression.

Logistic models are fitted by Newton's method. With 24 coefficients the Hessian is tiny, so one pass
over the data can aggregate the loss, gradient and Hessian of every hyperparameter candidate, and
all of them converge in about ten passes. A quasi-Newton fit takes over a hundred passes per
candidate, and over a thousand with a weak L1 penalty on these highly correlated features.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadeout.functions.text import double
from fadeout.ml.training import TrainingSet
from fadeout.schema import MODEL_FEATURES
from fadeout.session import register_module_by_value

register_module_by_value(__name__)

TERMS = (*MODEL_FEATURES, "intercept")
MAX_PASSES = 100
MAX_SIGN_CHANGES = 20
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A linear model of churn log-odds. ``objective`` is the minimised training objective."""

    weights: list[float]
    intercept: float
    objective: float | None = None

    def log_odds(self) -> Column:
        weights = f"array({', '.join(map(double, self.weights))})"
        terms = f"zip_with(inputs, {weights}, (x, weight) -> x * weight)"
        return F.expr(
            f"aggregate({terms}, {double(self.intercept)}, (sum, term) -> sum + term)"
        )

    def with_score(self, df: DataFrame, name: str = "score") -> DataFrame:
        return df.withColumn(name, 1 / (1 + F.exp(-self.log_odds())))

    def save(self, spark: SparkSession, path: str) -> dict:
        return asdict(self)

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict) -> "LinearModel":
        return cls(**metadata)


@dataclass(frozen=True)
class Logistic:
    """Minimises the penalty plus ``c`` times the summed log loss; the intercept is not penalised.

    The penalty 'l1' is the sum of the absolute weights, and 'l2' half the sum of their squares.
    """

    penalty: str
    c: float

    def __post_init__(self):
        if self.penalty not in ("l1", "l2") or self.c <= 0:
            raise ValueError(
                f"expected the penalty 'l1' or 'l2' and a positive c, not {self}"
            )

    @staticmethod
    def fit_all(
        training_set: TrainingSet, learners: Sequence["Logistic"]
    ) -> list[LinearModel]:
        states = [_NewtonState(learner, training_set.log_odds) for learner in learners]
        active = states
        for _ in range(MAX_PASSES):
            sums = _loss_derivatives(
                training_set.rows, np.array([state.trial for state in active])
            )
            active = [
                state for state, row in zip(active, sums) if not state.advance(row)
            ]
            if not active:
                return [state.model() for state in states]
        unconverged = [state.learner for state in active]
        raise ArithmeticError(f"no convergence in {MAX_PASSES} passes: {unconverged}")


class _NewtonState:
    """Newton solver state for one candidate: the best point so far and the next trial point."""

    def __init__(self, learner: Logistic, log_odds: float):
        penalty_mask = np.append(np.ones(len(MODEL_FEATURES)), 0.0)
        self.learner = learner
        self.lasso = penalty_mask * (learner.penalty == "l1")
        self.ridge = penalty_mask * (learner.penalty == "l2")
        self.best = self.trial = (1 - penalty_mask) * log_odds
        self.objective = math.inf

    def advance(self, sums: np.ndarray) -> bool:
        """Take a step using the trial point's loss and derivatives; return True if converged."""
        (loss,), gradient, hessian = np.split(
            self.learner.c * sums, [1, 1 + len(TERMS)]
        )
        objective = loss + self.lasso @ abs(self.trial) + self.ridge @ self.trial**2 / 2
        if objective > self.objective:
            self.trial = (self.trial + self.best) / 2
            return False

        point = self.trial
        gradient = gradient + self.ridge * point
        hessian = hessian.reshape(len(TERMS), -1)
        # The slight damping keeps constant and duplicated inputs from making the system singular.
        hessian = hessian + np.diag(self.ridge + 1e-11 * hessian.trace())
        trial = minimise_quadratic(
            hessian, hessian @ point - gradient, self.lasso, point
        )
        step = trial - point
        gain = self.lasso @ (abs(point) - abs(trial)) - step @ (
            gradient + hessian @ step / 2
        )

        converged = gain <= TOLERANCE * objective
        self.best, self.objective = (
            (trial, objective - gain) if converged else (point, objective)
        )
        self.trial = trial
        return converged

    def model(self) -> LinearModel:
        *weights, intercept = (self.best + 0.0).tolist()
        return LinearModel(weights, intercept, float(self.objective))


def minimise_quadratic(
    hessian: np.ndarray,
    linear_term: np.ndarray,
    l1_penalty: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Return the ``w`` minimising ``w @ hessian @ w / 2 - linear_term @ w + l1_penalty @ abs(w)``.

    Uses an active-set method: with the signs of the weights fixed, this is a linear system. A
    weight leaves the active set when the step to that solution takes it through zero, and enters
    when the magnitude of its gradient exceeds its penalty.
    """
    weights, signs = start.copy(), np.sign(start)
    for _ in range(MAX_SIGN_CHANGES * len(start)):
        active = (signs != 0) | (l1_penalty == 0)
        target = np.zeros_like(weights)
        target[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (linear_term - l1_penalty * signs)[active]
        )
        (zero_crossings,) = np.nonzero((l1_penalty > 0) & (target * signs < 0))
        if zero_crossings.size:
            step_sizes = weights[zero_crossings] / (weights - target)[zero_crossings]
            weights += step_sizes.min() * (target - weights)
            drop_index = zero_crossings[step_sizes.argmin()]
            weights[drop_index] = signs[drop_index] = 0
            continue
        weights = target
        neg_gradient = linear_term - hessian @ weights
        violations = np.where(active, 0, abs(neg_gradient) - l1_penalty * (1 + 1e-9))
        if violations.max() <= 0:
            return weights
        signs[violations.argmax()] = np.sign(neg_gradient[violations.argmax()])
    raise ArithmeticError("no convergence: the signs of the weights keep changing")


def _loss_derivatives(df: DataFrame, points: np.ndarray) -> np.ndarray:
    """Return one row per point with the summed log loss, gradient and flattened Hessian."""
    partial_sums_df = df.select("inputs", "label").mapInArrow(
        partial(_partition_derivatives, points), "cell bigint, value double"
    )
    sums = partial_sums_df.groupBy("cell").sum("value").toArrow().sort_by("cell")
    return sums.column(1).to_numpy().reshape(len(points), -1)


def _partition_derivatives(
    points: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_terms = points.shape[1]
    sums = np.zeros((len(points), 1 + num_terms + num_terms**2))
    for batch in batches:
        inputs = batch["inputs"].flatten().to_numpy().reshape(len(batch), num_terms - 1)
        design_matrix = np.column_stack([inputs, np.ones(len(batch))])
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for row, log_odds in zip(sums, points @ design_matrix.T):
            probs = (1 + np.tanh(log_odds / 2)) / 2
            weighted = design_matrix * np.sqrt(probs * (1 - probs))[:, None]
            row[0] += np.logaddexp(0, np.where(labels, -log_odds, log_odds)).sum()
            row[1 : 1 + num_terms] += (probs - labels) @ design_matrix
            row[1 + num_terms :] += (weighted.T @ weighted).ravel()
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})
