"""A factorization machine (Rendle, 2010) for binary text classification.

The logit is the sum of a bias, a weight for each term present, and the inner product of the latent
factors of each pair of those terms. These interactions let a pair be predictive even when neither
term is on its own. Factor dimensions alternate in sign (Blondel et al., 2016). Otherwise an insult
could not interact with a group mention unless insults, or groups, also interacted among themselves.

L1 and group lasso penalties keep most terms at exactly zero, so the many benign words in a long
text do not accumulate into a false positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

from stationwx.llm.ragged import RaggedArray

# Thresholds for a common term (document frequency) and a long text (term count).
_COMMON = 100
_LONG = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    Attributes:
        rank: Number of latent factors per term. With 0 the model is linear.
        penalty: L1 penalty on term weights, relative to the log-loss summed over all examples.
        excuse_penalty: Penalty multiplier for negative weights, so that padding a text with benign
            words does not evade detection.
        factor_penalty: Group lasso penalty on the L2 norm of a rare term's factors.
    """

    rank: int = 4
    max_steps: int = 3000
    max_passes: int = 200
    batch_size: int = 256
    rate: float = 1.0
    factor_rate: float = 0.1
    penalty: float = 1.0
    excuse_penalty: float = 2.0
    factor_penalty: float = 3.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model indexed by term ID: term ``t`` has ``weights[t]`` and the vector ``factors[:, t]``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @property
    def signs(self) -> np.ndarray:
        return (-1.0) ** np.arange(len(self.factors))

    def probabilities(self, terms: RaggedArray) -> np.ndarray:
        """Return the positive-class probability for each row of distinct terms."""
        return self._forward(terms)[0]

    def gradient(
        self,
        terms: RaggedArray,
        labels: np.ndarray,
        sample_weight: np.ndarray | float = 1,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gradients of the summed log-loss with respect to bias, weights and factors.

        ``sample_weight`` applies only to the factor gradient.
        """
        probabilities, sums = self._forward(terms)
        errors = probabilities - labels
        vocab_size = len(self.weights)
        weight_grad = np.bincount(
            terms.values, np.repeat(errors, terms.lengths), vocab_size
        )
        weighted_errors = np.repeat(errors * sample_weight, terms.lengths)
        factor_grad = -self.factors * np.bincount(
            terms.values, weighted_errors, vocab_size
        )
        for grad, total in zip(factor_grad, sums):
            grad += np.bincount(
                terms.values,
                weighted_errors * np.repeat(total, terms.lengths),
                vocab_size,
            )
        return errors.sum(), weight_grad, self.signs[:, None] * factor_grad

    def _forward(self, terms: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and per-row factor sums.

        Pairwise interactions are computed in linear time as ``(sum(v) ** 2 - sum(v ** 2)) / 2``.
        """
        signs = self.signs[:, None]
        linear = self.weights - 0.5 * (signs * np.square(self.factors)).sum(axis=0)
        sums = [terms.sums(factor[terms.values]) for factor in self.factors]
        sums = np.reshape(sums, (len(signs), len(terms)))
        quadratic = 0.5 * (signs * np.square(sums)).sum(axis=0)
        logits = self.bias + terms.sums(linear[terms.values]) + quadratic
        return 0.5 + 0.5 * np.tanh(0.5 * logits), sums


def fit_factorization_machine(
    terms: RaggedArray,
    labels: np.ndarray,
    vocab_size: int,
    config: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a model on rows of term IDs below ``vocab_size``. Training is deterministic."""
    rng = np.random.default_rng(config.seed)
    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    prior_logit = np.log(prior / (1 - prior))
    pos_counts, neg_counts = (
        np.bincount(
            terms.take(np.flatnonzero(labels == label)).values, minlength=vocab_size
        )
        for label in (1, 0)
    )
    # Adaptive lasso (Zou, 2006): terms specific to the positive class get a lower penalty, so a
    # rare slur is preferred to a common word that happens to co-occur with it.
    log_odds_ratio = (
        np.log((pos_counts + prior) / (neg_counts + 1 - prior)) - prior_logit
    )
    weight_penalties = config.penalty / np.square(np.maximum(log_odds_ratio / 2, 0.5))
    # Frequent terms have more chance co-occurrences, so their factors get a higher penalty.
    factor_penalties = config.factor_penalty * np.sqrt(
        1 + (pos_counts + neg_counts) / _COMMON
    )

    bias = _FTRLOptimizer(np.full((1, 1), prior_logit), config.rate)
    weights = _FTRLOptimizer(np.zeros((1, vocab_size)), config.rate)
    factors = _FTRLOptimizer(
        rng.normal(0, 0.02, (config.rank, vocab_size)), config.factor_rate
    )

    def build_model() -> FactorizationMachine:
        return FactorizationMachine(
            bias.values.item(), weights.values[0], factors.values
        )

    steps_per_epoch = -(-len(labels) // config.batch_size)
    n_steps = min(config.max_steps, config.max_passes * steps_per_epoch)
    for step, rows in enumerate(
        islice(_iter_minibatches(len(labels), steps_per_epoch, rng), n_steps), 1
    ):
        batch = terms.take(rows)
        epochs = step / steps_per_epoch
        # Downweight long texts: they contain so many pairs that each carries little signal.
        sample_weight = _LONG / np.maximum(batch.lengths, _LONG)
        bias_grad, weight_grad, factor_grad = build_model().gradient(
            batch, labels[rows], sample_weight
        )
        bias.follow(np.full((1, 1), bias_grad), 0)
        penalty_scale = np.where(weights.pull[0] < 0, config.excuse_penalty, 1)
        weights.follow(weight_grad[None], epochs * weight_penalties * penalty_scale)
        # Warm up the penalty: once all factors are zero, their gradients vanish and they stay zero.
        factors.follow(
            factor_grad, epochs * factor_penalties * min(1, 2 * step / n_steps)
        )
    return build_model()


def _iter_minibatches(
    n_samples: int, steps_per_epoch: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(rng.permutation(n_samples), steps_per_epoch)


class _FTRLOptimizer:
    """Column-wise follow-the-regularised-leader (FTRL) optimizer (McMahan et al., 2013)."""

    def __init__(self, values: np.ndarray, learning_rate: float):
        self.values = values
        self.pull = values / learning_rate
        self._rate = learning_rate
        self._stiffness = np.full(values.shape[1], 1 / learning_rate)

    def follow(self, grads: np.ndarray, penalties: np.ndarray | float) -> None:
        """Apply one update. A column stays zero while its accumulator norm is below its penalty."""
        inverse_rate = np.sqrt(
            self._stiffness**2 + np.square(grads / self._rate).sum(axis=0)
        )
        self.pull += (inverse_rate - self._stiffness) * self.values - grads
        norm, self._stiffness = np.sqrt(np.square(self.pull).sum(axis=0)), inverse_rate
        self.values = self.pull * (
            np.maximum(norm - penalties, 0) / (inverse_rate * norm + 1e-12)
        )
