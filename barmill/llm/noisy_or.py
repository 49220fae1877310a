"""Multiple-instance logistic regression: a bag is positive if any of its instances is.

An instance is positive with probability ``sigmoid(bias + sum of its feature weights)``. Instances
are combined by noisy-OR with a small background probability ``leak``, so a bag is positive with
probability ``1 - (1 - leak) * product(1 - p)``. Only bags have labels.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

_LEARNING_RATE = 0.4
_MOMENTUM = 0.8
_SCALE_MEMORY = 0.95


@dataclass(frozen=True)
class Bags:
    """Labelled bags with sparse features: instance ``instances[i]`` has feature ``columns[i]``.

    ``owners`` maps each instance that has features to its bag. ``sizes`` is the instance count per
    bag, including instances without features.
    """

    labels: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    instances: np.ndarray
    columns: np.ndarray


BagStatistic = Callable[[Bags], np.ndarray]


def hazard(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to the hazard ``-log(1 - p)``, which is additive under noisy-OR."""
    return np.logaddexp(0, log_odds)


def probability(total_hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-total_hazard)


def fit(
    summed: Callable[[BagStatistic, int], np.ndarray],
    n_features: int,
    *,
    penalty: float = 0.2,
    n_steps: int = 400,
) -> tuple[np.ndarray, float, float]:
    """Fit with projected Adam and return the non-negative weights, bias and leak log odds.

    ``summed(statistic, size)`` sums a statistic of length ``size`` over all bags, whether local or
    distributed. The L1 ``penalty`` shrinks features that merely co-occur with predictive ones.
    """
    n_positive, n_trials = summed(_count_bags_and_instances, 2)
    base_rate = (n_positive + 0.1) / (n_trials + 1000)
    parameters = np.append(np.zeros(n_features), np.log([base_rate, base_rate]))
    weights = parameters[:-2]
    first_moment = 0.0
    second_moment = 0.0

    for step in range(n_steps):
        gradient = summed(partial(_gradient, parameters), len(parameters))
        gradient[:-2] += penalty

        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = (
            _SCALE_MEMORY * second_moment + (1 - _SCALE_MEMORY) * gradient**2
        )
        parameters -= (
            _LEARNING_RATE
            * (1 - step / n_steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-2]), float(parameters[-1])


def _count_bags_and_instances(bags: Bags) -> np.ndarray:
    """Count the positive bags and the Bernoulli trials (all instances plus one leak per bag)."""
    return np.array([bags.labels.sum(), bags.sizes.sum() + len(bags.labels)])


def _gradient(parameters: np.ndarray, bags: Bags) -> np.ndarray:
    """Compute the negative log-likelihood gradient with respect to the weights, bias and leak."""
    weights, (bias, leak) = parameters[:-2], parameters[-2:]
    n_bags = len(bags.labels)
    n_instances = len(bags.owners)
    n_featureless = bags.sizes - np.bincount(bags.owners, minlength=n_bags)
    hazards = hazard(
        bias + np.bincount(bags.instances, weights[bags.columns], n_instances)
    )
    bag_hazards = (
        np.bincount(bags.owners, hazards, n_bags)
        + n_featureless * hazard(bias)
        + hazard(leak)
    )
    bag_grad = 1 - bags.labels / probability(bag_hazards)
    instance_grad = bag_grad[bags.owners] * probability(hazards)
    weight_grad = np.bincount(bags.columns, instance_grad[bags.instances], len(weights))
    bias_grad = instance_grad.sum() + bag_grad @ n_featureless * probability(
        hazard(bias)
    )
    return np.append(
        weight_grad, [bias_grad, bag_grad.sum() * probability(hazard(leak))]
    )
