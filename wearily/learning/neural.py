"""Train a network with one hidden layer using local gradient descent and model averaging.

In each pass, every shard of examples trains its own copy of the network, and the copies are
averaged (McMahan et al., 2017). This needs only a few passes, whereas one pass per gradient step
would need hundreds. The result depends on the examples and the settings, not on the cluster.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearily.learning.examples import FAS_MIDPOINT
from wearily.learning.passes import sum_over_shards
from wearily.models.network import DenseNetwork, Layer


@dataclass(frozen=True)
class NetworkTrainingOptions:
    """Hyperparameters for network training.

    Attributes:
        shard_rows: Approximate number of examples per shard, regardless of dataset size.
        steps: Minimum gradient steps per shard in each pass, rounded up to whole epochs.
        prior_examples: Divided by the number of examples to get the weight decay, so that
            regularisation is strong on small datasets and weak on large ones.
        error_limit: Huber threshold. Larger errors, e.g. from careless answers, are clipped.
        input_limit: Examples with a scaled input beyond this limit (a spike) are down-weighted
            proportionally.
    """

    hidden_units: int = 16
    passes: int = 4
    step_rows: int = 128
    shard_rows: int = 512
    steps: int = 80
    learning_rate: float = 0.005
    momentum: float = 0.9
    prior_examples: float = 120.0
    error_limit: float = 3.0
    input_limit: float = 6.0
    seed: int = 0


def fit_network(
    examples: DataFrame,
    n_features: int,
    settings: NetworkTrainingOptions = NetworkTrainingOptions(),
) -> DenseNetwork:
    """Fit a network on all examples. With no examples, it predicts the FAS midpoint."""
    n_examples, mean_label = examples.agg(F.count("*"), F.avg("label")).first()
    rng = np.random.default_rng(settings.seed)
    n_hidden = settings.hidden_units
    parameters = [
        rng.normal(0, 0.5 / np.sqrt(n_features), (n_features, n_hidden)),
        np.full(n_hidden, 0.5),
        rng.normal(0, 1 / np.sqrt(n_hidden) if n_examples else 0, n_hidden),
        np.array([mean_label or FAS_MIDPOINT], dtype=float),
    ]
    if n_examples:
        n_shards = ceil(n_examples / settings.shard_rows)
        decay = min(settings.prior_examples / n_examples, 1.0)
        shapes = [parameter.shape for parameter in parameters]
        for pass_index in range(settings.passes):
            rate = settings.learning_rate * (1 - pass_index / settings.passes)
            train_fn = partial(_train_shard, parameters, rate, decay, settings)
            totals = sum_over_shards(examples, n_shards, train_fn, shapes)
            parameters = [total / n_examples for total in totals]
    weights, biases, output_weights, output_bias = parameters
    return DenseNetwork(
        (
            Layer(weights, biases, np.full(n_hidden, True)),
            Layer(output_weights[:, None], output_bias, np.array([False])),
        )
    )


def _train_shard(
    start: list[np.ndarray],
    rate: float,
    decay: float,
    settings: NetworkTrainingOptions,
    inputs: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """Train on one shard and return the updated parameters, weighted by its example count."""
    parameters = [parameter.copy() for parameter in start]
    velocities = [np.zeros_like(parameter) for parameter in start]
    minibatches = np.array_split(
        np.arange(len(labels)), ceil(len(labels) / settings.step_rows)
    )
    for indices in minibatches * ceil(settings.steps / len(minibatches)):
        gradients = _compute_gradients(
            parameters, inputs[indices], labels[indices], decay, settings
        )
        for parameter, velocity, gradient in zip(parameters, velocities, gradients):
            velocity *= settings.momentum
            velocity += gradient
            parameter -= rate * velocity
    return [len(labels) * parameter for parameter in parameters]


def _compute_gradients(
    parameters: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    decay: float,
    settings: NetworkTrainingOptions,
) -> list[np.ndarray]:
    """Compute the gradients of the mean Huber loss with weight decay."""
    weights, biases, output_weights, output_bias = parameters
    hidden = np.maximum(inputs @ weights + biases, 0)
    errors = hidden @ output_weights + output_bias - labels
    sample_weights = settings.input_limit / np.abs(inputs).max(
        axis=1, initial=settings.input_limit
    )
    output_grad = (
        np.clip(errors, -settings.error_limit, settings.error_limit)
        * sample_weights
        / len(labels)
    )
    hidden_grad = np.outer(output_grad, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grad + decay * weights,
        hidden_grad.sum(axis=0),
        output_grad @ hidden + decay * output_weights,
        output_grad.sum(keepdims=True),
    ]
