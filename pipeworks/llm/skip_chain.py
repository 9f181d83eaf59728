"""A conditional random field (CRF) on a cyclic graph, with pairwise potentials that reward matching labels."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from pipeworks.llm.fitting import minimise_with_adam

# Use a fixed number of iterations so that a document's labels do not depend on the other documents in its batch.
MESSAGE_ROUNDS, DAMPING = 8, 0.25


class Graph(NamedTuple):
    """CRF input graph. ``features`` and ``values`` have shape (templates, nodes); the other fields are per edge."""

    features: np.ndarray
    values: np.ndarray
    left: np.ndarray
    right: np.ndarray
    kinds: np.ndarray


class Potentials(NamedTuple):
    """CRF parameters: a unary weight per label and feature, and a label agreement weight per edge kind."""

    unary: np.ndarray
    agreement: np.ndarray


def compute_marginals(
    graph: Graph, potentials: Potentials
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate label marginals per node and the label agreement probability per edge by loopy belief propagation."""
    unary_scores = (potentials.unary[:, graph.features] * graph.values).sum(axis=1)
    num_edges = len(graph.left)
    num_nodes = unary_scores.shape[1]
    sender = np.append(graph.left, graph.right)
    receiver = np.append(graph.right, graph.left)
    gain = np.tile(np.expm1(potentials.agreement)[graph.kinds], 2)

    def compute_cavity_beliefs(beliefs: np.ndarray, messages: np.ndarray) -> np.ndarray:
        """Return each sender's belief, excluding the incoming message from the receiver."""
        return _softmax(
            beliefs.take(sender, axis=1) - np.roll(messages, num_edges, axis=1)
        )

    beliefs, messages = unary_scores, np.zeros((len(unary_scores), 2 * num_edges))
    for _ in range(MESSAGE_ROUNDS):
        messages = DAMPING * messages + (1 - DAMPING) * np.log(
            1 + gain * compute_cavity_beliefs(beliefs, messages)
        )
        beliefs = unary_scores + [
            np.bincount(receiver, label_messages, num_nodes)
            for label_messages in messages
        ]
    cavity_beliefs = compute_cavity_beliefs(beliefs, messages)
    base_agreement = (
        cavity_beliefs[:, :num_edges] * cavity_beliefs[:, num_edges:]
    ).sum(axis=0)
    return _softmax(beliefs), base_agreement * (1 + gain[:num_edges]) / (
        1 + gain[:num_edges] * base_agreement
    )


def fit_potentials(
    graph: Graph,
    labels: np.ndarray,
    shape: tuple[int, int],
    num_edge_kinds: int,
    l2_penalty: float,
) -> Potentials:
    """Maximise the conditional likelihood, using expected counts from ``compute_marginals``."""
    one_hot_labels = labels == np.arange(shape[0])[:, None]
    labels_agree = labels[graph.left] == labels[graph.right]

    def unpack(parameters: np.ndarray) -> Potentials:
        return Potentials(
            parameters[num_edge_kinds:].reshape(shape), parameters[:num_edge_kinds]
        )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        node_probs, edge_probs = compute_marginals(graph, unpack(parameters))
        unary_grad = [
            np.bincount(
                graph.features.ravel(), (graph.values * residual).ravel(), shape[1]
            )
            for residual in node_probs - one_hot_labels
        ]
        return (
            np.concatenate(
                [
                    np.bincount(graph.kinds, edge_probs - labels_agree, num_edge_kinds),
                    *unary_grad,
                ]
            )
            + l2_penalty * parameters
        )

    num_params = num_edge_kinds + shape[0] * shape[1]
    return unpack(
        minimise_with_adam(
            compute_gradient,
            num_params,
            steps=120,
            rate=0.4,
            lowest=np.where(np.arange(num_params) < num_edge_kinds, 0, -np.inf),
        )
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)
