"""A bidirectional GRU with attention pooling and backpropagation, in NumPy.

Windows are laid out as ``(step, feature, window)``. Both directions are computed together, stacked
on an axis of length 2 before the feature axis.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize small random weights. Gate rows are in the order reset, update, candidate."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "attention": (2 * n_hidden,),
        "output": (2 * n_hidden,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * n_hidden, 1)), "output_bias": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ForwardPass:
    """One forward pass, giving each window's ``logits``. ``is_word`` masks padding from attention.

    With ``for_training`` it caches the gate activations that ``gradients`` needs.
    """

    def __init__(
        self,
        weights: Weights,
        x: np.ndarray,
        is_word: np.ndarray,
        for_training: bool = False,
    ):
        n_steps, _, n_windows = x.shape
        n_hidden = weights["recurrent"].shape[-1]
        self._weights, self._tape = weights, []
        self._states = np.empty((n_steps, 2 * n_hidden, n_windows), x.dtype)
        state = np.zeros((2, n_hidden, n_windows), x.dtype)
        for step in range(n_steps):
            x_t = x[[step, -1 - step]]
            input_proj = weights["input"] @ x_t + weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            candidate = np.tanh(
                input_proj[:, -n_hidden:] + reset * hidden_proj[:, -n_hidden:]
            )
            if for_training:
                self._tape.append(
                    (x_t, state, reset, update, candidate, hidden_proj[:, -n_hidden:])
                )
            state = candidate + update * (state - candidate)
            self._states[step, :n_hidden], self._states[-1 - step, n_hidden:] = state

        scores = np.where(is_word, weights["attention"] @ self._states, -1e9)
        attention = np.exp(scores - scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = np.einsum("sw,sfw->fw", self._attention, self._states)
        self.logits = weights["output"] @ self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the loss gradients for the weights and ``x``."""
        weights = self._weights
        states = self._states
        attention = self._attention
        n_hidden = weights["recurrent"].shape[-1]
        d_pooled = weights["output"][:, None] * d_logits
        d_attention = np.einsum("fw,sfw->sw", d_pooled, states)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_states = (
            attention[:, None] * d_pooled
            + d_scores[:, None] * weights["attention"][:, None]
        )
        grads = {
            name: np.zeros_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        grads["attention"] = np.einsum("sw,sfw->f", d_scores, states)
        grads["output"], grads["output_bias"] = self._pooled @ d_logits, d_logits.sum(
            keepdims=True
        )

        d_x = np.zeros(
            (len(states), weights["input"].shape[-1], len(d_logits)), states.dtype
        )
        d_state = np.zeros((2, n_hidden, len(d_logits)), states.dtype)
        for step in reversed(range(len(states))):
            x_t, prev_state, reset, update, candidate, hidden_proj = self._tape[step]
            d_state[0] += d_states[step, :n_hidden]
            d_state[1] += d_states[-1 - step, n_hidden:]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ x_t.mT
            grads["recurrent"] += d_hidden_proj @ prev_state.mT
            grads["gate_bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_x_forward, d_x_backward = weights["input"].mT @ d_input_proj
            d_x[step] += d_x_forward
            d_x[-1 - step] += d_x_backward
            d_state = d_state * update + weights["recurrent"].mT @ d_hidden_proj
        return grads, d_x


class Adam:
    """Adam optimizer that updates a dictionary of weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one bias-corrected Adam update to the weights."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
