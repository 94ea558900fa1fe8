"""Convergence checks for Spark's iterative estimators."""

import warnings

# Spark estimators require an iteration limit. This is far more than a well-behaved fit needs.
ITERATION_LIMIT = 10_000


def warn_if_not_converged(model_name: str, iterations: int) -> None:
    """Warn if a fit stopped at the iteration limit instead of reaching its tolerance."""
    if iterations >= ITERATION_LIMIT:
        message = f"The {model_name} has not converged in {iterations} iterations."
        warnings.warn(message, RuntimeWarning, stacklevel=3)
