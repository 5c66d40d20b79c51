"""Convergence checks for iterative models. A fit that fails to converge raises an error."""

import logging

log = logging.getLogger(__name__)

# Far more iterations than any fit should need. The cap only stops a non-converging fit from running forever.
MAX_STEPS = 10_000


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within `MAX_STEPS` iterations."""


def check_convergence(model_name: str, steps: int) -> None:
    """Raise `ConvergenceError` if the fit reached `MAX_STEPS`; otherwise log its iteration count."""
    if steps >= MAX_STEPS:
        raise ConvergenceError(model_name)
    log.info("The %s converged after %d steps.", model_name, steps)
