"""Iteration limit for model fits, which raise an error if they fail to converge."""

from collections.abc import Iterator

# Well above the iteration count observed for any fit in this project.
MAX_PASSES = 1000


class NotConvergedError(RuntimeError):
    """Raised when a fit does not converge within ``MAX_PASSES`` iterations."""

    def __init__(self, model_name: str) -> None:
        super().__init__(
            f"The fit of {model_name} was still changing after {MAX_PASSES} passes."
        )


def iterate_until_converged(model_name: str) -> Iterator[int]:
    """Yield up to ``MAX_PASSES`` iteration indices, then raise ``NotConvergedError``.

    The caller must exit the loop with ``break`` or ``return`` on convergence.
    """
    yield from range(MAX_PASSES)
    raise NotConvergedError(model_name)
