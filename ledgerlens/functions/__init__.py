"""Column helpers and distribution tails."""

from . import distributions, scalar

__all__ = ["distributions", "scalar"]
