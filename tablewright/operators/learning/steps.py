"""Per-column preprocessing steps: imputation and scaling, binning, ordinal encoding and one-hot encoding."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from tablewright.operators.scaling import SCALING_METHODS

IMPUTE_STRATEGIES = ("median", "zero")


@dataclass(frozen=True)
class NumericStep:
    """Impute missing values with ``median`` or ``zero``, then apply ``standard``, ``minmax`` or ``robust`` scaling.

    If ``centred`` is False, values are scaled without centring. Constant columns use a scale of 1.
    """

    scaling: str | None = None
    fill: str = "median"
    centred: bool = True

    def __post_init__(self) -> None:
        if (
            self.scaling not in (None, *SCALING_METHODS)
            or self.fill not in IMPUTE_STRATEGIES
        ):
            raise ValueError(
                f"A number takes a scaling among {SCALING_METHODS} or none, and a fill among {IMPUTE_STRATEGIES}."
            )


@dataclass(frozen=True)
class BinningStep:
    """Map each value to its zero-based index among ``bins`` quantile bins. Missing values go in the median's bin.

    Tree models recompute these bins on every fit, so this step speeds up training many trees on the same rows.
    """

    bins: int = 32

    def __post_init__(self) -> None:
        if self.bins < 2:
            raise ValueError("There must be two bins or more.")


@dataclass(frozen=True)
class OrdinalStep:
    """Encode each value as its zero-based index among the levels in ascending order, or -1 if null or unseen."""


@dataclass(frozen=True)
class OneHotStep:
    """Create one 0/1 feature per level, omitting the lowest if ``drop_first``. Null and unseen values are all zeros."""

    drop_first: bool = False


Step = NumericStep | BinningStep | OrdinalStep | OneHotStep
Steps = Mapping[str, Step | str]

NAMED_STEPS = {
    "plain": NumericStep(),
    **{method: NumericStep(method) for method in SCALING_METHODS},
    "binned": BinningStep(),
    "ordinal": OrdinalStep(),
    "indicators": OneHotStep(),
}


def resolve_steps(steps: Steps) -> dict[str, Step]:
    """Return the step for each column, resolving step names through ``NAMED_STEPS``."""
    resolved = {column: NAMED_STEPS.get(step, step) for column, step in steps.items()}
    if not resolved or not all(isinstance(step, Step) for step in resolved.values()):
        raise ValueError(
            f"Give at least one column, each with a step or one of the names {tuple(NAMED_STEPS)}."
        )
    return resolved
