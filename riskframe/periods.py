"""Observation and target periods of a run.

A study window is two inclusive year ranges: the observation period ``t1`` whose records
become features, and the later target period ``t2`` whose complaints give the label.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StudyWindow:
    """Inclusive year ranges ``t1 = (obs_first, obs_last)`` and ``t2 = (target_first, target_last)``."""

    obs_first: int = 2012
    obs_last: int = 2014
    target_first: int = 2015
    target_last: int = 2015

    def __post_init__(self) -> None:
        if self.obs_first > self.obs_last or self.target_first > self.target_last:
            raise ValueError(f"empty period in {self}")

    @property
    def t1(self) -> tuple[int, int]:
        return (self.obs_first, self.obs_last)

    @property
    def t2(self) -> tuple[int, int]:
        return (self.target_first, self.target_last)

    @property
    def spine_years(self) -> tuple[int, int]:
        """Years whose accused officers form the population: t1 through t2."""
        return (min(self.obs_first, self.target_first), max(self.obs_last, self.target_last))

    @property
    def label(self) -> str:
        return f"{self.obs_first}-{self.obs_last}_{self.target_first}-{self.target_last}"


# The window of the published model: observe 2012-2014, predict 2015.
DEFAULT_WINDOW = StudyWindow(2012, 2014, 2015, 2015)
