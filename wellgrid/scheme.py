"""Concentration classes and well types used to build profiles."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Scope:
    """The rows aggregated into a group of profile columns: all cells, or those of one well type."""

    well_type: str | None
    prefix: str

    @property
    def total_column(self) -> str:
        return (
            "total_grid_cells" if self.well_type is None else f"{self.well_type}_cells"
        )


ALL_CELLS = Scope(None, "")


@dataclass(frozen=True)
class ClassificationScheme:
    """Ordinal classes in ascending order, their thresholds, and the well types to report.

    ``upper_limits`` are inclusive upper bounds on concentration, in micrograms per litre. The last
    class has no upper bound.
    """

    classes: tuple[int, ...] = (1, 2, 3, 4)
    upper_limits: tuple[float, ...] = (4.0, 10.0, 30.0)
    well_types: tuple[Scope, ...] = (Scope("domestic", "dom_"), Scope("public", "pub_"))

    def __post_init__(self) -> None:
        if len(self.classes) < 2 or len(self.upper_limits) != len(self.classes) - 1:
            raise ValueError(
                "A scheme needs two classes or more, and a limit between each two"
            )

    @property
    def scopes(self) -> tuple[Scope, ...]:
        return (ALL_CELLS, *self.well_types)

    @property
    def measures(self) -> list[str]:
        """Names of the profile columns that summarise a county's exposure as a single value."""
        suffixes = ("avg_category", "dominant_category")
        return [scope.prefix + suffix for scope in self.scopes for suffix in suffixes]

    def class_columns(
        self, scope: Scope = ALL_CELLS, stem: str = "cells"
    ) -> dict[int, str]:
        """Map each class to its column name, such as ``dom_cells_cat_2``."""
        return {k: f"{scope.prefix}{stem}_cat_{k}" for k in self.classes}


LITHIUM_SCHEME = ClassificationScheme()
