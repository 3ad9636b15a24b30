"""The panel column specification shared by all operators."""

from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSpec:
    """Names of the entity, period and binary (0/1) label columns of a panel.

    A panel has one row per entity and period. Rows per entity are therefore bounded by the number
    of periods, which makes per-entity windows and arrays safe at any table size. Deduplicate raw
    tables into panels with :func:`panelspark.operators.panel.get_latest_rows`.

    In long format, with one row per measure, ``series`` names the column that identifies the
    measure. History features are then computed separately for each series.
    """

    entity: str
    time: str
    label: str
    series: str | None = None

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.time]
