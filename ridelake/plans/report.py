"""Load results by table and run date."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from ridelake.errors import EmptyDeliveryError

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """The run dates loaded for each input table, and those rejected because that input was empty."""

    loaded: Mapping[str, list[date]]
    refused: Mapping[str, list[date]]

    @classmethod
    def of(
        cls, table: str, loaded: Iterable[date], refused: Iterable[date]
    ) -> LoadReport:
        """Create a report for one table, logging a warning if any run dates were rejected."""
        refused = sorted(refused)
        if refused:
            logger.warning("%s has no rows for %s", table, ", ".join(map(str, refused)))
        return cls({table: sorted(loaded)}, {table: refused} if refused else {})

    @classmethod
    def combined(cls, reports: Iterable[LoadReport]) -> LoadReport:
        """Merge the reports for multiple tables or run dates into one."""
        loaded, refused = {}, {}
        for report in reports:
            for merged, dates_by_table in (
                (loaded, report.loaded),
                (refused, report.refused),
            ):
                merged.update(
                    {
                        table: sorted([*merged.get(table, []), *days])
                        for table, days in dates_by_table.items()
                    }
                )
        return cls(loaded, refused)

    def raise_if_refused(self) -> None:
        """Raise :class:`EmptyDeliveryError` if any run date was rejected or none was loaded."""
        if self.refused:
            error_details = (
                f"{table} on {', '.join(map(str, days))}"
                for table, days in self.refused.items()
            )
            raise EmptyDeliveryError(f"no rows for {'; '.join(error_details)}")
        if not any(self.loaded.values()):
            raise EmptyDeliveryError("nothing was delivered for these run dates")
