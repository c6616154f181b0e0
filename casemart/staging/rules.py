"""Configurable rules for parsing and loading an extract."""

from dataclasses import asdict, dataclass, replace
from datetime import date

from casemart.functions.dates import DATE_LAYOUTS, DateLayout
from casemart.model import REGION_TRANSFER, RegionTransfer
from casemart.storage.store import Change, Version

_TRANSFERS = "region transfers"


@dataclass(frozen=True)
class LoadRules:
    """Load options: `date_layouts` to try in order, and effective-dated `transfers` of municipalities between regions.

    Date layouts are specific to an extract and apply to a single load. Transfers are reference data, so they are
    persisted in the warehouse and apply in addition to the built-in transfer. `keep_identities` also stores each case's
    identity hash so that later records can correct its facts; once enabled, it applies to all loads of that warehouse.
    """

    date_layouts: tuple[DateLayout, ...] = DATE_LAYOUTS
    transfers: tuple[RegionTransfer, ...] = ()
    keep_identities: bool = False

    @property
    def all_transfers(self) -> list[RegionTransfer]:
        """The built-in and configured transfers, deduplicated and sorted by cutover date."""
        return sorted(
            dict.fromkeys((REGION_TRANSFER, *self.transfers)),
            key=lambda transfer: transfer.cutover,
        )

    def as_of(self, version: Version) -> "LoadRules":
        """Return a copy of these rules that includes the transfers persisted in `version`."""
        stored_transfers = (
            RegionTransfer(**entry | {"cutover": date.fromisoformat(entry["cutover"])})
            for entry in version.state.get(_TRANSFERS, ())
        )
        return replace(
            self, transfers=tuple(dict.fromkeys((*stored_transfers, *self.transfers)))
        )

    def applied_in(self, change: Change) -> "LoadRules":
        """Return the effective rules for `change` and record their transfers in its state, to persist on commit."""
        rules = self.as_of(change.base)
        if rules.transfers:
            change.state[_TRANSFERS] = [
                asdict(transfer) | {"cutover": str(transfer.cutover)}
                for transfer in rules.transfers
            ]
        return rules
