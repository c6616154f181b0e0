"""Load large raw extracts of case notifications into an audited star schema and report on it with Spark."""

from casemart.dimensions.star import Star
from casemart.errors import CasemartError
from casemart.functions.dates import DateLayout
from casemart.model import RegionTransfer
from casemart.plans.corrections import merge_corrections
from casemart.plans.load import append, audit, load_deliveries, load_extract, refresh
from casemart.plans.upkeep import initialize
from casemart.plans.warehouse import Warehouse
from casemart.reports.dashboard import dashboard, standard_report
from casemart.reports.views import RawView, StarView
from casemart.sources.deliveries import Deliveries
from casemart.sources.extract import read_extract, read_ordered_extract
from casemart.staging.rules import LoadRules
from casemart.storage.store import Batch

__all__ = [
    "Batch",
    "CasemartError",
    "DateLayout",
    "Deliveries",
    "LoadRules",
    "RawView",
    "RegionTransfer",
    "Star",
    "StarView",
    "Warehouse",
    "append",
    "audit",
    "dashboard",
    "initialize",
    "load_deliveries",
    "load_extract",
    "merge_corrections",
    "read_extract",
    "read_ordered_extract",
    "refresh",
    "standard_report",
]
