"""Load targets: catalog tables, directories, SQL databases and the landing zone."""

from tierload.targets.base import FileTarget, Target
from tierload.targets.catalog import CatalogTable, Warehouse
from tierload.targets.folder import Folder
from tierload.targets.landing import DatedKey, LandingZone
from tierload.targets.patched import PatchedTable
from tierload.targets.published import PublishedFolder
from tierload.targets.published_table import PublishedTable

__all__ = [
    "CatalogTable",
    "DatedKey",
    "FileTarget",
    "Folder",
    "LandingZone",
    "PatchedTable",
    "PublishedFolder",
    "PublishedTable",
    "Target",
    "Warehouse",
]
