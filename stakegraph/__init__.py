"""Company control analysis on ownership graphs with PySpark.

The core operators are exported here; the rest are in ``stakegraph.operators``.
"""

from stakegraph.jobs.site_folder import SiteFolderJob
from stakegraph.operators.control import (
    control_closure,
    control_pairs,
    controlled_companies,
    controls,
    screen_pairs,
)
from stakegraph.operators.groups import CorporateGroups
from stakegraph.operators.marks import classify_companies
from stakegraph.operators.reduction import (
    contract,
    prune,
    reduce_graph,
    ultimate_controllers,
)
from stakegraph.operators.sites import controls_across_sites, split_by_site
from stakegraph.operators.stakes import as_lots, consolidate_stakes
from stakegraph.plans.sized import save
from stakegraph.session import build_session
from stakegraph.sources.site_files import read_site_rows
from stakegraph.sources.tables import read_table

__all__ = [
    "CorporateGroups",
    "SiteFolderJob",
    "as_lots",
    "build_session",
    "classify_companies",
    "consolidate_stakes",
    "contract",
    "control_closure",
    "control_pairs",
    "controlled_companies",
    "controls",
    "controls_across_sites",
    "prune",
    "read_site_rows",
    "read_table",
    "reduce_graph",
    "save",
    "screen_pairs",
    "split_by_site",
    "ultimate_controllers",
]
