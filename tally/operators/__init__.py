"""Schema-independent DataFrame operators.

Every operator takes and returns lazy DataFrames; none collects data to the
driver.  Sizes (divisor counts, means) stay inside the plan.
"""

from tally.operators.ranking import (
    attach_top_contributor, best_in_group, top_groups, top_n_per_group,
)
from tally.operators.compare import above_average
from tally.operators.summary import yearly_summary
from tally.operators.division import (
    divide, divide_by_difference, missing_pairs,
)
from tally.operators.lookup import resolve_label, flatten_hierarchy
from tally.operators.sketches import heavy_hitters
from tally.operators.itemsets import frequent_itemsets

__all__ = [
    "top_groups", "top_n_per_group", "attach_top_contributor", "best_in_group", "above_average",
    "yearly_summary", "divide", "divide_by_difference", "missing_pairs",
    "resolve_label", "flatten_hierarchy", "heavy_hitters", "frequent_itemsets",
]
