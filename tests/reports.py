"""Find a report function by name across the plan modules."""

from tally.plans import coverage, loads, mining, net_sales, orders, quality, recommend, returns, sales, school

MODULES = (sales, coverage, school, quality, loads, mining, orders, recommend, returns, net_sales)

# Reports whose rows come back in a defined order.
ORDERED = {
    "top_products_by_units", "top_priced_products_with_top_buyer",
    "sellers_above_territory_average", "territory_year_sales", "sellers_covering_category",
    "category_best_sellers",
}


def report(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)
