"""Registry of all jobs and reports that run on an input directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.orders import overview as orders_overview
from tallyworks.plans.orders import queries as orders
from tallyworks.plans.quality import queries as quality
from tallyworks.plans.shop import overview as shop_overview
from tallyworks.plans.shop import queries as shop
from tallyworks.plans.students import overview as students_overview
from tallyworks.plans.students import queries as students
from tallyworks.streaming import queries as streams

NAMED_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        orders,
        orders_overview,
        students,
        students_overview,
        shop,
        shop_overview,
        quality,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
