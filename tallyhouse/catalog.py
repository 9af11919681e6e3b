"""Registry of predefined queries, built from the ``run_<name>`` functions of the job modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ledger import activity, balances, cards, categories, transfers, uploads
from tallyhouse.ledger import audits as ledger_audits
from tallyhouse.listing import objects
from tallyhouse.models import forecasts, spending
from tallyhouse.pensions import audits as pension_audits
from tallyhouse.pensions import (
    contributions,
    performance,
    returns,
    revisions,
    workbooks,
)
from tallyhouse.plans import exports, ledger_job, merges, nightly_job, pension_job
from tallyhouse.streaming import queries as streams
from tallyhouse.wealth import holdings

_MODULES = [
    *(ledger_job, pension_job, nightly_job, merges, exports),
    *(uploads, ledger_audits, categories, balances, cards, activity, transfers),
    *(workbooks, pension_audits, revisions, contributions, performance, returns),
    *(objects, holdings, streams, spending, forecasts),
]

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name.removeprefix("run_"): function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name.startswith("run_")
}
