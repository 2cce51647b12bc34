"""Spark jobs for table fragmentation, large-scale sorts and joins, and business search."""

import sys

from pyspark import cloudpickle

from fragmentkit.layouts.lookup import point_query, range_query
from fragmentkit.layouts.range_layout import RangeLayout
from fragmentkit.layouts.round_robin import RoundRobinLayout
from fragmentkit.layouts.scheme import RangeScheme
from fragmentkit.operators.joins import equi_join
from fragmentkit.operators.ordering import sort_rows
from fragmentkit.operators.search import city_search, nearby_search
from fragmentkit.session import get_session
from fragmentkit.sources.businesses import load_businesses
from fragmentkit.sources.movies import load_movies
from fragmentkit.sources.ratings import load_ratings
from fragmentkit.sources.warehouse import Warehouse

__version__ = "0.2.0"

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "RangeLayout",
    "RangeScheme",
    "RoundRobinLayout",
    "Warehouse",
    "city_search",
    "equi_join",
    "get_session",
    "load_businesses",
    "load_movies",
    "load_ratings",
    "nearby_search",
    "point_query",
    "range_query",
    "sort_rows",
]
