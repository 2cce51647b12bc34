"""Load business JSON files and generate the city and nearby reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fragmentkit.operators.search import Point, city_search, nearby_search
from fragmentkit.plans.concurrency import run_concurrently
from fragmentkit.sources.businesses import load_businesses
from fragmentkit.sources.text import write_lines
from fragmentkit.sources.warehouse import Warehouse


def write_city_report(businesses: DataFrame, pattern: str, path: str) -> DataFrame:
    """Overwrite `path` with the name and address of each business whose city matches, and return the matches."""
    matches = city_search(businesses, pattern)
    write_lines(matches, path)
    return matches


def write_nearby_report(
    businesses: DataFrame,
    categories: Sequence[str],
    point: Point,
    miles: float,
    path: str,
) -> DataFrame:
    """Overwrite `path` with the names of nearby businesses that have all `categories`, and return the matches."""
    matches = nearby_search(businesses, categories, point, miles)
    write_lines(matches, path)
    return matches


def load_and_search(
    warehouse: Warehouse,
    business_files: str,
    *,
    city_pattern: str,
    city_report: str,
    categories: Sequence[str],
    point: Point,
    miles: float,
    nearby_report: str,
) -> dict[str, DataFrame]:
    """Load the files into `businesses`, overwrite both reports, and return the `city` and `nearby` matches."""
    load_businesses(warehouse, "businesses", business_files)
    businesses = warehouse.read("businesses")
    city_matches, nearby_matches = run_concurrently(
        warehouse.spark,
        lambda: write_city_report(businesses, city_pattern, city_report),
        lambda: write_nearby_report(
            businesses, categories, point, miles, nearby_report
        ),
    )
    return {"city": city_matches, "nearby": nearby_matches}
