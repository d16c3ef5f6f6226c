"""A Spark lakehouse for bus-network open data, from paginated API responses to a star schema and its reports."""

from ridelake.lake import Lake, Warehouse
from ridelake.run_dates import RunDates

__all__ = ["Lake", "RunDates", "Warehouse"]
