"""Queries that backfill the streaming jobs from a directory of input tables.

Each query streams its entire input through a job, stopping and resuming between file deliveries, and
returns the resulting table. The tables, checkpoint and inbox persist in `output_dir`; rerunning the
query on that directory processes any files added to the inbox since the last run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from tillwise.schemas import CUSTOMER, CUSTOMER_UPDATES, ORDER_ITEMS, ORDERS
from tillwise.shop import Shop
from tillwise.sources.store import TableStore
from tillwise.sources.tables import read_feed
from tillwise.streaming import orders, sessions, updates
