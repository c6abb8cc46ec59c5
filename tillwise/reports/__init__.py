"""The shop's standard reports on brands, orders and customers.

Each report is a function that takes a `Shop` and report parameters. Reports that read orders also
accept `order_filter`, an additional predicate on the orders table, e.g. to select a single month.
"""
