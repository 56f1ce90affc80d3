"""Metric and analysis operators. Each takes a ShopTables bundle and returns a
lazy DataFrame."""
