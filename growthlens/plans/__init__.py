"""Shared intermediate tables and the runs that publish them."""
