"""growthlens: marketing and product analytics for a shop, as Spark jobs.

The library turns a shop's raw tables (campaigns, daily ad reports, sign-ups,
client events, the order change log, order lines and the product catalogue)
into clean tables, shared fact tables and metric reports: advertising
efficiency (CPM, CPC, CTR), acquisition economics (attribution, CAC, ROMI,
LTV), engagement (DAU, MAU, stickiness, retention, sessions) and monetisation
(ARPU, ARPPU, basket value, repeat purchases).

Every operator is a lazy DataFrame transformation built from Spark's own
functions; nothing is collected unless the caller asks for it.
"""

from growthlens.plans.tables import ShopTables

__all__ = ["ShopTables"]
