"""cardmart: a Spark-native card-banking warehouse.

Loads branch, card-holder, card-transaction and loan-application records,
standardizes them into typed warehouse tables, and offers the reports,
audits and analytics that run on top of those tables.  Every operator takes
and returns Spark ``DataFrame``s or ``Column``s; the caller owns the session.
"""

__version__ = "0.1.0"
