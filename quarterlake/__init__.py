"""Spark jobs for quarterly health-plan expense filings.

The package turns raw accounting ledgers and an operator registry into validated
quarterly expense facts, keeps the stored expense and registry tables consistent,
and answers the reports and browsing requests built on them. Every operator is a
function over Spark DataFrames; Catalyst plans the work.
"""

__version__ = "0.1.0"
