"""Inventory-ledger analytics on Spark.

Stock is never stored: every balance is derived from the ledger of movements as
quantity moved into a location minus quantity moved out of it. The package turns
the catalog (items, categories), the locations and the ledger into balances,
reorder lists, searches, pages, period reports, validated requests and the next
versions of the tables, all as DataFrame and Structured Streaming jobs.

Layout:
  schema        declared table schemas and the domain constants
  sources/      reading tables, relational import, publishing outputs
  functions/    column expressions shared by the operators
  operators/    DataFrame -> DataFrame building blocks
  plans/        jobs that read the tables from a folder and run one query
  streaming/    Structured Streaming jobs
"""

__version__ = "0.1.0"
