"""Reading the ledger tables, importing them from a database, publishing outputs."""
