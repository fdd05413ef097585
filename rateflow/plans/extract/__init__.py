"""The extract job and its two control tables: the requests and the ledger of fetched dates."""
