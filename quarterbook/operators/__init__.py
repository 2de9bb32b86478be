"""DataFrame -> DataFrame operators of the ledger flow and of the warehouse analytics."""
