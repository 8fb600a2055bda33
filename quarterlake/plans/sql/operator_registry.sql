WITH {ledger} SELECT * FROM operator_registry
