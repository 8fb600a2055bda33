WITH {ledger} SELECT * FROM consolidated
