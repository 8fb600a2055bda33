WITH {ledger} SELECT * FROM enriched
