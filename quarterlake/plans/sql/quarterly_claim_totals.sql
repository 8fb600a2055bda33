WITH {ledger} SELECT * FROM quarterly_totals
