WITH {ledger} SELECT * FROM claim_lines
