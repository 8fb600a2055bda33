WITH {stored} SELECT * FROM current_facts
