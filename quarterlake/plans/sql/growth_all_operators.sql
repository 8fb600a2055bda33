WITH {stored}, {growth} SELECT * FROM growth
