WITH {stored}, {above} SELECT * FROM above
