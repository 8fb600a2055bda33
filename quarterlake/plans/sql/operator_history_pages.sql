WITH {stored}, {requests} SELECT * FROM history_rows
