WITH {stored}, {requests} SELECT request_id, cnpj FROM matches
