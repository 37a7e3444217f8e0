SELECT * FROM ({{decoded_requests}}) WHERE reason IS NULL
