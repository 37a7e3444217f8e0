SELECT * FROM ({{decoded_searches}}) WHERE reason IS NULL
