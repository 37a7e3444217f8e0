{{decoded_searches}}
