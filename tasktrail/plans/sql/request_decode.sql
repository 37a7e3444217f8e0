SELECT seq, line, url, depth, task, "user", url_key, reason FROM ({{decoded_requests}})
