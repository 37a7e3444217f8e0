SELECT seq, filename, task, "user", content, reason FROM ({{decoded_doc_events}})
