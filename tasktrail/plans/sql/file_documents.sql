SELECT seq, task, id, kind, url, file, title, content, "user" FROM ({{file_document_rows}})
