{{file_store}}
