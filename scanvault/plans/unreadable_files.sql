SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, byte_size, error
FROM stored_files WHERE error IS NOT NULL
