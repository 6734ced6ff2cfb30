SELECT path, byte_size FROM stored_files
WHERE starts_with(path, '/srv/imaging/downloads/') AND suffix(lower(path), '.dcm')
