-- A repository name as the matcher sees it.
regexp_replace(${lowercase($1)}, '[^a-z0-9\s\x0b/-]', ' ', 'g')
