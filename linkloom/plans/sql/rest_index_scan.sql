SELECT page_url, kind, ordinal, name, url FROM listing
