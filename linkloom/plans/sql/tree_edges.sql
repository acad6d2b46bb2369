SELECT url, array_to_string(places, '.') AS path, len(places)::INT AS depth, names[-2] AS src, names[-1] AS dst
FROM nodes
WHERE len(places) > 0
