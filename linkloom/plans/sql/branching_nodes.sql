SELECT
    url, coalesce(array_to_string(fork.places, '.'), '') AS path, fork.names[-1] AS species,
    len(fork.children)::INT AS n_children, count(*) AS n_leaves
FROM nodes fork JOIN nodes leaf USING (url)
WHERE len(fork.children) > 1 AND len(leaf.children) = 0 AND leaf.places[1:len(fork.places)] = fork.places
GROUP BY ALL
