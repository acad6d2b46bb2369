SELECT
    f.id, b.id AS base_id, f.height::BIGINT - b.height AS height_delta,
    f.base_experience::BIGINT - b.base_experience AS experience_delta, f.total - b.total AS total_delta,
    list_sort(list_distinct(f.type_names[1:2])) = list_sort(list_distinct(b.type_names[1:2])) AS same_categories
FROM stored_entities f LEFT JOIN forms b ON b.species.url = f.species.url
WHERE NOT f.is_default
QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY b.id) = 1
