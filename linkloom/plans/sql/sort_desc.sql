SELECT
    id, name, base_experience,
    row_number() OVER (ORDER BY base_experience DESC NULLS LAST, id) AS position,
    rank() OVER (ORDER BY base_experience DESC NULLS LAST) AS rank
FROM entities
