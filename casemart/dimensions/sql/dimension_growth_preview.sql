SELECT dimension, stored_rows, next_key,
    count(natural_key) AS extract_members,
    count(*) FILTER (is_new) AS new_members,
    coalesce(sum(n_rows) FILTER (is_new), 0)::BIGINT AS rows_with_new
FROM stored_sizes LEFT JOIN extract_members USING (dimension)
GROUP BY ALL
